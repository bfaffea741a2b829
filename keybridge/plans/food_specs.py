"""Specs of the food-composition warehouse: six exports, three staged sheets, one audit table.

Widths, NOT NULL rules and types are those of the warehouse's DDL; codes such
as ``food_category_id`` and ``gtin_upc`` stay text so leading zeros and words
survive.
"""

from __future__ import annotations

from keybridge.spec import Col, ForeignKey, TableSpec

# Date formats accepted in the branded export, tried in this order.
BRANDED_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy/MM/dd", "dd-MMM-yyyy")

# Reason stored with every quarantined workbook row.
UNMATCH_REASON = "No matching food_code in survey_fndds_food (version mismatch)"

# Key of the junk record left by a broken export line.
JUNK_FOOD_KEY = 0

FOOD = TableSpec(
    "food",
    (
        Col("fdc_id", "bigint", nullable=False),
        Col("data_type", nullable=False, width=40),
        Col("description", width=500),
        Col("food_category_id", width=80),
        Col("publication_date", "date", nullable=False),
    ),
    key=("fdc_id",),
)

NUTRIENT = TableSpec(
    "nutrient",
    (
        Col("id", "bigint", nullable=False),
        Col("name", nullable=False, width=255),
        Col("unit_name", nullable=False, width=20),
        Col("nutrient_nbr", "decimal(6,1)", strict=False),
        Col("rank", "decimal(8,2)", strict=False),
        Col("is_flavonoid", "int", nullable=False, in_source=False, default=0),
        Col("flavonoid_class", width=50, in_source=False),
    ),
    key=("id",),
)

SURVEY_FNDDS_FOOD = TableSpec(
    "survey_fndds_food",
    (
        Col("fdc_id", "bigint", nullable=False),
        Col("food_code", "bigint", nullable=False),
        Col("wweia_category_code", "int", nullable=False),
        Col("start_date", "date", nullable=False),
        Col("end_date", "date", nullable=False),
    ),
    key=("fdc_id",),
    foreign_keys=(ForeignKey("fdc_id", "food", "fdc_id"),),
)

SR_LEGACY_FOOD = TableSpec(
    "sr_legacy_food",
    (
        Col("fdc_id", "bigint", nullable=False),
        Col("ndb_number", "bigint", nullable=False),
    ),
    key=("fdc_id",),
    foreign_keys=(ForeignKey("fdc_id", "food", "fdc_id"),),
)


def _branded_text(name: str, width: int | None) -> Col:
    return Col(name, width=width)


BRANDED_FOOD = TableSpec(
    "branded_food",
    (
        Col("fdc_id", "bigint", nullable=False),
        _branded_text("brand_owner", 255),
        _branded_text("brand_name", 255),
        _branded_text("subbrand_name", 255),
        _branded_text("gtin_upc", 20),
        _branded_text("ingredients", None),
        _branded_text("not_a_significant_source_of", 255),
        Col("serving_size", "decimal(8,2)", strict=False),
        _branded_text("serving_size_unit", 10),
        _branded_text("household_serving_fulltext", 255),
        _branded_text("branded_food_category", 100),
        _branded_text("data_source", 10),
        _branded_text("package_weight", 50),
        Col("modified_date", "date", strict=False, formats=BRANDED_DATE_FORMATS),
        Col("available_date", "date", strict=False, formats=BRANDED_DATE_FORMATS),
        _branded_text("market_country", 50),
        Col("discontinued_date", "date", strict=False, formats=BRANDED_DATE_FORMATS),
        _branded_text("preparation_state_code", 30),
        _branded_text("trade_channel", 50),
        _branded_text("short_description", 255),
        _branded_text("material_code", 50),
    ),
    key=("fdc_id",),
    foreign_keys=(ForeignKey("fdc_id", "food", "fdc_id"),),
)

FOOD_NUTRIENT = TableSpec(
    "food_nutrient",
    (
        Col("id", "bigint", nullable=False),
        Col("fdc_id", "bigint", nullable=False),
        Col("nutrient_id", "bigint", nullable=False),
        Col("amount", "decimal(14,4)"),
        Col("data_points", "int"),
        Col("derivation_id", "int"),
        Col("min", "decimal(14,4)"),
        Col("max", "decimal(14,4)"),
        Col("median", "decimal(14,4)"),
        Col("loq", "decimal(14,4)"),
        Col("footnote"),
        Col("min_year_acquired", "int"),
        Col("percent_daily_value", "decimal(6,2)"),
    ),
    key=("id",),
    foreign_keys=(
        ForeignKey("fdc_id", "food", "fdc_id"),
        ForeignKey("nutrient_id", "nutrient", "id"),
    ),
)

EXPORTS = {
    s.name: s for s in (FOOD, NUTRIENT, SURVEY_FNDDS_FOOD, SR_LEGACY_FOOD, BRANDED_FOOD, FOOD_NUTRIENT)
}

# Parents load before their children.
LOAD_ORDER = ("food", "nutrient", "survey_fndds_food", "sr_legacy_food", "branded_food", "food_nutrient")

TMP_FLAVDESC_DDL = (
    "nutrient_code bigint, flavonoid_description string, flavonoid_class string, "
    "tagname string, unit string, decimals int"
)
TMP_MAINFOODDESC_DDL = "food_code bigint, start_date date, end_date date, main_food_description string"
TMP_FLAVVAL_DDL = (
    "id bigint, food_code bigint, nutrient_code bigint, start_date date, end_date date, "
    "nutrient_value decimal(10,4)"
)
UNMATCHED_DDL = TMP_FLAVVAL_DDL + ", unmatch_reason string"

FACT_COLUMNS = FOOD_NUTRIENT.names

# Sheets of the flavonoid workbook and the staged table each one feeds.
SHEETS = {"FLAVDESC": "tmp_flavdesc", "MAINFOODDESC": "tmp_mainfooddesc", "FLAVVAL": "tmp_flavval"}

# The ten tables of the integrated warehouse, in reporting order.
WAREHOUSE_TABLES = (
    "food",
    "nutrient",
    "survey_fndds_food",
    "sr_legacy_food",
    "branded_food",
    "food_nutrient",
    "tmp_flavdesc",
    "tmp_mainfooddesc",
    "tmp_flavval",
    "unmatched_flavonoid",
)
