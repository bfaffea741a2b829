"""The integrated warehouse as lazily built DataFrames over a folder of exports.

``Warehouse(spark, source_dir)`` reads ``<name>.parquet`` for the six exports
and the three workbook sheets.  Each table is built on first use: loads type
the exports, staging types the sheets, and the integration extends the
dimension, appends translated facts and quarantines the rest.  Only id
assignment, the fact offset and the dimension's key-conflict check
run Spark jobs while building; everything else stays a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keybridge.plans import integrate, loads, staging
from keybridge.plans.food_specs import EXPORTS, FACT_COLUMNS, UNMATCH_REASON
from keybridge.sources.tables import loaded_rows


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return loads.read_export(self.spark, self.source_dir, name)

    # ---- loaded exports
    @cached_property
    def food(self) -> DataFrame:
        return loads.loaded(self.spark, self.source_dir, "food")

    @cached_property
    def nutrient(self) -> DataFrame:
        return loads.loaded(self.spark, self.source_dir, "nutrient")

    @cached_property
    def survey_fndds_food(self) -> DataFrame:
        return loads.loaded(self.spark, self.source_dir, "survey_fndds_food")

    @cached_property
    def sr_legacy_food(self) -> DataFrame:
        return loads.loaded(self.spark, self.source_dir, "sr_legacy_food")

    @cached_property
    def branded_food(self) -> DataFrame:
        return loads.loaded(self.spark, self.source_dir, "branded_food")

    @cached_property
    def fact(self) -> DataFrame:
        """The loaded fact: one row per id."""
        return loads.loaded(self.spark, self.source_dir, "food_nutrient")

    # ---- staged sheets
    def sheet(self, name: str) -> DataFrame:
        return staging.cells_from_table(self.raw(name))

    @cached_property
    def tmp_flavdesc(self) -> DataFrame:
        return staging.stage_flavdesc(self.sheet("flavdesc"))

    @cached_property
    def tmp_mainfooddesc(self) -> DataFrame:
        return staging.stage_mainfooddesc(self.sheet("mainfooddesc"))

    @cached_property
    def values(self) -> DataFrame:
        """Staged measurement rows without their ids, for jobs that only count or sum them."""
        return staging.flavval_values(self.sheet("flavval")).drop("source_file", "row_no")

    @cached_property
    def tmp_flavval(self) -> DataFrame:
        return staging.stage_flavval(self.sheet("flavval"))

    # ---- integration
    @cached_property
    def dimension(self) -> DataFrame:
        """The nutrient dimension extended with the staged compounds."""
        return integrate.extend_dimension(self.nutrient, self.tmp_flavdesc)

    @cached_property
    def offset(self) -> int:
        return integrate.fact_offset(self.fact)

    @cached_property
    def appended(self) -> DataFrame:
        """Translated workbook facts with their new ids."""
        return integrate.integrate_facts(self.fact, self.tmp_flavval, self.survey_fndds_food, self.offset)

    @cached_property
    def fact_all(self) -> DataFrame:
        """The loaded fact plus the appended rows."""
        return self.fact.unionByName(self.appended)

    @cached_property
    def measurements(self) -> DataFrame:
        """The loaded fact plus the translated workbook rows, whose new ids are left NULL.

        Reports that never show fact ids use this and skip numbering: when
        two appended rows tie on every reported column, which one gets the
        lower id cannot change a report.
        """
        new = integrate.as_fact(integrate.candidates(self.values.withColumn("id", F.lit(None).cast("bigint")),
                                                     self.survey_fndds_food))
        return self.fact.unionByName(new)

    @cached_property
    def unmatched_flavonoid(self) -> DataFrame:
        return integrate.quarantine(self.tmp_flavval, self.survey_fndds_food)

    @cached_property
    def unmatched_rows(self) -> DataFrame:
        """Audit rows without their ids, for jobs that only count them."""
        return integrate.unmatched(self.values, self.survey_fndds_food, "food_code").withColumn(
            "unmatch_reason", F.lit(UNMATCH_REASON))

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name, in its final state (extended dimension, integrated fact)."""
        if name == "nutrient":
            return self.dimension
        if name == "food_nutrient":
            return self.fact_all
        return getattr(self, name)



class PublishedWarehouse:
    """The tables of a completed pipeline run, read back from where the run wrote them.

    Reports over a published run read typed Parquet tables instead of
    re-deriving them from the raw exports, which is how a warehouse this size
    is meant to be queried day to day.  Attribute names match
    :class:`Warehouse`, so the report functions take either.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.spark.read.text(f"{self.run_dir}/_published")  # fails unless the run was published

    def _loaded(self, name: str) -> DataFrame:
        return loaded_rows(self.spark, f"{self.run_dir}/loads/{name}", EXPORTS[name])

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir}/tables/{name}")

    @cached_property
    def food(self) -> DataFrame:
        return self._loaded("food")

    @cached_property
    def nutrient(self) -> DataFrame:
        return self._loaded("nutrient")

    @cached_property
    def survey_fndds_food(self) -> DataFrame:
        return self._loaded("survey_fndds_food")

    @cached_property
    def sr_legacy_food(self) -> DataFrame:
        return self._loaded("sr_legacy_food")

    @cached_property
    def branded_food(self) -> DataFrame:
        return self._loaded("branded_food")

    @cached_property
    def fact(self) -> DataFrame:
        return self._loaded("food_nutrient")

    @cached_property
    def dimension(self) -> DataFrame:
        return self._table("nutrient")

    @cached_property
    def fact_all(self) -> DataFrame:
        return self._table("food_nutrient").select(*FACT_COLUMNS)

    @property
    def measurements(self) -> DataFrame:
        return self.fact_all

    @cached_property
    def tmp_flavdesc(self) -> DataFrame:
        return self._table("tmp_flavdesc")

    @cached_property
    def tmp_mainfooddesc(self) -> DataFrame:
        return self._table("tmp_mainfooddesc")

    @cached_property
    def tmp_flavval(self) -> DataFrame:
        return self._table("tmp_flavval")

    @property
    def values(self) -> DataFrame:
        return self.tmp_flavval

    @cached_property
    def unmatched_flavonoid(self) -> DataFrame:
        return self._table("unmatched_flavonoid")

    @property
    def unmatched_rows(self) -> DataFrame:
        return self.unmatched_flavonoid


def exact_mean_sql(col: str) -> str:
    """DuckDB text for the mean of a decimal(., 4) column, rounded half up to 4 places exactly."""
    total = f"CAST(sum({col}) * 10000 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({total}) * ((2 * abs({total}) + count({col})) // (2 * count({col}))) AS DECIMAL(38,0))"
        " * 0.0001 AS DECIMAL(18,4))"
    )


def _strip_sql(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '')"


def _iso_ok(col: str) -> str:
    return f"(regexp_full_match(coalesce({col}, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)"


def _parses(col: str, dtype: str) -> str:
    return f"(nullif({col}, '') IS NULL OR TRY_CAST({col} AS {dtype}) IS NOT NULL)"


def _branded_fits() -> str:
    from keybridge.plans.food_specs import BRANDED_FOOD

    return " AND ".join(
        f"coalesce(length({c.name}), 0) <= {c.width}" for c in BRANDED_FOOD.columns if c.width is not None
    )


# The warehouse written as DuckDB SQL over the raw tables (registered as views under
# their names): the loaded exports, the staged sheets, the extended dimension and the
# integrated fact without new ids.  Query constants elsewhere start with this text.
WAREHOUSE_SQL = f"""
WITH food_l AS (
  SELECT fdc_id, nullif(data_type, '') AS data_type, nullif(description, '') AS description,
         nullif(food_category_id, '') AS food_category_id, TRY_CAST(publication_date AS DATE) AS publication_date
  FROM food
  WHERE fdc_id <> 0 AND nullif(data_type, '') IS NOT NULL AND {_iso_ok('publication_date')}
    AND length(data_type) <= 40 AND coalesce(length(description), 0) <= 500
    AND coalesce(length(food_category_id), 0) <= 80
),
nutrient_l AS (
  SELECT id, name, unit_name, TRY_CAST(nullif(nutrient_nbr, '') AS DECIMAL(6,1)) AS nutrient_nbr,
         TRY_CAST(nullif("rank", '') AS DECIMAL(8,2)) AS "rank", 0 AS is_flavonoid,
         CAST(NULL AS VARCHAR) AS flavonoid_class
  FROM nutrient
  WHERE nullif(name, '') IS NOT NULL AND nullif(unit_name, '') IS NOT NULL
    AND length(name) <= 255 AND length(unit_name) <= 20
),
bridge_l AS (
  SELECT fdc_id, food_code, wweia_category_code, CAST(start_date AS DATE) AS start_date,
         CAST(end_date AS DATE) AS end_date
  FROM survey_fndds_food
  WHERE fdc_id IS NOT NULL AND food_code IS NOT NULL AND wweia_category_code IS NOT NULL
    AND {_iso_ok('start_date')} AND {_iso_ok('end_date')}
),
fact_l AS (
  SELECT DISTINCT id, fdc_id, nutrient_id,
         TRY_CAST(nullif(amount, '') AS DECIMAL(14,4)) AS amount,
         TRY_CAST(nullif(data_points, '') AS INTEGER) AS data_points,
         TRY_CAST(nullif(derivation_id, '') AS INTEGER) AS derivation_id,
         TRY_CAST(nullif("min", '') AS DECIMAL(14,4)) AS "min",
         TRY_CAST(nullif("max", '') AS DECIMAL(14,4)) AS "max",
         TRY_CAST(nullif(median, '') AS DECIMAL(14,4)) AS median,
         TRY_CAST(nullif(loq, '') AS DECIMAL(14,4)) AS loq,
         nullif(footnote, '') AS footnote,
         TRY_CAST(nullif(min_year_acquired, '') AS INTEGER) AS min_year_acquired,
         TRY_CAST(nullif(percent_daily_value, '') AS DECIMAL(6,2)) AS percent_daily_value
  FROM food_nutrient
  WHERE id IS NOT NULL AND fdc_id IS NOT NULL AND nutrient_id IS NOT NULL
    AND {_parses('amount', 'DECIMAL(14,4)')} AND {_parses('data_points', 'INTEGER')}
    AND {_parses('derivation_id', 'INTEGER')} AND {_parses('"min"', 'DECIMAL(14,4)')}
    AND {_parses('"max"', 'DECIMAL(14,4)')} AND {_parses('median', 'DECIMAL(14,4)')}
    AND {_parses('loq', 'DECIMAL(14,4)')} AND {_parses('min_year_acquired', 'INTEGER')}
    AND {_parses('percent_daily_value', 'DECIMAL(6,2)')}
),
branded_l AS (
  SELECT * FROM branded_food WHERE fdc_id IS NOT NULL AND {_branded_fits()}
),
vals AS (
  SELECT food_code, nutrient_code, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
         CAST(nutrient_value AS DECIMAL(10,4)) AS nutrient_value
  FROM flavval
  WHERE NOT (food_code IS NULL AND nutrient_code IS NULL AND start_date IS NULL AND end_date IS NULL
             AND nutrient_value IS NULL)
),
desc_s AS (
  SELECT nutrient_code, {_strip_sql('flavonoid_description')} AS flavonoid_description,
         {_strip_sql('flavonoid_class')} AS flavonoid_class, {_strip_sql('unit')} AS unit
  FROM flavdesc
  WHERE NOT (nutrient_code IS NULL AND coalesce(flavonoid_description, '') = '' AND coalesce(flavonoid_class, '') = ''
             AND coalesce(tagname, '') = '' AND coalesce(unit, '') = '' AND decimals IS NULL)
),
dict_s AS (
  SELECT food_code, {_strip_sql('main_food_description')} AS main_food_description
  FROM mainfooddesc
  WHERE NOT (food_code IS NULL AND start_date IS NULL AND end_date IS NULL AND coalesce(main_food_description, '') = '')
),
dim AS (
  SELECT id, name, unit_name, is_flavonoid, flavonoid_class FROM nutrient_l
  UNION ALL
  SELECT nutrient_code, flavonoid_description, coalesce(unit, 'mg'), 1, flavonoid_class FROM desc_s
),
appended AS (
  SELECT b.fdc_id, v.nutrient_code AS nutrient_id, CAST(v.nutrient_value AS DECIMAL(14,4)) AS amount
  FROM vals v JOIN bridge_l b ON v.food_code = b.food_code
  WHERE v.nutrient_code IS NOT NULL
),
fact_all AS (
  SELECT fdc_id, nutrient_id, amount FROM fact_l
  UNION ALL
  SELECT fdc_id, nutrient_id, amount FROM appended
),
audit AS (
  SELECT v.* FROM vals v WHERE NOT EXISTS (SELECT 1 FROM bridge_l b WHERE b.food_code = v.food_code)
)
"""
