"""Edge cases from the warehouse's history, on rows built here."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from keybridge.operators import column_profile, match_text, orphans
from keybridge.plans import loads, quality, reports, runs
from keybridge.plans.staging import stage_mainfooddesc

FACT = "id long, fdc_id long, nutrient_id long, amount decimal(14,4)"
DIM = "id long, name string, unit_name string, is_flavonoid int, flavonoid_class string"


def test_empty_staging_gives_null_percentages(spark):
    staged = spark.createDataFrame([], "food_code long")
    fact = spark.createDataFrame([], FACT)
    dim = spark.createDataFrame([(700, "Total", "mg", 1, None)], DIM)
    row = reports.match_rate(staged, fact, dim, spark.createDataFrame([], "food_code long")).first()
    assert row.total_flavval == 0 and row.unmatched_pct is None and row.matched_pct is None


def test_total_equals_exact_sum_of_components(spark):
    desc = spark.createDataFrame([(700, None), (701, "A"), (702, "B"), (703, "C")],
                                 "nutrient_code long, flavonoid_class string")
    rows = [(1, 700, "166.94"), (1, 701, "87.31"), (1, 702, "64.55"), (1, 703, "15.08"),
            (2, 700, "10.01"), (2, 701, "10.00"), (3, 700, None), (3, 701, "1")]
    appended = spark.createDataFrame(rows, "fdc_id long, nutrient_id long, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(14,4)"))
    out = {r.fdc_id: r for r in quality.total_equals_components(appended, desc).collect()}
    assert out[1].passed is True and out[1].component_sum == Decimal("166.9400")
    assert out[2].passed is False  # 0.01 off fails
    assert out[3].passed is False and out[3].total_amount is None


def test_text_match_modes(spark):
    # Descriptions made up for the test.
    left = spark.createDataFrame([(1, "Apple pie"), (2, "  Apple Tart"), (3, None)], "code long, text string")
    right = spark.createDataFrame([(10, "APPLE PIE"), (20, "apple tart")], "fdc long, description string")
    collated = {(r.code, r.fdc) for r in match_text(left, right, "text", "description", "collated").collect()}
    normalized = {(r.code, r.fdc) for r in match_text(left, right, "text", "description", "normalized").collect()}
    assert collated == {(1, 10)}
    assert normalized == {(1, 10), (2, 20)}


def test_one_orphan_for_each_key(spark):
    food = spark.createDataFrame([(1,), (2,)], "fdc_id long")
    nutrient = spark.createDataFrame([(1062,)], "id long")
    child = spark.createDataFrame([(1, 1062), (9, 1062), (2, 9001)], "fdc_id long, nutrient_id long")
    assert orphans(child, food, "fdc_id", "fdc_id").count() == 1
    assert orphans(child, nutrient, "nutrient_id", "id").count() == 1


def test_row_of_spaces_is_kept_and_blank_row_dropped(spark):
    cells = "source_file string, row_no int, cells array<struct<kind:string,text:string>>"
    sheet = spark.createDataFrame(
        [("a", 2, [("n", "11000001"), ("d", "2017-01-01T00:00:00"), None, ("s", " Soup ")]),
         ("a", 3, [None, None]),
         ("a", 4, [("s", "   ")])],
        cells,
    )
    rows = stage_mainfooddesc(sheet).collect()
    assert len(rows) == 2
    assert rows[0].main_food_description == "Soup" and rows[0].food_code == 11000001
    assert tuple(rows[1]) == (None, None, None, None)


def test_foods_with_line_breaks_load_unchanged(spark, tmp):
    # Made-up export: every kind of line break inside a quoted field, one record cut short, the junk key.
    texts = {1: "plain", 2: "two\nlines", 3: "two\rlines", 4: "two\r\nlines"}
    header = '"fdc_id","data_type","description","food_category_id","publication_date"\n'
    body = "".join(f'"{k}","branded_food","{t}","1","2020-01-01"\n' for k, t in texts.items())
    os.makedirs(f"{tmp}/csv")
    with open(f"{tmp}/csv/food.csv", "w", newline="") as f:
        f.write(header + body + '"5","branded_food"\n"0","x","junk","1","2020-01-01"\n')
    result = loads.load_csv_export(spark, f"{tmp}/csv", "food", f"{tmp}/out")
    assert {r.fdc_id: r.description for r in result.rows.collect()} == texts
    assert result.metrics["source_rows"] == 6 and result.rejects.count() == 1


def test_valid_fact_survives_a_damaged_copy(spark):
    spec = loads.EXPORTS["food_nutrient"]
    row = {c: None for c in spec.source_names} | {"id": "5", "fdc_id": "1", "nutrient_id": "2", "amount": "3.5"}
    damaged = row | {"fdc_id": None}
    raw = spark.createDataFrame([tuple(r[c] for c in spec.source_names) for r in (damaged, row, row, damaged)], ", ".join(f"`{c}` string" for c in spec.source_names))
    done = loads.conform_export("food_nutrient", raw)
    assert [r.id for r in done.rows.collect()] == [5] and done.rejects.count() == 2


def test_empty_batch_replaces_the_earlier_one(spark, tmp):
    rows = spark.createDataFrame([(1, 2, 3)], "id bigint, fdc_id bigint, nutrient_id bigint")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in runs.FACT_COLUMNS])
    typed = rows.select(*[F.col(c.name).cast(c.dtype) for c in runs.FOOD_NUTRIENT.columns])
    runs.write_fact_batch(typed, f"{tmp}/fact", runs.LOADED_BATCH)
    runs.write_fact_batch(typed, f"{tmp}/fact", runs.FLAVONOID_BATCH)
    runs.write_fact_batch(typed.limit(0), f"{tmp}/fact", runs.FLAVONOID_BATCH)
    assert [r.batch for r in runs.read_fact(spark, f"{tmp}/fact").collect()] == [runs.LOADED_BATCH]


def test_number_followed_by_a_line_break_is_text(spark):
    row = column_profile(spark.createDataFrame([("123\n",), ("123",)], "a string")).first()
    assert (row.numeric_cnt, row.other_cnt) == (1, 1)


def test_nutrient_filter_reaches_the_fact_scan(spark, data_dir):
    fact = loads.loaded(spark, f"{data_dir}/sf0.001", "food_nutrient").where("nutrient_id = 710")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(nutrient_id,710)" in plan and "SortAggregate" not in plan
