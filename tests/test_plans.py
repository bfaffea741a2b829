"""Physical plans: hot groups are split, top-k limits before the shuffle, filters reach the scan."""

from pyspark.sql import functions as F

from keybridge.operators import top_k_per_group
from keybridge.plans import loads, reports
from keybridge.plans.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_food_listing_has_no_single_partition_step(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    text = plan(reports.food_full_profile(w.measurements, w.dimension))
    assert "SinglePartition" not in text


def test_fact_copies_are_looked_for_after_the_shuffle_only(spark, data_dir):
    whole = loads.conform_export("food_nutrient", loads.read_export(spark, f"{data_dir}/sf0.001", "food_nutrient")).rows
    for rows in (Warehouse(spark, f"{data_dir}/sf0.001").fact, whole):
        after, before = plan(rows).split("Exchange")
        assert "HashAggregate" in after and "HashAggregate" not in before


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    text = top_k_per_group(df, ["g"], [F.desc("v")], 5)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2


def test_dimension_is_broadcast_after_its_size_check(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    text = plan(reports.class_statistics(w.measurements, w.dimension))
    assert "BroadcastHashJoin" in text


def test_report_filter_reaches_a_stored_fact_scan(spark, tmp):
    fact = spark.createDataFrame([(1, 2, 710, 1.5), (2, 3, 711, 2.5)], "id long, fdc_id long, nutrient_id long, amount double")
    food = spark.createDataFrame([(2, "a"), (3, "b")], "fdc_id long, description string")
    fact.write.parquet(f"{tmp}/fact")
    food.write.parquet(f"{tmp}/food")
    stored = spark.read.parquet(f"{tmp}/fact")
    text = plan(reports.top_foods_by_nutrient(stored, spark.read.parquet(f"{tmp}/food"), 710))
    assert "EqualTo(nutrient_id,710)" in text
