"""Food codes over time: which foods a code stood for, and what became of codes that were retired."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keybridge.session import work_dir

log = logging.getLogger("keybridge")

UNKNOWN, NOT_VALID = "food_code is unknown", "food_code is known but not valid in the period"


def foods_in_period(values: DataFrame, bridge: DataFrame) -> DataFrame:
    """A row for each measurement and bridge row of its code whose periods share at least one day.

    Both end dates belong to a period; a measurement's NULL date leaves that end open.
    """
    periods = bridge.select("food_code", "fdc_id", F.col("start_date").alias("_from"), F.col("end_date").alias("_to"))
    # least and greatest pass over NULLs
    days = F.date_diff(F.least("end_date", "_to"), F.greatest("start_date", "_from")) + 1
    return values.join(periods, "food_code").withColumn("shared_days", days).where("shared_days > 0 AND _from <= _to").select(
        F.col("id").alias("staged_id"), "food_code", "nutrient_code", "fdc_id", "nutrient_value", "shared_days"
    )


def translate_by_period(values: DataFrame, bridge: DataFrame, out_dir: str) -> DataFrame:
    """Stores the measurements with the foods valid in their period, and those without one with the reason.

    Returns the former.  Logs how many measurements have no food, and how many several.
    """
    spark = values.sparkSession
    foods_in_period(values, bridge).write.mode("overwrite").parquet(f"{out_dir}/translated")
    found = spark.read.parquet(f"{out_dir}/translated")
    foods = found.groupBy("staged_id").agg(F.count(F.lit(1)).alias("foods"))
    known = bridge.select("food_code").distinct().withColumn("known", F.lit(True))
    reason = F.when(F.col("known"), NOT_VALID).otherwise(UNKNOWN)
    values.join(foods, F.col("id") == F.col("staged_id"), "left_anti").join(known, "food_code", "left").select(
        *values.columns, reason.alias("reason")
    ).write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    aside = spark.read.parquet(f"{out_dir}/set_aside").groupBy("reason").count().collect()
    several = foods.where("foods > 1").count()
    log.info("measurements set aside: %s; with several foods: %d", {r.reason: r["count"] for r in aside}, several)
    return found


def trace_codes(retired: DataFrame, changes: DataFrame, current: DataFrame) -> DataFrame:
    """(food_code, current_codes, change_cnt) of every retired code.

    ``changes`` (old_code, new_code) lists replacements; a code may have several, and they may lead in a circle.
    current_codes are all codes of ``current`` that one or more replacements lead to, ascending; change_cnt is the
    fewest replacements to any of them, NULL when there are none.  Codes of ``current`` are not replaced.

    All codes are followed at once, one replacement further in each round, until no code meets a new one.
    """
    work_dir(retired.sparkSession)
    codes = current.select(F.col("food_code").alias("code")).distinct()
    steps = changes.select(F.col("old_code").alias("code"), "new_code").distinct().join(codes, "code", "left_anti").checkpoint()
    origins = retired.select("food_code").distinct()
    seen = origins.withColumn("code", F.col("food_code")).withColumn("changes", F.lit(0)).checkpoint()
    latest, round_ = seen, 0
    while latest.head(1):
        round_ += 1
        met = latest.join(steps, "code").select("food_code", F.col("new_code").alias("code")).distinct()
        latest = met.join(seen, ["food_code", "code"], "left_anti").withColumn("changes", F.lit(round_)).checkpoint()
        seen = seen.union(latest)
    reached = seen.join(codes, "code", "left_semi").groupBy("food_code").agg(
        F.sort_array(F.collect_list("code")).alias("current_codes"), F.min("changes").alias("change_cnt"))
    return origins.join(reached, "food_code", "left").select(
        "food_code", F.coalesce("current_codes", F.array().cast("array<bigint>")).alias("current_codes"), "change_cnt")
