"""A second way from workbook food codes to foods, for measurements that the bridge leaves unmatched.

A link table gives food codes their legacy numbers, and the legacy subtype gives each number its foods.
Repeated links count once, and a NULL number leads nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keybridge.functions import percent
from keybridge.operators.ids import assign_ids
from keybridge.operators.similar import similar_texts
from keybridge.plans.integrate import as_fact

OUTCOMES = ("one_food", "several_foods", "unknown_number", "no_link")


def foods_by_code(links: DataFrame, legacy: DataFrame) -> DataFrame:
    """Distinct (food_code, fdc_id) pairs that the legacy numbers connect."""
    return links.join(legacy, "ndb_number").select("food_code", "fdc_id").distinct()


def recoverable_codes(audit: DataFrame, links: DataFrame, legacy: DataFrame) -> DataFrame:
    """Unmatched food codes, their audit rows and their share, by what the legacy numbers lead to."""
    codes = audit.where(F.col("food_code").isNotNull()).groupBy("food_code").agg(F.count(F.lit(1)).alias("row_cnt"))
    reached = links.join(legacy, "ndb_number", "left").groupBy("food_code").agg(F.count_distinct("fdc_id").alias("foods"))
    foods = F.col("foods")
    outcome = (
        F.when(foods.isNull(), "no_link").when(foods == 0, "unknown_number").when(foods == 1, "one_food").otherwise("several_foods")
    )
    judged = codes.join(reached, "food_code", "left").withColumn("outcome", outcome)
    totals = judged.agg(
        F.count(F.lit(1)).alias("all_codes"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}_codes") for o in OUTCOMES],
        *[F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("row_cnt"))), F.lit(0)).alias(f"{o}_rows") for o in OUTCOMES],
    )
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(o).alias("outcome"), F.col(f"{o}_codes").alias("codes"), F.col(f"{o}_rows").alias("row_cnt"),
            percent(f"{o}_codes", "all_codes", 2, 5).alias("pct"),
        )
        for o in OUTCOMES
    ])))


def relinked_facts(audit: DataFrame, pairs: DataFrame, offset: int) -> DataFrame:
    """A fact row for each audit row with a compound and food that its code leads to.

    Ids go on from ``offset`` in order of food, compound and audit id.
    """
    rows = audit.where(F.col("nutrient_code").isNotNull()).join(pairs, "food_code").select(
        "fdc_id", F.col("nutrient_code").alias("nutrient_id"), F.col("nutrient_value").alias("amount"),
        F.col("id").alias("audit_id"),
    )
    return as_fact(assign_ids(rows, ["fdc_id", "nutrient_id", "audit_id"], offset))


def still_unmatched(audit: DataFrame, pairs: DataFrame) -> DataFrame:
    """Audit rows that :func:`relinked_facts` leaves behind, unchanged."""
    codes = pairs.select(F.col("food_code").alias("_code")).distinct()
    found = (F.col("food_code") == F.col("_code")) & F.col("nutrient_code").isNotNull()
    return audit.join(codes, found, "left_anti")


def similar_description_candidates(audit: DataFrame, dictionary: DataFrame, food: DataFrame, least: str = "0.6") -> DataFrame:
    """Pairs of unmatched code and food whose descriptions share most of their words; nothing is remapped.

    Equal descriptions are compared once, however many codes or foods have them.
    """
    codes = dictionary.join(audit.select("food_code"), "food_code", "left_semi").select("food_code", "main_food_description")
    pairs = similar_texts(codes.select("main_food_description"), food.select("description"), least)
    return (
        pairs.withColumnsRenamed({"left": "main_food_description", "right": "description"})
        .join(codes, "main_food_description").join(food.select("fdc_id", "description"), "description")
        .select("food_code", "fdc_id", "main_food_description", "description", "shared_words", "similarity")
    )
