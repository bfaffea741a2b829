"""Reports over the integrated warehouse.

Inputs are DataFrames: the integrated fact (loaded plus appended rows), the
extended dimension, the food table, the staged values and the audit table.
The dimension is a fixed list; callers mark it for broadcast after checking its
size (see :class:`keybridge.plans.warehouse.Warehouse`), and the mark carries
through the projections here.
Per-food listings number rows with :func:`number_within_groups`, so a food with
very many rows is still spread over many tasks; top-k reports keep at most k
rows per group in each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keybridge.functions import exact_mean, fold_text, percent
from keybridge.operators.checks import count_of, panel
from keybridge.operators.ids import number_within_groups
from keybridge.operators.topk import top_k, top_k_per_group
from keybridge.plans.warehouse import WAREHOUSE_SQL, exact_mean_sql

TOTAL_LABEL = "(Total)"


def _dim(dim: DataFrame, *cols: str) -> DataFrame:
    """Dimension columns for a join; a broadcast mark set where its size was checked is kept."""
    return dim.select(*cols)


def with_dimension(fact: DataFrame, dim: DataFrame, *cols: str) -> DataFrame:
    """Fact rows whose nutrient is in the dimension, with the named dimension columns."""
    d = _dim(dim, F.col("id").alias("nutrient_id"), *cols)
    return fact.join(d, "nutrient_id", "inner")


def flavonoid_rows(fact: DataFrame, dim: DataFrame, *cols: str) -> DataFrame:
    d = _dim(dim.where(F.col("is_flavonoid") == 1), F.col("id").alias("nutrient_id"), *cols)
    return fact.join(d, "nutrient_id", "inner")


def match_rate(staged: DataFrame, fact: DataFrame, dim: DataFrame, audit: DataFrame) -> DataFrame:
    """Staged, matched (flagged rows present in the fact) and unmatched rows, with percentages."""
    total = count_of(staged)
    matched = count_of(flavonoid_rows(fact.select("nutrient_id"), dim))
    unmatched_cnt = count_of(audit)
    row = panel(staged.sparkSession, {"total_flavval": total, "matched_in_food_nutrient": matched, "unmatched": unmatched_cnt})
    return row.select(
        F.col("total_flavval").cast("bigint"),
        F.col("matched_in_food_nutrient").cast("bigint"),
        F.col("unmatched").cast("bigint"),
        percent(F.col("unmatched"), F.col("total_flavval"), 2).alias("unmatched_pct"),
        percent(F.col("matched_in_food_nutrient"), F.col("total_flavval"), 2).alias("matched_pct"),
    )


def class_statistics(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per flavonoid class (NULL class labelled '(Total)'): count, exact mean, min and max amount."""
    rows = flavonoid_rows(fact.where(F.col("amount").isNotNull()), dim, "flavonoid_class")
    a = F.col("amount")
    stats = rows.groupBy("flavonoid_class").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        exact_mean(F.sum(a), F.count(a)).alias("avg_amount_mg"),
        F.min(a).alias("min_amount_mg"),
        F.max(a).alias("max_amount_mg"),
    )
    return stats.select(
        F.coalesce(F.col("flavonoid_class"), F.lit(TOTAL_LABEL)).alias("flavonoid_class"),
        "row_cnt", "avg_amount_mg", "min_amount_mg", "max_amount_mg",
    ).orderBy(F.desc("avg_amount_mg"), "flavonoid_class")


def top_foods_by_nutrient(fact: DataFrame, food: DataFrame, nutrient_id: int = 710, k: int = 5,
                          amount_alias: str = "daidzein_mg") -> DataFrame:
    """The k foods richest in one nutrient; NULL amounts rank last, ties by fdc_id then fact id."""
    rows = fact.where(F.col("nutrient_id") == nutrient_id).select("id", "fdc_id", "amount")
    rows = rows.join(food.select("fdc_id", "description"), "fdc_id", "inner")
    ranked = top_k(rows, [F.desc_nulls_last("amount"), F.asc("fdc_id"), F.asc("id")], k)
    return ranked.select(
        F.col("position").cast("int"), "fdc_id", "description", F.col("amount").alias(amount_alias)
    )


def food_summary(fact: DataFrame, food: DataFrame, dim: DataFrame) -> DataFrame:
    """Per food: ordinary, flavonoid and all fact rows (nutrients in the dimension only)."""
    rows = with_dimension(fact.select("fdc_id", "nutrient_id"), dim, "is_flavonoid")
    per_food = rows.groupBy("fdc_id").agg(
        F.count_if(F.col("is_flavonoid") == 0).alias("normal_nutrients"),
        F.count_if(F.col("is_flavonoid") == 1).alias("flavonoid_nutrients"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return per_food.join(food.select("fdc_id", F.col("description").alias("food_description")), "fdc_id").select(
        "fdc_id", "food_description",
        F.col("normal_nutrients").cast("bigint"), F.col("flavonoid_nutrients").cast("bigint"),
        F.col("total_rows").cast("bigint"),
    )


_LISTING = ["fdc_id", "position", "nutrient_id", "nutrient_name", "unit_name", "amount", "is_flavonoid", "flavonoid_class"]


def food_top_nutrients(fact: DataFrame, dim: DataFrame, k: int = 15) -> DataFrame:
    """Per food, its k largest non-NULL ordinary amounts, compared as plain numbers."""
    d = dim.where(F.col("is_flavonoid") == 0)
    rows = with_dimension(
        fact.where(F.col("amount").isNotNull()).select("id", "fdc_id", "nutrient_id", "amount"),
        d, F.col("name").alias("nutrient_name"), "unit_name", "is_flavonoid", "flavonoid_class",
    )
    ranked = top_k_per_group(rows, ["fdc_id"], [F.desc("amount"), F.asc("nutrient_id"), F.asc("id")], k)
    return ranked.select(*_LISTING).withColumn("position", F.col("position").cast("int"))


def food_flavonoids(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per food, all its flavonoid rows: amount descending (NULL last), then class and name
    ignoring case and accents (NULL class first), then nutrient id and fact id."""
    d = dim.where(F.col("is_flavonoid") == 1).select(
        F.col("id").alias("nutrient_id"), F.col("name").alias("nutrient_name"), "unit_name", "is_flavonoid",
        "flavonoid_class",
        fold_text("flavonoid_class", rtrim=False).alias("_class_key"),
        fold_text("name", rtrim=False).alias("_name_key"),
    )
    rows = fact.select("id", "fdc_id", "nutrient_id", "amount").join(d, "nutrient_id")
    numbered = number_within_groups(
        rows, ["fdc_id"],
        [F.desc_nulls_last("amount"), F.asc_nulls_first("_class_key"), F.asc_nulls_first("_name_key"),
         F.asc("nutrient_id"), F.asc("id")],
    )
    return numbered.select(*_LISTING)


def food_full_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per food, ordinary then flavonoid rows, each by amount descending (NULL last), nutrient id, fact id."""
    rows = with_dimension(
        fact.select(F.col("id").alias("fact_id"), "fdc_id", "nutrient_id", "amount"),
        dim, "name", "unit_name", "is_flavonoid", "flavonoid_class",
    )
    numbered = number_within_groups(
        rows, ["fdc_id"],
        [F.asc("is_flavonoid"), F.desc_nulls_last("amount"), F.asc("nutrient_id"), F.asc("fact_id")],
    )
    return numbered.select(
        "fdc_id", "position", F.col("nutrient_id").alias("id"), "name", "unit_name", "amount", "is_flavonoid",
        "flavonoid_class",
    )


def top_foods_per_nutrient(fact: DataFrame, food: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Per nutrient, the k foods with the largest non-NULL amounts (ties by fdc_id, then fact id)."""
    rows = with_dimension(fact.where(F.col("amount").isNotNull()).select("id", "fdc_id", "nutrient_id", "amount"), dim)
    rows = rows.join(food.select("fdc_id"), "fdc_id", "left_semi")
    ranked = top_k_per_group(rows, ["nutrient_id"], [F.desc("amount"), F.asc("fdc_id"), F.asc("id")], k)
    return ranked.join(food.select("fdc_id", "description"), "fdc_id", "left").select(
        "nutrient_id", F.col("position").cast("int"), "fdc_id", "description", "amount"
    )


def nutrient_amount_stats(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per dimension nutrient with fact rows: count, NULLs, exact mean, min and max amount."""
    a = F.col("amount")
    per = fact.groupBy("nutrient_id").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(a.isNull()).alias("null_cnt"),
        F.sum(a).alias("_sum"),
        F.count(a).alias("_n"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
    )
    d = _dim(dim, F.col("id").alias("nutrient_id"), "name", "unit_name")
    return per.join(d, "nutrient_id").select(
        "nutrient_id", "name", "unit_name", F.col("row_cnt").cast("bigint"), F.col("null_cnt").cast("bigint"),
        exact_mean(F.col("_sum"), F.col("_n")).alias("avg_amount"), "min_amount", "max_amount",
    )


def class_representative_foods(fact: DataFrame, food: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Per flavonoid class, the k foods that hold most of it, with their row counts.

    A food's compound counts once, with its largest amount; compounds without a class are left out.
    """
    classed = dim.where((F.col("is_flavonoid") == 1) & F.col("flavonoid_class").isNotNull())
    rows = with_dimension(
        fact.where(F.col("amount").isNotNull()).select("fdc_id", "nutrient_id", "amount"), classed, "flavonoid_class")
    held = (
        rows.groupBy("flavonoid_class", "fdc_id", "nutrient_id").agg(F.max("amount").alias("amount"))
        .groupBy("flavonoid_class", "fdc_id").agg(F.sum("amount").cast("decimal(18,4)").alias("class_amount_mg"))
        .join(food.select("fdc_id"), "fdc_id", "left_semi")
    )
    top = top_k_per_group(held, ["flavonoid_class"], [F.desc("class_amount_mg"), F.asc("fdc_id")], k)
    counts = food_summary(fact.join(top.select("fdc_id"), "fdc_id", "left_semi"), food, dim)
    return top.join(counts, "fdc_id").select(
        "flavonoid_class", F.col("position").cast("int"), "fdc_id", F.col("food_description").alias("description"),
        "class_amount_mg", "normal_nutrients", "flavonoid_nutrients",
    )


def single_food_report(fact: DataFrame, food: DataFrame, dim: DataFrame, fdc_id: int | None) -> DataFrame:
    """One food's largest ordinary nutrients and all its flavonoids, each row with the food's row counts."""
    own = F.col("fdc_id") == F.lit(fdc_id).cast("bigint")
    rows = fact.where(own)
    listed = food_top_nutrients(rows, dim).withColumn("section", F.lit("nutrients")).unionByName(
        food_flavonoids(rows, dim).withColumn("section", F.lit("flavonoids")))
    return listed.join(food_summary(rows, food.where(own), dim), "fdc_id").select(
        "section", "position", "fdc_id", "food_description", "normal_nutrients", "flavonoid_nutrients", "total_rows",
        "nutrient_id", "nutrient_name", "unit_name", "amount", "is_flavonoid", "flavonoid_class",
    )


def branded_serving_amounts(fact: DataFrame, branded: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Nutrient amounts per serving of branded foods whose serving size is given in grams.

    Stored amounts are per 100 g, so servings in other units have no amount and no row.
    """
    grams = branded.where(F.col("serving_size").isNotNull() & F.lower("serving_size_unit").isin("g", "grm"))
    named = nutrient.select(F.col("id").alias("nutrient_id"), F.col("name").alias("nutrient_name"), "unit_name")
    served = F.col("amount") * F.col("serving_size") * F.lit("0.01").cast("decimal(2,2)")
    return (
        fact.select("id", "fdc_id", "nutrient_id", "amount")
        .join(grams.select("fdc_id", "serving_size"), "fdc_id")
        .join(named, "nutrient_id")
        .select("id", "fdc_id", "nutrient_id", "nutrient_name", "unit_name", "serving_size",
                F.round(served, 4).cast("decimal(20,4)").alias("serving_amount"))
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, each counted by its own subquery."""
    spark = next(iter(tables.values())).sparkSession
    return panel(spark, {name: count_of(df) for name, df in tables.items()}).select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.col(f"`{name}`").cast("bigint").alias("row_cnt"))
            for name in tables
        ]))
    )


# ---------------------------------------------------------------- the same reports as DuckDB SQL
# Reference SQL over the raw tables, used by the tests to check the reports above.

MATCH_RATE_SQL = WAREHOUSE_SQL + """
, c AS (
  SELECT (SELECT count(*) FROM vals) AS total_flavval,
         (SELECT count(*) FROM fact_all f JOIN dim d ON f.nutrient_id = d.id WHERE d.is_flavonoid = 1) AS matched,
         (SELECT count(*) FROM audit) AS unmatched
)
SELECT CAST(total_flavval AS BIGINT) AS total_flavval, CAST(matched AS BIGINT) AS matched_in_food_nutrient,
       CAST(unmatched AS BIGINT) AS unmatched,
       CAST(round(CAST(unmatched AS DECIMAL(20,0)) * 100 / nullif(total_flavval, 0), 2) AS DECIMAL(10,2)) AS unmatched_pct,
       CAST(round(CAST(matched AS DECIMAL(20,0)) * 100 / nullif(total_flavval, 0), 2) AS DECIMAL(10,2)) AS matched_pct
FROM c
"""

CLASS_STATISTICS_SQL = WAREHOUSE_SQL + f"""
SELECT coalesce(d.flavonoid_class, '(Total)') AS flavonoid_class, CAST(count(*) AS BIGINT) AS row_cnt,
       {exact_mean_sql('f.amount')} AS avg_amount_mg, min(f.amount) AS min_amount_mg, max(f.amount) AS max_amount_mg
FROM fact_all f JOIN dim d ON f.nutrient_id = d.id
WHERE d.is_flavonoid = 1 AND f.amount IS NOT NULL
GROUP BY d.flavonoid_class
"""

FOOD_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT f.fdc_id, fo.description AS food_description,
       CAST(count(*) FILTER (WHERE d.is_flavonoid = 0) AS BIGINT) AS normal_nutrients,
       CAST(count(*) FILTER (WHERE d.is_flavonoid = 1) AS BIGINT) AS flavonoid_nutrients,
       CAST(count(*) AS BIGINT) AS total_rows
FROM fact_all f JOIN dim d ON f.nutrient_id = d.id JOIN food_l fo ON fo.fdc_id = f.fdc_id
GROUP BY f.fdc_id, fo.description
"""

TOP_FOODS_PER_NUTRIENT_SQL = WAREHOUSE_SQL + """
, ranked AS (
  SELECT f.nutrient_id, f.fdc_id, fo.description, f.amount,
         row_number() OVER (PARTITION BY f.nutrient_id ORDER BY f.amount DESC, f.fdc_id) AS position
  FROM fact_all f JOIN food_l fo ON fo.fdc_id = f.fdc_id
  WHERE f.amount IS NOT NULL AND f.nutrient_id IN (SELECT id FROM dim)
)
SELECT nutrient_id, CAST(position AS INTEGER) AS position, fdc_id, description, amount FROM ranked WHERE position <= 5
"""

TOP_FOODS_BY_NUTRIENT_SQL = WAREHOUSE_SQL + """
, ranked AS (
  SELECT f.fdc_id, fo.description, f.amount,
         row_number() OVER (ORDER BY f.amount DESC NULLS LAST, f.fdc_id) AS position
  FROM fact_all f JOIN food_l fo ON fo.fdc_id = f.fdc_id
  WHERE f.nutrient_id = 710
)
SELECT CAST(position AS INTEGER) AS position, fdc_id, description, amount AS daidzein_mg FROM ranked WHERE position <= 5
"""

NUTRIENT_AMOUNT_STATS_SQL = WAREHOUSE_SQL + f"""
SELECT f.nutrient_id, d.name, d.unit_name, CAST(count(*) AS BIGINT) AS row_cnt,
       CAST(count(*) FILTER (WHERE f.amount IS NULL) AS BIGINT) AS null_cnt,
       {exact_mean_sql('f.amount')} AS avg_amount, min(f.amount) AS min_amount, max(f.amount) AS max_amount
FROM fact_all f JOIN dim d ON f.nutrient_id = d.id
GROUP BY f.nutrient_id, d.name, d.unit_name
"""

TABLE_ROW_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT * FROM (VALUES
  ('food', (SELECT count(*) FROM food_l)), ('nutrient', (SELECT count(*) FROM dim)),
  ('survey_fndds_food', (SELECT count(*) FROM bridge_l)),
  ('sr_legacy_food', (SELECT count(*) FROM sr_legacy_food WHERE fdc_id IS NOT NULL AND ndb_number IS NOT NULL)),
  ('branded_food', (SELECT count(*) FROM branded_l)), ('food_nutrient', (SELECT count(*) FROM fact_all)),
  ('tmp_flavdesc', (SELECT count(*) FROM desc_s)), ('tmp_mainfooddesc', (SELECT count(*) FROM dict_s)),
  ('tmp_flavval', (SELECT count(*) FROM vals)), ('unmatched_flavonoid', (SELECT count(*) FROM audit))
) AS t(table_name, row_cnt)
"""

FOOD_TOP_NUTRIENTS_SQL = WAREHOUSE_SQL + """
, ranked AS (
  SELECT f.fdc_id, f.nutrient_id, d.name AS nutrient_name, d.unit_name, f.amount, d.is_flavonoid, d.flavonoid_class,
         row_number() OVER (PARTITION BY f.fdc_id ORDER BY f.amount DESC, f.nutrient_id) AS position
  FROM fact_all f JOIN dim d ON f.nutrient_id = d.id
  WHERE d.is_flavonoid = 0 AND f.amount IS NOT NULL
)
SELECT fdc_id, CAST(position AS INTEGER) AS position, nutrient_id, nutrient_name, unit_name, amount,
       CAST(is_flavonoid AS INTEGER) AS is_flavonoid, flavonoid_class
FROM ranked WHERE position <= 15
"""

FOOD_FLAVONOIDS_SQL = WAREHOUSE_SQL + """
SELECT f.fdc_id,
       CAST(row_number() OVER (PARTITION BY f.fdc_id ORDER BY f.amount DESC NULLS LAST,
            strip_accents(lower(d.flavonoid_class)) ASC NULLS FIRST, strip_accents(lower(d.name))) AS INTEGER) AS position,
       f.nutrient_id, d.name AS nutrient_name, d.unit_name, f.amount, CAST(d.is_flavonoid AS INTEGER) AS is_flavonoid,
       d.flavonoid_class
FROM fact_all f JOIN dim d ON f.nutrient_id = d.id
WHERE d.is_flavonoid = 1
"""

FOOD_FULL_PROFILE_SQL = WAREHOUSE_SQL + """
SELECT f.fdc_id,
       CAST(row_number() OVER (PARTITION BY f.fdc_id ORDER BY d.is_flavonoid, f.amount DESC NULLS LAST, f.nutrient_id)
            AS INTEGER) AS position,
       f.nutrient_id AS id, d.name, d.unit_name, f.amount, CAST(d.is_flavonoid AS INTEGER) AS is_flavonoid,
       d.flavonoid_class
FROM fact_all f JOIN dim d ON f.nutrient_id = d.id
"""

# The full pipeline returns the same ten row counts as the integrated warehouse.
RUN_FULL_INTEGRATION_SQL = TABLE_ROW_COUNTS_SQL

CLASS_REPRESENTATIVE_FOODS_SQL = WAREHOUSE_SQL + """
, compound AS (
  SELECT d.flavonoid_class, f.fdc_id, f.nutrient_id, max(f.amount) AS amount
  FROM fact_all f JOIN dim d ON d.id = f.nutrient_id
  WHERE d.is_flavonoid = 1 AND d.flavonoid_class IS NOT NULL AND f.amount IS NOT NULL
    AND f.fdc_id IN (SELECT fdc_id FROM food_l)
  GROUP BY ALL
),
held AS (SELECT flavonoid_class, fdc_id, sum(amount) AS mg FROM compound GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flavonoid_class ORDER BY mg DESC, fdc_id) AS position FROM held)
SELECT r.flavonoid_class, CAST(r.position AS INTEGER) AS position, r.fdc_id, fo.description,
       CAST(r.mg AS DECIMAL(18,4)) AS class_amount_mg,
       (SELECT count(*) FROM fact_all f JOIN dim d ON d.id = f.nutrient_id
        WHERE f.fdc_id = r.fdc_id AND d.is_flavonoid = 0) AS normal_nutrients,
       (SELECT count(*) FROM fact_all f JOIN dim d ON d.id = f.nutrient_id
        WHERE f.fdc_id = r.fdc_id AND d.is_flavonoid = 1) AS flavonoid_nutrients
FROM ranked r JOIN food_l fo ON fo.fdc_id = r.fdc_id WHERE r.position <= 5
"""

BRANDED_SERVING_AMOUNTS_SQL = WAREHOUSE_SQL + """
SELECT f.id, f.fdc_id, f.nutrient_id, n.name AS nutrient_name, n.unit_name, s.serving_size,
       CAST(round(CAST(f.amount AS DECIMAL(18,4)) * s.serving_size * CAST(0.01 AS DECIMAL(2,2)), 4) AS DECIMAL(20,4))
         AS serving_amount
FROM fact_l f
JOIN (SELECT fdc_id, TRY_CAST(nullif(serving_size, '') AS DECIMAL(8,2)) AS serving_size
      FROM branded_l WHERE lower(serving_size_unit) IN ('g', 'grm')) s ON s.fdc_id = f.fdc_id
JOIN nutrient_l n ON n.id = f.nutrient_id
WHERE s.serving_size IS NOT NULL
"""
