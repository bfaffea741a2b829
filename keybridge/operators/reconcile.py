"""Exact differences between two versions of a large table, without comparing all rows.

Rows are summed up in ranges of their key: their number, and sums of their hashes, which don't depend on the
order. Ranges that agree hold the same rows; only the rows of the others are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys in a range.
RANGE = 1000


def _range(key: str) -> Column:
    return F.floor(F.col(key) / F.lit(RANGE))


def _digests(df: DataFrame, key: str, side: str) -> DataFrame:
    """For each range of keys: rows and sums of both halves of their hashes."""
    values = [F.col(c) for c in df.columns]
    # A hash passes over NULLs, so where they are is hashed as well.
    digest = F.xxhash64(*values, F.concat(*[F.when(v.isNull(), "0").otherwise("1") for v in values]))
    rows = df.select(_range(key).alias("range"), digest.alias("digest"))
    sums = F.struct(F.count(F.lit(1)), F.sum(F.col("digest").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright("digest", 32)))
    return rows.groupBy("range").agg(sums.alias(side))


def _versions(df: DataFrame, ranges: DataFrame, key: str, side: str) -> DataFrame:
    """For each key in the ranges: how many rows have it, and the first of them."""
    rows = df.withColumn("_range", _range(key)).join(ranges, F.col("_range").eqNullSafe(F.col("range")), "left_semi")
    return rows.groupBy(F.col(key).alias(f"{side}_key")).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.min(F.struct(*df.columns)).alias(side)
    )


def differences(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """(key, difference, changed_columns) of every key whose rows differ between source and stored table.

    difference is 'lost' (fewer rows stored than in the source), 'extra' (only
    stored), 'doubled' (more rows stored than in the source) or 'changed'; then
    changed_columns names the columns that differ, in table order.  NULL equals
    NULL only, and text compares exactly.  Both tables have the same columns.
    Of a key with several rows in the source, the smallest row is compared.
    """
    columns = source.columns
    stored = stored.select(*columns)
    ranges = _digests(source, key, "a").join(_digests(stored, key, "b").withColumnRenamed("range", "_other"),
                                             F.col("range").eqNullSafe(F.col("_other")), "full")
    apart = ranges.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("range", "_other").alias("range"))
    both = _versions(source, apart, key, "a").join(
        _versions(stored, apart, key, "b"), F.col("a_key").eqNullSafe(F.col("b_key")), "full")
    before, after = F.coalesce("a_rows", F.lit(0)), F.coalesce("b_rows", F.lit(0))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), F.lit(c)) for c in columns if c != key
    ]))
    kind = F.when(before == 0, "extra").when(before > after, "lost").when(before < after, "doubled") \
        .when(F.size(differing) > 0, "changed")
    return both.select(F.coalesce("a_key", "b_key").alias(key), kind.alias("difference"), differing.alias("_columns")) \
        .where(F.col("difference").isNotNull()) \
        .select(key, "difference", F.when(F.col("difference") == "changed", F.col("_columns"))
                .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
