"""Aggregations for profiling and auditing tables.

Each runs as Spark's partial (map-side) plus final hash aggregation, so a hot
key is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.functions import NUMERIC_TEXT, exact_mean, percent


def distribution(df: DataFrame, col: str, count_col: str = "cnt", share_col: str | None = None,
                 share_scale: int = 1, share_precision: int = 5) -> DataFrame:
    """Rows per value, NULL its own group, largest first; optionally each group's share."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    if share_col:
        total = df.select(F.count(F.lit(1))).scalar()
        counts = counts.withColumn(share_col, percent(F.col(count_col), total, share_scale, share_precision))
    return counts.orderBy(F.desc(count_col), F.asc_nulls_first(col))


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One scan, one row: ``{output_name: column}`` counts of NULLs (0 for no rows)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()]).select(
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in columns]
    )


def summarize(df: DataFrame, col: str, scale: int = 4) -> DataFrame:
    """Rows, NULLs, zeros, min, max and exact mean of a decimal measure, in one row."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(c.isNull()).alias("null_cnt"),
        F.count_if(c == 0).alias("zero_cnt"),
        F.min(c).alias("min_amount"),
        F.max(c).alias("max_amount"),
        F.sum(c).alias("_sum"),
        F.count(c).alias("_n"),
    ).select(
        "row_cnt",
        "null_cnt",
        "zero_cnt",
        "min_amount",
        "max_amount",
        exact_mean(F.col("_sum"), F.col("_n"), scale).alias("avg_amount"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_cnt") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def max_key(df: DataFrame, col: str, name: str = "max_id") -> DataFrame:
    """The highest key in use as one row; 0 for an empty table."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias(name))


def _as_text(df: DataFrame, col: str) -> Column:
    return F.col(col).cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, its values taken as text: blanks, longest text, numeric range and other text.

    One aggregation over the table, then an unpivot into one row per column.
    """
    aggs, names = [], df.columns
    for i, name in enumerate(names):
        v = _as_text(df, name)
        blank = v.isNull() | (v == "")
        numeric = ~blank & v.rlike(NUMERIC_TEXT)
        aggs += [
            F.count_if(blank).alias(f"b{i}"),
            F.coalesce(F.max(F.char_length(v)), F.lit(0)).alias(f"l{i}"),
            F.count_if(numeric).alias(f"n{i}"),
            F.count_if(~blank & ~numeric).alias(f"o{i}"),
            F.min(F.when(numeric, v.cast("double"))).alias(f"mn{i}"),
            F.max(F.when(numeric, v.cast("double"))).alias(f"mx{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"b{i}").cast("bigint").alias("blank_cnt"),
            F.col(f"l{i}").cast("int").alias("max_length"),
            F.col(f"n{i}").cast("bigint").alias("numeric_cnt"),
            F.col(f"o{i}").cast("bigint").alias("other_cnt"),
            F.col(f"mn{i}").alias("min_numeric"),
            F.col(f"mx{i}").alias("max_numeric"),
        )
        for i, name in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_column_profile(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per column: exact blank count and an estimate of distinct non-blank text values, in one pass.

    The mergeable theta sketch keeps up to 2^``lg_entries`` hashes: up to that many
    distinct values are counted exactly, and beyond them the relative standard error
    is about 1 / 2^(``lg_entries`` / 2), 0.8 % by default.
    """
    texts = [F.nullif(_as_text(df, n), F.lit("")) for n in df.columns]
    sketches = [F.theta_sketch_estimate(F.theta_sketch_agg(t, lg_entries)).alias(f"a{i}") for i, t in enumerate(texts)]
    wide = df.agg(*[F.count_if(t.isNull()).alias(f"b{i}") for i, t in enumerate(texts)], *sketches)
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"b{i}").cast("bigint").alias("blank_cnt"),
                 F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
        for i, name in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))
