"""Check suites: named figures with an expected value and a verdict.

Every figure is a scalar subquery over its own input, so a suite is one small
row of independent aggregates, unpivoted into ``check, observed, expected,
passed``.  A suite can also gate a job: :func:`require` raises on a failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def panel(spark: SparkSession, figures: Mapping[str, Column]) -> DataFrame:
    """One row holding independent scalar results side by side."""
    return spark.range(1).select(*[c.alias(name) for name, c in figures.items()])


def count_of(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery."""
    return df.select(F.count(F.lit(1))).scalar()


def check_suite(
    spark: SparkSession,
    observed: Mapping[str, Column],
    expected: Mapping[str, Column | int | None],
    dtype: str = "bigint",
) -> DataFrame:
    """Rows ``(check, observed, expected, passed)`` in the order of ``observed``.

    ``expected`` values may refer to other observed figures by name through
    ``F.col(name)``.  ``passed`` is NULL where nothing is expected.
    """
    wide = panel(spark, observed)
    rows = []
    for name in observed:
        exp = expected.get(name)
        exp_col = exp if isinstance(exp, Column) else F.lit(exp)
        obs_col = F.col(f"`{name}`").cast(dtype)
        exp_col = exp_col.cast(dtype)
        passed = F.when(exp_col.isNull(), F.lit(None).cast("boolean")).otherwise(
            F.coalesce(obs_col == exp_col, F.lit(False))
        )
        rows.append(
            F.struct(
                F.lit(name).alias("check"),
                obs_col.alias("observed"),
                exp_col.alias("expected"),
                passed.alias("passed"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def figures(spark: SparkSession, observed: Mapping[str, Column], dtype: str = "bigint") -> DataFrame:
    """Rows ``(check, observed)`` for a suite without expectations."""
    wide = panel(spark, observed)
    rows = [
        F.struct(F.lit(name).alias("check"), F.col(f"`{name}`").cast(dtype).alias("observed"))
        for name in observed
    ]
    return wide.select(F.inline(F.array(*rows)))


class CheckFailed(RuntimeError):
    pass


def require(suite: DataFrame, names: Sequence[str] | None = None) -> list:
    """Collect a (small) suite and raise if any named check -- or any check -- failed."""
    rows = suite.collect()
    failed = [r for r in rows if r["passed"] is False and (names is None or r["check"] in names)]
    if failed:
        detail = ", ".join(f"{r['check']}: observed {r['observed']}, expected {r['expected']}" for r in failed)
        raise CheckFailed(detail)
    return rows
