"""Top-k, overall and per group.

A filter ``row_number() <= k`` over a window is planned by Spark as a
WindowGroupLimit that runs before the shuffle too, so each task sends at most k
rows per group and a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int, position_col: str = "position") -> DataFrame:
    """The first k rows in ``order_by`` order (a total order breaks ties), numbered 1..k."""
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return (
        df.withColumn(position_col, F.row_number().over(w))
        .where(F.col(position_col) <= k)
        .orderBy(position_col)
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """The first k rows of each group in ``order_by`` order, with their position."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
