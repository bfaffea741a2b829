"""Dense, gap-free numbering that scales out.

``row_number()`` over a window without ``partitionBy`` runs in one task.  Here
rows are range-partitioned on the ordering keys and sorted inside each
partition; each row's local position comes from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33).  The frame is
checkpointed, because range bounds are sampled and must not be drawn again on a
retry.  Per-partition counts -- one row per partition, a proven bound -- are
summed into start offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keybridge.session import work_dir

_LOCAL_BITS = 33
_M, _P, _L = "_kb_mono", "_kb_part", "_kb_local"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Explicit count, else the session's shuffle partitions."""
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sorted_positions(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    work_dir(df.sparkSession)
    n = _partitions(df, partitions)
    keyed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_M, F.monotonically_increasing_id())
    )
    # A reliable checkpoint freezes the sampled range bounds and survives the
    # loss of the executors that computed it.
    keyed = keyed.checkpoint(eager=True)
    return keyed.withColumn(_P, F.shiftright(F.col(_M), _LOCAL_BITS)).withColumn(
        _L, F.col(_M).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    offset: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``offset + 1 .. offset + n`` without gaps in ``order_by`` order.

    ``order_by`` must be a total order, or ties are numbered arbitrarily.
    """
    keyed = _sorted_positions(df, order_by, partitions)
    counts = keyed.groupBy(_P).agg(F.count(F.lit(1)).alias("_kb_cnt"))
    # One row per partition: small by construction, so one task and a broadcast suffice.
    before = Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(_P, F.coalesce(F.sum("_kb_cnt").over(before), F.lit(0)).alias("_kb_start"))
    numbered = keyed.join(F.broadcast(starts), _P).withColumn(
        id_col, (F.lit(offset) + F.col("_kb_start") + F.col(_L) + F.lit(1)).cast("bigint")
    )
    return numbered.drop(_M, _P, _L, "_kb_start")


def number_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], position_col: str = "position"
) -> DataFrame:
    """Position 1, 2, ... of each row inside its group, in ``order_by`` order; for groups that fit one task."""
    return df.withColumn(position_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)))
