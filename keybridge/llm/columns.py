"""Small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from keybridge.session import new_run_dir

#: Bytes of rows that one step of a Python task works on. A single larger row stands alone.
PIECE = 1 << 22


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def texts_of(batch: pa.RecordBatch, column: int) -> list[bytes]:
    """The UTF-8 bytes of a batch's column of texts; null becomes empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType) -> DataFrame:
    """Applies step to df in pieces of about PIECE bytes, on the executors. No piece is empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PIECE // max(batch.nbytes, PIECE))
            for at in range(0, batch.num_rows, rows):
                yield step(batch.slice(at, rows))

    return df.mapInArrow(each, schema)


def add_columns(df: DataFrame, text_column: str, step: Callable[[list[bytes]], list[pa.Array]], added: T.StructType) -> DataFrame:
    """df with the columns that step makes of each batch of texts (UTF-8; null becomes empty).

    All columns of df stay, but for earlier ones with the same names as the added ones.
    """
    rows = df.drop(*(n for n in added.names if n != text_column))
    at = rows.columns.index(text_column)
    kept = [k for k, n in enumerate(rows.columns) if n not in added.names]

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = step(texts_of(batch, at))
        return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), *made], [*(batch.schema.names[k] for k in kept), *added.names])

    return map_batches(rows, each, T.StructType([*(rows.schema[k] for k in kept), *added]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written as a compressed table to the folder that executors share, and read again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bit_filter(df: DataFrame, column: str, bits: int) -> bytes:
    """A bit set that has bit `value modulo bits` of every value of a long column; bits is a power of two.

    It takes bits / 8 bytes, however many values there are, and is put together on the executors: only
    finished pieces of it come to the driver.
    """
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = df.select((slot.bitwiseAND(F.lit(63))).cast("int").alias("bit"), F.shiftright(slot, 6).alias("word"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    length = min(bits // 64, 1 << 12)

    def pack(part: pa.Table) -> pa.Table:
        piece, word = np.zeros(length, dtype="<i8"), part["word"].to_numpy()
        piece[word % length] = part["bits"].to_numpy()
        return pa.table({"piece": [int(word[0]) // length], "bits": [piece.tobytes()]})

    pieces = words.groupBy(F.floor(F.col("word") / length)).applyInArrow(pack, "piece long, bits binary").collect()
    found = {r["piece"]: bytes(r["bits"]) for r in pieces}
    return b"".join(found.get(k, bytes(8 * length)) for k in range(bits // 64 // length))
