"""The records of CSV files whose quoted fields hold line breaks, read by many tasks for each file.

Spark splits a file at line ends, and a line alone doesn't tell whether it begins inside a quoted field. The
number of quotes before it does: an odd one means inside. So a first pass counts the quotes of each split,
and sums over the splits before it tell how each one begins. A second pass joins the lines of each split to
records. A record across a border of splits is put together from pieces that the first pass kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keybridge.session import work_dir

#: Longest piece of a record, in bytes, that is kept at a border of splits.
LONGEST_PIECE = 1 << 20

_SPLIT = ["file", "start"]


class _Piece:
    """Lines that may turn out to be part of a record across a border; None once they are too long."""

    def __init__(self) -> None:
        self.lines: list[str] | None = []
        self.size = 0

    def add(self, lines: pa.Array) -> None:
        self.size += lines.nbytes
        if self.size > LONGEST_PIECE:
            self.lines = None
        elif self.lines is not None:
            self.lines += lines.to_pylist()

    def text(self) -> str | None:
        return None if self.lines is None else "\n".join(self.lines)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch, np.ndarray]]:
    """(split, its lines, quotes in each line) of each run of lines of one split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file, start = batch.column("file").to_numpy(), batch.column("start").to_numpy()
        borders = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
        for at, end in zip([0, *borders], [*borders, len(file)], strict=True):
            part = batch.slice(at, end - at)
            yield (file[at], start[at]), part, pc.count_substring(part.column("line"), '"').to_numpy()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: its quotes modulo 2, and the pieces at its ends for both ways in which it may begin."""
    split = None

    def summary() -> pa.RecordBatch:
        row = {"file": split[0], "start": split[1], "odd": odd, "closes": closes,
               "header": header, "head": head.text(), "tail_outside": tails[0].text(), "tail_inside": tails[1].text()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("file", pa.int64()), ("start", pa.int64()), ("odd", pa.int32()), ("closes", pa.bool_()),
            ("header", pa.string()), ("head", pa.string()), ("tail_outside", pa.string()), ("tail_inside", pa.string())]))

    for key, part, quotes in _runs(batches):
        if key != split:
            if split is not None:
                yield summary()
            split, odd, closes, head, tails = key, 0, False, _Piece(), [_Piece(), _Piece()]
            header = part.column("line")[0].as_py() if key[1] == 0 else None
        lines, odd_after = part.column("line"), (odd + np.cumsum(quotes)) % 2
        if not closes:  # a record that is open at the start ends with the first line after an odd number of quotes
            end = int(odd_after.argmax()) if odd_after.any() else len(lines) - 1
            closes = bool(odd_after[end])
            head.add(lines.slice(0, end + 1))
        for inside in (0, 1):
            ends = np.flatnonzero(odd_after == inside)
            if len(ends):
                tails[inside], lines_left = _Piece(), lines.slice(ends[-1] + 1)
            else:
                lines_left = lines
            tails[inside].add(lines_left)
        odd = int(odd_after[-1])
    if split is not None:
        yield summary()


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that begin and end in one split, but for each file's header."""
    split = None
    for key, part, quotes in _runs(batches):
        lines = part.column("line")
        if key != split:
            split, odd, waiting = key, part.column("inside")[0].as_py(), []
            skip = bool(odd) or key[1] == 0  # the rest of a record that began before, or the header
        odd_after = (odd + np.cumsum(quotes)) % 2
        odd = int(odd_after[-1])
        ends = np.flatnonzero(odd_after == 0)
        if not len(ends):
            waiting += lines.to_pylist()
            continue
        begins = np.concatenate(([0], ends[:-1] + 1))
        single = (begins == ends) & ~((begins == 0) & (skip or bool(waiting)))
        joined = []
        for begin, end in zip(begins[~single].tolist(), ends[~single].tolist(), strict=True):
            text = "\n".join([*waiting, *lines.slice(begin, end - begin + 1).to_pylist()])
            waiting = []
            if skip:
                skip = False
            else:
                joined.append(text)
        waiting = lines.slice(ends[-1] + 1).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([lines.take(pa.array(ends[single])), pa.array(joined, lines.type)])], ["record"])


def read_records(spark: SparkSession, path: str, one_header: bool = False) -> DataFrame | None:
    """(record) of every data record of the CSV files at ``path``, each with a header, in no set order.

    Records end with LF or CRLF; quotes inside fields are doubled, and fields
    that hold quotes are quoted.  Line breaks in quoted fields stay as they are.
    Returns None for files that must be read whole: if a record across a border
    of splits is longer than LONGEST_PIECE there, or, with ``one_header``, if the
    files' headers differ.
    """
    work_dir(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    # One row for each split, so small enough to bring to the driver but for the pieces, which stay behind.
    splits = lines.mapInArrow(
        _summaries, "file long, start long, odd int, closes boolean, header string, head string, tail_outside string, tail_inside string"
    ).checkpoint()
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2).cast("int"))
    began, inside = F.col("inside") == 0, F.col("inside") == 1
    opens = ((F.col("inside") + F.col("odd")) % 2 == 1) & (began | F.col("closes"))
    marked = splits.withColumn("opens", opens.cast("int")).withColumn("earlier", F.coalesce(F.sum("opens").over(before), F.lit(0)))
    tail = F.when(began, F.col("tail_outside")).otherwise(F.col("tail_inside"))
    pieces = marked.where(inside).select(*_SPLIT, F.col("earlier").alias("number"), F.col("head").alias("piece")).union(
        marked.where("opens = 1").select(*_SPLIT, (F.col("earlier") + 1).alias("number"), tail.alias("piece"))
    )
    if pieces.where("piece IS NULL").head(1) or one_header and len(splits.select("header").where("start = 0").distinct().take(2)) > 1:
        return None
    across = pieces.where("number > 0").groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("parts"))
    across = across.select(F.array_join("parts.piece", "\n").alias("record"))
    whole = lines.join(F.broadcast(splits.select(*_SPLIT, "inside")), _SPLIT, "left").mapInArrow(_whole_records, "record string")
    record = F.col("record")
    ended = F.when(record.endswith("\r"), F.expr("left(record, char_length(record) - 1)")).otherwise(record)
    return whole.union(across).select(ended.alias("record")).where("record != ''")
