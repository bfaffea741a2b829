"""Removes passages that occur more than once in a corpus, byte for byte, whatever texts they stand in.

Texts are cut at content-defined anchors, so that equal strings of `length` bytes always lie in segments
with the same anchor. Segments that occur twice are repeated throughout. Different segments with one
anchor may still share strings: they meet in one task, which finds those through the Burrows-Wheeler
transform of the batch. An anchor with too many different segments for one task has its strings counted
one by one instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from keybridge.llm import anchors, bwt
from keybridge.llm.columns import bit_filter, map_batches, stored, texts_of

#: Bits of the filter that tells which anchors may occur twice; of fixed size, whatever the corpus.
FILTER_BITS = 1 << 27
#: Most different segments with one anchor that one task compares.
CROWD = 2000
#: Bytes of segments that are compared at once, if no single anchor has more.
BATCH = 1 << 19

_ADDED = ("n_bytes", "n_removed", "n_spans", "kept")


def _has(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    slot = anchor & np.uint64(FILTER_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _segments(text: bytes, length: int, bits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = anchors.segments(np.frombuffer(text, dtype=np.uint8), length)
    if bits is not None and len(found[0]):
        maybe = _has(bits, found[0])
        found = tuple(x[maybe] for x in found)
    return found


def _strings_of(length: int):
    """A step that finds, in segments sorted by anchor, the runs of starts whose strings stand elsewhere too."""
    schema = pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def search(keys: list[tuple[int, int]], texts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(ends[-1])
        found = np.concatenate(([False], bwt.repeated_starts(np.frombuffer(b"".join(texts), dtype=np.uint8), left, length), [False]))
        # A text's last bytes start no string, so no run passes from one text to the next.
        first = np.flatnonzero(found[1:-1] & ~found[:-2])
        last = np.flatnonzero(found[1:-1] & ~found[2:])
        text = np.searchsorted(ends, first, side="right")
        begins = (ends - sizes)[text]
        pairs = np.array(keys, dtype=np.int64).reshape(-1, 2)[text]
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array((first - begins).astype(np.int32)), pa.array((last - begins).astype(np.int32))], schema=schema
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[tuple[int, int]] = []
        texts: list[bytes] = []
        begun, size, own = 0, 0, 0  # begun: where the current anchor's segments begin; own: their size
        for batch in batches:
            for anchor, segment, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if keys and keys[-1][0] != anchor:
                    begun, own = len(keys), 0
                if size + len(text) > BATCH and begun:
                    yield search(keys[:begun], texts[:begun])
                    keys, texts, size, begun = keys[begun:], texts[begun:], own, 0
                keys.append((anchor, segment))
                texts.append(text)
                size += len(text)
                own += len(text)
        if keys:
            yield search(keys, texts)

    return each, "anchor long, segment long, first int, last int"


def repeated_passages(df: DataFrame, text_column: str = "text", length: int = 200, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """(texts, spans): df's rows, stored with a key, and the repeated byte ranges of each.

    spans has a row (key, spans) for each segment of a text with such ranges; a range is (begin, end).
    """
    others = [df[c] for c in df.columns if c != text_column]
    rows = df.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), df[text_column].alias("text"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_segments(t, length)[0] for t in texts_of(batch, 0)]
        anchor, times = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(times)], ["anchor", "times"])

    seen = map_batches(rows.select("text"), count, "anchor long, times long")
    twice = seen.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
    known = df.sparkSession.sparkContext.broadcast(bit_filter(twice, "anchor", FILTER_BITS))

    def suspect(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        maybe = [len(_segments(t, length, bits)[0]) > 0 for t in texts_of(batch, 1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(maybe)], ["row", "text", "suspect"])

    schema = T.StructType([*rows.schema, T.StructField("suspect", T.BooleanType())])
    texts = stored(map_batches(rows, suspect, schema).withColumn("key", F.monotonically_increasing_id()), "repeated-passages")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.frombuffer(known.value, dtype=np.uint8)
        keys, parts, names = [], [], []
        for key, text in zip(batch.column(0).to_pylist(), texts_of(batch, 1), strict=True):
            anchor, first, n = _segments(text, length, bits)
            keys.append(np.full(len(anchor), key))
            parts.append((anchor.view(np.int64), first, n))
            names += [xxhash.xxh3_64_intdigest(text[a : a + b + length - 1]) for a, b in zip(first.tolist(), n.tolist(), strict=True)]
        anchor, first, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        arrays = [np.concatenate(keys), anchor, np.array(names, dtype=np.uint64).view(np.int64), first.astype(np.int32), n.astype(np.int32)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["key", "anchor", "segment", "start", "starts"])

    cuts = stored(
        map_batches(texts.where("suspect").select("key", "text"), cut, "key long, anchor long, segment long, start int, starts int"), "segments"
    )
    # Different segments, with one place where each stands
    different = cuts.groupBy("anchor", "segment").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "starts")).alias("at"))
    different = stored(different, "different-segments")
    crowds = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = (
        different.join(crowds, "anchor")
        .groupBy("at.key")
        .agg(F.collect_list(F.struct("anchor", "segment", "at.start", (F.col("at.starts") + length - 1).alias("size"), (F.col("variants") > crowd).alias("crowded"))).alias("wanted"))
    )
    sharing = (
        texts.where("suspect").select("key", "text").join(wanted, "key")
        .select("text", F.explode("wanted").alias("w"))
        .select("w.anchor", "w.segment", F.expr("substring(cast(text as binary), w.start + 1, w.size)").alias("text"), "w.crowded")
    )
    sharing = stored(sharing, "sharing-segments")
    each, schema_of_runs = _strings_of(length)
    compared = sharing.where("not crowded").select("anchor", "segment", "text").repartition("anchor").sortWithinPartitions("anchor")
    runs = compared.mapInArrow(each, schema_of_runs)

    strings = sharing.where("crowded").select(
        "anchor", "segment", F.posexplode(F.expr(f"transform(sequence(1, length(text) - {length - 1}), i -> md5(substring(text, i, {length})))")).alias("first", "string")
    )
    common = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(common, "string").select("anchor", "segment", "first", F.col("first").alias("last"))

    whole = different.where("times > 1").select("anchor", "segment", F.lit(0).alias("first"), (F.col("at.starts") - 1).alias("last"))
    # One row for each different segment, so that a text gets one row for each of its own, however many ranges they have.
    repeated = runs.union(counted).union(whole).groupBy("anchor", "segment").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    spans = cuts.join(stored(repeated, "repeated-segments"), ["anchor", "segment"]).select(
        "key", F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("begin"), (F.col("start") + r["last"] + length).alias("end"))).alias("spans")
    )
    return texts, spans


def without_repeats(df: DataFrame, text_column: str = "text", length: int = 200, crowd: int = CROWD) -> DataFrame:
    """df with (n_bytes, n_removed, n_spans, kept): every byte that a repeated string of `length` bytes covers is removed.

    A string counts as repeated if it starts at any other place too, in the same text or another; strings
    may overlap and are judged on the texts as given. kept holds the other bytes, joined; it may cut
    characters in two. Null texts count as empty. All columns of df stay, but for those four names.
    """
    df = df.drop(*_ADDED)
    texts, spans = repeated_passages(df, text_column, length, crowd)
    found = spans.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    dirty = texts.where("suspect").join(found, "key", "left")
    clean = texts.where("not suspect").withColumn("_spans", F.lit(None).cast(found.schema["_spans"].dataType))
    both = dirty.select("row", "text", "_spans").union(clean.select("row", "text", "_spans"))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, removed, count, kept = [], [], [], []
        for text, spans in zip(texts_of(batch, 1), batch.column(2).to_pylist(), strict=True):
            parts, at, runs, gone = [], 0, 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if begin > at or not gone:
                    runs += 1
                    parts.append(text[at:begin])
                    at = begin
                gone += max(0, end - at)
                at = max(at, end)
            sizes.append(len(text))
            removed.append(gone)
            count.append(runs)
            kept.append(b"".join((*parts, text[at:])))
        counts = [pa.array(x, pa.int64()) for x in (sizes, removed, count)]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], *counts, pa.array(kept, pa.binary())], ["row", "text", *_ADDED])

    counts = [T.StructField(n, T.LongType()) for n in _ADDED[:3]]
    out = map_batches(both, remove, T.StructType([*both.schema.fields[:2], *counts, T.StructField(_ADDED[3], T.BinaryType())]))
    return out.select(*((F.col("text") if n == text_column else F.col("row")[n]).alias(n) for n in df.columns), *_ADDED)
