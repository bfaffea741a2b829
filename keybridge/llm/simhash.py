"""SimHash fingerprints of texts, and exact groups of near fingerprints through a vantage-point tree.

A fingerprint sums up a text's word shingles in 64 bits, so that near texts differ in few bits. The
tree splits fingerprints by their Hamming distance to vantage points: those within a radius go inside,
the rest outside. By the triangle inequality a fingerprint's partners can stand on the other side only
if its own distance is close to the radius. The upper tree, built from a sample, deals the fingerprints
into shards; a fingerprint near a border also visits the shards across it. Each shard goes on splitting
in the same way and compares what is left exactly, so no pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from keybridge.llm.columns import map_batches, utf8
from keybridge.llm.components import components
from keybridge.llm.spanning import Groups, in_tiles

#: Fingerprints that a shard should hold, and of the sample that the upper tree is built from, by shard.
SHARD, SAMPLED = 1 << 16, 32
#: Most shards; beyond them shards grow, and are compared in tiles.
MOST_SHARDS = 4096
#: Most rows of a shard that are compared in one task.
TILE = 1 << 17


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64 bits; bit k is 1 if it is set in over half the shingles' hashes. Zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    total, counts = len(words) - shingle + 1, np.zeros(64, dtype=np.int64)
    for at in range(0, total, 1 << 14):
        part = words[at : at + (1 << 14) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4) -> DataFrame:
    """(id_column, fingerprint as a signed long) of every whole text; null texts count as empty.

    Letters A-Z are lowered; words stand between ASCII white space; shingles of so many words count as
    often as they occur. A text with fewer words is one shingle.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    rows = df.select(df[id_column].alias("id"), utf8(text_column).alias("text"))
    return map_batches(rows, step, f"id {dict(rows.dtypes)['id']}, fingerprint long").withColumnRenamed("id", id_column)


def _plant(sample: np.ndarray, leaves: int, number: int = 0) -> tuple:
    """A tree of (vantage point, radius, inside, outside), with shard numbers as leaves."""
    if leaves == 1 or len(sample) < 4:
        return (number,)
    point = sample[0]
    distance = np.bitwise_count(sample ^ point)
    radius = int(np.median(distance))
    inside = distance <= radius
    if inside.all():
        return (number,)
    half = leaves // 2
    return point, radius, _plant(sample[inside][1:], half, number), _plant(sample[~inside], half, number + half)


def _deal(tree: tuple, values: np.ndarray, rows: np.ndarray, home: np.ndarray, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, whether each is at home there). Visits go from inside to outside only: each pair meets once."""
    if not len(rows):
        return
    if len(tree) == 1:
        yield tree[0], rows, home
        return
    point, radius, inner, outer = tree
    distance = np.bitwise_count(values[rows] ^ point).astype(np.int64)
    inside = distance <= radius
    # A guest looks for members on either side, so it follows both bounds.
    into = inside & home | ~home & (distance <= radius + limit)
    out = ~inside & home | (distance > radius - limit) & (inside | ~home)
    yield from _deal(inner, values, rows[into], home[into], limit)
    yield from _deal(outer, values, rows[out], (home & ~inside)[out], limit)


def _search(values: np.ndarray, members: np.ndarray, seekers: np.ndarray, limit: int, groups: Groups) -> None:
    """Joins every seeker with the members within the limit, splitting by vantage points while both are many."""
    if not len(members) or not len(seekers):
        return
    if len(members) > 256 and len(members) * len(seekers) > 1 << 20:
        point = values[members[len(members) // 2]]
        near, far = np.bitwise_count(values[members] ^ point), np.bitwise_count(values[seekers] ^ point).astype(np.int64)
        radius = int(np.median(near))
        inside = near <= radius
        if not inside.all():
            _search(values, members[inside], seekers[far <= radius + limit], limit, groups)
            _search(values, members[~inside], seekers[far > radius - limit], limit, groups)
            return
    step = max(1, (1 << 21) // len(members))
    own = values[members]
    for at in range(0, len(seekers), step):
        rows = seekers[at : at + step]
        groups.connect(rows, members, np.bitwise_count(values[rows][:, None] ^ own[None, :]) <= limit)


def near_links(prints: DataFrame, limit: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within `limit` bits into groups, without listing all pairs.

    prints: one column of distinct signed longs. Any two that differ in at most `limit` bits end up joined,
    directly or through others; every link given is itself within the limit.
    """
    name = prints.columns[0]
    total = prints.count()
    shards = min(MOST_SHARDS, 1 << max(0, (total // SHARD).bit_length()))
    sample = prints.orderBy(F.xxhash64(name), name).limit(shards * SAMPLED).toPandas()[name].to_numpy(np.int64).view(np.uint64)
    tree = _plant(sample, shards)

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        signed = batch.column(0).to_numpy()
        every = np.arange(len(signed))
        parts = list(_deal(tree, signed.view(np.uint64), every, np.ones(len(every), dtype=bool), limit))
        rows = np.concatenate([r for _, r, _ in parts])
        shard = np.repeat([s for s, _, _ in parts], [len(r) for _, r, _ in parts]).astype(np.int32)
        home = np.concatenate([h for _, _, h in parts])
        return pa.RecordBatch.from_arrays([pa.array(shard), pa.array(signed[rows]), pa.array(home)], ["shard", "print", "home"])

    dealt = map_batches(prints, deal, "shard int, print long, home boolean")
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        values = part["print"].to_numpy(np.int64)
        groups = Groups(len(values))
        _search(values.view(np.uint64), np.flatnonzero(part["member"]), np.flatnonzero(part["seeker"]), limit, groups)
        links = np.array(groups.links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": values[links[:, 0]], "b": values[links[:, 1]]})

    return in_tiles(dealt, ["shard"], "print", TILE).groupBy("shard", "near", "far").applyInPandas(compare, "a long, b long")


def near_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, limit: int = 4) -> DataFrame:
    """(id_column, fingerprint, component_id): documents whose fingerprints are linked by steps of at most `limit` bits.

    component_id is the smallest id reachable, itself included. Documents without words have fingerprint
    zero and link like others. Equal fingerprints are compared once, however many documents share them.
    A row without an id keeps its row; its group takes its name from the ids that others have.
    """
    prints = fingerprints(df, id_column, text_column, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    groups = components(near_links(classes.select("fingerprint"), limit))
    named = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_column, "fingerprint", "component_id"
    )
