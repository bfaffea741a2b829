"""Finds benchmark passages in training texts, tolerating replaced words, by spaced-seed hashing.

A seed hashes a few words at fixed distances and ignores the words between. The two masks below are
chosen so that any WINDOW words in a row with up to ALLOWED of them replaced still hold one whole seed.
Seeds of the benchmark and of the documents are joined; around each hit, the words are then compared.
Items shorter than WINDOW have masks of their own and are compared as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from keybridge.llm.columns import bit_filter, map_batches, utf8

#: A passage counts if this many words in a row agree with a benchmark item, all but ALLOWED of them.
WINDOW, ALLOWED = 13, 2
#: Word positions that a seed looks at.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Items with fewer words than WINDOW count as a whole: from SHORTEST words on with so many of them replaced, and
#: from EXACT on word for word. Still fewer words also stand in texts that quote nothing.
SHORTEST, SHORT_ALLOWED, EXACT = 8, 1, 5
#: Masks for those: any SHORTEST words in a row with one of them replaced still hold one whole seed.
SHORT_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6))
#: Bits of the filter that tells which seeds the benchmark may have; of fixed size, whatever the benchmark's.
FILTER_BITS = 1 << 26

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_AROUND = 2 * WINDOW - 1
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Han.
_ALONE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Punctuation beyond ASCII.
_MARKS = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in lower case.

    Words are runs of letters and digits; in scripts without spaces, each character is one.
    """
    lower = text.decode("utf-8", "replace").lower()
    if not lower.isascii():
        lower = _ALONE.sub(r" \g<0> ", _MARKS.sub(" ", lower))
    words = lower.encode().translate(_BREAKS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed that starts at each word."""
    n = max(0, len(words) - mask[-1])
    out = np.full(n, len(mask) * 256 + mask[-1], dtype=np.uint64)
    for k in mask:
        out ^= words[k : k + n]
        out *= _SPREAD
        out ^= out >> np.uint64(29)
    return out


def _surroundings(words: np.ndarray, at: np.ndarray, fill: int) -> np.ndarray:
    """Short hashes of the words up to WINDOW - 1 before and after each position; fill beyond the text."""
    edge = np.full(WINDOW - 1, fill, dtype=np.uint32)
    padded = np.concatenate((edge, (words >> np.uint64(32)).astype(np.uint32), edge))
    return padded[at[:, None] + np.arange(_AROUND)]


def _seed_rows(df: DataFrame, id_column: str, text_column: str, masks: tuple, items: bool, known=None) -> DataFrame:
    """(id, seed, at, words, around) of the texts' seeds; words: how many the text has. items: short texts have SHORT_MASKS.

    known: a shared filter; seeds that it doesn't have are left out.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.frombuffer(known.value, dtype=np.uint8) if known else None
        rows, seeds, places, sizes, around = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            words = word_hashes(text.as_py())
            short = items and len(words) < WINDOW
            if short and len(words) < EXACT:
                continue
            for mask in SHORT_MASKS if short else masks:
                found = _seeds(words, mask)
                at = np.arange(len(found))
                if bits is not None:
                    slot = found & np.uint64(FILTER_BITS - 1)
                    at = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                if not len(at):
                    continue
                seeds.append(found[at])
                places.append(at)
                rows.append(np.full(len(at), row))
                sizes.append(np.full(len(at), len(words)))
                around += [x.tobytes() for x in _surroundings(words, at, 1 if items else 0)]
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(join(rows, np.int64))), pa.array(join(seeds, np.uint64).view(np.int64)), pa.array(join(places, np.int64)), pa.array(join(sizes, np.int64)), pa.array(around, pa.binary())],
            ["id", "seed", "at", "words", "around"],
        )

    rows = df.select(df[id_column].alias("id"), utf8(text_column).alias("text"))
    return map_batches(rows, step, f"id {dict(rows.dtypes)['id']}, seed long, at long, words long, around binary")


def overlaps(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """(id_column, item_column, first_word, last_word, hits): benchmark items that a document quotes, and where.

    One row for each document and item. Case and punctuation don't count. Null and empty texts quote
    nothing; an item of fewer than EXACT words is never looked for. Repeated items give a row each if
    their ids differ.
    """
    items = _seed_rows(benchmark, item_column, item_text_column, MASKS, items=True).checkpoint()
    masks = MASKS if items.where(F.col("words") < WINDOW).isEmpty() else MASKS + SHORT_MASKS
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(items, "seed", FILTER_BITS))
    found = _seed_rows(docs, id_column, text_column, masks, items=False, known=known).drop("words")
    pairs = found.join(
        items.select("seed", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("around").alias("item_around"), "words"), "seed"
    )

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint32).reshape(-1, _AROUND) for k in (2, 3))
        same, words = np.cumsum(np.pad(a == b, ((0, 0), (1, 0))), axis=1), batch.column(5).to_numpy()
        long = (same[:, WINDOW:] - same[:, :-WINDOW]).max(axis=1) >= WINDOW - ALLOWED
        replaced = np.where(words < SHORTEST, 0, SHORT_ALLOWED)
        keep = np.where(words < WINDOW, same[:, -1] >= words - replaced, long)  # beyond an item nothing is the same
        return batch.select([0, 1, 4]).filter(pa.array(keep))

    kinds = dict(pairs.dtypes)
    # The few hits are dealt anew: a task that finds seeds and compares words too would need two Python processes.
    true = map_batches(
        pairs.select("id", "item", "around", "item_around", "at", "words").repartition("id", "item", "at"), verify, f"id {kinds['id']}, item {kinds['item']}, at long"
    )
    return (
        true.groupBy("id", "item")
        .agg(F.min("at").alias("first_word"), F.max("at").alias("last_word"), F.count("*").alias("hits"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "first_word", "last_word", "hits")
    )
