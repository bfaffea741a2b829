"""Scores every text under two models of the corpus: word frequencies, and partial matching of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from keybridge.llm import ppm
from keybridge.llm.columns import add_columns, map_batches, stored, utf8

#: A word goes to all executors if it makes up 1 / COMMON of all tokens: so there are at most COMMON of them.
COMMON = 1 << 21
#: Most byte sequences that go to all executors: the most frequent ones. The others are joined.
FREQUENT = 1 << 22
#: Byte sequences that are worked out at once, if those with the same end of context aren't more.
PART = 1 << 20


def _tokens(text: bytes) -> np.ndarray:
    """A hash of each word, A-Z lowered, and of the end, which counts as an empty word."""
    words = text.lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts with equal numbers joined."""
    numbers, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return numbers, np.bincount(back, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)


def _arrays(df: DataFrame) -> list[np.ndarray]:
    """The columns of a table of numbers, never held as Python objects."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    """A column with one list of numbers for each row."""
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in texts, a table of one column of UTF-8 bytes."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.concatenate([_tokens(t) for t in batch.column(0).to_pylist()])
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(tokens, return_counts=True))), ["word", "n"])

    return map_batches(texts, step, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def byte_likelihoods(texts: DataFrame) -> DataFrame:
    """(gram, uses, log): log10 of the likelihood of each byte sequence's last byte after the others, for all that occur.

    texts is a table of UTF-8 bytes and of whether the model learns from them. Every byte counts, and every
    sequence however rare. uses: how often the sequence occurs in all texts.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, learns = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        made = []
        for learned in (True, False):
            chunks = ppm.in_chunks([t for t, x in zip(rows, learns, strict=True) if x == learned])
            if parts := [np.unique(ppm.grams(part)[0], return_counts=True) for _, part in chunks]:
                found, uses = _counted(parts)
                made.append((found, uses, uses * learned))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*made, strict=True)], ["gram", "uses", "n"])

    counts = stored(
        map_batches(texts, count, "gram long, uses long, n long").groupBy("gram").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")), "byte-sequences"
    )
    pair = F.col("gram").bitwiseAND(F.lit(0xFFFF))
    found = counts.where("n > 0").groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).orderBy("pair")
    pairs = _arrays(found)  # 65,536 at most

    def work_out(part: pa.Table) -> pa.RecordBatch:
        grams, uses, n = (part.column(k).to_numpy() for k in range(3))
        seen = n > 0
        ending = lambda table, size: _counted([(table[0] & ((1 << 8 * size) - 1), table[1])])
        trie = ppm.Trie([ending(pairs, 1), pairs, *(ending((grams[seen], n[seen]), size) for size in range(3, ppm.ORDER + 2))])
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(uses), pa.array(trie.log10_of(grams))], ["gram", "uses", "log"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ends = batch.column(3).to_numpy()
            last = int(np.searchsorted(ends, ends[-1])) if len(ends) else 0  # more rows of the last end may follow
            if last and size + last >= PART:
                yield work_out(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, size, batch = [], 0, batch.slice(last)
            held.append(batch)
            size += batch.num_rows
        if size:
            yield work_out(pa.Table.from_batches(held))

    # the end of the context, by which a complete part of the model comes together
    dealt = counts.withColumn("end", F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))).repartition("end").sortWithinPartitions("end")
    return stored(dealt.mapInArrow(each, "gram long, uses long, log double"), "byte-likelihoods")


def _least_uses(likelihoods: DataFrame) -> int:
    """The smallest power of two for which at most FREQUENT sequences occur as often."""
    sizes = {r["power"]: r["count"] for r in likelihoods.groupBy(F.floor(F.log2("uses")).alias("power")).count().collect()}
    power, taken = max(sizes, default=0) + 1, 0
    while power and taken + sizes.get(power - 1, 0) <= FREQUENT:
        power -= 1
        taken += sizes.get(power, 0)
    return 1 << power


def score_texts(df: DataFrame, learns: Column, text_column: str = "text") -> DataFrame:
    """df with (n_tokens, n_known, train_tokens, base_score, score) of every whole text; a null text counts as empty.

    learns marks the rows whose texts both models are counted from. base_score sums log10 of each token's
    smoothed frequency; n_known counts the tokens seen in training, train_tokens all of those. score is
    log10 of the text's probability under the byte model. All other columns stay. Words are told apart by
    64-bit hashes.
    """
    df = df.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    training = df.where(learns).select(utf8(text_column).alias("text"))
    counts = stored(word_counts(training), "word-counts")
    total, different = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    words, times = _arrays(counts.where(F.col("n") >= total / COMMON).orderBy("word"))
    scale = np.log10(total + 0.5 * (different + 1))
    logs = np.log10(times + 0.5) - scale
    likelihoods = byte_likelihoods(df.select(utf8(text_column).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns")))
    least = _least_uses(likelihoods)
    frequent = _arrays(likelihoods.where(F.col("uses") >= least).select("gram", "log").orderBy("gram"))
    shared = df.sparkSession.sparkContext.broadcast((words, logs, *frequent))

    def step(texts: list[bytes]) -> list[pa.Array]:
        words, logs, frequent, likelihood = shared.value
        sizes, known, base, rest = [], [], [], []
        for text in texts:
            tokens = _tokens(text)
            place, there = ppm.find(words, tokens)
            sizes.append(len(tokens))
            known.append(int(there.sum()))
            base.append(float(logs[place[there]].sum()))
            rest.append(tokens[~there])
        scores, rare = np.zeros(len(texts)), []
        for begin, part in ppm.in_chunks(texts):
            grams, own = ppm.grams(part)
            different, back = np.unique(grams, return_inverse=True)
            place, there = ppm.find(frequent, different)
            log = np.zeros(len(different))
            log[there] = likelihood[place[there]]
            scores[begin : begin + len(part)] = np.bincount(own, weights=log[back], minlength=len(part))
            left = ~there[back]
            rare += np.split(grams[left], np.cumsum(np.bincount(own[left], minlength=len(part)))[:-1])
        return [
            pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(scores),
            _lists(rest), _lists(rare),
        ]

    added = T.StructType().add("n_tokens", "long").add("_known", "long").add("_base", "double").add("_score", "double")
    added = added.add("_rest", T.ArrayType(T.LongType())).add("_rare", T.ArrayType(T.LongType()))
    first = stored(add_columns(df, text_column, step, added).withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    rare = first.select("_row", F.explode("_rest").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    found = rare.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_more"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(scale))).alias("_part"),
    )
    # a sequence that is looked up here occurs fewer than `least` times in all texts
    looked_up = first.select("_row", F.explode("_rare").alias("gram")).join(likelihoods.where(F.col("uses") < least), "gram")
    bytes_ = looked_up.groupBy("_row").agg(F.sum("log").alias("_log"))
    return first.join(found, "_row", "left").join(bytes_, "_row", "left").select(
        *df.columns,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_part", F.lit(0.0))).alias("base_score"),
        (F.col("_score") + F.coalesce("_log", F.lit(0.0))).alias("score"),
    )
