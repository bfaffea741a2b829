"""The best documents for each query by a BM25 score in whole numbers, without scoring every document.

Each shard keeps, for every query term, the documents that hold it in the order of their ids, with a table
that gives the highest impact between any two of them at once. The sum of these highest impacts bounds what
a range of documents can score. The search always opens the most promising ranges, scores the document with
the highest impact in each, and splits the range there, until no range can reach the k best any more.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from keybridge.llm.columns import map_batches, stored, texts_of

#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 24
#: Postings (term and document) in a shard.
SHARD = 1 << 20
#: Most ranges that the search opens at once.
OPENED = 1 << 10

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z are lower-cased.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order, repeats included."""
    return text.translate(_FOLDED).split(b" ")


class Shard:
    """Documents, numbered from 0, with the impact of every term in each; postings are sorted by term, then document."""

    def __init__(self, size: int, n_terms: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray) -> None:
        key = term * size + doc
        order = np.argsort(key)
        self.size, self.keys, self.impact = size, key[order], impact[order]
        longest = int(np.bincount(term, minlength=n_terms).max(initial=1))
        # peaks[j][p]: the place of the highest impact among the 2**j postings from p on
        self.peaks = [np.arange(len(key), dtype=np.int32)]
        for j in range(longest.bit_length() - 1):
            half = 1 << j
            a, b = self.peaks[-1], self.peaks[-1].copy()
            b[: len(b) - half] = a[half:]
            self.peaks.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.peaks = np.stack(self.peaks)

    def _highest(self, begin: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(weighted impact, place) of each term's best posting in the ranges from begin to end."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        first = np.minimum(begin, len(self.keys) - 1)
        a, b = self.peaks[level, first], self.peaks[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[a] >= self.impact[b], a, b)
        return np.where(size > 0, self.impact[place] * weight, 0), place

    def best(self, query: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the k best documents with a score above 0; equal scores by ascending number."""
        base = query * self.size
        begin, end = np.searchsorted(self.keys, base)[None, :], np.searchsorted(self.keys, base + self.size)[None, :]
        values, places = self._highest(begin, end, weight)
        bound, low = values.sum(axis=1), np.zeros(1, np.int64)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        opened = 1
        while True:
            hopeful = bound > 0
            if len(docs) == k:
                hopeful &= (bound > scores[-1]) | ((bound == scores[-1]) & (low < docs[-1]))
            if not hopeful.any():
                return docs, scores
            now = np.flatnonzero(hopeful)
            now = now[np.argsort(-bound[now], kind="stable")]
            now, later = now[:opened], now[opened:]
            opened = min(2 * opened, OPENED)

            leading = values[now].argmax(axis=1)
            middle = self.keys[places[now, leading]] - base[leading]
            at = np.searchsorted(self.keys, base[None, :] + middle[:, None])
            inside = np.minimum(at, len(self.keys) - 1)
            holds = self.keys[inside] == base[None, :] + middle[:, None]
            score = (np.where(holds, self.impact[inside], 0) * weight).sum(axis=1)
            docs, scores = np.concatenate((docs, middle)), np.concatenate((scores, score))
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]

            new_begin, new_end = np.concatenate((begin[now], at + holds)), np.concatenate((at, end[now]))
            new_values, new_places = self._highest(new_begin, new_end, weight)
            begin, end = np.concatenate((begin[later], new_begin)), np.concatenate((end[later], new_end))
            values, places = np.concatenate((values[later], new_values)), np.concatenate((places[later], new_places))
            bound = np.concatenate((bound[later], new_values.sum(axis=1)))
            low = np.concatenate((low[later], low[now], middle + 1))


def _lists(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _search(docs: DataFrame, queries: list, item_type: pa.DataType, k: int) -> DataFrame:
    """The k best of docs (id, text) for each of a block of queries (item, text)."""
    context = docs.sparkSession.sparkContext
    found = [sorted({t for t in terms(q.text) if t}) for q in queries]
    numbers = {t: n for n, t in enumerate(sorted({*chain.from_iterable(found)}))}
    wanted = context.broadcast(numbers)
    kind = docs.schema["id"].dataType.simpleString()

    def postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        number, sizes, held, times = wanted.value.get, [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for text in texts_of(batch, 1):
            words = terms(text)
            sizes.append(len(words) - words.count(b""))
            known = np.array([n for n in map(number, words) if n is not None], np.int64)
            one, many = np.unique(known, return_counts=True)
            held.append(one)
            times.append(many)
        ends = pa.array(np.cumsum(list(map(len, held))), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (held, times)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    index = map_batches(docs, postings, f"id {kind}, n long, terms array<int>, times array<int>")
    index = stored(index.withColumn("place", F.rand()), "postings")
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("length"), F.sum(F.size("terms")).alias("postings")).first()
    holding = {r.term: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(numbers))], np.int64)
    asked = [np.array([numbers[t] for t in q], np.int64) for q in found]
    shared = context.broadcast((asked, weight, pa.array([q.item for q in queries], item_type)))

    def search(part: pa.Table) -> pa.Table:
        asked, weight, items = shared.value
        part = part.take(pc.sort_indices(part, sort_keys=[("id", "ascending")]))
        sizes = pc.list_value_length(part["terms"]).to_numpy()
        doc = np.repeat(np.arange(part.num_rows, dtype=np.int64), sizes)
        length = 100 - 90 + 90 * part["n"].to_numpy() * total.docs // total.length
        times = _lists(part["times"])
        shard = Shard(part.num_rows, len(weight), _lists(part["terms"]), doc, 1_000_000_000 * times // (1000 * times + 8 * length[doc]))
        best = [shard.best(q, weight[q], k) if len(q) else (doc[:0], doc[:0]) for q in asked]
        query = np.repeat(np.arange(len(asked)), [len(d) for d, _ in best])
        docs, scores = (np.concatenate([b[n] for b in best]) for n in (0, 1))
        return pa.table({"query": query, "item": items.take(pa.array(query)), "id": part["id"].take(pa.array(docs)), "score": scores})

    shards = max(1, -(-(total.postings or 0) // SHARD))
    item = queries[0].kind
    hits = index.where(F.size("terms") > 0).groupBy(F.floor(F.col("place") * shards)).applyInArrow(search, f"query long, item {item}, id {kind}, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return hits.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def best_documents(
    df: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """(item_column, rank, id_column, score) of the k best documents in df for the text of every item.

    Every document that shares a term with the item has a score; equal scores rank by ascending id, null ids
    last. A text that is null or has no term matches nothing. Each row of df is a document of its own, even
    if ids repeat. Items that are equal in id and text are asked once. Items are searched for in blocks of
    about QUERY_BYTES, each in one pass over the documents.
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    queries = items.select(F.col(item_column).alias("item"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).distinct()
    kind = queries.schema["item"].dataType.simpleString()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = df.sparkSession.createDataFrame([], f"item {kind}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).withColumn("kind", F.lit(kind)).collect()
        if rows:
            item_type = queries.limit(0).toArrow().schema.field("item").type
            found = found.union(_search(docs, rows, item_type, k))
    return found.toDF(item_column, "rank", id_column, "score")
