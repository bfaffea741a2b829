"""Ranked search, token counts and whitening against brute force.

All texts, queries and vectors here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from keybridge.llm import ranked_search, token_counts, whitening
from keybridge.session import work_dir

SYLLABLES = ["th", "an", "re", "on", "ing", "é", "st", "ou"]


def prose(seed: int, n: int, longest: int = 3) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, longest))) for _ in range(n))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "  ", "\n\t", " a", "a ", "a  b", "x \n y", "é" * 300, "x" * 70_000, "\x00 \x7f", "日本語 🎉", "same", "same", "Say <|endoftext|> twice<|endoftext|>"]


def make(spark, texts, extra=False):
    work_dir(spark)
    rows = [(k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "'x' AS block", "1 AS n", "'y' AS word", "2 AS place", "3 AS id", "4 AS score") if extra else df


# ---------------------------------------------------------------- token counts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_LIST", 8)  # even short lists are dealt by block
    texts = [*odd_texts(), *(prose(k, 60) for k in range(30)), "the " * 70_000 + "end", prose(1, 50) + "\n\n " + prose(2, 50) + "   "]
    library = Tokenizer.from_file(tokenizer_file)
    found = token_counts.count_tokens(make(spark, texts, extra=True).repartition(3), tokenizer_file).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:50]


def test_texts_are_cut_where_words_end(monkeypatch):
    whole = prose(3, 400) + "  \n " + prose(4, 400) + " "
    expected = Counter(token_counts._WORDS.findall(whole))
    monkeypatch.setattr(token_counts, "SLICE", 50)
    parts = [c for part in token_counts.chunks(whole, None) for c in part]
    assert "".join(parts) == whole
    assert Counter(w for p in parts for w in token_counts._WORDS.findall(p)) == expected


def test_token_counts_of_repeated_and_null_ids_and_of_no_rows(spark, tokenizer_file):
    df = make(spark, []).sparkSession.createDataFrame([(None, "a b"), (None, "a b"), (7, "a"), (7, "a b c")], "doc_id long, text string")
    found = token_counts.count_tokens(df, tokenizer_file).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 2), (0, 2), (7, 1), (7, 3)]
    assert token_counts.count_tokens(df.limit(0), tokenizer_file).count() == 0


# ---------------------------------------------------------------- ranked search


def ranked(docs: list[tuple], query: str | None, k: int) -> list[tuple]:
    """The k best (score, id) by scoring every document."""
    pattern = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = [(i, Counter(pattern.findall((t or "").translate(fold)))) for i, t in docs]
    total, length = sum(1 for _, c in found if c), sum(sum(c.values()) for _, c in found)
    scores = []
    for i, counts in found:
        score = 0
        for term in {*pattern.findall((query or "").translate(fold))}:
            if tf := counts[term]:
                df = sum(1 for _, c in found if term in c)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                m = 10 + 90 * sum(counts.values()) * total // length
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        if score > 0:
            scores.append((-score, i))
    return [(-s, i) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    texts = [*odd_texts(), *(prose(k, 5 + k % 40, 2) for k in range(150)), *["Copy of THE same text"] * 30, "a_b-c É"]
    queries = [prose(900, 12, 2), prose(901, 3, 2), "copy", "SAME text", "none of these", "", None, texts[40], "É b"]
    items = make(spark, queries).withColumnsRenamed({"doc_id": "item_id"})
    found = {}
    for r in ranked_search.best_documents(make(spark, texts, extra=True), items.union(items)).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.score, r.doc_id))
    for item, query in enumerate(queries):
        expected = [(k, *hit) for k, hit in enumerate(ranked([*enumerate(texts)], query, 10), 1)]
        assert sorted(found.get(item, [])) == expected, query


def test_search_in_blocks_of_queries_and_in_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 40)
    texts = [prose(k, 20, 2) for k in range(20)]
    docs, items = make(spark, texts), make(spark, texts[:6]).withColumnsRenamed({"doc_id": "item_id"})
    best = {r.item_id: r.doc_id for r in ranked_search.best_documents(docs, items, k=1).collect()}
    assert best == {k: k for k in range(6)}
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


# ---------------------------------------------------------------- whitening


def vectors(spark, rows):
    work_dir(spark)
    return spark.createDataFrame([(k, r if r is None else [None if x is None else float(x) for x in r], "z", 1) for k, r in enumerate(rows)],
                                 "vec_id long, embedding array<float>, label string, index int")


def test_whitening_equals_a_local_one(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 64)
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    found = {r.vec_id: r for r in whitening.whiten(vectors(spark, [*data.tolist(), data[0].tolist(), *odd]), most=4).collect()}
    x = np.floor(64 * np.vstack((data, data[:1])).astype(np.float64)).astype(np.int64)
    n = len(x)
    assert sorted(found) == [*range(n)]
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    result = np.array([found[k].whitened for k in range(n)])
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-9)
    assert np.allclose(result.T @ result / n, np.eye(4), atol=1e-9)
    assert [int(found[k].deviation) for k in range(n)] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and found[0].identity_error < 1e-9


def test_whitening_without_variance_and_with_several_lengths(spark):
    assert whitening.whiten(vectors(spark, [[1, 2]] * 5)).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0
    flat = [[k, 7.0] for k in range(4)]  # one entry never varies
    found = whitening.whiten(vectors(spark, [*flat, [1.0], [2.0], [4.0]])).collect()
    assert sorted((len(r.whitened), r.n) for r in found) == [(1, 3)] * 3 + [(1, 4)] * 4
