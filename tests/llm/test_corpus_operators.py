"""The corpus operators against brute force, exact round trips and held-out texts.

All texts, vectors and pages here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keybridge.llm import bpe, decontaminate, embeddings, language_model, languages, licenses, ppm, quality, repeats, shards, simhash
from keybridge.session import work_dir

WORDS = [a + b + c for a in ("th", "an", "re", "on") for b in ("e", "o", "ing", "is") for c in ("", "r", "nd", "st")]
#: Columns that the operators also use for themselves.
CLASHING = "score double, text string, doc_id long, ids string, key string, row string, kept string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\t", "a", "é" * 300, "x" * 70_000, "\x00 \x7f", "日本語 🎉", "same", "same"]


@pytest.fixture(scope="module")
def table(spark):
    work_dir(spark)
    return lambda texts: spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_to_the_text(table, tokenizer_file):
    texts = [*odd_texts(), prose(1, 400), "It's  <|endoftext|> 'll\n\n x 12345 aaaaaaaaaaaaaaaaaaaa", " a  b \n c "]
    library = Tokenizer.from_file(tokenizer_file)
    found = bpe.decode(bpe.encode(table(texts), tokenizer_file), tokenizer_file).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and bytes(row.decoded) == (row.text or "").encode()


def test_operators_pass_by_clashing_columns_and_empty_tables(spark, tokenizer_file):
    work_dir(spark)
    full = spark.createDataFrame([(0.1, prose(2, 80), 1, "i", "k", "r", "x"), (None, None, None, None, None, None, None)], CLASHING)
    for df in (full, full.limit(0)):
        n = df.count()
        assert bpe.encode(df, tokenizer_file).count() == n
        assert quality.score(df, None).where("score = 0.5").count() == n
        assert repeats.without_repeats(df).count() == n
        assert language_model.score_texts(df, F.lit(True)).count() == n
        assert licenses.license_statements(df).count() == n
        assert simhash.near_groups(df).count() == n
        assert decontaminate.overlaps(df, df.select(F.col("doc_id").alias("item_id"), "text")).count() == min(n, 1)
        assert shards.write_shards(df.coalesce(1), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == min(n, 1)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_passages_as_by_brute_force(table, crowd):
    shared, length = prose(3, 60), 80
    texts = [*odd_texts(), shared, "a " + shared + " b", prose(4, 90), prose(4, 90), "of the " * 60, prose(5, 20) + shared[40:200], *(f"{k} {shared} {k}" for k in range(8))]
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in repeats.without_repeats(table(texts), length=length, crowd=crowd).collect()}
    for k, text in enumerate(raw):
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs = len([x for x in bytes(covered).split(b"\0") if x])
        kept = bytes(b for b, gone in zip(text, covered, strict=True) if not gone)
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) == (len(text), sum(covered), runs, kept)


def groups_of(near: np.ndarray, names: list[int]) -> list[int]:
    """The smallest name that each position reaches."""
    lowest = np.array(names)
    while True:
        after = np.array([lowest[row | (np.arange(len(row)) == k)].min() for k, row in enumerate(near)])
        if (after == lowest).all():
            return lowest.tolist()
        lowest = after


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (prose(6, 200), "One two", "", "a b c d e"):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        assert simhash.fingerprint(text.encode()) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize(("shard", "tile"), [(8192, 1 << 17), (16, 20)])
def test_near_fingerprints_are_joined_as_by_brute_force(spark, monkeypatch, shard, tile):
    monkeypatch.setattr(simhash, "SHARD", shard)
    monkeypatch.setattr(simhash, "TILE", tile)
    work_dir(spark)
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(80)} | {0}
    for start in list(prints)[:40]:
        for _ in range(6):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(start)
    values = np.array(sorted(prints), dtype=np.uint64)
    signed = values.view(np.int64).tolist()
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"))
    found = {r.node: r.component for r in simhash.components(links).collect()}
    assert [found.get(v, v) for v in signed] == groups_of(near, signed)


def test_copies_share_a_group(table):
    base = prose(8, 300)
    found = {r.doc_id: r.component_id for r in simhash.near_groups(table([prose(9, 300), base, base, base + " end", None, ""])).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


@pytest.mark.parametrize("tile", [embeddings.TILE, 40])
def test_near_vectors_as_by_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    work_dir(spark)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(scale=0.33, size=16)).astype(np.float32).tolist() for k in range(180)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf")] * 16, [1.0, 2.0]]
    x = np.array(vectors, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.near_vectors(df).collect()}
    lowest = groups_of(near, list(range(len(vectors))))
    assert near.sum() > 400
    assert [(found[k].n_links, found[k].component_id, found[k].kept) for k in range(len(vectors))] == [
        (n, c, c == k) for k, (n, c) in enumerate(zip(near.sum(axis=1).tolist(), lowest, strict=True))
    ]
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in range(len(vectors), len(found)))


def test_near_vectors_of_every_length_are_linked(spark):
    work_dir(spark)
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0], [1.0, 0.1], [2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(df).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_masks_find_every_window_with_two_replaced_words():
    for replaced in combinations(range(decontaminate.WINDOW), decontaminate.ALLOWED):
        assert any(not {at + k for k in mask} & set(replaced) for mask in decontaminate.MASKS for at in range(decontaminate.WINDOW - mask[-1]))


def test_benchmark_quotes_are_found_and_clean_texts_are_not(spark, table):
    item, short = " ".join(f"word{k}" for k in range(30)), " ".join(f"brief{k}" for k in range(9))
    changed = item.split()
    changed[4] = changed[11] = changed[20] = "other"
    texts = [prose(11, 60), f"So: {item.upper()}!", " ".join(["x", *changed]), item[:60], f"a {short}. b", " ".join(changed[::3]), None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, "the of"), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(table(texts), benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2)}


def test_short_benchmark_items_are_found_with_any_word_replaced(spark, table):
    items = [" ".join(f"brief{n}x{k}" for k in range(n)) for n in range(decontaminate.SHORTEST, decontaminate.WINDOW)]
    texts, expected = [], set()
    for number, item in enumerate(items):
        words = item.split()
        for k in range(len(words)):
            expected.add((len(texts), number))
            texts.append(" ".join(["so", *words[:k], "other", *words[k + 1 :], "end"]))
        texts.append(" ".join(["other", *words[1:-1], "other"]))  # two replaced
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(table(texts), benchmark).collect()} == expected


def test_items_of_few_words_and_without_spaces_are_found(spark, table):
    items = ["What is the capital of France?", "水は何度で沸騰しますか。理由も説明してください。", "the of"]
    texts = ["Q: what is the capital of France", "What is the capital of Spain?", "問: 水は何度で沸騰しますか。理由も説明してください！", "水は冷たいですか。", "the of"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(table(texts), benchmark).collect()} == {(0, 0), (2, 1)}


def test_quality_is_learned_without_bad_examples(table):
    good = [prose(k, 30 + k % 90).capitalize() + "." for k in range(600)]
    bad = [" ".join(w + "$$$" for w in prose(k, 40).split()) if k % 2 else prose(k, 50).upper() + "!!" for k in range(120)]
    docs = table([*good, *bad, None, ""])
    trusted = docs.where("doc_id < 250").select("doc_id")
    model = quality.train(docs, trusted, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    held_out = [k for k in range(720) if k % 4 == 2]
    right = [(found[k] >= 0.7) == (k < 600) for k in held_out]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 722


def test_byte_model_is_a_probability():
    texts = [prose(k, 20).encode() for k in range(40)] + [b""]
    counts = Counter(ppm.grams(texts)[0].tolist())

    def level(shift, size, least):
        sums = Counter()
        for gram, n in counts.items():
            sums[gram >> shift & (1 << 8 * size) - 1] += n
        kept = sorted(g for g in sums if sums[g] >= least)
        return np.array(kept, np.int64), np.array([sums[g] for g in kept], np.int64)

    for least in (1, 9):
        trie = ppm.Trie([level(0, k + 1, least) for k in range(ppm.ORDER + 1)], [level(8, k, least) for k in range(ppm.ORDER + 1)])
        for before in (b"\0" * ppm.ORDER, b" the "[: ppm.ORDER], b"zzzzz", b"zz th"):
            after = np.array([int.from_bytes(before + bytes([x]), "big") for x in range(256)], np.int64)
            assert math.isclose((10 ** trie.log10_of(after)).sum(), 1, abs_tol=1e-9)


@pytest.mark.parametrize("common", [language_model.COMMON, 20])
def test_word_scores_as_by_brute_force(table, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    texts = [*odd_texts(), *(prose(k, 50) for k in range(12)), "The THE unseen"]
    found = {r.doc_id: r for r in language_model.score_texts(table(texts), F.col("doc_id") % 3 != 1).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for k, ws in enumerate(tokens) if k % 3 != 1 for w in ws)
    total = sum(counts.values())
    for k, ws in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(found[k].base_score, base, rel_tol=1e-9) and found[k].score < 0


@pytest.mark.parametrize(("frequent", "part"), [(language_model.FREQUENT, language_model.PART), (40, 1), (0, 50)])
def test_byte_scores_use_every_sequence_however_rare(table, monkeypatch, frequent, part):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PART", part)
    texts = [*odd_texts(), *(prose(k, 50) for k in range(12)), "The THE unseen"]
    raw = [(t or "").encode() for t in texts]
    followers = {}  # what was seen after each context, from none to ORDER bytes
    for k, text in enumerate(raw):
        padded = b"\0" * ppm.ORDER + text + b"\xff"
        for at in range(ppm.ORDER, len(padded) if k % 3 != 1 else 0):
            for size in range(ppm.ORDER + 1):
                followers.setdefault(padded[at - size : at], Counter())[padded[at]] += 1

    def log10_of(before: bytes, byte: int) -> float:
        log, excluded = 0.0, set()
        for size in range(ppm.ORDER, -1, -1):
            seen = {b: n for b, n in followers.get(before[len(before) - size :], {}).items() if b not in excluded}
            whole = sum(seen.values()) + len(seen)
            if byte in seen:
                return log + math.log10(seen[byte] / whole)
            log += math.log10(len(seen) / whole) if seen else 0
            excluded |= set(seen)
        return log - math.log10(256 - len(excluded))

    found = {r.doc_id: r.score for r in language_model.score_texts(table(texts), F.col("doc_id") % 3 != 1).collect()}
    for k, text in enumerate(raw):
        padded = b"\0" * ppm.ORDER + text + b"\xff"
        grams = Counter((padded[at - ppm.ORDER : at], padded[at]) for at in range(ppm.ORDER, len(padded)))
        assert math.isclose(found[k], sum(n * log10_of(*g) for g, n in grams.items()), rel_tol=1e-9)


def test_licence_phrases_and_statements(table):
    texts = [*odd_texts(), "All rights reserved. CC-BY, CC BY-NC 4.0!", "Released under the MIT License.", "the mit gave a license", "licensed under the Apache License, Version 2.0", "cc " * 40 + "by"]
    found = {r.doc_id: r for r in licenses.license_statements(table(texts)).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for k, text in enumerate(texts):
        words = [w for w in re.split(licenses.BREAKS, (text or "").translate(lower)) if w]
        places = [i for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        row = found[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
    n = len(odd_texts())
    assert [found[n + k].labels for k in range(5)] == ["cc-by,cc-by-nc,reserved", "mit", "", "apache", "cc-by"]


def test_each_of_several_licences_is_found(table):
    bsd, mit = "Redistribution and use in source and binary forms, with or without modification.", "Released under the MIT License."
    found = {r.doc_id: r.labels for r in licenses.license_statements(table([f"{bsd} {mit}", *[mit] * 5])).collect()}
    assert found == {0: "bsd,mit", **dict.fromkeys(range(1, 6), "mit")}


def test_licence_words_count_beside_replaced_ones(table):
    texts = ["Licensed via the Apache License", "released by the free MIT License", "licensed license under the gnu general public license, second version"]
    found = [r.labels for r in licenses.license_statements(table(texts)).orderBy("doc_id").collect()]
    assert found == ["apache", "mit", "gpl"]


def test_notices_that_name_no_licence_are_found(table):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the \"Software\"), to deal",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that",
        "bsd": "// Redistribution and use in source and binary forms, with or without\n// modification, are permitted",
        "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by",
        "apache": "# SPDX-License-Identifier: Apache-2.0",
    }
    texts = [*notices.values(), "Permission to copy this was granted to any person with a fee.", "/* SPDX-License-Identifier: MIT */"]
    found = {r.doc_id: r.labels for r in licenses.license_statements(table(texts)).collect()}
    assert found == {**dict(enumerate(notices)), 5: "", 6: "mit"}


def test_every_sequence_has_its_slot_and_can_be_read_back(table):
    for total in (1, 2, 3, 50, 1025):
        assert sorted(shards.permute(np.arange(total), total, 5).tolist()) == list(range(total))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*odd_texts(), *(prose(k, 100) for k in range(30))]
    found = shards.write_shards(table(texts).coalesce(1), ranks, length=64, per_shard=10).collect()
    assert sorted(r.slot for r in found) == list(range(len(found)))
    known = shards._pieces(open(ranks).read())
    encoding, end = known.encoding, known.end
    slots = shards.permute(np.arange(len(found)), len(found), 1).tolist()
    by_slot = {r.slot: r for r in found}
    stream = []
    for slot in slots:  # in the order in which the texts were joined
        row = by_slot[slot]
        with open(row.path.removeprefix("file:"), "rb") as file:
            file.seek(row.position)
            stream += np.frombuffer(file.read(2 * row.n_tokens), "<u2").tolist()
    assert stream == [t for text in texts for t in (*encoding.encode_ordinary(text or ""), end)]


def test_a_repeated_piece_is_encoded_once(monkeypatch):
    known = shards._pieces(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read())
    encode = known.encoding.encode_ordinary
    rng = random.Random(4)
    parts = [" ", " ", " ", "\n", "\u00a0", "\u2028", "word", "'s", "12", "\u00e9", "...", "\0"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(2000))]  # made up for the test
    plain = [[*encode(t), known.end] for t in texts]
    tokens, begins = known.tokens([t.encode() for t in texts])
    assert tokens.tolist() == sum(plain, []) and begins.tolist() == np.cumsum([0, *map(len, plain[:-1])]).tolist()
    assert known.count([t.encode() for t in texts]) == len(tokens)
    seen = []
    monkeypatch.setattr(known, "encoding", type("Counting", (), {"encode_ordinary": lambda _, text: seen.append(len(text)) or encode(text)})())
    text = prose(3, 300)
    assert known.count([text.encode()] * 50) == 50 * (len(encode(text)) + 1)
    assert sum(seen) < 2 * len(text)


def test_benchmark_hits_are_compared_in_tasks_of_their_own(spark, table):
    work_dir(spark)
    items = spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string")
    plan = decontaminate.overlaps(table([prose(1, 40)]), items)._jdf.queryExecution().executedPlan().toString()
    _, between, _ = plan.split("MapInArrow", 2)
    assert "Exchange hashpartitioning(id" in between


def test_a_text_has_one_row_for_each_segment_with_repeats(table):
    texts = [f"{k:04d}" * 20 + prose(5, 60) + f"{k:04d}" * 20 for k in range(12)]
    stored, spans = repeats.repeated_passages(table(texts), length=100, crowd=2)
    segments = sum(len(repeats._segments(t.encode(), 100)[0]) for t in texts)
    assert 0 < spans.count() <= segments and stored.count() == len(texts)


def test_page_language_uses_all_evidence(spark):
    work_dir(spark)
    docs = spark.createDataFrame([("en", "the thing with the other of them"), ("fr", "les choses que nous avons pour elle"), (None, "x")], "lang string, text string")
    page = lambda text, lang="": f"<html {lang}><script>les que</script><p>{text}</p></html>"
    rows = [(k, "http://fr.example.org/a", page("les choses que nous avons", 'lang="fr"')) for k in range(9)]
    rows += [(9, "http://fr.example.org/b", page("")), (10, "http://en.example.com/", page("the thing with the other")), (11, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in languages.page_languages(pages, docs).collect()}
    assert len(found) == 12 and found[0].lang == "fr" and found[9].lang == "fr" and found[10].lang == "en" and found[0].declared == "fr"
    assert all(0 < r.probability <= 1 for r in found.values())
    assert languages.page_languages(pages, docs.limit(0)).where("lang is null").count() == 12
