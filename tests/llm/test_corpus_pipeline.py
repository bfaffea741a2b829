"""Each stage of the corpus pipeline on small tables made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keybridge.session import work_dir

WORDS = "river stone light table cloud field paper winter morning garden bridge silver window market forest engine".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture()
def corpus(spark, tmp):
    """Writes the tables that the stages read beside their documents; returns a function that makes documents."""
    work_dir(spark)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 20)), (2, None)], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    return lambda texts: spark.createDataFrame([(k, t, "en", "web", None if t is None else len(t)) for k, t in texts], COLUMNS)


def texts_of(df) -> dict:
    return {r.doc_id: r.text for r in df.collect()}


def test_documents_stay_where_no_label_teaches(spark, corpus, tmp):
    docs = corpus([(1, prose(1, 30)), (2, None), (None, "")])
    assert corpus_pipeline.good_documents(spark, docs, tmp).count() == 3


def test_the_first_of_each_group_of_copies_stays(spark, corpus, tmp):
    docs = corpus([(7, prose(2, 60)), (3, prose(2, 60)), (3, prose(2, 60)), (5, prose(3, 60)), (None, prose(2, 60))])
    kept = corpus_pipeline.one_of_each_group(spark, docs, tmp)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 5] and kept.columns == docs.columns


def test_cut_texts_keep_every_whole_character(spark, corpus, tmp):
    shared = "é" + prose(4, 60) + "ü"  # the neighbours below share half of a character with each end
    docs = corpus([(1, f"one � 日本 ê{shared[1:]} 🎉"), (2, f"two {shared} ý"), (3, f"ë{shared[1:-1]}û"), (4, None), (5, ""), (6, shared), (7, "�")])
    kept = corpus_pipeline.without_repeated_passages(spark, docs, tmp)
    found = texts_of(kept)
    assert found[1].startswith("one � 日本 ") and found[1].endswith("🎉") and "river" not in found[1]
    assert found[1].count("�") == 1 and "�" not in found[2]
    assert found[4] is None and found[5] == "" and found[7] == "�" and 6 not in found
    assert kept.where("n_chars != char_length(text)").count() == 0


def test_halves_of_characters_go_and_whole_ones_stay(spark):
    whole = "a\x00é߿ࠀ퟿�￿\U00010000\U0010ffff"
    cases = {whole.encode(): whole, b"\xa9" + whole.encode() + b"\xf0\x9f\x8e": whole, b"\xc3x\xe6\x97y\x80": "xy", b"\xed\xa0\x80": "", b"": ""}
    rows = spark.createDataFrame([(k, bytearray(b), t) for k, (b, t) in enumerate(cases.items())], "k int, data binary, text string")
    assert rows.where(~F.equal_null(corpus_pipeline.whole_characters(F.col("data")), "text")).count() == 0


def test_documents_that_quote_the_benchmark_go(spark, corpus, tmp):
    docs = corpus([(1, prose(5, 30) + " " + prose(900, 20)), (2, prose(6, 50)), (3, None), (None, prose(7, 20))])
    assert set(texts_of(corpus_pipeline.without_benchmark_leaks(spark, docs, tmp))) == {2, 3, None}


def test_the_last_stage_packs_tokens_that_decode_to_the_text(spark, corpus, tmp):
    docs = corpus([(1, prose(8, 40)), (2, None), (3, "日本 🎉\n")])
    found = {r.doc_id: r for r in corpus_pipeline.token_corpus(spark, docs, tmp).collect()}
    assert found[1].text == prose(8, 40) and found[2].text == "" and found[3].text == "日本 🎉\n"
    assert all(len(r.ids) == 4 * r.n_tokens for r in found.values())


def test_all_stages_in_order(spark, corpus, tmp):
    passage = prose(10, 60)
    docs = corpus([(1, f"{prose(11, 80)} {passage}"), (2, f"{prose(12, 80)} {passage}"), (3, prose(13, 50)), (4, prose(13, 50)), (5, prose(14, 20) + " " + prose(900, 20))])
    docs.write.parquet(f"{tmp}/documents.parquet")
    found = texts_of(corpus_pipeline.run(spark, tmp))
    assert set(found) == {1, 2, 3} and found[3] == prose(13, 50)
    assert prose(11, 80) in found[1] and passage not in found[1]
