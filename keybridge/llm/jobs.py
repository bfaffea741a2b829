"""The operators applied to a folder of corpus tables: each job takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keybridge.llm import (
    bpe, decontaminate, embeddings, language_model, languages, licenses, quality, ranked_search, repeats, shards, simhash, token_counts, whitening,
)
from keybridge.session import work_dir

#: The quality score from which a document is good.
GOOD = 0.7
#: The most tokens that a training sequence takes.
CONTEXT = 512


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    work_dir(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold from 0 on for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    """The vocabulary that corpora are encoded with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them."""
    return bpe.encode_and_decode(_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality.Model | None:
    """A quality model that learns from good documents outside the held-out fold, and from unlabelled ones."""
    return quality.train(docs, _table(spark, sf_dir, "labels").where("quality = 1"), _fold(4) != 2)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; documents of at least GOOD count as good."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality.score(docs, quality_model(spark, docs, sf_dir)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that quote benchmark items, with the words where the quotes start and end."""
    return decontaminate.overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return simhash.near_groups(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere too."""
    return repeats.without_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return embeddings.near_vectors(_table(spark, sf_dir, "embeddings"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence statements."""
    return licenses.license_statements(_table(spark, sf_dir, "documents"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under models that learn from the documents outside the held-out fold."""
    held_out = _fold(5) == 1
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the documents as token shards in training order; where every sequence stands."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return shards.write_shards(_table(spark, sf_dir, "documents"), ranks)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's language."""
    return languages.page_languages(_table(spark, sf_dir, "pages"), _table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is too long for one training sequence."""
    counted = token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row for each; a deviation too large for a long is null."""
    found = whitening.whiten(_table(spark, sf_dir, "embeddings"))
    parts = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error",
    )
