"""Turns raw documents into a token corpus, in five stages that each work on what the one before kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keybridge.llm import bpe, decontaminate, jobs, quality, repeats, simhash
from keybridge.session import new_run_dir

#: A whole character in UTF-8 (group 1), or a byte that belongs to none, where each byte is read as one character.
CHARACTER = (
    r"([\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]"
)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if there are too few labels to learn from."""
    model = jobs.quality_model(spark, docs, sf_dir)
    return docs if model is None else quality.score(docs, model).where(F.col("score") >= jobs.GOOD).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Rows that share an id stay or go together; a row without an id stays.
    """
    copies = simhash.near_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def whole_characters(data: Column) -> Column:
    """UTF-8 bytes as text, without the halves of characters that a cut left; all whole characters stay."""
    text = data.cast("string")
    repaired = F.encode(F.regexp_replace(F.decode(data, "ISO-8859-1"), CHARACTER, "$1"), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur more than once; those of which nothing is left go."""
    left = repeats.without_repeats(docs).where("n_removed < n_bytes or n_bytes = 0")
    cut = F.col("n_removed") > 0
    return (
        left.withColumn("text", F.when(cut, whole_characters(F.col("kept"))).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    leaks = decontaminate.overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def token_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as 32-bit integers, and the text that they decode to."""
    return bpe.encode_and_decode(docs, jobs.tokenizer_file()).withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_leaks),
    ("token ids", token_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table. Each stage's result is written, and read by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
