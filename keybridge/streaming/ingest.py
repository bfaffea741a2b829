"""Incremental loading of CSV exports that arrive as files in a folder.

A Structured Streaming file source picks up new files; every micro-batch is
typed and checked with the same spec as a batch load and committed to the
table as its own partition (``batch_id=<n>``), overwritten if the batch is
replayed, so a restart neither loses nor repeats rows.  The source's
checkpoint records which files were processed.  For tables keyed by an id,
the stream drops repeated ids with Spark's streaming deduplication: the ids
seen so far live in the checkpointed state store (RocksDB unless the session
names another provider), so each micro-batch looks up only its own ids and a
repeated id arriving later adds nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keybridge.operators.conform import CORRUPT, REASONS, SOURCE, conform
from keybridge.plans.food_specs import EXPORTS
from keybridge.plans.loads import REPEATING_EXPORTS, conform_export

log = logging.getLogger("keybridge")

BATCH = "batch_id"
STATUS = "load_status"


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _batch_writer(name: str, table_path: str):
    def write_batch(tagged: DataFrame, batch_id: int) -> None:
        out = tagged.withColumn(STATUS, F.when(F.col(REASONS) == "", "loaded").otherwise("rejected"))
        out.write.mode("overwrite").partitionBy(STATUS).parquet(f"{table_path}/{BATCH}={batch_id}")
        log.info("committed batch %d of %s", batch_id, name)

    return write_batch


def ingest_files(
    spark: SparkSession,
    name: str,
    input_dir: str,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the CSV files of export ``name`` arriving in ``input_dir``.

    Each micro-batch takes up to ``files_per_batch`` files.  With
    ``available_now`` the query processes what is there and stops; started
    again with the same ``checkpoint_dir`` it resumes with the files that came
    after.
    """
    spec = EXPORTS[name]
    source = (
        spark.readStream.schema(f"{spec.raw_ddl()}, `{CORRUPT}` string")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("mode", "PERMISSIVE")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(input_dir)
    )
    if name in REPEATING_EXPORTS:  # a copy may arrive again later
        if spark.conf.get(STATE_PROVIDER, MEMORY_PROVIDER) == MEMORY_PROVIDER:
            # Seen rows can outgrow executor memory; unless the session chose a store,
            # keep them in RocksDB on local disk, checkpointed with the query.
            spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
            # Counting the stored ids would look up each new id a second time.
            spark.conf.set(ROCKSDB_ROW_COUNT, "false")
        tagged = conform(source, spec).tagged
        # The state holds the ids of valid rows; every rejected row stays, so it has a key of its own.
        key = F.when(F.col(REASONS) == "", F.col(spec.names[0]).cast("string")).otherwise(F.expr("uuid()"))
        tagged = tagged.withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")
    else:
        tagged = conform_export(name, source).tagged
    writer = tagged.writeStream.foreachBatch(_batch_writer(name, table_path)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, name: str, table_path: str) -> DataFrame:
    """The loaded rows committed so far."""
    spec = EXPORTS[name]
    ddl = f"{spec.ddl()}, {REASONS} string, {BATCH} bigint, {STATUS} string"
    return spark.read.schema(ddl).parquet(table_path).where(F.col(STATUS) == "loaded").select(*spec.names)


def ingested_rejects(spark: SparkSession, name: str, table_path: str) -> DataFrame:
    """Rejected rows committed so far, as source text with their reasons."""
    stored = spark.read.parquet(table_path)
    return stored.where(F.col(STATUS) == "rejected").select(f"{SOURCE}.*", REASONS, BATCH)
