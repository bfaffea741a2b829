"""Parquet tables: replace, append, and one-pass writes of conformed rows with their rejects."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keybridge.operators.conform import REASONS, SOURCE, Conformed
from keybridge.spec import TableSpec

STATUS = "load_status"


def replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows carrying ``columns`` in that order; missing ones are NULL."""
    out = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])
    out.write.mode("append").parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` under ``path`` as catalog table ``table``, replacing an earlier one, and return it read back.

    All rows of a key lie in one bucket, sorted by it, so joins and windows on the key need no shuffle.
    Each bucket is one file, written by one task.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite").option("path", path)
        .bucketBy(buckets, key).sortBy(key)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a table with a known schema; an empty table reads as zero rows."""
    return spark.read.schema(ddl).parquet(path)


def loaded_rows(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The typed rows that :func:`write_conformed` stored at ``path``; an empty load reads as zero rows."""
    return read_table(spark, path, f"{spec.ddl()}, {STATUS} string").where(F.col(STATUS) == "loaded").select(*spec.names)


@dataclass
class LoadResult:
    """Outcome of loading one table: where it lives and what the load counted."""

    table: str
    path: str
    rows: DataFrame
    rejects: DataFrame
    metrics: dict = field(default_factory=dict)


def write_conformed(
    conformed: Conformed, path: str, source_rows: Observation | None = None
) -> LoadResult:
    """Store typed rows and rejects in one pass, partitioned by load status.

    The counts of loaded and rejected rows are observed during the same write,
    so no extra scan is needed to report them.
    """
    spec = conformed.spec
    obs = Observation(f"load_{spec.name}")
    tagged = conformed.tagged.withColumn(
        STATUS, F.when(F.col(REASONS) == "", F.lit("loaded")).otherwise(F.lit("rejected"))
    ).observe(
        obs,
        F.count_if(F.col(REASONS) == "").alias("rows_loaded"),
        F.count_if(F.col(REASONS) != "").alias("rows_rejected"),
    )
    tagged.write.mode("overwrite").partitionBy(STATUS).parquet(path)
    spark = tagged.sparkSession
    stored = spark.read.schema(tagged.schema).parquet(path)
    rows = stored.where(F.col(STATUS) == "loaded").select(*spec.names)
    rejects = stored.where(F.col(STATUS) == "rejected").select(f"{SOURCE}.*", REASONS)
    metrics = {k: int(v) for k, v in obs.get.items()}
    if source_rows is not None:
        metrics["source_rows"] = int(source_rows.get["source_rows"])
    return LoadResult(spec.name, path, rows, rejects, metrics)
