"""Brings stored tables up to a newer release and logs the rows that differ.

Both versions of a table meet in one join on its key. The result is stored once, partitioned by what
happened to each row: the partitions of kept, inserted and updated rows are the new table, and those of
inserted, updated and deleted rows are the log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"
KEPT, DELETED = "kept", "deleted"


def compare_versions(stored: DataFrame, release: DataFrame, key: str) -> DataFrame:
    """Every row of either version, with the release's values where it has the key, and its change.

    NULL equals NULL, and text compares exactly. Keys are unique in both versions.
    """
    columns = release.columns
    old = stored.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("_old"))
    new = release.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("_new"))
    change = (
        F.when(F.col("_old_key").isNull(), "inserted")
        .when(F.col("_new_key").isNull(), DELETED)
        .when(F.col("_old").eqNullSafe(F.col("_new")), KEPT)
        .otherwise("updated")
    )
    both = old.join(new, F.col("_old_key") == F.col("_new_key"), "full")
    return both.select(F.coalesce("_new", "_old").alias("row"), change.alias(CHANGE)).select("row.*", CHANGE)


def apply_release(stored: DataFrame, release: DataFrame, key: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the new version to ``path``; returns the new table, and the log as (row_key, change)."""
    versions = compare_versions(stored, release, key)
    versions.write.mode("overwrite").partitionBy(CHANGE).parquet(path)
    written = stored.sparkSession.read.schema(versions.schema).parquet(path)
    return (
        written.where(F.col(CHANGE) != DELETED).select(*release.columns),
        written.where(F.col(CHANGE) != KEPT).select(F.col(key).alias("row_key"), CHANGE),
    )


def apply_releases(
    stored: Mapping[str, DataFrame], release: Mapping[str, DataFrame], keys: Mapping[str, str], out_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Brings several tables up to the release; returns them, and one log as (table_name, row_key, change)."""
    tables, log = {}, None
    for name, key in keys.items():
        tables[name], changes = apply_release(stored[name], release[name], key, f"{out_dir}/{name}")
        changes = changes.select(F.lit(name).alias("table_name"), "row_key", CHANGE)
        log = changes if log is None else log.unionByName(changes)
    return tables, log
