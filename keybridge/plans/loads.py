"""Loading jobs for the six warehouse exports.

A load reads an export as text, removes the junk key 0 of ``food``, types every
column by its spec, sets aside rows that break it, with their reasons, and then
keeps one of each fact row that the export repeats.  Typed rows and rejects are
written in one pass to a fresh location.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keybridge.operators.conform import REASONS, Conformed, conform
from keybridge.plans.food_specs import EXPORTS, JUNK_FOOD_KEY
from keybridge.sources.csv import read_csv
from keybridge.sources.tables import LoadResult, write_conformed

# Exports that repeat rows as exact copies.
REPEATING_EXPORTS = {"food_nutrient"}


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An export stored as Parquet text columns: ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_export_csv(spark: SparkSession, path: str, name: str, bind: str = "position") -> DataFrame:
    """An export stored as CSV, read as text by its spec's source columns; any text field may hold line breaks."""
    spec = EXPORTS[name]
    return read_csv(spark, path, spec.source_names, bind=bind, multiline=True, keep_corrupt=True)


def remove_junk(raw: DataFrame) -> DataFrame:
    """Drop the junk food record; rows whose key is NULL or not a number stay, for the spec rules to decide."""
    key = F.col("fdc_id").cast("string").try_cast("bigint")
    return raw.where(~F.coalesce(key == F.lit(JUNK_FOOD_KEY), F.lit(False)))


def one_of_each(typed: DataFrame) -> DataFrame:
    """Valid rows without their copies; every rejected row stays."""
    row = F.when(F.col(REASONS) != "", F.monotonically_increasing_id())
    return without_copies(typed.withColumn("_row", row), typed.columns[0], "_row").drop("_row")


def without_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """One of each row; rows that are equal have equal ``keys``.

    Copies are few, so rows are dealt out by key first: a task that looked for copies in its part of the
    export would keep nearly all of that part in memory. The number of parts is given, so that Spark doesn't
    merge them: packed rows take many times their size when they are compared.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys).dropDuplicates()


def conform_export(name: str, raw: DataFrame) -> Conformed:
    """Typed rows and rejects of one export (lazy)."""
    typed = conform(remove_junk(raw) if name == "food" else raw, EXPORTS[name])
    return Conformed(one_of_each(typed.tagged), typed.spec) if name in REPEATING_EXPORTS else typed


def loaded(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows a load of ``name`` keeps, computed lazily from the Parquet export; filters reach the scan."""
    raw = read_export(spark, source_dir, name)
    rows = conform(remove_junk(raw) if name == "food" else raw, EXPORTS[name]).rows
    return without_copies(rows, rows.columns[0]) if name in REPEATING_EXPORTS else rows


def load_export(raw: DataFrame, name: str, out_path: str) -> LoadResult:
    """Load one export: type it, write rows and rejects, and report the counts.

    ``warns`` counts source rows not loaded: rejects, the junk key and repeated
    fact rows beyond the first.
    """
    started = time.monotonic()
    source = Observation(f"source_{name}")
    counted = raw.observe(source, F.count(F.lit(1)).alias("source_rows"))
    result = write_conformed(conform_export(name, counted), out_path, source)
    m = result.metrics
    m["warns"] = m["source_rows"] - m["rows_loaded"]
    m["seconds"] = time.monotonic() - started
    return result


def load_csv_export(spark: SparkSession, csv_path: str, name: str, out_path: str, bind: str = "position") -> LoadResult:
    """Read a CSV export and load it (see :func:`load_export`)."""
    return load_export(read_export_csv(spark, csv_path, name, bind), name, out_path)


#: The column of each text export that holds free text, line breaks included.
FREE_TEXT = {"food": "description", "nutrient": "name", "branded_food": "ingredients", "food_nutrient": "footnote"}


def load_free_text_exports(spark: SparkSession, csv_paths: Mapping[str, str], out_path: str) -> DataFrame:
    """Load CSV exports and account for every record, line break and character; one row per table.

    Removed rows are the junk food and repeated facts; rejected ones are stored with their reasons.
    """
    found = None
    for name, path in csv_paths.items():
        result = load_csv_export(spark, path, name, f"{out_path}/{name}")
        m, text = result.metrics, F.col(FREE_TEXT[name])
        row = result.rows.agg(
            F.lit(name).alias("table_name"),
            F.lit(m["source_rows"]).cast("bigint").alias("source_cnt"),
            F.count(F.lit(1)).alias("loaded_cnt"),
            F.lit(m["source_rows"] - m["rows_loaded"] - m["rows_rejected"]).cast("bigint").alias("removed_cnt"),
            F.lit(m["rows_rejected"]).cast("bigint").alias("rejected_cnt"),
            F.count_if(text.contains("\n")).alias("lf_cnt"),
            F.count_if(text.contains("\r")).alias("cr_cnt"),
            F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("bigint").alias("text_length"),
        )
        found = row if found is None else found.unionByName(row)
    return found
