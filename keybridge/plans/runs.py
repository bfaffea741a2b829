"""Jobs that write: staging, dimension extension, integration, quarantine, reruns,
cascades, load repair and the full pipeline.

Every run writes to a location of its own under the session's shared work
folder, so a failed or repeated run never leaves a half-changed table behind;
a published manifest marks a run as complete.  Inside a run the fact table is
partitioned by load batch, and a step replaces only its own batch.  Check
suites are collected (they are a handful of rows) and logged; key conflicts,
collisions and failed gates stop a job before its result is used.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keybridge.functions import iso_date
from keybridge.operators.checks import CheckFailed, require
from keybridge.operators.conform import typed_columns
from keybridge.plans import integrate, loads, quality, recovery, staging
from keybridge.plans.warehouse import WAREHOUSE_SQL
from keybridge.plans.food_specs import (
    EXPORTS,
    FACT_COLUMNS,
    FOOD,
    FOOD_NUTRIENT,
    LOAD_ORDER,
    NUTRIENT,
    TMP_FLAVDESC_DDL,
    TMP_FLAVVAL_DDL,
    TMP_MAINFOODDESC_DDL,
    UNMATCHED_DDL,
    WAREHOUSE_TABLES,
)
from keybridge.session import new_run_dir, path_exists, paths_like, remove_made, touch, work_dir
from keybridge.sources.csv import write_csv
from keybridge.sources.tables import loaded_rows, read_table

log = logging.getLogger("keybridge")

_STAGED_DDL = {"tmp_flavdesc": TMP_FLAVDESC_DDL, "tmp_mainfooddesc": TMP_MAINFOODDESC_DDL, "tmp_flavval": TMP_FLAVVAL_DDL}
_STAGERS = {
    "tmp_flavdesc": staging.stage_flavdesc,
    "tmp_mainfooddesc": staging.stage_mainfooddesc,
    "tmp_flavval": staging.stage_flavval,
}


def _report(title: str, suite: DataFrame, gate: tuple[str, ...] = ()) -> list:
    """Collect and log a check suite (a handful of rows); raise if a gating check failed."""
    rows = require(suite, list(gate)) if gate else suite.collect()
    log.info("%s: %s", title, [r.asDict() for r in rows])
    return rows


# Checks that must pass before a step's result is used: id integrity of the
# append, flags of the appended rows, and the two forms of the unmatched set.
POST_INSERT_GATE = ("row_delta", "min_new_id", "max_new_id", "unflagged")
CONSERVATION_GATE = ("audit_before", "anti_join_agree")
EXTENSION_GATE = ("key_conflicts", "size_after", "flagged_after", "staged_found", "staged_missing")




@dataclass
class StepResult:
    table: str
    path: str
    rows: DataFrame
    metrics: dict = field(default_factory=dict)


# ------------------------------------------------------------------ staging


def stage_sheet(sheet_rows: DataFrame, table: str, out_dir: str, csv_by_file: bool = False) -> StepResult:
    """Stage one sheet: typed table (replacing an earlier staging) and a quoted CSV copy.

    ``warns`` counts sheet rows not staged (all-empty rows).
    """
    started = time.monotonic()
    spark = sheet_rows.sparkSession
    path = f"{out_dir}/{table}"
    # Decoding a workbook is Python work done once: the decoded rows are checkpointed,
    # so counting and the sampling behind id assignment read them instead of the file.
    work_dir(spark)
    sheet_rows = sheet_rows.checkpoint(eager=True)
    staged = _STAGERS[table](sheet_rows) if table != "tmp_flavval" else staging.stage_flavval(sheet_rows, keep_source=csv_by_file)
    staged.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    text = stored.select(*[iso_date(c).alias(c) if t == "date" else F.col(c) for c, t in stored.dtypes])
    if csv_by_file:
        text.write.mode("overwrite").partitionBy("source_file").option("header", True).option("quoteAll", True) \
            .option("escape", '"').option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(f"{path}_csv")
    else:
        write_csv(text, f"{path}_csv")
    staged_rows = stored.count()
    sheet_count = sheet_rows.count()
    metrics = {"rows_loaded": staged_rows, "warns": sheet_count - staged_rows, "seconds": time.monotonic() - started}
    log.info("staged %s: %s", table, metrics)
    return StepResult(table, path, stored, metrics)


# ------------------------------------------------------------------ dimension


def extend_dimension_step(nutrient: DataFrame, staged_desc: DataFrame, out_dir: str) -> StepResult:
    """Check key conflicts, write the extended dimension, and report checks before and after."""
    spark = nutrient.sparkSession
    after = integrate.extend_dimension(nutrient, staged_desc)  # raises on a conflict, before writing
    path = f"{out_dir}/nutrient"
    after.write.mode("overwrite").parquet(path)
    stored = read_table(spark, path, NUTRIENT.ddl())
    checks = _report("dimension extension checks", quality.dimension_extension_checks(nutrient, staged_desc, stored),
                     EXTENSION_GATE)
    return StepResult("nutrient", path, stored, {"checks": checks})


# ------------------------------------------------------------------ facts


# The fact table is partitioned by load batch: the loaded export in one partition,
# the workbook rows in another, so replacing a batch rewrites only its partition.
BATCH = "batch"
LOADED_BATCH = "loaded"
FLAVONOID_BATCH = "flavonoid"
FACT_DDL = f"{FOOD_NUTRIENT.ddl()}, {BATCH} string"


def write_fact_batch(rows: DataFrame, fact_path: str, batch: str) -> None:
    """Replace one batch partition of the fact table with ``rows``; other batches are untouched.

    Rows are sorted by (fdc_id, nutrient_id) inside each file, so the Parquet
    row-group statistics let a lookup of one food skip most of the data.
    """
    (
        rows.select(*FACT_COLUMNS)
        .sortWithinPartitions("fdc_id", "nutrient_id")
        .write.mode("overwrite")
        .parquet(f"{fact_path}/{BATCH}={batch}")  # the partition's own folder: an empty batch replaces it too
    )


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact table with its batch column."""
    return read_table(spark, fact_path, FACT_DDL)


def integrate_step(fact_path: str, values: DataFrame, bridge: DataFrame, food: DataFrame, dim: DataFrame) -> StepResult:
    """Pre-checks, write translated facts with new ids as the workbook batch, post-checks.

    The workbook batch is replaced, never added to, so running the step again
    (a rerun, or a retry after a failure) leaves one batch and no duplicates.
    New ids start above the highest id of the other batches.  Matches without a
    compound are written beside the fact table, with the reason.
    """
    spark = values.sparkSession
    base = read_fact(spark, fact_path).where(F.col(BATCH) != FLAVONOID_BATCH).select(*FACT_COLUMNS)
    before = base.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max("id"), F.lit(0)).alias("offset")).first()
    _report("pre-insert checks", quality.pre_insert_checks(values, bridge, base, food, dim))
    write_fact_batch(integrate.integrate_facts(base, values, bridge, before.offset), fact_path, FLAVONOID_BATCH)
    aside = Observation("set_aside")
    integrate.set_aside(values, bridge).observe(aside, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(f"{fact_path}_set_aside")
    stored = read_fact(spark, fact_path)
    checks = _report("post-insert checks",
                     quality.post_insert_checks(base, stored.select(*FACT_COLUMNS), before.offset, food, dim), POST_INSERT_GATE)
    inserted = int(next(c.observed for c in checks if c.check == "row_delta"))
    metrics = {"offset": before.offset, "inserted": inserted, "set_aside": int(aside.get["rows"]), "checks": checks}
    log.info("rows inserted into %s: %d, set aside: %d", fact_path, inserted, metrics["set_aside"])
    return StepResult("food_nutrient", fact_path, stored.where(F.col(BATCH) == FLAVONOID_BATCH).select(*FACT_COLUMNS), metrics)


def quarantine_step(values: DataFrame, bridge: DataFrame, out_dir: str, rebuild: bool = False) -> StepResult:
    """Write the audit table with staged rows that have no bridge entry.

    It must be empty beforehand, unless ``rebuild`` says that it is to be replaced.
    """
    spark = values.sparkSession
    path = f"{out_dir}/unmatched_flavonoid"
    audit_before = read_table(spark, path, UNMATCHED_DDL).count() if path_exists(spark, path) else 0
    if audit_before and not rebuild:
        raise integrate.KeyConflict(f"audit table {path} is not empty")
    integrate.quarantine(values, bridge).write.mode("overwrite").parquet(path)
    stored = read_table(spark, path, UNMATCHED_DDL)
    n = stored.count()
    log.info("rows quarantined: %d", n)
    return StepResult("unmatched_flavonoid", path, stored, {"quarantined": n, "audit_before": audit_before})


def rerun_integration(fact_path: str, out_dir: str, values: DataFrame, bridge: DataFrame, food: DataFrame,
                      dim: DataFrame) -> StepResult:
    """Integrate again without duplicates: the earlier workbook batch is replaced, and the audit table rebuilt.

    Rows of other batches stay, whatever their nutrient.  ``same_counts`` in the
    metrics tells whether fact and audit have as many rows as before, as they
    must when the inputs are the same.
    """
    spark = values.sparkSession

    def counts() -> tuple[int, int]:
        return read_fact(spark, fact_path).count(), read_table(spark, f"{out_dir}/unmatched_flavonoid", UNMATCHED_DDL).count()

    earlier = counts()
    step = integrate_step(fact_path, values, bridge, food, dim)
    quarantine_step(values, bridge, out_dir, rebuild=True)
    later = counts()
    step.metrics["same_counts"] = earlier == later
    log.info("fact and audit rows: %s before the rerun, %s after it", earlier, later)
    return step


def relink_step(fact_path: str, audit_path: str, links: DataFrame, legacy: DataFrame, out_dir: str) -> StepResult:
    """Append audit rows whose food code leads to a food by its legacy number, and take them out of the audit table.

    The rows are a batch of the fact table named after ``out_dir``, which a
    retry replaces.  The audit table without them is written to ``out_dir``; a
    later run that starts from it appends nothing.
    """
    spark = links.sparkSession
    batch = f"relinked-{out_dir.rstrip('/').rsplit('/', 1)[1]}"
    audit = read_table(spark, audit_path, UNMATCHED_DDL)
    pairs = recovery.foods_by_code(links, legacy)
    offset = integrate.fact_offset(read_fact(spark, fact_path).where(F.col(BATCH) != batch))
    write_fact_batch(recovery.relinked_facts(audit, pairs, offset), fact_path, batch)
    rows = read_fact(spark, fact_path).where(F.col(BATCH) == batch).select(*FACT_COLUMNS)
    path = f"{out_dir}/unmatched_flavonoid"
    recovery.still_unmatched(audit, pairs).write.mode("overwrite").parquet(path)
    metrics = {"inserted": rows.count(), "left": read_table(spark, path, UNMATCHED_DDL).count(), "audit": path}
    log.info("relinked: %s", metrics)
    return StepResult("food_nutrient", fact_path, rows, metrics)


# ------------------------------------------------------------------ maintenance


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        out[name] = spark.read.parquet(f"{out_dir}/{name}")
    return out


def cascade_delete_step(tables: dict[str, DataFrame], cond, out_dir: str) -> DataFrame:
    """Delete foods matching ``cond`` and every child row referring to them; all five tables rewritten."""
    spark = tables["food"].sparkSession
    children = {n: df for n, df in tables.items() if n != "food"}
    kept_food, kept_children = integrate.cascade_delete(tables["food"], children, "fdc_id", cond)
    written = write_tables({"food": kept_food, **kept_children}, out_dir)
    parts = [
        spark.range(1).select(
            F.lit(name).alias("table_name"),
            written[name].select(F.count(F.lit(1))).scalar().cast("bigint").alias("row_cnt"),
            (tables[name].select(F.count(F.lit(1))).scalar() - written[name].select(F.count(F.lit(1))).scalar())
            .cast("bigint").alias("deleted_cnt"),
        )
        for name in ("food", "survey_fndds_food", "sr_legacy_food", "branded_food", "food_nutrient")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_update_step(tables: dict[str, DataFrame], key_map: DataFrame, out_dir: str) -> DataFrame:
    """Change food keys by ``key_map`` (old_key, new_key) in food and every child; collisions fail first."""
    spark = tables["food"].sparkSession
    children = {n: df for n, df in tables.items() if n != "food"}
    remapped = integrate.cascade_update(tables["food"], children, "fdc_id", key_map)
    remapped["food"] = remapped.pop("__parent__")
    counts = {name: Observation(f"rekey_{name}") for name in remapped}
    write_tables({
        name: df.observe(counts[name], F.count(F.lit(1)).alias("rows"), F.count_if("_kb_changed").alias("changed")).drop("_kb_changed")
        for name, df in remapped.items()
    }, out_dir)
    found = [
        (name, int(counts[name].get["rows"]), int(counts[name].get["changed"]))
        for name in ("food", "survey_fndds_food", "sr_legacy_food", "branded_food", "food_nutrient")
    ]
    return spark.createDataFrame(found, "table_name string, row_cnt bigint, changed_cnt bigint")


def typed_food(raw: DataFrame) -> DataFrame:
    """Food rows typed as the load types them, without width or reject rules."""
    return raw.select(*typed_columns(FOOD))


def repair_food_step(partial_raw: DataFrame, source_raw: DataFrame, out_dir: str) -> StepResult:
    """Add source rows whose key a partial load missed, remove the junk key, write the result."""
    partial, source = typed_food(partial_raw), typed_food(source_raw)
    missing = source.join(partial.select("fdc_id"), "fdc_id", "left_anti")
    repaired = integrate.delete_where(partial.unionByName(missing), F.col("fdc_id") == 0)
    path = f"{out_dir}/food"
    repaired.write.mode("overwrite").parquet(path)
    stored = partial.sparkSession.read.parquet(path)
    added = missing.count()
    removed = partial.unionByName(missing).where(F.col("fdc_id") == 0).count()
    log.info("repaired food load: %d rows added, %d junk rows removed", added, removed)
    return StepResult("food", path, stored, {"added": added, "removed": removed})


# ------------------------------------------------------------------ the whole pipeline


def load_step(spark: SparkSession, source_dir: str, name: str, out_dir: str):
    return loads.load_export(loads.read_export(spark, source_dir, name), name, f"{out_dir}/{name}")


def load_and_stage(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, dict]:
    """Run the six loads (parents first) and the three staging jobs; return each job's metrics."""
    metrics = {}
    for name in LOAD_ORDER:
        metrics[name] = load_step(spark, source_dir, name, out_dir).metrics
    for sheet, table in (("flavdesc", "tmp_flavdesc"), ("mainfooddesc", "tmp_mainfooddesc"), ("flavval", "tmp_flavval")):
        cells = staging.cells_from_table(loads.read_export(spark, source_dir, sheet))
        metrics[table] = stage_sheet(cells, table, out_dir).metrics
    return metrics


class Progress:
    """What is finished in a run's folder, and in which attempt: a marker file for each piece of work."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark, self.folder = spark, f"{run_dir}/attempts"
        earlier = paths_like(spark, f"{self.folder}/*")
        self.attempt = 1 + max((int(path.rsplit("/", 1)[1]) for path in earlier), default=0)
        touch(spark, f"{self.folder}/{self.attempt}/started")

    def finished_in(self, work: str) -> int | None:
        """The attempt that finished this work."""
        found = paths_like(self.spark, f"{self.folder}/*/{work}")
        return int(found[0].rsplit("/", 2)[1]) if found else None

    def once(self, work: str, do: Callable[[], object]) -> None:
        """Do the work unless an earlier attempt finished it."""
        if self.finished_in(work) is None:
            do()
            touch(self.spark, f"{self.folder}/{self.attempt}/{work}")


_SHEETS = {"flavdesc": "tmp_flavdesc", "mainfooddesc": "tmp_mainfooddesc", "flavval": "tmp_flavval"}

# The work that last changes each table of a run.
_LAST_CHANGE = (
    {name: f"load_{name}" for name in LOAD_ORDER}
    | {table: f"stage_{table}" for table in _SHEETS.values()}
    | {"nutrient": "extend", "food_nutrient": "integrate", "unmatched_flavonoid": "quarantine"}
)


def run_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The ten final tables of a run, read from its folder."""
    tables = f"{run_dir}/tables"
    return {
        **{n: loaded_rows(spark, f"{run_dir}/loads/{n}", EXPORTS[n]) for n in LOAD_ORDER},
        **{t: read_table(spark, f"{tables}/{t}", ddl) for t, ddl in _STAGED_DDL.items()},
        "nutrient": read_table(spark, f"{tables}/nutrient", NUTRIENT.ddl()),
        "food_nutrient": read_fact(spark, f"{tables}/food_nutrient").select(*FACT_COLUMNS),
        "unmatched_flavonoid": read_table(spark, f"{tables}/unmatched_flavonoid", UNMATCHED_DDL),
    }


def run_pipeline(spark: SparkSession, source_dir: str, run_dir: str | None = None, steps: int | None = None) -> DataFrame:
    """Load, stage, extend, integrate and publish; return every table's row count.

    Work already finished in ``run_dir`` (a restart after a stop) is not
    repeated; the run is published by writing its manifest last.  ``steps``
    limits how many unfinished steps this call does; a run that it leaves
    unfinished is not published, and no counts are returned.
    """
    run_dir = run_dir or new_run_dir(spark, "warehouse")
    tables = f"{run_dir}/tables"
    progress = Progress(spark, run_dir)

    def loaded(name: str) -> DataFrame:
        return loaded_rows(spark, f"{run_dir}/loads/{name}", EXPORTS[name])

    def staged(name: str) -> DataFrame:
        return read_table(spark, f"{tables}/{name}", _STAGED_DDL[name])

    def load() -> None:
        for name in LOAD_ORDER:
            progress.once(f"load_{name}", lambda: load_step(spark, source_dir, name, f"{run_dir}/loads"))

    def stage() -> None:
        for sheet, table in _SHEETS.items():
            cells = staging.cells_from_table(loads.read_export(spark, source_dir, sheet))
            progress.once(f"stage_{table}", lambda: stage_sheet(cells, table, tables))

    def extend() -> None:
        progress.once("extend", lambda: extend_dimension_step(loaded("nutrient"), staged("tmp_flavdesc"), tables))

    def append() -> None:
        # Each batch partition is replaced on every attempt, so a retry leaves one copy.
        fact_path = f"{tables}/food_nutrient"
        write_fact_batch(loaded("food_nutrient"), fact_path, LOADED_BATCH)
        dim = read_table(spark, f"{tables}/nutrient", NUTRIENT.ddl())
        integrate_step(fact_path, staged("tmp_flavval"), loaded("survey_fndds_food"), loaded("food"), dim)

    def publish() -> None:
        progress.once("quarantine", lambda: quarantine_step(staged("tmp_flavval"), loaded("survey_fndds_food"), tables, rebuild=True))
        final = run_tables(spark, run_dir)
        _report("conservation", quality.conservation_check(
            final["tmp_flavval"], final["survey_fndds_food"], final["food_nutrient"], final["nutrient"],
            final["unmatched_flavonoid"]), CONSERVATION_GATE)
        counts = {name: final[name].count() for name in WAREHOUSE_TABLES}
        spark.createDataFrame([(json.dumps({"tables": tables, "row_counts": counts}),)], "manifest string") \
            .coalesce(1).write.mode("overwrite").text(f"{run_dir}/_published")

    work = {"loads": load, "staging": stage, "extend": extend, "integrate": append, "publish": publish}
    left = [name for name in work if progress.finished_in(name) is None]
    for name in left[:steps]:
        progress.once(name, work[name])
    counts = {}
    if progress.finished_in("publish"):
        counts = json.loads(spark.read.text(f"{run_dir}/_published").first()[0])["row_counts"]
    return spark.createDataFrame([*counts.items()], "table_name string, row_cnt bigint")


def run_history(spark: SparkSession, run_dir: str) -> DataFrame:
    """Each table of a finished run: its rows, its highest key, and the attempt that last changed it."""
    progress = Progress(spark, run_dir)
    found = None
    for name, table in run_tables(spark, run_dir).items():
        row = table.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_cnt"), F.max(table.columns[0]).alias("max_key"),
            F.lit(progress.finished_in(_LAST_CHANGE[name])).cast("int").alias("attempt"),
        )
        found = row if found is None else found.unionByName(row)
    return found


def archive_staged_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrate, then move the staged workbook tables to an archive; where each table is, and its rows there.

    A staged table is removed only once its archived copy has proved equal.  Every call makes a run of its own, so
    one that is stopped leaves nothing half moved for the next.
    """
    run_dir, archive = new_run_dir(spark, "warehouse"), new_run_dir(spark, "archive")
    run_pipeline(spark, source_dir, run_dir)
    tables = run_tables(spark, run_dir)
    for name, ddl in _STAGED_DDL.items():
        tables[name].write.parquet(f"{archive}/{name}")
        copy = read_table(spark, f"{archive}/{name}", ddl)
        if tables[name].exceptAll(copy).head(1) or copy.exceptAll(tables[name]).head(1):
            raise CheckFailed(f"the archived copy of {name} differs from the staged table")
        tables[name] = copy
    for name in _STAGED_DDL:
        remove_made(spark, f"{run_dir}/tables/{name}")
        remove_made(spark, f"{run_dir}/tables/{name}_csv")
    remove_made(spark, f"{run_dir}/attempts")
    found = None
    for name in WAREHOUSE_TABLES:
        place = "archive" if name in _STAGED_DDL else "warehouse"
        row = tables[name].agg(F.lit(name).alias("table_name"), F.lit(place).alias("location"), F.count(F.lit(1)).alias("row_cnt"))
        found = row if found is None else found.unionByName(row)
    return found


# Reference SQL (DuckDB, over the raw tables) for deleting the foods of one data_type
# with everything that refers to them; the tests compare cascade_delete_step with it.
CASCADE_DELETE_FOODS_SQL = WAREHOUSE_SQL + """
, gone AS (SELECT fdc_id FROM food_l WHERE data_type = 'experimental_food'),
sr_l AS (SELECT fdc_id FROM sr_legacy_food WHERE fdc_id IS NOT NULL AND ndb_number IS NOT NULL),
t AS (
  SELECT 'food' AS table_name, (SELECT count(*) FROM food_l) AS total,
         (SELECT count(*) FROM food_l WHERE fdc_id IN (SELECT fdc_id FROM gone)) AS deleted
  UNION ALL SELECT 'survey_fndds_food', (SELECT count(*) FROM bridge_l),
         (SELECT count(*) FROM bridge_l WHERE fdc_id IN (SELECT fdc_id FROM gone))
  UNION ALL SELECT 'sr_legacy_food', (SELECT count(*) FROM sr_l),
         (SELECT count(*) FROM sr_l WHERE fdc_id IN (SELECT fdc_id FROM gone))
  UNION ALL SELECT 'branded_food', (SELECT count(*) FROM branded_l),
         (SELECT count(*) FROM branded_l WHERE fdc_id IN (SELECT fdc_id FROM gone))
  UNION ALL SELECT 'food_nutrient', (SELECT count(*) FROM fact_l),
         (SELECT count(*) FROM fact_l WHERE fdc_id IN (SELECT fdc_id FROM gone))
)
SELECT table_name, CAST(total - deleted AS BIGINT) AS row_cnt, CAST(deleted AS BIGINT) AS deleted_cnt FROM t
"""

EXTEND_NUTRIENT_DIMENSION_SQL = WAREHOUSE_SQL + """
SELECT id, name, unit_name, nutrient_nbr, "rank", CAST(is_flavonoid AS INTEGER) AS is_flavonoid, flavonoid_class
FROM nutrient_l
UNION ALL
SELECT nutrient_code, flavonoid_description, coalesce(unit, 'mg'), CAST(NULL AS DECIMAL(6,1)), CAST(NULL AS DECIMAL(8,2)),
       1, flavonoid_class
FROM desc_s
"""
