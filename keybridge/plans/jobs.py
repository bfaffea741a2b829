"""Runnable jobs: each takes a Spark session and the folder of raw exports and sheets.

``source_dir`` holds ``<name>.parquet`` for food, nutrient, survey_fndds_food,
sr_legacy_food, branded_food, food_nutrient (exports as text) and flavdesc,
mainfooddesc, flavval (workbook sheets as cells).  Each job returns a
DataFrame; jobs that write tables write them under the session's shared work
folder (``spark.checkpoint.dir``), in a new location per run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keybridge.operators import profile
from keybridge.operators.checks import CheckFailed
from keybridge.operators.reconcile import differences
from keybridge.plans import integrate, labels, loads, quality, recovery, releases, reports, runs, staging, statistics
from keybridge.plans.food_specs import LOAD_ORDER, WAREHOUSE_TABLES
from keybridge.plans.warehouse import Warehouse
from keybridge.session import new_run_dir, work_dir
from keybridge.sources.tables import write_bucketed

log = logging.getLogger("keybridge")


# ------------------------------------------------------------------ reports

def top_foods_by_nutrient(spark: SparkSession, source_dir: str, nutrient_id: int = 710, k: int = 5) -> DataFrame:
    """The foods richest in one nutrient (compound 710 by default) after integration."""
    w = Warehouse(spark, source_dir)
    return reports.top_foods_by_nutrient(w.measurements, w.food, nutrient_id, k)


def match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged, matched and unmatched workbook rows with both percentages."""
    w = Warehouse(spark, source_dir)
    return reports.match_rate(w.values, w.measurements, w.dimension, w.unmatched_rows)


def class_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flavonoid class: integrated measurements and their mean, minimum and maximum."""
    w = Warehouse(spark, source_dir)
    return reports.class_statistics(w.measurements, w.dimension)


def food_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food: ordinary, flavonoid and all rows of the integrated fact."""
    w = Warehouse(spark, source_dir)
    return reports.food_summary(w.measurements, w.food, w.dimension)


def food_top_nutrients(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Per food: its fifteen largest ordinary nutrient amounts."""
    w = Warehouse(spark, source_dir)
    return reports.food_top_nutrients(w.measurements, w.dimension, k)


def food_flavonoids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food: all its integrated flavonoid rows, richest first."""
    w = Warehouse(spark, source_dir)
    return reports.food_flavonoids(w.measurements, w.dimension)


def food_full_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food: ordinary and flavonoid rows together, flagged."""
    w = Warehouse(spark, source_dir)
    return reports.food_full_profile(w.measurements, w.dimension)


def top_foods_per_nutrient(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per nutrient and compound: the five foods with the largest amounts."""
    w = Warehouse(spark, source_dir)
    return reports.top_foods_per_nutrient(w.measurements, w.food, w.dimension, k)


def nutrient_amount_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nutrient: measurements, NULLs, mean, minimum and maximum over the integrated fact."""
    w = Warehouse(spark, source_dir)
    return reports.nutrient_amount_stats(w.measurements, w.dimension)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the ten tables of the integrated warehouse."""
    w = Warehouse(spark, source_dir)
    # Counting needs no new ids, so the staged, appended and audit rows are taken unnumbered.
    tables = {
        "food": w.food, "nutrient": w.dimension, "survey_fndds_food": w.survey_fndds_food,
        "sr_legacy_food": w.sr_legacy_food, "branded_food": w.branded_food, "food_nutrient": w.measurements,
        "tmp_flavdesc": w.tmp_flavdesc, "tmp_mainfooddesc": w.tmp_mainfooddesc, "tmp_flavval": w.values,
        "unmatched_flavonoid": w.unmatched_rows,
    }
    return reports.row_counts({name: tables[name] for name in WAREHOUSE_TABLES})


# ------------------------------------------------------------------ profiles and audits

def data_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foods per data_type in the loaded food table, largest first."""
    return quality.data_type_distribution(Warehouse(spark, source_dir).food)


def data_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foods per data_type with their percentage of all foods."""
    return quality.data_type_share(Warehouse(spark, source_dir).food)


def distinct_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts of the key and class columns the checks rely on."""
    w = Warehouse(spark, source_dir)
    return quality.distinct_value_counts({
        ("food", "data_type"): w.raw("food"),
        ("food", "food_category_id"): w.raw("food"),
        ("food_nutrient", "fdc_id"): w.raw("food_nutrient"),
        ("food_nutrient", "nutrient_id"): w.raw("food_nutrient"),
        ("survey_fndds_food", "food_code"): w.raw("survey_fndds_food"),
        ("flavval", "food_code"): w.raw("flavval"),
        ("branded_food", "brand_owner"): w.raw("branded_food"),
        ("flavdesc", "flavonoid_class"): w.tmp_flavdesc,
    })


def amount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL and zero amounts, extremes and mean of the loaded fact amount."""
    return quality.amount_summary(Warehouse(spark, source_dir).fact)


def fact_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs of the ten optional columns of the loaded fact, in one scan."""
    return quality.fact_null_profile(Warehouse(spark, source_dir).fact)


def duplicate_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(food, nutrient) pairs that occur under more than one fact id in the raw export."""
    return quality.duplicate_fact_keys(Warehouse(spark, source_dir).raw("food_nutrient"))


def repeated_fact_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact ids on more than one row of the raw export."""
    return quality.repeated_fact_ids(Warehouse(spark, source_dir).raw("food_nutrient"))


def duplicate_flavval_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged (food_code, compound) pairs on more than one row."""
    w = Warehouse(spark, source_dir)
    return quality.duplicate_flavval_pairs(staging.flavval_values(w.sheet("flavval")))


def max_fact_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest fact id in use: the offset for new ids."""
    return quality.max_fact_id(Warehouse(spark, source_dir).raw("food_nutrient"))


def shared_food_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook dictionary codes the bridge also knows."""
    w = Warehouse(spark, source_dir)
    return quality.shared_food_codes(w.raw("mainfooddesc"), w.raw("survey_fndds_food"))


def retired_food_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbook dictionary codes missing from the bridge."""
    w = Warehouse(spark, source_dir)
    values = staging.flavval_values(w.sheet("flavval"))
    return quality.retired_food_codes(w.tmp_mainfooddesc, values, w.raw("survey_fndds_food"))


def new_bridge_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge codes the workbook dictionary does not know."""
    w = Warehouse(spark, source_dir)
    return quality.new_bridge_codes(w.raw("survey_fndds_food"), w.raw("mainfooddesc"))


def _raw_exports(w: Warehouse) -> dict[str, DataFrame]:
    return {name: w.raw(name) for name in LOAD_ORDER}


def _loaded_exports(w: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(w, name if name != "food_nutrient" else "fact") for name in LOAD_ORDER}


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded rows per export against its source records."""
    w = Warehouse(spark, source_dir)
    return quality.reconcile_row_counts(_raw_exports(w), _loaded_exports(w))


def fk_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts of the five foreign keys, in one row."""
    return quality.fk_orphan_audit(_raw_exports(Warehouse(spark, source_dir)))


def fk_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every orphan child row with the broken key."""
    return quality.fk_orphan_rows(_raw_exports(Warehouse(spark, source_dir)))


def subtype_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foods of each subtype against the size of its subtype table."""
    w = Warehouse(spark, source_dir)
    food = loads.remove_junk(w.raw("food"))
    return quality.subtype_consistency(
        food, {n: w.raw(n) for n in ("survey_fndds_food", "sr_legacy_food", "branded_food")}
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the raw branded export: blanks, longest text, numeric range, other text."""
    return profile.column_profile(Warehouse(spark, source_dir).raw("branded_food"))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the raw fact export: exact blanks and estimated distinct values."""
    return profile.approx_column_profile(Warehouse(spark, source_dir).raw("food_nutrient"))


def branded_date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branded date column: blank, ISO, other accepted format and unparseable values."""
    return quality.branded_date_parse_audit(Warehouse(spark, source_dir).raw("branded_food"))


def conform_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food and branded food rows that break their table spec, with every violated rule."""
    w = Warehouse(spark, source_dir)
    rejected = {
        name: loads.conform_export(name, w.raw(name)).rejects for name in ("food", "branded_food")
    }
    return quality.conform_rejects(rejected)


def core_load_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, orphans, fact NULLs and the food type distribution of the six loads."""
    w = Warehouse(spark, source_dir)
    return quality.core_load_verification(_loaded_exports(w), _raw_exports(w))


def description_collation_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food descriptions equal ignoring case, accents and trailing spaces, spelled differently."""
    return quality.description_collation_groups(Warehouse(spark, source_dir).food)


# ------------------------------------------------------------------ integration checks

def dimension_extension_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nutrient dimension before and after adding the staged compounds."""
    w = Warehouse(spark, source_dir)
    after = integrate.extend_dimension(w.nutrient, w.tmp_flavdesc, check=False)
    return quality.dimension_extension_checks(w.nutrient, w.tmp_flavdesc, after)


def staging_cross_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged workbook against the dimension, the bridge and its dictionary."""
    w = Warehouse(spark, source_dir)
    values = staging.flavval_values(w.sheet("flavval"))
    return quality.staging_cross_checks(values, w.tmp_flavdesc, w.tmp_mainfooddesc, w.raw("survey_fndds_food"), w.nutrient)


def pre_insert_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run of the flavonoid append."""
    w = Warehouse(spark, source_dir)
    values = w.values.withColumn("id", F.lit(None).cast("bigint"))
    return quality.pre_insert_checks(values, w.survey_fndds_food, w.fact, w.food, w.dimension)


def post_insert_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the fact after the flavonoid append."""
    w = Warehouse(spark, source_dir)
    return quality.post_insert_checks(w.fact, w.fact_all, w.offset, w.food, w.dimension)


def conservation_check(spark: SparkSession, source_dir: str, audit_before: DataFrame | None = None) -> DataFrame:
    """No workbook measurement lost or doubled by the integration.

    ``audit_before`` is the audit table as it was before the quarantine, if there was one.
    """
    w = Warehouse(spark, source_dir)
    return quality.conservation_check(w.values, w.survey_fndds_food, w.measurements, w.dimension, w.unmatched_rows, audit_before)


def total_equals_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food: the stored flavonoid total against the exact sum of its components."""
    w = Warehouse(spark, source_dir)
    values = w.values.withColumn("id", F.lit(None).cast("bigint"))
    return quality.total_equals_components(integrate.candidates(values, w.survey_fndds_food), w.tmp_flavdesc)


def _audit_rows(w: Warehouse) -> DataFrame:
    return w.unmatched_rows


def unmatched_by_nutrient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined workbook rows by reason and compound."""
    return quality.unmatched_by_nutrient(_audit_rows(Warehouse(spark, source_dir)))


def unmatched_code_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows by leading food-code digits, checked as full grids."""
    return quality.unmatched_code_prefixes(_audit_rows(Warehouse(spark, source_dir)))


def unmatched_top_food_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten food codes with the most quarantined rows."""
    w = Warehouse(spark, source_dir)
    return quality.unmatched_top_food_codes(_audit_rows(w), w.tmp_mainfooddesc)


def recovery_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched codes each text strategy could recover; nothing is remapped."""
    w = Warehouse(spark, source_dir)
    return quality.recovery_analysis(_audit_rows(w), w.tmp_mainfooddesc, w.food)


def recovery_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate (unmatched code, food) pairs whose descriptions match as text."""
    w = Warehouse(spark, source_dir)
    return quality.recovery_candidates(_audit_rows(w), w.tmp_mainfooddesc, w.food)


# ------------------------------------------------------------------ jobs that write tables

def extend_nutrient_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the staged compounds to the nutrient dimension; a key conflict fails the job."""
    w = Warehouse(spark, source_dir)
    return runs.extend_dimension_step(w.nutrient, w.tmp_flavdesc, new_run_dir(spark, "dimension")).rows


def _fact_table(w: Warehouse, out_dir: str) -> str:
    """Write the loaded fact as the fact table's first batch; returns its path."""
    path = f"{out_dir}/food_nutrient"
    runs.write_fact_batch(w.fact, path, runs.LOADED_BATCH)
    return path


def integrate_flavonoid_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append translated workbook measurements to the fact table; return the appended rows."""
    w = Warehouse(spark, source_dir)
    out = new_run_dir(spark, "integrate")
    dim = runs.extend_dimension_step(w.nutrient, w.tmp_flavdesc, out).rows
    return runs.integrate_step(_fact_table(w, out), w.tmp_flavval, w.survey_fndds_food, w.food, dim).rows


def quarantine_unmatched_flavonoids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write staged measurements without a bridge entry to the audit table, with a reason."""
    w = Warehouse(spark, source_dir)
    return runs.quarantine_step(w.tmp_flavval, w.survey_fndds_food, new_run_dir(spark, "quarantine")).rows


def rerun_flavonoid_integration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrate twice; the second run replaces the batch of the first. Returns the rows that the second run appended."""
    w = Warehouse(spark, source_dir)
    out = new_run_dir(spark, "rerun")
    dim = runs.extend_dimension_step(w.nutrient, w.tmp_flavdesc, out).rows
    fact_path = _fact_table(w, out)
    runs.integrate_step(fact_path, w.tmp_flavval, w.survey_fndds_food, w.food, dim)
    runs.quarantine_step(w.tmp_flavval, w.survey_fndds_food, out)
    step = runs.rerun_integration(fact_path, out, w.tmp_flavval, w.survey_fndds_food, w.food, dim)
    if not step.metrics["same_counts"]:
        raise CheckFailed("the rerun left another number of fact or audit rows than the first run")
    return step.rows


def _loaded_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "food": w.food, "survey_fndds_food": w.survey_fndds_food, "sr_legacy_food": w.sr_legacy_food,
        "branded_food": w.branded_food, "food_nutrient": w.fact,
    }


def cascade_delete_foods(spark: SparkSession, source_dir: str, data_type: str = "experimental_food") -> DataFrame:
    """Delete the foods of one data_type and every subtype and fact row referring to them."""
    w = Warehouse(spark, source_dir)
    return runs.cascade_delete_step(_loaded_tables(w), F.col("data_type") == data_type, new_run_dir(spark, "delete"))


def update_food_keys(spark: SparkSession, source_dir: str, key_map: DataFrame) -> DataFrame:
    """Change food keys by ``key_map`` (old_key, new_key) and carry them into every child table."""
    w = Warehouse(spark, source_dir)
    return runs.cascade_update_step(_loaded_tables(w), key_map, new_run_dir(spark, "rekey"))


def repair_food_load(spark: SparkSession, source_dir: str, partial_raw: DataFrame) -> DataFrame:
    """Repair a partial food load from the source export; returns the repaired table."""
    w = Warehouse(spark, source_dir)
    return runs.repair_food_step(partial_raw, w.raw("food"), new_run_dir(spark, "repair")).rows


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written, rows set aside and elapsed time of each load and staging job."""
    metrics = runs.load_and_stage(spark, source_dir, new_run_dir(spark, "loads"))
    rows = [(t, int(m["rows_loaded"]), int(m["warns"]), float(m["seconds"])) for t, m in metrics.items()]
    return spark.createDataFrame(rows, "tbl string, rows_loaded bigint, warns bigint, seconds double")


def run_full_integration(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole pipeline; returns the final row count of each of the ten tables.

    Given the ``run_dir`` of a run that was stopped, it goes on after the last finished step.
    """
    return runs.run_pipeline(spark, source_dir, run_dir)


def integrate_in_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole pipeline, one step for each call, each going on where the last one stopped.

    Returns every table's rows and highest key, and the call that last changed it.
    """
    run_dir = new_run_dir(spark, "warehouse")
    while not runs.run_pipeline(spark, source_dir, run_dir, steps=1).head(1):
        pass
    return runs.run_history(spark, run_dir)


# ------------------------------------------------------------------ a second mapping

def unmatched_recovery_by_ndb_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched food codes by what their legacy numbers lead to; nothing is remapped."""
    w = Warehouse(spark, source_dir)
    return recovery.recoverable_codes(w.unmatched_rows, w.raw("food_code_link"), w.sr_legacy_food)


def reintegrate_unmatched_flavonoids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrate the workbook, then its unmatched rows by legacy number; returns the rows that the latter adds."""
    w = Warehouse(spark, source_dir)
    out = new_run_dir(spark, "relink")
    dim = runs.extend_dimension_step(w.nutrient, w.tmp_flavdesc, out).rows
    fact_path = _fact_table(w, out)
    runs.integrate_step(fact_path, w.tmp_flavval, w.survey_fndds_food, w.food, dim)
    audit = runs.quarantine_step(w.tmp_flavval, w.survey_fndds_food, out)
    return runs.relink_step(fact_path, audit.path, w.raw("food_code_link"), w.sr_legacy_food, new_run_dir(spark, "relinked")).rows


# ------------------------------------------------------------------ reports on foods, and the bucketed fact

def class_representative_foods(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per flavonoid class, the foods that hold most of it."""
    w = Warehouse(spark, source_dir)
    return reports.class_representative_foods(w.measurements, w.food, w.dimension, k)


def single_food_report(spark: SparkSession, source_dir: str, fdc_id: int | None = None) -> DataFrame:
    """One food's nutrients and flavonoids; by default those of the food richest in compound 710."""
    w = Warehouse(spark, source_dir)
    if fdc_id is None:
        richest = reports.top_foods_by_nutrient(w.measurements, w.food, k=1).first()
        fdc_id = richest and richest.fdc_id
    return reports.single_food_report(w.measurements, w.food, w.dimension, fdc_id)


def branded_serving_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branded foods' nutrient amounts per serving."""
    w = Warehouse(spark, source_dir)
    return reports.branded_serving_amounts(w.fact, w.branded_food, w.nutrient)


def food_nutrient_bucketed_export(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """The integrated fact, stored as table food_nutrient_by_food in buckets of whole foods."""
    w = Warehouse(spark, source_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{new_run_dir(spark, 'by-food')}/food_nutrient"
    return write_bucketed(w.fact_all, "food_nutrient_by_food", path, "fdc_id", buckets)


def apply_food_release(spark: SparkSession, source_dir: str, stored: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored food and fact tables up to the release in ``source_dir``; returns the log of changed rows."""
    w = Warehouse(spark, source_dir)
    release = {"food": w.food, "food_nutrient": w.fact}
    return releases.apply_releases(stored, release, {"food": "fdc_id", "food_nutrient": "id"}, new_run_dir(spark, "release"))[1]


# ------------------------------------------------------------------ statistics, similar descriptions, labels, clearing up

def nutrient_stats_by_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nutrient statistics of the integrated fact as they stood after each release of foods."""
    w = Warehouse(spark, source_dir)
    return statistics.release_statistics(w.measurements, w.food, new_run_dir(spark, "statistics"))


def nutrient_amount_outliers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Amounts of the integrated fact that lie far outside the usual range of their nutrient."""
    return statistics.amount_outliers(Warehouse(spark, source_dir).fact_all, k)


def similar_description_candidates(spark: SparkSession, source_dir: str, least: str = "0.6") -> DataFrame:
    """Unmatched food codes and foods whose descriptions share most of their words."""
    w = Warehouse(spark, source_dir)
    return recovery.similar_description_candidates(w.unmatched_rows, w.tmp_mainfooddesc, w.food, least)


def ingredient_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ingredient named on a branded food's label, with the number of foods that name it."""
    return labels.ingredient_index(Warehouse(spark, source_dir).branded_food)


def archive_staged_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole pipeline, then move the staged workbook tables to an archive."""
    return runs.archive_staged_tables(spark, source_dir)


def reconcile_fact(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact ids that differ between a source and the stored fact table; logs rows and differences of each kind."""
    work_dir(stored.sparkSession)
    found = differences(source, stored, "id").checkpoint()
    kinds = {r.difference: r["count"] for r in found.groupBy("difference").count().collect()}
    log.info("source rows: %d, stored rows: %d, differences: %s", source.count(), stored.count(), kinds)
    return found
