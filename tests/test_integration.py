"""Integration, quarantine, reruns and cascades on small tables built here and on the odd tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keybridge.plans import integrate, jobs, runs
from keybridge.plans.warehouse import Warehouse

VALS = "id long, food_code long, nutrient_code long, start_date date, end_date date, nutrient_value decimal(10,4)"


def test_integrate_and_quarantine_conserve_rows(spark):
    fact = spark.createDataFrame([(10, 1, 5, Decimal("1"))], "id long, fdc_id long, nutrient_id long, amount decimal(14,4)")
    staged = spark.createDataFrame(
        [(1, 100, 700, None, None, Decimal("2.5")), (2, 100, 701, None, None, None),
         (3, 200, 700, None, None, Decimal("0")), (4, 300, 700, None, None, Decimal("1")),
         (5, 300, 700, None, None, Decimal("1")), (6, None, 700, None, None, Decimal("1"))], VALS)
    bridge = spark.createDataFrame([(1000, 100), (2000, 200), (2001, 200)], "fdc_id long, food_code long")
    appended = integrate.integrate_facts(fact, staged, bridge)
    rows = appended.orderBy("id").select("id", "fdc_id", "nutrient_id", "amount").collect()
    # Ids follow (fdc_id, nutrient_id, staged id) after the highest id in use; fan-out doubles code 200.
    assert [tuple(r) for r in rows] == [
        (11, 1000, 700, Decimal("2.5000")), (12, 1000, 701, None), (13, 2000, 700, Decimal("0.0000")),
        (14, 2001, 700, Decimal("0.0000")),
    ]
    audit = integrate.quarantine(staged, bridge).orderBy("id").collect()
    assert [(r.id, r.food_code) for r in audit] == [(1, 300), (2, 300), (3, None)]
    assert audit[0].unmatch_reason == "No matching food_code in survey_fndds_food (version mismatch)"


def test_empty_fact_starts_ids_at_one(spark):
    fact = spark.createDataFrame([], "id long, fdc_id long, nutrient_id long, amount decimal(14,4)")
    staged = spark.createDataFrame([(1, 100, 700, None, None, Decimal("2.5"))], VALS)
    bridge = spark.createDataFrame([(1000, 100)], "fdc_id long, food_code long")
    assert integrate.integrate_facts(fact, staged, bridge).first().id == 1


def test_key_conflict_fails_extension(spark):
    dim = spark.createDataFrame([(700, "x", "mg", None, None, 0, None)],
                                "id long, name string, unit_name string, nutrient_nbr decimal(6,1), rank decimal(8,2), "
                                "is_flavonoid int, flavonoid_class string")
    staged = spark.createDataFrame([(700, "Total", None, "T", None, 1)],
                                   "nutrient_code long, flavonoid_description string, flavonoid_class string, "
                                   "tagname string, unit string, decimals int")
    with pytest.raises(integrate.KeyConflict):
        integrate.extend_dimension(dim, staged)


def test_rerun_gives_the_same_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    once = jobs.integrate_flavonoid_facts(spark, src)
    twice = jobs.rerun_flavonoid_integration(spark, src)
    assert once.count() == twice.count() > 0
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_cascade_delete_leaves_no_orphans(spark, data_dir, tmp):
    w = Warehouse(spark, f"{data_dir}/odd")
    tables = {"food": w.food, "survey_fndds_food": w.survey_fndds_food, "sr_legacy_food": w.sr_legacy_food,
              "branded_food": w.branded_food, "food_nutrient": w.fact}
    out = {r.table_name: r for r in runs.cascade_delete_step(tables, F.col("data_type") == "experimental_food", tmp).collect()}
    for name, df in tables.items():
        assert out[name].row_cnt + out[name].deleted_cnt == df.count()
    gone = w.food.where(F.col("data_type") == "experimental_food").select("fdc_id")
    for name in ("survey_fndds_food", "sr_legacy_food", "branded_food", "food_nutrient"):
        left = spark.read.parquet(f"{tmp}/{name}")
        assert left.join(gone, "fdc_id", "left_semi").count() == 0


def test_cascade_update_rejects_collisions(spark, data_dir, tmp):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    tables = {"food": w.food, "food_nutrient": w.fact}
    some = w.food.limit(2).collect()
    clash = spark.createDataFrame([(some[0].fdc_id, some[1].fdc_id)], "old_key long, new_key long")
    with pytest.raises(integrate.KeyConflict):
        runs.cascade_update_step(tables, clash, tmp)


def test_repair_restores_the_source(spark, data_dir, tmp):
    w = Warehouse(spark, f"{data_dir}/odd")
    raw = w.raw("food")
    partial = raw.where((F.pmod(F.col("fdc_id"), F.lit(7)) != 3) | (F.col("fdc_id") == 0))
    repaired = runs.repair_food_step(partial, raw, tmp).rows
    expected = runs.typed_food(raw.where(F.col("fdc_id") != 0))
    assert repaired.exceptAll(expected).count() == 0 and expected.exceptAll(repaired).count() == 0


def test_odd_tables_conserve_workbook_rows(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/odd")
    staged = w.values.count()
    matched_once = w.values.join(w.survey_fndds_food.select("food_code"), "food_code", "left_semi").count()
    assert matched_once + w.unmatched_rows.count() == staged
    checks = {r.check: r for r in jobs.conservation_check(spark, f"{data_dir}/odd").collect()}
    assert checks["anti_join_agree"].passed is True and checks["audit_before"].observed == 0


def test_published_run_gives_the_same_reports(spark, data_dir):
    from keybridge.plans import reports
    from keybridge.plans.warehouse import PublishedWarehouse
    from keybridge.session import new_run_dir

    src = f"{data_dir}/sf0.001"
    run_dir = new_run_dir(spark, "published-test")
    counts = {r.table_name: r.row_cnt for r in runs.run_pipeline(spark, src, run_dir).collect()}
    assert counts == {r.table_name: r.row_cnt for r in jobs.table_row_counts(spark, src).collect()}
    # A restart of a completed run repeats nothing and gives the same counts.
    again = {r.table_name: r.row_cnt for r in runs.run_pipeline(spark, src, run_dir).collect()}
    assert again == counts
    p, w = PublishedWarehouse(spark, run_dir), Warehouse(spark, src)
    a = reports.class_statistics(p.measurements, p.dimension)
    b = reports.class_statistics(w.measurements, w.dimension)
    assert sorted(a.collect()) == sorted(b.collect())


def test_rerun_matches_a_single_run_with_null_codes(spark, data_dir):
    src = f"{data_dir}/odd"
    once = jobs.integrate_flavonoid_facts(spark, src)
    twice = jobs.rerun_flavonoid_integration(spark, src)
    assert once.count() == twice.count() == 2709
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("nutrient_id IS NULL").count() == 0


def test_matches_without_a_compound_are_set_aside_and_loaded_rows_stay(spark, data_dir, tmp):
    w = Warehouse(spark, f"{data_dir}/odd")
    code = w.tmp_flavdesc.where("nutrient_code IS NOT NULL").first().nutrient_code
    loaded = w.fact.limit(50).withColumn("nutrient_id", F.lit(code))  # made up: loaded rows under a compound code
    path = f"{tmp}/food_nutrient"
    runs.write_fact_batch(loaded, path, runs.LOADED_BATCH)
    values, bridge = w.tmp_flavval, w.survey_fndds_food
    first = runs.integrate_step(path, values, bridge, w.food, w.dimension)
    runs.quarantine_step(values, bridge, tmp)
    aside = spark.read.parquet(f"{path}_set_aside")
    assert aside.count() == first.metrics["set_aside"] > 0
    assert first.metrics["inserted"] + aside.count() == integrate.matches(values, bridge).count()
    assert {r.reason for r in aside.collect()} == {integrate.NO_COMPOUND}
    again = runs.rerun_integration(path, tmp, values, bridge, w.food, w.dimension)
    assert again.metrics["same_counts"] and again.metrics["offset"] == first.metrics["offset"]
    assert runs.read_fact(spark, path).where(F.col(runs.BATCH) == runs.LOADED_BATCH).count() == 50


def test_conservation_fails_if_the_audit_table_was_not_empty(spark, data_dir):
    src = f"{data_dir}/odd"
    earlier = Warehouse(spark, src).unmatched_rows.limit(3)
    checks = {r.check: r for r in jobs.conservation_check(spark, src, earlier).collect()}
    assert checks["audit_before"].observed == 3 and checks["audit_before"].passed is False
