"""Release updates, the second mapping, stopped runs, the bucketed fact and reports on single foods."""

from decimal import Decimal

from pyspark.sql import functions as F

from keybridge.plans import jobs, loads, recovery, releases, runs
from keybridge.plans.food_specs import UNMATCHED_DDL
from keybridge.plans.warehouse import Warehouse
from keybridge.session import new_run_dir
from keybridge.sources.csv import write_csv
from keybridge.sources.tables import write_bucketed


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_release_logs_only_differences(spark, tmp):
    ddl = "k long, a string, b int"
    old = spark.createDataFrame([(1, "x", None), (2, "y", 1), (3, None, 1), (4, "z ", 1), (-5, "gone", 1)], ddl)
    new = spark.createDataFrame([(1, "x", None), (2, None, 1), (3, None, 1), (4, "z", 1), (6, "new", None)], ddl)
    table, log = releases.apply_release(old, new, "k", f"{tmp}/one")
    assert same(table, new)
    assert sorted(map(tuple, log.collect())) == [(-5, "deleted"), (2, "updated"), (4, "updated"), (6, "inserted")]
    again, log = releases.apply_release(table, new, "k", f"{tmp}/two")
    assert same(again, new) and log.count() == 0
    empty, log = releases.apply_release(new, new.limit(0), "k", f"{tmp}/three")
    assert empty.count() == 0 and log.where("change = 'deleted'").count() == 5


LINKS = [(10, 1), (10, 1), (20, 2), (20, 3), (30, 9), (30, None)]
LEGACY = [(100, 1), (200, 2), (300, 3), (301, 3)]


def recovery_tables(spark):
    audit = spark.createDataFrame(
        [(1, 10, 700, None, None, Decimal("1.5"), "r"), (2, 10, 700, None, None, Decimal("1.5"), "r"),
         (3, 10, None, None, None, Decimal("2"), "r"), (4, 20, 701, None, None, None, "r"),
         (5, 30, 700, None, None, Decimal("0"), "r"), (6, 40, 700, None, None, Decimal("0"), "r"),
         (7, None, 700, None, None, Decimal("0"), "r")], UNMATCHED_DDL)
    return audit, spark.createDataFrame(LINKS, "food_code long, ndb_number long"), \
        spark.createDataFrame(LEGACY, "fdc_id long, ndb_number long")


def test_recoverable_codes_by_outcome(spark):
    audit, links, legacy = recovery_tables(spark)
    rows = {r.outcome: (r.codes, r.row_cnt, r.pct) for r in recovery.recoverable_codes(audit, links, legacy).collect()}
    quarter = Decimal("25.00")
    assert rows == {"one_food": (1, 3, quarter), "several_foods": (1, 1, quarter), "unknown_number": (1, 1, quarter),
                    "no_link": (1, 1, quarter)}
    none = recovery.recoverable_codes(audit.limit(0), links, legacy).collect()
    assert [(r.codes, r.row_cnt, r.pct) for r in none] == [(0, 0, None)] * 4


def test_relinking_moves_rows_from_the_audit_table_once(spark, tmp):
    audit, links, legacy = recovery_tables(spark)
    audit.write.parquet(f"{tmp}/audit")
    fact = spark.createDataFrame([(50, 1, 5)], "id long, fdc_id long, nutrient_id long")
    runs.write_fact_batch(recovery.as_fact(fact), f"{tmp}/fact", runs.LOADED_BATCH)
    step = runs.relink_step(f"{tmp}/fact", f"{tmp}/audit", links, legacy, f"{tmp}/first")
    assert [(r.id, r.fdc_id, r.nutrient_id, r.amount) for r in step.rows.orderBy("id").collect()] == [
        (51, 100, 700, Decimal("1.5000")), (52, 100, 700, Decimal("1.5000")), (53, 200, 701, None), (54, 300, 701, None),
        (55, 301, 701, None)]
    left = spark.read.parquet(step.metrics["audit"])
    assert same(left, audit.where("id in (3, 5, 6, 7)"))
    again = runs.relink_step(f"{tmp}/fact", step.metrics["audit"], links, legacy, f"{tmp}/second")
    assert again.metrics["inserted"] == 0 and again.metrics["left"] == 4
    assert runs.read_fact(spark, f"{tmp}/fact").count() == 6


def test_stopped_run_gives_the_tables_of_one_run(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    whole, parts = new_run_dir(spark, "whole"), new_run_dir(spark, "parts")
    counts = runs.run_pipeline(spark, src, whole)
    for _ in range(4):
        assert runs.run_pipeline(spark, src, parts, steps=1).count() == 0
    assert same(runs.run_pipeline(spark, src, parts), counts)
    a, b = runs.run_tables(spark, whole), runs.run_tables(spark, parts)
    assert all(same(a[name], b[name]) for name in a)
    assert {r.table_name: r.attempt for r in runs.run_history(spark, parts).collect()} == {
        "food": 1, "survey_fndds_food": 1, "sr_legacy_food": 1, "branded_food": 1, "tmp_flavdesc": 2,
        "tmp_mainfooddesc": 2, "tmp_flavval": 2, "nutrient": 3, "food_nutrient": 4, "unmatched_flavonoid": 5}


def test_bucketed_table_needs_no_shuffle(spark, tmp):
    rows = spark.range(2000).select("id", (F.col("id") % 50).alias("food"))
    write_bucketed(rows, "by_food_test", f"{tmp}/a", "food", 2)
    table = write_bucketed(rows, "by_food_test", f"{tmp}/b", "food", 4)
    assert same(table, rows)
    listed = table.hint("merge").join(table.groupBy("food").count(), "food").selectExpr(
        "*", "row_number() over (partition by food order by id) as position")
    assert "Exchange" not in listed._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE by_food_test")


def test_single_food_report_matches_the_reports_on_all_foods(spark, data_dir):
    src = f"{data_dir}/odd"
    report = jobs.single_food_report(spark, src).cache()
    fdc_id = report.first().fdc_id
    assert fdc_id == jobs.top_foods_by_nutrient(spark, src).orderBy("position").first().fdc_id
    for section, job in (("nutrients", jobs.food_top_nutrients), ("flavonoids", jobs.food_flavonoids)):
        everything = job(spark, src)
        assert same(report.where(F.col("section") == section).select(everything.columns), everything.where(F.col("fdc_id") == fdc_id))
    assert jobs.single_food_report(spark, src, -1).count() == 0


def test_line_breaks_survive_a_load(spark, tmp):
    texts = {1: "a\nb", 2: "a\rb", 3: "a\r\nb", 4: 'a "b",\n\nc'}  # made up for the test
    rows = [(k, "sample_food", t, None, "2024-01-01") for k, t in texts.items()] + [(0, "sample_food", "junk", None, "2024-01-01")]
    food = spark.createDataFrame(rows, "fdc_id long, data_type string, description string, food_category_id string, publication_date string")
    write_csv(food, f"{tmp}/food_csv", quote_all=False)
    account = loads.load_free_text_exports(spark, {"food": f"{tmp}/food_csv"}, f"{tmp}/out").first()
    assert tuple(account) == ("food", 5, 4, 1, 0, 3, 2, 19)
    stored = spark.read.parquet(f"{tmp}/out/food").where("load_status = 'loaded'")
    assert {r.fdc_id: r.description for r in stored.collect()} == texts


def test_relinked_job_continues_the_ids(spark, data_dir):
    src = f"{data_dir}/odd"
    ids = [r.id for r in jobs.reintegrate_unmatched_flavonoids(spark, src).select("id").orderBy("id").collect()]
    first = 1 + Warehouse(spark, src).fact_all.agg(F.max("id")).first()[0]
    assert ids == list(range(first, first + len(ids)))
