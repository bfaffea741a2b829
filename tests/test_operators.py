from pyspark.sql import Window
from pyspark.sql import functions as F

from keybridge.operators import (
    assign_ids, check_suite, conform, duplicate_keys, max_key, missing_keys, null_profile, number_within_groups,
    orphans, shared_keys, top_k, top_k_per_group, translate_keys, unmatched, unmatched_outer,
)
from keybridge.spec import Col, TableSpec


def test_assign_ids_dense_and_partition_independent(spark):
    # Skewed keys: one group holds a third of the rows.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 97).alias("k"), F.col("id").alias("v")
    )
    expected = df.select("k", "v", (F.row_number().over(Window.orderBy("k", "v")) + 100).alias("id")).collect()
    for parts in (1, 3, 11):
        got = assign_ids(df, ["k", "v"], offset=100, partitions=parts).select("k", "v", "id").collect()
        assert sorted(got) == sorted(expected)


def test_assign_ids_empty(spark):
    df = spark.createDataFrame([], "k long")
    assert assign_ids(df, ["k"], offset=5).count() == 0


def test_number_within_groups_matches_row_number(spark):
    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 7 % 13).alias("a"), F.col("id").alias("v"),
    )
    w = Window.partitionBy("g").orderBy(F.desc("a"), "v")
    expected = df.withColumn("position", F.row_number().over(w)).collect()
    for parts in (2, 9):
        got = number_within_groups(df, ["g"], [F.desc("a"), F.asc("v")])
        got = got.select("g", "a", "v", "position").collect()
        assert {tuple(r) for r in got} == {tuple(r) for r in expected} and len(got) == len(expected)


def test_top_k_per_group_keeps_k_per_group(spark):
    df = spark.range(0, 500).select((F.col("id") % 4).alias("g"), F.col("id").alias("v"))
    out = top_k_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert len(out) == 12
    assert {r["v"] for r in out if r["g"] == 0} == {496, 492, 488}
    assert [r["v"] for r in top_k(df, [F.desc("v")], 2).collect()] == [499, 498]


def test_key_operators(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "d")], "code long, x string")
    bridge = spark.createDataFrame([(1, 10), (1, 11), (3, 30)], "code long, fdc long")
    assert translate_keys(src, bridge, "code", "fdc").count() == 3  # fan-out doubles code 1
    a, b = unmatched(src, bridge, "code"), unmatched_outer(src, bridge, "code")
    assert a.count() == 3 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sorted(r[0] for r in shared_keys(src, bridge, "code").collect()) == [1, 3]
    assert sorted(r[0] for r in missing_keys(src, bridge, "code").collect()) == [2]
    parent = spark.createDataFrame([(1,), (3,)], "id long")
    assert orphans(src, parent, "code", "id").count() == 3  # NULL key is an orphan


def test_profiles(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, None)], "k long, v string")
    assert null_profile(df, {"null_v": "v"}).first()["null_v"] == 2
    assert null_profile(df.where("k > 5"), {"null_v": "v"}).first()["null_v"] == 0
    assert duplicate_keys(df, ["k"]).collect()[0]["row_cnt"] == 2
    assert max_key(df.where("k > 5"), "k").first()["max_id"] == 0


def test_conform_collects_every_reason_in_order(spark):
    spec = TableSpec("t", (
        Col("id", "bigint", nullable=False),
        Col("name", nullable=False, width=3),
        Col("d", "date", nullable=False),
        Col("flag", "int", in_source=False, default=0),
    ))
    raw = spark.createDataFrame(
        [("1", "abc", "2020-01-01"), ("2", "", "2020-13-01"), ("x", "abcd", None), ("4", "ab", "")],
        "id string, name string, d string",
    )
    c = conform(raw, spec)
    assert [tuple(r) for r in c.rows.collect()] == [(1, "abc", __import__("datetime").date(2020, 1, 1), 0)]
    reasons = {r["id"]: r["reasons"] for r in c.rejects.collect()}
    assert reasons == {"2": "name null; d invalid", "x": "d null; id invalid; name too long", "4": "d null"}


def test_check_suite(spark):
    suite = check_suite(spark, {"a": F.lit(3), "b": F.lit(1)}, {"b": F.col("a") - 2}).collect()
    assert [(r.check, r.observed, r.expected, r.passed) for r in suite] == [("a", 3, None, None), ("b", 1, 1, True)]


def test_approx_profile_within_five_percent_and_exact_when_small(spark):
    from keybridge.operators import approx_column_profile

    df = spark.range(0, 60000).select(
        F.col("id").alias("big"), (F.col("id") % 700).cast("string").alias("small"),
        F.when(F.col("id") % 3 == 0, F.lit("")).otherwise(F.lit("x")).alias("blanky"),
    )
    got = {r.column_name: r for r in approx_column_profile(df).collect()}
    assert abs(got["big"].approx_distinct - 60000) <= 0.05 * 60000
    assert got["small"].approx_distinct == 700 and got["small"].blank_cnt == 0
    assert got["blanky"].approx_distinct == 1 and got["blanky"].blank_cnt == 20000


def test_collation_groups_and_recovery_keys(spark):
    from keybridge.plans import quality

    # Descriptions made up for the test: case, accent and trailing-space variants of one text.
    food = spark.createDataFrame(
        [(1, "Crème brûlée"), (2, "creme brulee  "), (3, "CREME BRULEE"), (4, " creme brulee"), (5, None)],
        "fdc_id long, description string",
    )
    rows = quality.description_collation_groups(food).collect()
    assert [(r.representative, r.spellings, r.foods) for r in rows] == [("CREME BRULEE", 3, 3)]
