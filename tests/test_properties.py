"""Properties: dense ids and group positions do not depend on data layout or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keybridge.operators import assign_ids, number_within_groups

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-5, 5), st.integers(0, 10_000)),
    min_size=0, max_size=60, unique_by=lambda r: r[2],
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7), offset=st.integers(0, 2**40))
def test_ids_are_dense_and_ordered(spark, rows, parts, offset):
    df = spark.createDataFrame(rows, "g int, a int, k long")
    got = {r.k: r.id for r in assign_ids(df, ["a", "k"], offset=offset, partitions=parts).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert got == {r[2]: offset + i + 1 for i, r in enumerate(order)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7))
def test_group_positions_match_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, a int, k long")
    w = Window.partitionBy("g").orderBy(F.desc("a"), "k")
    want = {(r.k, r.position) for r in df.withColumn("position", F.row_number().over(w)).collect()}
    got = {(r.k, r.position) for r in number_within_groups(df, ["g"], [F.desc("a"), F.asc("k")]).collect()}
    assert got == want
