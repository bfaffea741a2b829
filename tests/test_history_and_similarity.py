"""Reconciliation, release statistics, outliers, periods, code changes, similar texts and ingredients, by brute force."""

import datetime as dt
import random
import re
import statistics as stats
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keybridge.operators import similar
from keybridge.operators.reconcile import differences
from keybridge.operators.similar import similar_texts
from keybridge.plans import crosswalk, jobs, labels
from keybridge.plans.warehouse import Warehouse
from keybridge.session import new_run_dir, remove_made, work_dir


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    work_dir(spark)
    return Warehouse(spark, f"{data_dir}/odd")


def rounded(value: Fraction, places: int = 4) -> Decimal:
    return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


# ---------------------------------------------------------------- reconciliation


def test_exactly_the_differing_rows_are_found(spark):
    rows = [(k, k % 50, None if k % 3 else f"t{k}", k % 7 or None) for k in range(20_000)]
    changed = {10: (10, 10, None, 4), 1001: (1001, 1, "", None), 19_999: (19_999, None, None, 1)}
    lost, extra, doubled = {5, 7_000}, [(30_000, 1, "x", None), (-4, 1, "x", None)], rows[12_345]
    stored = [changed.get(r[0], r) for r in rows if r[0] not in lost] + extra + [doubled]
    random.Random(1).shuffle(stored)
    ddl = "id long, a int, b string, c int"
    source, stored = spark.createDataFrame(rows, ddl), spark.createDataFrame(stored, ddl)
    found = {r.id: (r.difference, r.changed_columns) for r in differences(source, stored, "id").collect()}
    assert found == {
        5: ("lost", []), 7_000: ("lost", []), 30_000: ("extra", []), -4: ("extra", []), 12_345: ("doubled", []),
        10: ("changed", ["c"]), 1001: ("changed", ["b"]), 19_999: ("changed", ["a", "c"]),
    }
    assert differences(source, source.orderBy(F.rand(3)), "id").count() == 0
    assert differences(source.limit(0), source.limit(0), "id").count() == 0


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    ddl = "id long, a int, b int"
    found = differences(spark.createDataFrame([(1, 5, None)], ddl), spark.createDataFrame([(1, None, 5)], ddl), "id").collect()
    assert [(r.id, r.changed_columns) for r in found] == [(1, ["a", "b"])]


# ---------------------------------------------------------------- statistics


# ---------------------------------------------------------------- food codes over time


def test_periods_equal_brute_force(spark, tmp):
    rng, day = random.Random(4), dt.date(2020, 1, 1)

    def date(empty: float) -> dt.date | None:
        return None if rng.random() < empty else day + dt.timedelta(rng.randrange(60))

    work_dir(spark)
    values = [(k, rng.choice([1, 2, 3, 9, None]), 700, date(0.2), date(0.2), Decimal(k)) for k in range(300)]
    bridge = [(rng.choice([1, 2, 3]), k, date(0), date(0)) for k in range(40)]
    expected, reasons = set(), {}
    for k, code, nutrient, start, end, value in values:
        reasons[k] = crosswalk.NOT_VALID if code in (1, 2, 3) else crosswalk.UNKNOWN
        for other, food, first, last in bridge:
            days = [day + dt.timedelta(n) for n in range(60)]
            both = sum((start is None or start <= d) and (end is None or d <= end) and first <= d <= last for d in days)
            if other == code and both:
                expected.add((k, code, nutrient, food, value, both))
                reasons.pop(k, None)
    found = crosswalk.translate_by_period(
        spark.createDataFrame(values, "id long, food_code long, nutrient_code long, start_date date, end_date date, nutrient_value decimal(10,4)"),
        spark.createDataFrame(bridge, "food_code long, fdc_id long, start_date date, end_date date"), tmp)
    assert {tuple(r) for r in found.collect()} == expected
    assert {r.id: r.reason for r in spark.read.parquet(f"{tmp}/set_aside").collect()} == reasons


def test_codes_are_followed_through_chains_forks_and_circles(spark):
    changes = [(1, 2), (1, 2), (2, 100), (3, 4), (4, 3), (5, 3), (5, 101), (6, 1), (6, 102), (7, 7), (100, 103)]
    retired = spark.createDataFrame([(k,) for k in range(1, 9)], "food_code long")
    current = spark.createDataFrame([(k,) for k in (100, 101, 102, 103)], "food_code long")
    found = crosswalk.trace_codes(retired, spark.createDataFrame(changes, "old_code long, new_code long"), current).collect()
    assert {r.food_code: (r.current_codes, r.change_cnt) for r in found} == {
        1: ([100], 2), 2: ([100], 1), 3: ([], None), 4: ([], None), 5: ([101], 1), 6: ([100, 102], 1), 7: ([], None), 8: ([], None)}


# ---------------------------------------------------------------- texts


@pytest.mark.parametrize("least", ["0.6", "0.34", "1"])
def test_similar_texts_equal_brute_force(spark, least):
    rng = random.Random(7)
    names = ["Milk", "milk", "crème", "creme", "2%", "fat-free", "whole", "dry", "Soup", "with", "egg", "(raw)"]

    def texts(n: int) -> list[str | None]:
        return [" ".join(rng.choices(names, k=rng.randint(1, 8))) for _ in range(n)] + [None, "", " - ", "Milk"]

    def split(text: str) -> set[str]:
        return set(re.findall(r"[^\W_]+", text.lower()))

    left, right = texts(60), texts(80)
    expected = set()
    for a in filter(None, left):
        for b in filter(None, right):
            both, either = len(split(a) & split(b)), len(split(a) | split(b))
            if both and Fraction(both, either) >= Fraction(least):
                expected.add((a, b, both, rounded(Fraction(both, either))))
    found = similar_texts(*(spark.createDataFrame([(t,) for t in x], "t string") for x in (left, right)), least).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_few_texts_are_compared_that_are_not_similar(spark):
    """Texts of few common words: nearly all share some word, but few share most."""
    rng = random.Random(3)
    texts = {" ".join(rng.sample([f"w{i}" for i in range(40)], 5)) for _ in range(3000)}
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(4)
    keyed = similar._keyed(similar._word_sets(df), spark.createDataFrame([], "word string, n bigint"), Fraction("0.6"), "left")
    compared = keyed.groupBy("key").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert compared < len(texts) ** 2 / 20


def test_long_texts_are_found_by_smaller_groups_of_words(spark):
    long = [f"w{i}" for i in range(60)]
    left = [" ".join(long[:n]) for n in (9, 14, 25, 60)]
    right = [" ".join(long[k:n]) for n in (9, 14, 25, 40, 60) for k in (0, 2, 5, 15)]
    near = {(a, b) for a in left for b in right if 10 * len({*a.split()} & {*b.split()}) >= 6 * len({*a.split()} | {*b.split()})}
    found = similar_texts(*(spark.createDataFrame([(t,) for t in x], "t string") for x in (left, right))).collect()
    assert len(found) == len(near) and {(r.left, r.right) for r in found} == {(a, b) for a, b in near if b}


def test_similar_descriptions_name_every_code_and_food(odd, spark, data_dir):
    pairs = jobs.similar_description_candidates(spark, f"{data_dir}/odd")
    assert pairs.count() == pairs.select("food_code", "fdc_id").distinct().count() > 0


def test_ingredients(spark):
    label = 'CHOCOLATE (Sugar, cocoa [processed with: Alkali], "milk\r\n fat".), CONTAINS: Soy, sugar., .'
    foods = spark.createDataFrame([(1, label), (2, "Sugar"), (3, None), (4, " , ()")], "fdc_id long, ingredients string")
    assert foods.select(labels.ingredients("ingredients")).first()[0] == ["chocolate", "sugar", "cocoa", "alkali", "milk fat", "soy", "sugar"]
    found = {r.ingredient: (r.foods, r.main_foods) for r in labels.ingredient_index(foods).collect()}
    assert found["sugar"] == (2, 1) and found["chocolate"] == (1, 1) and found["soy"] == (1, 0) and len(found) == 6


# ---------------------------------------------------------------- clearing up


def test_archived_tables_keep_every_row(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    found = {r.table_name: (r.location, r.row_cnt) for r in jobs.archive_staged_tables(spark, src).collect()}
    counts = {r.table_name: r.row_cnt for r in jobs.table_row_counts(spark, src).collect()}
    assert found == {t: ("archive" if t.startswith("tmp_") else "warehouse", n) for t, n in counts.items()}


def test_only_own_tables_are_removed(spark, tmp):
    spark.range(3).write.parquet(f"{tmp}/given")
    with pytest.raises(ValueError):
        remove_made(spark, f"{tmp}/given")
    own = new_run_dir(spark, "own")
    spark.range(3).write.parquet(f"{own}/t")
    with pytest.raises(ValueError):
        remove_made(spark, f"{own}/../other")
    remove_made(spark, f"{own}/t")
    assert spark.read.parquet(f"{tmp}/given").count() == 3
