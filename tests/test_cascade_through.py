"""Deletes that follow chains and circles of references, compared with following them row by row."""

import random

from pyspark.sql import functions as F

from keybridge.plans.integrate import cascade_delete_through

KEYS = {"food": "fdc_id", "recipe": "id", "step": "id"}
REFERENCES = [("recipe", "food_id", "food"), ("step", "recipe_id", "recipe"), ("step", "after", "step"), ("food", "made_by", "recipe"), ("note", "step_id", "step")]
SCHEMAS = {
    "food": "fdc_id long, made_by long", "recipe": "id long, food_id long", "step": "id long, recipe_id long, after long", "note": "step_id long, text string",
}


def left_by_hand(tables: dict, doomed) -> dict:
    at = {name: [c.split()[0] for c in SCHEMAS[name].split(", ")] for name in tables}
    gone = {name: {k for k, row in enumerate(rows) if name == "food" and doomed(row)} for name, rows in tables.items()}
    changed = True
    while changed:
        changed = False
        for child, column, parent in REFERENCES:
            keys = {tables[parent][k][at[parent].index(KEYS[parent])] for k in gone[parent]} - {None}
            more = {k for k, row in enumerate(tables[child]) if row[at[child].index(column)] in keys} - gone[child]
            gone[child] |= more
            changed = changed or bool(more)
    return {name: sorted(map(repr, (row for k, row in enumerate(rows) if k not in gone[name]))) for name, rows in tables.items()}


def check(spark, tables: dict, key: int) -> dict:
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    kept = cascade_delete_through(frames, KEYS, REFERENCES, "food", F.col("fdc_id") == key)
    found = {name: sorted(repr(tuple(r)) for r in df.collect()) for name, df in kept.items()}
    assert found == left_by_hand(tables, lambda row: row[0] == key)
    assert all(kept[name].columns == frames[name].columns for name in tables)
    return found


def test_chain_and_circle_leave_no_orphans(spark):
    found = check(spark, {
        "food": [(1, None), (2, 10), (3, 99), (None, 10), (4, None)],  # 99 is no recipe: that row stays
        "recipe": [(10, 1), (11, 2), (12, 4), (None, 1)],
        "step": [(20, 11, 21), (21, None, 20), (22, 12, None), (22, 12, None)],  # steps 20 and 21 follow each other
        "note": [(21, "a"), (22, "b"), (None, "c")],
    }, 1)
    assert [len(found[name]) for name in SCHEMAS] == [2, 1, 2, 2]


def test_random_references_as_row_by_row(spark):
    rng = random.Random(5)
    pick = lambda: rng.choice([None, *range(40)])
    tables = {name: [tuple(pick() if "long" in c else "x" for c in ddl.split(", ")) for _ in range(45)] for name, ddl in SCHEMAS.items()}
    check(spark, tables, next(row[0] for row in tables["food"] if row[0] is not None))


def test_nothing_goes_where_nothing_matches(spark):
    found = check(spark, {"food": [(1, None)], "recipe": [(10, 1)], "step": [], "note": [(1, "a")]}, 7)
    assert [len(rows) for rows in found.values()] == [1, 1, 0, 1]
