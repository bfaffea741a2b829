"""Arriving fact files: restart without loss, repeated ids ignored, same result as a batch load."""

from keybridge.plans import loads
from keybridge.plans.food_specs import FOOD_NUTRIENT
from keybridge.sources import write_csv
from keybridge.streaming import ingest_files, ingested_rejects, ingested_rows

COLS = FOOD_NUTRIENT.source_names


def _rows(ids, amount="1.5"):
    return [(str(i), "100", "1062", amount, "", "", "", "", "", "", 'a "note", here', "", "") for i in ids]


def test_stream_restart_and_repeated_ids(spark, tmp):
    schema = ", ".join(f"`{c}` string" for c in COLS)
    chunks = [_rows(range(1, 6)), _rows(range(6, 11)) + [("11", "100", "1062", "x", *[""] * 9)],
              _rows([3, 12])]  # id 3 arrives again later; "x" is not a number and is rejected
    inbox, table, ckpt = f"{tmp}/inbox", f"{tmp}/table", f"{tmp}/ckpt"
    write_csv(spark.createDataFrame(chunks[0], schema).coalesce(1), f"{inbox}/a0", quote_all=False)
    ingest_files(spark, "food_nutrient", f"{inbox}/*", table, ckpt).awaitTermination()
    assert ingested_rows(spark, "food_nutrient", table).count() == 5
    for k in (1, 2):
        write_csv(spark.createDataFrame(chunks[k], schema).coalesce(1), f"{inbox}/a{k}", quote_all=False)
    ingest_files(spark, "food_nutrient", f"{inbox}/*", table, ckpt).awaitTermination()
    got = ingested_rows(spark, "food_nutrient", table)
    assert sorted(r.id for r in got.collect()) == list(range(1, 11)) + [12]
    assert [r.reasons for r in ingested_rejects(spark, "food_nutrient", table).collect()] == ["amount invalid"]
    whole = spark.createDataFrame(chunks[0] + chunks[1] + chunks[2], schema)
    batch = loads.conform_export("food_nutrient", whole).rows
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    # A third start with nothing new changes nothing.
    ingest_files(spark, "food_nutrient", f"{inbox}/*", table, ckpt).awaitTermination()
    assert ingested_rows(spark, "food_nutrient", table).count() == 11


def test_each_new_id_is_looked_up_once(spark, tmp):
    schema = ", ".join(f"`{c}` string" for c in COLS)
    write_csv(spark.createDataFrame(_rows(range(1, 6)), schema).coalesce(1), f"{tmp}/inbox/a0", quote_all=False)
    query = ingest_files(spark, "food_nutrient", f"{tmp}/inbox/*", f"{tmp}/table", f"{tmp}/ckpt")
    query.awaitTermination()
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsUpdated"] == 5
    assert state["numRowsTotal"] == 0  # not counted, as that takes another look-up of each id
