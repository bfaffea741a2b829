import datetime as dt
from decimal import Decimal

import pytest

from keybridge.functions import (
    blank_to_null, cell_date, cell_number, cell_text, exact_mean, fold_text, lenient_date, match_key, percent,
    strip_to_null,
)
from keybridge.plans.food_specs import BRANDED_DATE_FORMATS


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_blank_to_null_keeps_words_and_spaces(spark):
    out = one(spark, blank_to_null("v"), [("NA",), ("NULL",), ("",), (None,), (" ",)], "v string")
    assert out == ["NA", "NULL", None, None, " "]


def test_strip_to_null_handles_unicode_space(spark):
    out = one(spark, strip_to_null("v"), [("\t a b ",), ("   ",), ("x",)], "v string")
    assert out == ["a b", None, "x"]


def test_lenient_date_formats(spark):
    data = [("2021-06-15",), ("4/1/2019",), ("2022/04/06",), ("30-Mar-2020",), ("2021-02-30",), ("unknown",),
            ("",), ("2021-6-15",), ("10/31/2012",)]
    out = one(spark, lenient_date("v", BRANDED_DATE_FORMATS), data, "v string")
    assert out == [dt.date(2021, 6, 15), dt.date(2019, 4, 1), dt.date(2022, 4, 6), dt.date(2020, 3, 30),
                   None, None, None, None, dt.date(2012, 10, 31)]


def test_percent_and_mean_round_half_up(spark):
    df = spark.createDataFrame([(1, 8, Decimal("0.0001"), 2), (0, 0, Decimal("0.0003"), 2)],
                               "p long, w long, s decimal(24,4), n long")
    rows = df.select(percent("p", "w", 2).alias("pct"), exact_mean("s", "n").alias("m")).collect()
    assert rows[0]["pct"] == Decimal("12.50") and rows[1]["pct"] is None
    assert rows[0]["m"] == Decimal("0.0001") and rows[1]["m"] == Decimal("0.0002")


def test_text_keys(spark):
    data = [("Café  ",), ("  CAFE",), (None,)]
    assert one(spark, fold_text("v"), data, "v string") == ["cafe", "  cafe", None]
    assert one(spark, match_key("v"), data, "v string") == ["café", "cafe", None]


CELL = "c struct<kind:string,text:string>"


def test_cell_conversions(spark):
    data = [(("n", "15.47"),), (("n", "3.9"),), (("s", "  "),), ((None, None),), (("d", "2017-01-01T13:45:00"),)]
    assert one(spark, cell_number("c", "bigint"), data[:4], CELL) == [15, 3, None, None]
    assert one(spark, cell_number("c", "decimal(10,4)"), data[:2], CELL) == [Decimal("15.4700"), Decimal("3.9000")]
    assert one(spark, cell_date("c"), data[4:] + [(("s", " 2018-12-31 "),), (("s", "31/12/2018"),)], CELL) == [
        dt.date(2017, 1, 1), dt.date(2018, 12, 31), None]
    assert one(spark, cell_text("c"), [(("s", "\tFlavonols "),), (("s", " "),)], CELL) == ["Flavonols", None]


def test_text_in_numeric_cell_fails(spark):
    df = spark.createDataFrame([(("s", "abc"),)], CELL)
    with pytest.raises(Exception, match="text in a numeric cell"):
        df.select(cell_number("c", "bigint")).collect()
