import csv
import datetime as dt
import gc
import io
import os
import zipfile
from xml.etree.ElementTree import Element

import pytest
from pyspark.sql import functions as F

from keybridge.plans import loads, runs
from keybridge.sources import MissingColumns, audit_csv, read_csv, records, write_csv
from keybridge.sources.workbook import iter_sheet_rows, read_sheets

# Awkward text made up for the test: commas, doubled quotes, a trailing backslash,
# embedded newlines, CR, non-ASCII letters and the words NA and NULL.
AWKWARD = [
    ("1", 'a, "quoted" field', "line one\nline two\n"),
    ("2", "trailing backslash \\", "NA"),
    ("3", "NULL", ""),
    ("4", None, "crème brûlée\r\nend"),
    ("5", "  padded  ", "plain"),
]


def _values(df):
    """Rows as tuples, an empty string and NULL both meaning 'no value'."""
    return sorted(tuple(None if v == "" else v for v in r) for r in df.collect())


def test_csv_round_trip_keeps_every_field(spark, tmp):
    df = spark.createDataFrame(AWKWARD, "k string, a string, b string")
    write_csv(df, f"{tmp}/x", quote_all=False)
    back = read_csv(spark, f"{tmp}/x", ["k", "a", "b"], multiline=True)
    assert _values(back) == _values(df)
    write_csv(df, f"{tmp}/y", quote_all=True)
    back = read_csv(spark, f"{tmp}/y", ["k", "a", "b"], multiline=True)
    assert _values(back) == _values(df)


def test_csv_bind_by_name(spark, tmp):
    df = spark.createDataFrame(AWKWARD, "k string, a string, b string").select("b", "k", F.lit("x").alias("extra"), "a")
    write_csv(df, f"{tmp}/x", quote_all=False)
    back = read_csv(spark, f"{tmp}/x", ["k", "a", "b"], bind="name", multiline=True)
    assert back.columns == ["k", "a", "b"]
    assert _values(back) == _values(spark.createDataFrame(AWKWARD, "k string, a string, b string"))
    with pytest.raises(MissingColumns):
        read_csv(spark, f"{tmp}/x", ["k", "a", "missing"], bind="name")


def _texts(n):
    """Made-up fields with line breaks of every kind, quotes and long runs of both."""
    parts = ["plain", 'with "quotes"', "two\nlines", "cr\ronly", "both\r\nkinds", ",", "", '"', "\n\n\n", 'end"\n"']
    return [(k, parts[k % 10] * (1 + k % 7), parts[k * 7 % 10] + "é" * (k % 90)) for k in range(n)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, tmp, ending):
    rows = _texts(1500)
    os.makedirs(f"{tmp}/big")
    with open(f"{tmp}/big/one.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator=ending)
        writer.writerows([("k", "a", "b"), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        df = read_csv(spark, f"{tmp}/big", ["k", "a", "b"], multiline=True)
        assert df.rdd.getNumPartitions() > 20
        assert _values(df) == sorted((str(k), a or None, b or None) for k, a, b in rows)
        by_name = read_csv(spark, f"{tmp}/big", ["b", "k"], bind="name", multiline=True)
        assert {r.k: r.b or "" for r in by_name.collect()} == {str(k): b for k, _, b in rows}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("lines, pieced", [(2_000, True), (500_000, False)])
def test_fields_longer_than_several_splits(spark, tmp, lines, pieced):
    long = "\n".join(f"line {k}" for k in range(lines))
    os.makedirs(f"{tmp}/long")
    with open(f"{tmp}/long/one.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([("k", "a"), (1, "x"), (2, long), (3, "y")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(len(long) // 4))
        assert (records.read_records(spark, f"{tmp}/long") is not None) == pieced  # pieces have a limit; beyond it, files are read whole
        assert _values(read_csv(spark, f"{tmp}/long", ["k", "a"], multiline=True)) == [("1", "x"), ("2", long), ("3", "y")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_audit_counts_embedded_newlines(spark, tmp):
    df = spark.createDataFrame(AWKWARD, "k string, a string, b string").coalesce(1)
    write_csv(df, f"{tmp}/x", quote_all=False)
    r = audit_csv(spark, f"{tmp}/x", ["k", "a", "b"]).first()
    assert r["records"] == 5
    assert r["physical_lines"] == 1 + 5 + 3
    assert r["records_with_newline"] == 2 and r["records_with_non_ascii"] == 1
    assert r["lines_with_cr"] == 1 and r["passed"] is False


def test_branded_export_round_trip_through_csv(spark, data_dir, tmp):
    raw = loads.read_export(spark, f"{data_dir}/sf0.001", "branded_food")
    write_csv(raw, f"{tmp}/b", quote_all=False)
    via_csv = loads.load_csv_export(spark, f"{tmp}/b", "branded_food", f"{tmp}/out").rows
    direct = loads.conform_export("branded_food", raw).rows
    assert via_csv.exceptAll(direct).count() == 0 and direct.exceptAll(via_csv).count() == 0


def _write_test_workbook(path):
    """A workbook with shared strings, a date style, a skipped cell and an empty row."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    files = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="Other" sheetId="1" r:id="rId2"/>'
                           '<sheet name="FLAVVAL" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet7.xml" Type="ws"/>'
                                      '<Relationship Id="rId2" Target="/xl/worksheets/sheet1.xml" Type="ws"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t>food_code</t></si><si><r><t>12</t></r><r><t>3x</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet7.xml": (
            f'<worksheet {ns}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2"><v>11000001</v></c><c r="B2"><v>701</v></c><c r="C2" s="1"><v>42736.5</v></c>'
            '<c r="E2"><v>0.1</v></c></row>'
            '<row r="3"></row>'
            '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="inlineStr"><is><t> 702 </t></is></c></row>'
            '</sheetData></worksheet>'
        ),
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)


def test_workbook_reader(spark, tmp):
    os.makedirs(f"{tmp}/wb")
    _write_test_workbook(f"{tmp}/wb/book.xlsx")
    rows = read_sheets(spark, f"{tmp}/wb", ["FLAVVAL"]).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == [2, 3, 4]
    first = [None if c is None else (c["kind"], c["text"]) for c in rows[0]["cells"]]
    assert first == [("n", "11000001"), ("n", "701"), ("d", "2017-01-01T12:00:00"), None, ("n", "0.1")]
    assert rows[1]["cells"] == []
    assert [(c["kind"], c["text"]) for c in rows[2]["cells"]] == [("s", "123x"), ("s", " 702 ")]


def test_staging_drops_empty_rows_and_fails_on_text(spark, tmp):
    os.makedirs(f"{tmp}/wb")
    _write_test_workbook(f"{tmp}/wb/book.xlsx")
    sheet = read_sheets(spark, f"{tmp}/wb", ["FLAVVAL"])
    good = sheet.where(F.col("row_no") == 2)
    staged = runs.stage_sheet(good.unionByName(sheet.where(F.col("row_no") == 3)), "tmp_flavval", f"{tmp}/out")
    row = staged.rows.first()
    assert staged.metrics["warns"] == 1
    assert (row["id"], row["food_code"], row["nutrient_code"], row["start_date"]) == (1, 11000001, 701, dt.date(2017, 1, 1))
    assert str(row["nutrient_value"]) == "0.1000"
    with pytest.raises(Exception, match="text in a numeric cell"):
        runs.stage_sheet(sheet, "tmp_flavval", f"{tmp}/bad")


def test_records_with_a_wrong_field_count_are_rejected_not_shifted(spark, tmp):
    # A made-up sr_legacy export with one short and one long record.
    os.makedirs(f"{tmp}/sr")
    with open(f"{tmp}/sr/part.csv", "w") as f:
        f.write("fdc_id,ndb_number\n1,100\n2\n3,300,extra\n4,400\n")
    result = loads.load_csv_export(spark, f"{tmp}/sr", "sr_legacy_food", f"{tmp}/out")
    assert sorted(tuple(r) for r in result.rows.collect()) == [(1, 100), (4, 400)]
    rejected = {r.fdc_id: r.reasons for r in result.rejects.collect()}
    assert rejected == {"2": "malformed record; ndb_number null", "3": "malformed record"}
    assert result.metrics["rows_loaded"] + result.metrics["rows_rejected"] == result.metrics["source_rows"] == 4


def test_decoded_sheet_rows_are_not_kept():
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" Target="s.xml"/></Relationships>')
        zf.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 20_001))
        zf.writestr("xl/s.xml", f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>")
    decoded = iter_sheet_rows(book.getvalue(), "S")
    found = [next(decoded) for _ in range(19_999)]
    assert found[0] == (2, [("n", "2")]) and found[-1] == (20_000, [("n", "20000")])
    assert sum(isinstance(x, Element) for x in gc.get_objects()) < 5_000
