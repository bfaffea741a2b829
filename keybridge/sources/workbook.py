"""Workbook (.xlsx) sheets as Spark rows, decoded on the executors.

Files are listed with Spark's ``binaryFile`` source, so a folder of workbooks
is read by many tasks at once; each task decodes its files with the standard
library (``zipfile`` and an incremental XML parser) and streams rows out as
Arrow batches.  Cells are emitted untyped, as ``struct<kind, text>``, and are
typed afterwards by column expressions (``keybridge.functions.cell_*``):

* ``kind`` is ``'n'`` (number), ``'d'`` (number in a date style; ``text`` in
  ISO form), ``'s'`` (text), ``'b'`` (boolean) or ``'e'`` (error); an empty
  cell is ``NULL``.
* ``row_no`` is the sheet row number; row 1, the header, is skipped.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import lru_cache
from xml.etree.ElementTree import iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))

CELL_TYPE = pa.struct([("kind", pa.string()), ("text", pa.string())])
ROW_SCHEMA = pa.schema(
    [("source_file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()), ("cells", pa.list_(CELL_TYPE))]
)
SPARK_SCHEMA = "source_file string, sheet string, row_no int, cells array<struct<kind:string,text:string>>"

BATCH_ROWS = 8192


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return bool(re.search(r"[dmyhs]", code, re.IGNORECASE)) and code.lower() != "general"


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    if "xl/styles.xml" not in zf.namelist():
        return []
    custom: dict[int, str] = {}
    styles: list[bool] = []
    in_xfs = False
    for event, el in iterparse(zf.open("xl/styles.xml"), events=("start", "end")):
        if event == "start" and el.tag == _MAIN + "cellXfs":
            in_xfs = True
        elif event == "end":
            if el.tag == _MAIN + "numFmt":
                custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
            elif el.tag == _MAIN + "xf" and in_xfs:
                fid = int(el.get("numFmtId", "0"))
                styles.append(fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])))
            elif el.tag == _MAIN + "cellXfs":
                in_xfs = False
    return styles


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out: list[str] = []
    for _, el in iterparse(zf.open("xl/sharedStrings.xml"), events=("end",)):
        if el.tag == _MAIN + "si":
            out.append("".join(t.text or "" for t in el.iter(_MAIN + "t")))
            el.clear()
    return out


def _sheet_paths(zf: zipfile.ZipFile) -> tuple[dict[str, str], bool]:
    rels = {}
    for _, el in iterparse(zf.open("xl/_rels/workbook.xml.rels"), events=("end",)):
        if el.tag == _PKG_REL + "Relationship":
            target = el.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[el.get("Id")] = path
    sheets, date1904 = {}, False
    for _, el in iterparse(zf.open("xl/workbook.xml"), events=("end",)):
        if el.tag == _MAIN + "sheet":
            sheets[el.get("name")] = rels.get(el.get(_REL + "id"), "")
        elif el.tag == _MAIN + "workbookPr":
            date1904 = el.get("date1904", "0").lower() in ("1", "true")
    return sheets, date1904


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


@lru_cache(maxsize=65536)
def _serial_to_iso(text: str, date1904: bool) -> str:
    base = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    moment = base + timedelta(days=float(text))
    moment = (moment + timedelta(microseconds=500)).replace(microsecond=0)
    return moment.strftime("%Y-%m-%dT%H:%M:%S")


_V, _IS, _T, _ROW, _ROWS = _MAIN + "v", _MAIN + "is", _MAIN + "t", _MAIN + "row", _MAIN + "sheetData"
_DIGITS = "0123456789"


def _cell(el, strings: list[str], is_date, date1904: bool) -> tuple | None:
    t = el.get("t")
    if t == "inlineStr":
        node = el.find(_IS)
        return None if node is None else ("s", "".join(x.text or "" for x in node.iter(_T)))
    v = el.findtext(_V)
    if v is None:
        return None
    if t is None or t == "n":
        return ("d", _serial_to_iso(v, date1904)) if is_date(el.get("s")) else ("n", v)
    if t == "s":
        return ("s", strings[int(v)])
    return ("s" if t == "str" else t, v)


def iter_sheet_rows(content: bytes | pa.Buffer, sheet: str, skip_header: bool = True) -> Iterator[tuple[int, list]]:
    """Yield ``(row_no, cells)`` of one sheet of a workbook given as bytes; no row is kept in memory."""
    zf = zipfile.ZipFile(pa.BufferReader(content))
    paths, date1904 = _sheet_paths(zf)
    if sheet not in paths:
        raise KeyError(f"workbook has no sheet {sheet!r}; it has {sorted(paths)}")
    strings, date_styles = _shared_strings(zf), _date_styles(zf)
    style_is_date: dict = {None: bool(date_styles and date_styles[0])}

    def is_date(style):
        known = style_is_date.get(style)
        if known is None:
            i = int(style)
            known = style_is_date[style] = i < len(date_styles) and date_styles[i]
        return known

    columns: dict[str, int] = {}
    row_no, table = 0, None
    for event, el in iterparse(zf.open(paths[sheet]), events=("start", "end")):
        if event == "start":
            table = el if el.tag == _ROWS else table
            continue
        if el.tag != _ROW:
            continue
        row_no = int(el.get("r", row_no + 1))
        cells: list = []
        for c in el:
            ref = c.get("r")
            if ref:
                letters = ref.rstrip(_DIGITS)
                pos = columns.get(letters)
                if pos is None:
                    pos = columns[letters] = _column_index(letters)
                if pos > len(cells):
                    cells.extend([None] * (pos - len(cells)))
            cells.append(_cell(c, strings, is_date, date1904))
        table.remove(el)
        if skip_header and row_no == 1:
            continue
        yield row_no, cells


def _decoder(sheets: Sequence[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = [content.as_buffer() for content in batch.column("content")]
            for path, content in zip(paths, contents):
                name = path.rsplit("/", 1)[-1]
                for sheet in sheets:
                    rows = {"source_file": [], "sheet": [], "row_no": [], "cells": []}
                    for row_no, cells in iter_sheet_rows(content, sheet):
                        rows["source_file"].append(name)
                        rows["sheet"].append(sheet)
                        rows["row_no"].append(row_no)
                        rows["cells"].append(cells)
                        if len(rows["row_no"]) >= BATCH_ROWS:
                            yield pa.RecordBatch.from_pydict(rows, schema=ROW_SCHEMA)
                            rows = {k: [] for k in rows}
                    if rows["row_no"]:
                        yield pa.RecordBatch.from_pydict(rows, schema=ROW_SCHEMA)

    return decode


def read_sheets(spark: SparkSession, path: str, sheets: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Rows ``source_file, sheet, row_no, cells`` of the named sheets of every workbook under ``path``.

    Each workbook is decoded by one task; a folder of workbooks spreads over
    many tasks.  ``source_file`` is the file name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return files.mapInArrow(_decoder(list(sheets)), SPARK_SCHEMA)
