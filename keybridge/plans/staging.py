"""Staging jobs for the flavonoid workbook's three sheets.

A sheet arrives as rows of cells (see :mod:`keybridge.sources.workbook`), each
with its sheet row number.  Empty rows are dropped, cells are typed by
position with column expressions, and measurement rows get an id in sheet
order.  Cells of a table already in Spark can be staged the same way through
:func:`cells_from_table`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from keybridge.functions import apply_converters, cell_date, cell_number, cell_text
from keybridge.operators.ids import assign_ids

CELLS = "cells"


def _cell(field) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, NumericType):
        kind, text = F.lit("n"), c.cast("string")
    elif isinstance(dt, (TimestampType, TimestampNTZType, DateType)):
        kind, text = F.lit("d"), F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    elif isinstance(dt, StringType):
        kind, text = F.lit("s"), c
    else:
        kind, text = F.lit("s"), c.cast("string")
    return F.when(c.isNull(), F.struct(F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("text"))).otherwise(
        F.struct(kind.alias("kind"), text.alias("text"))
    )


def cells_from_table(df: DataFrame) -> DataFrame:
    """View a Parquet table as sheet rows: ``source_file, row_no, cells``.

    Row numbers follow the rows' order in their file (the header is row 1),
    read from Parquet's row index, so they do not depend on how the scan is
    split.
    """
    cells = F.array(*[_cell(f) for f in df.schema.fields])
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        (F.col("_metadata.row_index") + F.lit(2)).cast("int").alias("row_no"),
        cells.alias(CELLS),
    )


def drop_blank_rows(sheet: DataFrame) -> DataFrame:
    """Drop rows whose cells are all empty; a row of spaces is kept."""
    filled = F.exists(F.col(CELLS), lambda c: c.getField("text").isNotNull() & (c.getField("text") != ""))
    return sheet.where(filled)


def _integer(c: Column) -> Column:
    return cell_number(c, "bigint")


def _small_integer(c: Column) -> Column:
    return cell_number(c, "int")


def _value(c: Column) -> Column:
    return cell_number(c, "decimal(10,4)")


# Each sheet's cells, by position: output column and the converter that types it.
FLAVDESC_CELLS = (
    ("nutrient_code", _integer),
    ("flavonoid_description", cell_text),
    ("flavonoid_class", cell_text),
    ("tagname", cell_text),
    ("unit", cell_text),
    ("decimals", _small_integer),
)
MAINFOODDESC_CELLS = (
    ("food_code", _integer),
    ("start_date", cell_date),
    ("end_date", cell_date),
    ("main_food_description", cell_text),
)
FLAVVAL_CELLS = (
    ("food_code", _integer),
    ("nutrient_code", _integer),
    ("start_date", cell_date),
    ("end_date", cell_date),
    ("nutrient_value", _value),
)


def type_cells(sheet: DataFrame, cells, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop empty rows, bind cells by position and type them in one projection."""
    positional = drop_blank_rows(sheet).select(
        *keep, *[F.get(F.col(CELLS), i).alias(name) for i, (name, _) in enumerate(cells)]
    )
    converters = {name: (lambda c: c) for name in keep}
    converters.update({name: fn for name, fn in cells})
    return apply_converters(positional, converters)


def stage_flavdesc(sheet: DataFrame) -> DataFrame:
    """Compound sheet: code, description, class, tag name, unit, decimals."""
    return type_cells(sheet, FLAVDESC_CELLS)


def stage_mainfooddesc(sheet: DataFrame) -> DataFrame:
    """Food dictionary sheet: code, validity dates cut to dates, description."""
    return type_cells(sheet, MAINFOODDESC_CELLS)


def flavval_values(sheet: DataFrame) -> DataFrame:
    """Measurement sheet typed, with its source position but no id yet."""
    return type_cells(sheet, FLAVVAL_CELLS, keep=("source_file", "row_no"))


def stage_flavval(sheet: DataFrame, keep_source: bool = False) -> DataFrame:
    """Measurement sheet typed, numbered 1, 2, ... in (file, sheet row) order."""
    values = assign_ids(flavval_values(sheet), ["source_file", "row_no"])
    cols = ["id"]
    if keep_source:
        cols += ["source_file", "row_no"]
    return values.select(*cols, "food_code", "nutrient_code", "start_date", "end_date", "nutrient_value")
