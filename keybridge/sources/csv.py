"""CSV exports: loss-free reading by position or by header name, quoted writing, structure audit.

Every field is read as text and typed later by a table spec, so nothing is
guessed.  Quotes are escaped by doubling.  ``multiline=True`` keeps quoted
newlines inside their field; many tasks share the work on such a file too (see
:mod:`keybridge.sources.records`).  Rows with too few or too many fields land in
``_corrupt_record`` instead of being silently shifted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keybridge.sources.records import read_records

CORRUPT = "_corrupt_record"
#: How fields are written in all CSV exports.
FORMAT = {
    "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


class MissingColumns(ValueError):
    pass


def _reader(spark: SparkSession, multiline: bool):
    return spark.read.options(**FORMAT).option("header", True).option("multiLine", multiline).option("encoding", "UTF-8")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    bind: str = "position",
    multiline: bool = False,
    keep_corrupt: bool = False,
) -> DataFrame:
    """Read a CSV export as all-text columns named ``columns``.

    ``bind="position"`` takes fields in file order whatever the header says.
    ``bind="name"`` picks the columns by header name, ignores extra ones and
    raises :class:`MissingColumns` when one is absent.  An empty field is NULL
    and a quoted empty field is the empty string; both mean "no value" later.
    """
    if bind not in ("name", "position"):
        raise ValueError(f"unknown binding {bind!r}")
    names = list(columns)
    reader = _reader(spark, multiline)
    if bind == "name":
        names = _reader(spark, multiline).csv(path).columns
        if missing := [c for c in columns if c not in names]:
            raise MissingColumns(f"{path}: header lacks {missing}")
        reader = reader.option("enforceSchema", False)
    corrupt = [CORRUPT] if keep_corrupt else []
    ddl = ", ".join(f"`{c}` string" for c in [*names, *corrupt])
    records = read_records(spark, path, one_header=bind == "name") if multiline else None
    rows = reader.schema(ddl).csv(path) if records is None else records.select(F.from_csv("record", ddl, FORMAT).alias("row")).select("row.*")
    return rows.select(*columns, *corrupt)


def write_csv(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Write a table as CSV: header, LF endings, doubled quotes, NULL empty, ISO dates.

    With ``quote_all`` every field is quoted; otherwise only fields holding a
    comma, quote or line break are.  Surrounding spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("lineSep", "\n")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def audit_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Physical lines against records of a CSV export, in one row.

    ``records`` are parsed with quoted newlines kept; ``physical_lines`` are
    LF-terminated lines including the header, which counts once however many
    files repeat it.  ``passed`` holds when no record spans more than one line.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("physical_lines"),
        F.count_if(F.col("value").contains("\r")).alias("lines_with_cr"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )
    recs = read_csv(spark, path, columns, multiline=True)
    text = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    joined = F.concat_ws("\u0000", *text)
    rec_stats = recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(joined.rlike("[\r\n]")).alias("records_with_newline"),
        F.count_if(joined.rlike("[^\\x00-\\x7F]")).alias("records_with_non_ascii"),
    )
    found = line_stats.select(F.struct(
        (F.col("physical_lines") - F.col("files") + 1).alias("lines"), F.col("lines_with_cr").alias("with_cr")
    )).scalar()
    return rec_stats.select(
        F.col("records").cast("bigint").alias("records"),
        found["lines"].cast("bigint").alias("physical_lines"),
        F.col("records_with_newline").cast("bigint").alias("records_with_newline"),
        F.col("records_with_non_ascii").cast("bigint").alias("records_with_non_ascii"),
        found["with_cr"].cast("bigint").alias("lines_with_cr"),
        (found["lines"] == F.col("records") + 1).alias("passed"),
    )
