"""Downloaded quarterly income-statement reports.

A report is a UTF-8 text file ``dados_MM-YYYY.csv``: a title line, a base-date
line and a header, then one ``;``-separated line per institution with 41 fields,
then a footer that starts with the consolidation-type legend.  Files are stored
whole, one per row, so each file is split into lines inside the task that holds
it; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.numbers import parse_decimal
from lastro.schemas import MEASURE_TYPE, STATEMENT_COLUMNS, STATEMENT_DESCRIPTIVE, STATEMENT_MEASURES
from lastro.sources.files import read_lines

# The footer legend: reading stops at the first line that starts with it.
FOOTER_MARKER = "TCB - Tipo de Consolidado Bancário"
HEADER_LINES = 3
FIELD_SEPARATOR = ";"
REPORT_NAME = r"^dados_([0-9]{2})-([0-9]{4})\.csv\z"

_LINE_BREAK = r"\r\n|\r|\n"
_FIELDS_SCHEMA = ", ".join(f"{c} string" for c in STATEMENT_COLUMNS)


def file_name(path: F.Column) -> F.Column:
    """The text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def report_period(name: F.Column) -> F.Column:
    """First day of the report's month for a name ``dados_MM-YYYY.csv`` with a valid month."""
    mm_yyyy = F.concat(F.regexp_extract(name, REPORT_NAME, 1), F.lit("/"), F.regexp_extract(name, REPORT_NAME, 2))
    return F.when(name.rlike(REPORT_NAME), F.try_to_date(mm_yyyy, "MM/yyyy"))


def split_lines(content: F.Column) -> F.Column:
    """Lines of a text split at LF, CRLF or CR; a final terminator adds no empty line."""
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, _LINE_BREAK))


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _before_footer(lines: F.Column) -> F.Column:
    """The lines before the first one that starts with the footer legend."""
    footer_at = F.array_position(F.transform(lines, lambda ln: ln.startswith(FOOTER_MARKER)), F.lit(True))
    return F.when(footer_at > 0, F.slice(lines, 1, footer_at - 1)).otherwise(lines)


def data_line_array(content: F.Column, limit: int | None = None) -> F.Column:
    """A file's institution lines as ``array<struct<line_no, line>>``, in file order.

    Lines are numbered from 1, stripped, and kept when past the three header lines
    and not blank; ``limit`` keeps only the first ones.  Everything happens inside
    the row holding the file, so slicing a file needs no shuffle.
    """
    numbered = F.transform(
        _before_footer(split_lines(content)),
        lambda ln, i: F.struct((i + 1).cast("int").alias("line_no"), _strip(ln).alias("line")),
    )
    kept = F.filter(numbered, lambda x: (x["line_no"] > HEADER_LINES) & (x["line"] != ""))
    return kept if limit is None else F.slice(kept, 1, limit)


def data_lines(files: DataFrame, limit: int | None = None) -> DataFrame:
    """(file_path, period, line_no, line) for the institution lines of each file."""
    staged = files.select(
        "file_path",
        report_period(file_name(F.col("file_path"))).alias("period"),
        F.explode(data_line_array(F.col("content"), limit)).alias("_l"),
    )
    return staged.select("file_path", "period", "_l.line_no", "_l.line")


def parse_statement_lines(lines: DataFrame, thousands: str = ".", decimal: str = ",") -> DataFrame:
    """Statement rows from data lines: 41 ``;`` fields with ``"`` quoting, typed measures.

    Missing fields are NULL and extra fields are dropped; blank fields are NULL.
    """
    fields = F.from_csv(F.col("line"), _FIELDS_SCHEMA, {"sep": FIELD_SEPARATOR, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    staged = lines.select("file_path", "line_no", "period", fields.alias("_f"))
    return staged.select(
        "file_path", "line_no", "period",
        *[F.when(F.trim(F.col(f"_f.{c}")) != "", F.col(f"_f.{c}")).alias(c) for c in STATEMENT_DESCRIPTIVE],
        *[parse_decimal(F.col(f"_f.{c}"), thousands, decimal).cast(MEASURE_TYPE).alias(c) for c in STATEMENT_MEASURES],
    )


STATEMENT_LOAD_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("period", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in STATEMENT_DESCRIPTIVE]
    + [T.StructField(c, T.DecimalType(20, 2)) for c in STATEMENT_MEASURES]
)


def matching_reports(files: DataFrame) -> DataFrame:
    """Report files whose name is exactly ``dados_MM-YYYY.csv`` with a valid month."""
    return files.where(report_period(file_name(F.col("file_path"))).isNotNull())


def misnamed_reports(files: DataFrame) -> DataFrame:
    """``.csv`` files whose names do not match the report pattern (to quarantine)."""
    name = file_name(F.col("file_path"))
    return files.where(name.endswith(".csv") & report_period(name).isNull())


def load_statements(files: DataFrame, limit: int | None = None) -> DataFrame:
    """Typed statement rows from every matching report file, one per data line
    (the first ``limit`` data lines of each file when given)."""
    return parse_statement_lines(data_lines(matching_reports(files), limit))


def load_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed statement rows from the report files in a folder, as ``load_statements`` gives them.

    Files are read in splits, so a report of any size is loaded by many tasks.  ``line_no`` is a bigint here.
    """
    lines = read_lines(spark, path).withColumn("period", report_period(F.col("member"))).where(F.col("period").isNotNull())
    footers = lines.where(F.col("line").startswith(FOOTER_MARKER)).groupBy("archive_path", "member").agg(F.min("line_no").alias("_footer"))
    kept = lines.join(footers, ["archive_path", "member"], "left").where((F.col("line_no") > HEADER_LINES) & (F.col("_footer").isNull() | (F.col("line_no") < F.col("_footer"))))
    rows = kept.select(F.concat_ws("/", "archive_path", "member").alias("file_path"), "period", "line_no", _strip(F.col("line")).alias("line"))
    return parse_statement_lines(rows.where("line != ''"))
