"""Statement report files: loading, inventory, slices and gaps in the download folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.schemas import STATEMENT_COLUMNS
from lastro.sources import reports as R
from lastro.sources.tables import read_table

REPORT_TABLE = "report_files"


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_TABLE)


def statement_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every downloaded report's institution lines as typed statement rows."""
    return R.load_statements(report_files(spark, folder))


def inventory(files: DataFrame) -> DataFrame:
    """One row per file: name, period, line count and endings, footer and data-line count."""
    name = R.file_name(F.col("file_path"))
    staged = files.select(
        "file_path", "content",
        name.alias("file_name"),
        R.report_period(name).alias("period"),
    )
    crlf = F.size(F.split(F.col("content"), r"\r\n")) - 1
    lf_total = F.size(F.split(F.col("content"), r"\n")) - 1
    cr_total = F.size(F.split(F.col("content"), r"\r")) - 1
    bare_lf = lf_total - crlf
    bare_cr = cr_total - crlf
    ending = (
        F.when(lf_total + cr_total == 0, "none")
        .when((bare_lf == 0) & (bare_cr == 0), "CRLF")
        .when((crlf == 0) & (bare_cr == 0), "LF")
        .otherwise("mixed")
    )
    lines = R.split_lines(F.col("content"))
    has_footer = F.exists(lines, lambda ln: ln.startswith(R.FOOTER_MARKER))
    n_data = F.when(F.col("period").isNotNull(), F.size(R.data_line_array(F.col("content")))).otherwise(0)
    return staged.select(
        "file_path", "file_name",
        F.col("file_name").endswith(".csv").alias("is_csv"),
        "period",
        F.size(lines).cast("int").alias("n_lines"),
        ending.alias("line_ending"),
        has_footer.alias("has_footer"),
        n_data.cast("int").alias("n_data_lines"),
    )


def report_folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the downloaded report files."""
    return inventory(report_files(spark, folder))


SLICE_ROWS = 1388
SLICE_COLUMNS = 40


def report_slice(spark: SparkSession, folder: str, n_rows: int = SLICE_ROWS,
                 n_cols: int = SLICE_COLUMNS) -> DataFrame:
    """The first ``n_rows`` data rows and first ``n_cols`` statement columns of each report."""
    rows = R.load_statements(report_files(spark, folder), limit=n_rows)
    return rows.select("file_path", "line_no", "period", *STATEMENT_COLUMNS[:n_cols])


CALENDAR_START = dt.date(2000, 3, 1)
CALENDAR_END = dt.date(2024, 3, 1)


def quarter_ends(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> list[dt.date]:
    """First days of the quarter-end months from ``start`` to ``end``."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(dt.date(y, m, 1))
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return out


def missing_periods(files: DataFrame, calendar: list[dt.date]) -> DataFrame:
    """Per folder holding at least one report, the calendar periods it has no report for.

    The calendar is a literal array, so each folder's gaps come from one
    ``array_except`` instead of a cross join.
    """
    reports = R.matching_reports(files).select(
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        R.report_period(R.file_name(F.col("file_path"))).alias("period"),
    )
    present = reports.groupBy("folder").agg(F.collect_set("period").alias("_have"))
    wanted = F.array(*[F.lit(d) for d in calendar])
    return present.select("folder", F.explode(F.array_except(wanted, F.col("_have"))).alias("period"))


def missing_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly periods from 03/2000 to 03/2024 missing from each download folder."""
    return missing_periods(report_files(spark, folder), quarter_ends())


# Check SQL (DuckDB, tables as views by name).
MISSING_REPORT_PERIODS_SQL = f"""
WITH files AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(file_path, '([^/]*)$', 1) AS name
  FROM report_files
),
reports AS (
  SELECT folder, CAST(try_strptime('01/' || substr(name, 7, 2) || '/' || substr(name, 10, 4), '%d/%m/%Y') AS DATE) AS period
  FROM files WHERE regexp_full_match(name, 'dados_[0-9]{{2}}-[0-9]{{4}}\\.csv')
),
calendar AS (
  SELECT CAST(d AS DATE) AS period FROM generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 3 MONTH) t(d)
)
SELECT f.folder, c.period FROM (SELECT DISTINCT folder FROM reports WHERE period IS NOT NULL) f, calendar c
WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.folder = f.folder AND r.period = c.period)
"""
