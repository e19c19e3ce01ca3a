"""Plain text files on shared storage: numbered lines, headed CSV/TSV and fixed width.

Files are read in splits, so one file may be larger than any worker's memory.  Lines are
numbered within their split, and a running sum of the lines in earlier splits gives the
number in the file.  The returned frames have the same shape as expanded archive members, so
the same parsers apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(archive_path, member, line_no, line, first_line) for every line of every matching file.

    ``archive_path`` is the file's folder and ``member`` its name; lines split at LF,
    CRLF or CR and a final terminator adds no empty line.
    """
    options = {"pathGlobFilter": glob} if glob else {}
    lines = spark.read.text(path, **options).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_split").agg(F.count("*").alias("_n"), F.min_by("line", "_at").alias("_first"))
    whole = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    splits = splits.select(
        "_path", "_split", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_before"), F.first("_first").over(whole).alias("first_line"))
    number = F.row_number().over(Window.partitionBy("_path", "_split").orderBy("_at"))
    numbered = lines.withColumn("_number", number).join(splits, ["_path", "_split"])
    return numbered.select(
        F.regexp_extract("_path", r"^(.*)/[^/]*$", 1).alias("archive_path"), F.regexp_extract("_path", r"([^/]*)$", 1).alias("member"),
        (F.col("_before") + F.col("_number")).alias("line_no"), "line", "first_line",
    )


def read_headed_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """A headed delimited file with an all-text schema, keeping only ``columns``."""
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
    return reader.csv(path).select(*columns)


def fixed_width(lines: DataFrame, fields: list[tuple[str, int, int]]) -> DataFrame:
    """Fields at fixed 1-based inclusive positions of each line, trimmed; blank or past
    the end of a short line gives NULL."""
    return lines.select(
        *[c for c in ("archive_path", "member", "line_no") if c in lines.columns],
        *[F.nullif(F.trim(F.substring("line", start, end - start + 1)), F.lit("")).alias(name)
          for name, start, end in fields],
    )


def numbered_slice(lines: DataFrame, n_rows: int, skip: int = 1) -> DataFrame:
    """The first ``n_rows`` lines of each file after ``skip`` header lines."""
    return lines.where((F.col("line_no") > skip) & (F.col("line_no") <= skip + n_rows))
