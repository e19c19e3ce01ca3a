"""Toll-road passages: three row-aligned files per archive stitched into one table.

Line *n* of the vehicle CSV, the plaza TSV and the fixed-width payment file
describe the same passage.  Each file is parsed on its own first (so a quoted
comma cannot shift columns), keyed by (archive, line position), and the three are
combined with one aggregation on that key: a single shuffle, and a shorter file
simply leaves its fields NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import parse_toll_timestamp
from lastro.functions.text import blank_to_null
from lastro.sources.archives import expand_archives, member_base_name
from lastro.sources.tables import read_table

ARCHIVE_TABLE = "toll_archives"
VEHICLE_FILE = "vehicle-data.csv"
PLAZA_FILE = "tollplaza-data.tsv"
PAYMENT_FILE = "payment-data.txt"

# Header names of the fields each extract keeps: (output column, header, type).
VEHICLE_FIELDS = [
    ("row_id", "Rowid", "bigint"),
    ("passage_time", "Timestamp", "string"),
    ("vehicle_number", "Anonymized Vehicle number", "bigint"),
    ("vehicle_type", "Vehicle type", "string"),
]
PLAZA_FIELDS = [
    ("axles", "Number of axles", "int"),
    ("tollplaza_id", "Tollplaza id", "int"),
    ("tollplaza_code", "Tollplaza code", "string"),
]
# Fixed-width payment fields: (output column, first character, last character), 1-based inclusive.
PAYMENT_FIELDS = [
    ("payment_code", 65, 67),
    ("vehicle_code", 69, 73),
]

def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return expand_archives(read_table(spark, folder, ARCHIVE_TABLE))


def toll_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every toll archive's member files."""
    return archive_lines(spark, folder).select("archive_path", "member", "line_no", "line")


def _split(c: F.Column, sep: str, quoted: bool) -> F.Column:
    """Fields of a line of any width; an empty field is NULL if fields may be quoted.

    A quoted field may hold separators, and a doubled quote stands for one.
    """
    if not quoted:
        return F.split(c, sep)
    found = F.regexp_extract_all(F.concat(F.lit(sep), c), F.lit(f'{sep}("(?:[^"]++|"")*+"|[^{sep}]*+)'), F.lit(1))
    return F.transform(found, lambda x: F.when(x.rlike('(?s)^".*"\\z') & (F.length(x) > 1), F.replace(
        F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).when(x != "", x))


def _delimited_fields(fields: list[tuple[str, str, str]], values: F.Column, header: F.Column) -> list[F.Column]:
    """Field columns of a split line, found by name in the split header.

    ``values`` and ``header`` should be column references to arrays computed in an
    earlier projection, so each line is parsed once.
    """
    out = []
    for column, name, dtype in fields:
        pos = F.array_position(header, F.lit(name))
        value = F.when(pos > 0, F.get(values, (pos - 1).cast("int")))
        out.append((value if dtype == "string" else F.trim(value).try_cast(dtype)).alias(column))
    return out


def _split_with_header(sep: str, quoted: bool) -> tuple[F.Column, F.Column]:
    """Split data line and header names."""
    header = F.transform(_split(F.col("first_line"), sep, quoted), F.trim)
    return _split(F.col("line"), sep, quoted), header


def _fixed_fields(fields: list[tuple[str, int, int]]) -> list[F.Column]:
    return [blank_to_null(F.trim(F.substring("line", start, end - start + 1))).alias(name)
            for name, start, end in fields]


def _delimited(lines: DataFrame, member: str, fields: list[tuple[str, str, str]], sep: str,
               quoted: bool) -> DataFrame:
    """Parse a headed delimited member; fields are found by header name in each file."""
    rows = lines.where((member_base_name(F.col("member")) == member) & (F.col("line_no") > 1))
    values, header = _split_with_header(sep, quoted)
    staged = rows.select("archive_path", "line_no", values.alias("_v"), header.alias("_h"))
    return staged.select(
        "archive_path", (F.col("line_no") - 1).cast("int").alias("line_no"),
        *_delimited_fields(fields, F.col("_v"), F.col("_h")))


def vehicles(lines: DataFrame) -> DataFrame:
    """Row id, time, vehicle number and type from each vehicle CSV (quoted fields allowed)."""
    return _delimited(lines, VEHICLE_FILE, VEHICLE_FIELDS, ",", quoted=True)


def plazas(lines: DataFrame) -> DataFrame:
    """Axles and toll plaza id and code from each tab-separated plaza file."""
    return _delimited(lines, PLAZA_FILE, PLAZA_FIELDS, "\t", quoted=False)


def payments(lines: DataFrame, fields: list[tuple[str, int, int]] = PAYMENT_FIELDS) -> DataFrame:
    """Fixed-width fields of each headerless payment file, trimmed; blank or missing gives NULL."""
    rows = lines.where(member_base_name(F.col("member")) == PAYMENT_FILE)
    return rows.select("archive_path", "line_no", *_fixed_fields(fields))


def toll_extract_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles(archive_lines(spark, folder))


def toll_extract_plazas(spark: SparkSession, folder: str) -> DataFrame:
    return plazas(archive_lines(spark, folder))


def toll_extract_payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments(archive_lines(spark, folder))


PASSAGE_COLUMNS = [
    "archive_path", "line_no", "row_id", "passage_time", "vehicle_number", "vehicle_type",
    "axles", "tollplaza_id", "tollplaza_code", "payment_code", "vehicle_code",
]


def consolidate(lines: DataFrame) -> DataFrame:
    """One passage per (archive, line position) from the three parsed files.

    A single projection over the expanded lines parses each row by the member it
    belongs to (data lines of the headed files are numbered after their header),
    and one aggregate on (archive, position) stitches the three files, so the
    archives are expanded once and shuffled once.
    """
    base = member_base_name(F.col("member"))
    is_vehicle, is_plaza, is_payment = base == VEHICLE_FILE, base == PLAZA_FILE, base == PAYMENT_FILE
    keep = ((is_vehicle | is_plaza) & (F.col("line_no") > 1)) | is_payment
    position = F.when(is_payment, F.col("line_no")).otherwise(F.col("line_no") - 1).cast("int")
    csv_values, csv_header = _split_with_header(",", True)
    tsv_values, tsv_header = _split_with_header("\t", False)
    member = base.alias("_member")
    staged = lines.where(keep).select("archive_path", position.alias("line_no"), member, "line", "first_line")
    staged = staged.select(
        "archive_path", "line_no", "_member", "line",
        F.when(F.col("_member") == VEHICLE_FILE, csv_values).alias("_cv"),
        F.when(F.col("_member") == VEHICLE_FILE, csv_header).alias("_ch"),
        F.when(F.col("_member") == PLAZA_FILE, tsv_values).alias("_tv"),
        F.when(F.col("_member") == PLAZA_FILE, tsv_header).alias("_th"),
    )
    parsers = [
        (VEHICLE_FILE, [f[0] for f in VEHICLE_FIELDS], _delimited_fields(VEHICLE_FIELDS, F.col("_cv"), F.col("_ch"))),
        (PLAZA_FILE, [f[0] for f in PLAZA_FIELDS], _delimited_fields(PLAZA_FIELDS, F.col("_tv"), F.col("_th"))),
        (PAYMENT_FILE, [f[0] for f in PAYMENT_FIELDS], _fixed_fields(PAYMENT_FIELDS)),
    ]
    fields = [F.when(F.col("_member") == file, col).alias(name)
              for file, names, cols in parsers for name, col in zip(names, cols)]
    cols = PASSAGE_COLUMNS[2:]
    merged = staged.select("archive_path", "line_no", *fields).groupBy("archive_path", "line_no").agg(
        *[F.max(c).alias(c) for c in cols])
    return merged.withColumn("vehicle_type", F.upper(F.col("vehicle_type"))).select(*PASSAGE_COLUMNS)


def toll_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of every toll archive, nine fields stitched by line position."""
    return consolidate(archive_lines(spark, folder))


def toll_vehicle_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passages per vehicle type and toll plaza."""
    passages = toll_consolidate(spark, folder)
    return passages.groupBy(F.upper(F.trim("vehicle_type")).alias("vehicle_type"), "tollplaza_id").agg(
        F.count(F.lit(1)).alias("n_passages")
    )


def toll_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of passages by payment type.

    The window over all rows runs on the aggregated result, one row per payment code.
    """
    counts = toll_consolidate(spark, folder).groupBy("payment_code").agg(F.count(F.lit(1)).alias("n_passages"))
    total = F.sum("n_passages").over(Window.partitionBy())
    return counts.select("payment_code", "n_passages", (F.col("n_passages") / total).cast("double").alias("share"))


def toll_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Passages and distinct vehicles per toll plaza and day."""
    passages = toll_consolidate(spark, folder)
    return passages.groupBy("tollplaza_id", parse_toll_timestamp(F.col("passage_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_passages"), F.count_distinct("vehicle_number").alias("n_vehicles")
    )
