"""Relational helpers and file readers on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.operators import relational as R
from lastro.sources import files


def test_conform_schema_casts_orders_and_fills(spark):
    df = spark.createDataFrame([("7", "x", "junk"), ("1.5", None, "y")], "number string, street string, extra string")
    target = T.StructType([T.StructField("street", T.StringType()), T.StructField("number", T.IntegerType()),
                           T.StructField("city", T.StringType())])
    out = R.conform_schema(df, target)
    assert out.columns == ["street", "number", "city"]
    assert [tuple(r) for r in out.collect()] == [("x", 7, None), (None, None, None)]


def test_dedup_by_date_keeps_defined_date(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2020, 1, 2)), ("a", d(2020, 1, 1)), (None, d(2020, 1, 3)), (None, d(2020, 1, 4))],
                               "v string, day date")
    assert sorted(map(tuple, R.dedup_by_date(df, "day").collect()), key=repr) == sorted(
        [("a", d(2020, 1, 1)), (None, d(2020, 1, 3))], key=repr)
    assert sorted(map(tuple, R.dedup_by_date(df, "day", keep="latest").collect()), key=repr) == sorted(
        [("a", d(2020, 1, 2)), (None, d(2020, 1, 4))], key=repr)


def test_join_update_is_set_based(spark):
    target = spark.createDataFrame([(1, None), (2, dt.date(2020, 1, 1)), (3, None)], "k int, date_end date")
    source = spark.createDataFrame([(1, dt.date(2021, 5, 5))], "k int, new_end date")
    out = sorted(map(tuple, R.join_update(target, source, ["k"], "date_end", "new_end").collect()))
    assert out == [(1, dt.date(2021, 5, 5)), (2, dt.date(2020, 1, 1)), (3, None)]


def test_filters_counts_and_groups(spark):
    df = spark.createDataFrame([("RUA A",), ("  ",), (None,), ("RODOVIA BR 101",), ("RUA A",)], "e string")
    assert R.filter_blank(df, "e").count() == 2
    assert R.filter_pattern(df, "e", like=["%BR %"], rlike=["^RUA"]).count() == 3
    row = R.counts(df, {"n_blank": F.coalesce(F.trim("e"), F.lit("")) == ""}).first()
    assert (row.n_rows, row.n_blank) == (5, 2)
    assert [tuple(r) for r in R.duplicate_groups(df, ["e"]).collect()] == [("RUA A", 2)]
    typed = R.constant_columns(df, {"branch_code": (None, "string"), "address_type": ("SEDE", "string")})
    assert typed.schema["branch_code"].dataType == T.StringType()
    view = R.query_view(df, "addresses_under_test", "SELECT count(*) AS n FROM addresses_under_test WHERE e LIKE 'RUA%'")
    assert view.first().n == 2


def test_line_numbered_files_and_fixed_width(spark, scratch_dir):
    path = os.path.join(scratch_dir, "drop")
    os.makedirs(path)
    with open(os.path.join(path, "payment-data.txt"), "w", newline="") as fh:
        fh.write("1".ljust(64) + "CSH VC001\r\n" + "2".ljust(64) + "TAG")
    with open(os.path.join(path, "vehicle-data.csv"), "w") as fh:
        fh.write("Rowid,Vehicle type\n1,car\n2,van\n3,truck\n")
    lines = files.read_lines(spark, path)
    pay = files.fixed_width(lines.where(F.col("member") == "payment-data.txt"),
                            [("payment_code", 65, 67), ("vehicle_code", 69, 73)])
    assert sorted((r.line_no, r.payment_code, r.vehicle_code) for r in pay.collect()) == [
        (1, "CSH", "VC001"), (2, "TAG", None)]
    sliced = files.numbered_slice(lines.where(F.col("member") == "vehicle-data.csv"), 2)
    assert [r.line for r in sliced.orderBy("line_no").collect()] == ["1,car", "2,van"]
    csv = files.read_headed_csv(spark, os.path.join(path, "vehicle-data.csv"), ["Vehicle type"])
    assert sorted(r[0] for r in csv.collect()) == ["car", "truck", "van"]
