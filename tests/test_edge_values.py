"""Values at the edge of a format: quoting, line breaks, wide files, empty tables, file order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastro.functions.ids import cnpj_complete
from lastro.plans import company, raw, toll
from lastro.sources import feeds, reports
from lastro.streaming import feeds as bank_stream
from lastro.streaming import reports as report_stream


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_wide_and_quoted_vehicle_files(spark):
    names = [f"Extra {i}" for i in range(16)] + ["Rowid", "Timestamp", "Anonymized Vehicle number", "Vehicle type"]
    header = ",".join(names)
    line = ",".join(["x"] * 16 + ["7", '"Mon, ""1"""', "42", '"A\\"'])
    lines = spark.createDataFrame([("f.tgz", "vehicle-data.csv", 2, line, header)], "archive_path string, member string, line_no int, line string, first_line string")
    assert [str(v) for v in toll.vehicles(lines).first()[2:]] == ["7", 'Mon, "1"', "42", "A\\"]


def test_quotes_in_statement_lines(spark):
    line = '"BANCO ""X"" SA";5;"A\\";D'
    rows = spark.createDataFrame([("f", 4, None, line)], "file_path string, line_no int, period date, line string")
    assert tuple(reports.parse_statement_lines(rows).first()[3:7]) == ('BANCO "X" SA', "5", "A\\", "D")


def test_final_line_break_is_one_line_end(spark):
    assert one(spark, "a\n\n", reports.split_lines) == ["a", ""]
    assert one(spark, "a\r\n", reports.split_lines) == ["a"]


def test_line_break_after_an_id_is_no_id(spark):
    assert one(spark, "123\n", cnpj_complete) is None
    assert one(spark, "123", cnpj_complete)[:12] == "000001230001"


def test_payloads_must_be_json_to_the_end(spark):
    assert one(spark, '{"value":[]}\n', feeds.is_valid)
    assert not one(spark, '{"value":[]} junk', feeds.is_valid)
    assert not one(spark, "{'value':[]}", feeds.is_valid)


def test_fill_rate_of_an_empty_table(spark):
    rows = raw.fill_rate(spark.createDataFrame([], "a string, b string"), "t").collect()
    assert [(r["n_rows"], r["pct_filled"]) for r in rows] == [(0, None)] * 2


def test_sample_does_not_depend_on_the_layout(spark, scratch_dir):
    rows = spark.range(2000).select((F.col("id") % 700).alias("a"), F.when(F.col("id") % 3 > 0, "x").alias("b"))
    rows.repartition(3).write.parquet(f"{scratch_dir}/three")
    drawn = [sorted(map(str, company.sample_rows(df, 0.1, 5).collect())) for df in (rows, spark.read.parquet(f"{scratch_dir}/three"))]
    assert drawn[0] == drawn[1] and 120 < len(drawn[0]) < 290


def test_bank_states_keep_the_earliest_fetch_in_any_order(spark, scratch_dir):
    body = '{"value":[{"CNPJ":"00000001"}]}'
    handle = bank_stream.make_batch_handler(spark, f"{scratch_dir}/{bank_stream.TABLE}")
    for batch, year in enumerate((2022, 2020)):
        day = dt.datetime(year, 1, 1)
        handle(spark.createDataFrame(
            [(batch, "SedesBancoComMultCE", day.date(), day, body)],
            "payload_id long, feed string, snapshot_date date, fetched_at timestamp_ntz, body string"), batch)
    assert [r["data"].year for r in bank_stream.stored_states(spark, scratch_dir).collect()] == [2020]


def test_reports_keep_the_copy_modified_last(spark, scratch_dir):
    handle = report_stream.make_batch_handler(scratch_dir)

    def copy(year, name):
        return ("x/dados_03-2020.csv", dt.datetime(year, 1, 1), f"title\ndate\nheader\n{name};1\n")

    schema = "file_path string, modified_at timestamp_ntz, content string"
    handle(spark.createDataFrame([copy(2021, "B"), copy(2023, "NEW"), copy(2020, "A")], schema), 0)
    handle(spark.createDataFrame([copy(2022, "C")], schema), 1)
    assert [r[3] for r in report_stream.loaded_statements(spark, scratch_dir).collect()] == ["NEW"]
