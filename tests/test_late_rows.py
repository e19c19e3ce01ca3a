"""Back-dated arrivals, planted key faults, reloads without data lines and table creation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lastro.operators.history import version_changes
from lastro.plans import jobs, warehouse
from lastro.schemas import HEAD_OFFICE_TABLES

D, TS = dt.date, dt.datetime
ROW = "cnpj string, data timestamp_ntz, endereco string, complement string, bairro string, cep string, municipio string, uf string"


def _head_offices(spark, rows):
    # Made-up institutions and streets.
    df = spark.createDataFrame([(c, ts, street, None, "B", "1", "M", "SP") for c, ts, street in rows], ROW)
    return df.withColumnRenamed("complement", "complemento")


def test_only_institutions_with_late_arrivals_are_rebuilt(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "wh")
    stored = [("1", TS(2024, 1, 1), "RUA A 1"), ("1", TS(2024, 3, 1), "RUA C 3"), ("2", TS(2024, 1, 1), "RUA X 1"), ("2", TS(2024, 3, 1), "RUA Y 1")]
    for table in HEAD_OFFICE_TABLES:
        _head_offices(spark, stored if table == "bancos" else []).write.parquet(f"{folder}/{table}.parquet")
    late = _head_offices(spark, [("1", TS(2024, 2, 1), "RUA B 2"), ("2", TS(2024, 3, 2), "RUA Z 1")])
    late.select(F.lit("bancos").alias("source"), "*").write.parquet(f"{folder}/head_office_arrivals.parquet")
    spark.createDataFrame([(D(2024, 3, 1), "dim_endereco", "sede")], "load_date date, table_name string, data_type string").write.parquet(
        f"{folder}/dw_load_control.parquet")

    jobs.load_head_office_addresses(spark, folder, root)
    changes = jobs.apply_late_addresses(spark, folder, root).collect()
    assert {(c.cnpj[-1], c.registration_date, c.change) for c in changes} == {("1", D(2024, 1, 1), "close"), ("1", D(2024, 2, 1), "insert")}
    rebuilt = sorted(tuple(r) for r in warehouse.late_row_rebuild(spark, folder).select("cnpj", "registration_date", "street").collect())
    now = jobs.current_version(spark, root, "dim_endereco")
    assert now.columns == [f.name for f in warehouse.declared_schema("dim_endereco")]
    rows = sorted(tuple(r) for r in now.select("cnpj", "registration_date", "street").collect())
    assert [r for r in rows if r[0].endswith("1")] == rebuilt and len(rebuilt) == 3 and len(rows) == 5
    assert jobs.apply_late_addresses(spark, folder, root).count() == 0


def test_changes_report_removed_and_replaced_versions(spark):
    schema = "k int, registration_date date, date_end date, v string"
    prior = spark.createDataFrame([(1, D(2024, 1, 1), D(2024, 1, 4), "a"), (1, D(2024, 1, 5), None, "b"), (2, D(2024, 1, 1), None, "a")], schema)
    new = spark.createDataFrame([(1, D(2024, 1, 1), None, "a"), (2, D(2024, 1, 1), None, "c")], schema)
    got = {(r.k, r.registration_date.day, r.v, r.change) for r in version_changes(prior, new, ["k"]).collect()}
    assert got == {(1, 1, "a", "close"), (1, 5, "b", "remove"), (2, 1, "c", "replace")}


def test_planted_duplicate_and_orphan_are_reported(spark):
    dims = {"d1": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long"), "d2": spark.createDataFrame([(7,)], "id long")}
    fact = spark.createDataFrame([(1, 7), (2, 9), (None, 9)], "a long, b long")
    got = sorted(tuple(r) for r in warehouse.key_problems(fact, dims, {"a": "d1", "b": "d2"}).collect())
    assert got == [("d1", "id", 1, "duplicate_key", 2), ("fato_receita_lucro", "b", 9, "orphan", 2)]


def test_reload_without_data_lines_leaves_no_row_of_the_file(spark, scratch_dir):
    target, quarantine = os.path.join(scratch_dir, "statements"), os.path.join(scratch_dir, "quarantine")
    head = "title\nbase date\nheader\n"
    for turn, text in enumerate([head + "BANK A;1\n", head]):
        folder = os.path.join(scratch_dir, str(turn))
        files = [("/x/dados_03-2020.csv", TS(2024, 1, 1), text), ("/x/dados_06-2020.csv", TS(2024, 1, 1), head + "BANK B;2\n")]
        spark.createDataFrame(files, "file_path string, modified_at timestamp_ntz, content string").write.parquet(f"{folder}/report_files.parquet")
        jobs.load_statement_files(spark, folder, target, quarantine)
        names = sorted(r.instituicao for r in jobs.stored_statements(spark, target).collect())
        assert names == (["BANK A", "BANK B"], ["BANK B"])[turn]


def test_creating_tables_again_lists_the_same_columns(spark, sf0001, scratch_dir):
    first = jobs.create_tables(spark, scratch_dir).collect()
    jobs.load_head_office_addresses(spark, sf0001, scratch_dir)
    assert jobs.create_tables(spark, scratch_dir).collect() == first
    assert jobs.create_warehouse_tables(spark, sf0001).count() == len(first)
