"""Write-side jobs: idempotent table creation, dimension loads with load marks, landings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lastro.operators.relational import insert_by_name
from lastro.plans import address, ingest, jobs
from lastro.schemas import ADDRESS_DIM_COLUMNS
from lastro.sources.tables import read_table


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_create_tables_keeps_existing_ones(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    log = read_table(spark, sf001, "dw_load_control")
    log.write.parquet(os.path.join(root, "dw_load_control"))
    first = _rows(jobs.create_tables(spark, root))
    assert _rows(jobs.create_tables(spark, root)) == first
    assert spark.read.parquet(os.path.join(root, "dw_load_control")).count() == log.count()
    assert spark.read.parquet(os.path.join(root, "fato_receita_lucro")).count() == 0


def test_address_loads_first_then_incremental_then_rerun(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = jobs.load_head_office_addresses(spark, sf001, root)
    assert first.count() > 0
    dim1 = jobs.current_version(spark, root, "dim_endereco")
    full = address.dim_address_first_load(spark, sf001)
    assert _rows(dim1, ADDRESS_DIM_COLUMNS) == _rows(full, ADDRESS_DIM_COLUMNS)
    marks = spark.read.parquet(os.path.join(root, "dw_load_control"))
    assert marks.count() == 1
    # The mark day is read again: merging those rows changes nothing.
    again = jobs.load_head_office_addresses(spark, sf001, root)
    assert again.count() == 0
    dim2 = jobs.current_version(spark, root, "dim_endereco")
    assert _rows(dim2, ADDRESS_DIM_COLUMNS) == _rows(full, ADDRESS_DIM_COLUMNS)


def test_bronze_landing_twice_gives_the_same_rows(spark, sf001, scratch_dir):
    bronze = os.path.join(scratch_dir, "bronze")
    payloads = ingest.payloads(spark, sf001)
    jobs.land_bronze(payloads, bronze)
    jobs.land_bronze(payloads, bronze)
    landed = spark.read.parquet(bronze).select(*ingest.PAYLOAD_COLUMNS)
    assert _rows(landed) == _rows(payloads.select(*ingest.PAYLOAD_COLUMNS))


def test_statement_reload_replaces_only_that_file(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "statements")
    quarantine = os.path.join(scratch_dir, "quarantine")
    jobs.load_statement_files(spark, sf001, target, quarantine)
    before = spark.read.parquet(target).count()
    jobs.load_statement_files(spark, sf001, target, quarantine)
    assert spark.read.parquet(target).count() == before
    assert spark.read.parquet(quarantine).where(~F.col("file_path").rlike(r"/dados_[0-9]{2}-[0-9]{4}\.csv$")).count() \
        == spark.read.parquet(quarantine).count()


def test_ingest_feed_rerun_appends_nothing(spark, sf001, scratch_dir):
    table_path = os.path.join(scratch_dir, "bancos")
    read_table(spark, sf001, "bancos").write.parquet(table_path)
    added = jobs.ingest_feed(spark, sf001, "bancos", table_path)
    assert added > 0
    assert jobs.ingest_feed(spark, sf001, "bancos", table_path) == 0


def test_company_star_and_extract_writes(spark, sf001, scratch_dir):
    from lastro.plans import company, raw, refresh, statements, toll, warehouse

    root = os.path.join(scratch_dir, "wh")
    jobs.load_company_dimension(spark, sf001, root)
    dim = jobs.current_version(spark, root, "dim_empresa")
    assert dim.count() == company.dim_company(spark, sf001).count()
    mark = spark.read.parquet(os.path.join(root, "dw_load_control")).collect()
    assert [(m.table_name, m.data_type) for m in mark] == [("dim_empresa", "registro")]

    refresh.build_star(spark, sf001, root)
    fact = jobs.current_version(spark, root, "fato_receita_lucro")
    assert fact.count() == statements.clean_statements(statements.statements(spark, sf001)).count()
    table = jobs.warehouse_table(spark, root, "fato_receita_lucro")
    quarter = fact.where("date = DATE'2000-03-01'")
    assert table.read(table.buckets_of(quarter)).where("date = DATE'2000-03-01'").count() == quarter.count() > 0

    out = os.path.join(scratch_dir, "toll")
    jobs.write_toll_extracts(spark, sf001, out)
    passages = spark.read.option("header", True).csv(os.path.join(out, "transformed_data"))
    assert passages.count() == toll.toll_consolidate(spark, sf001).count()
    assert "vehicle_type" in passages.columns

    bad = os.path.join(scratch_dir, "bad_dates")
    jobs.quarantine_invalid_dates(spark, sf001, bad)
    n_bad = spark.read.parquet(os.path.join(bad, "info_cadastral_entidades")).count()
    assert n_bad == raw.invalid_dates(spark, sf001).where(
        F.col("table_name") == "info_cadastral_entidades").agg(F.sum("n_rows")).first()[0]

    backfill = os.path.join(scratch_dir, "registry")
    jobs.write_registry_backfill(spark, sf001, backfill)
    assert spark.read.parquet(backfill).count() == ingest.registry_backfill(spark, sf001).count()

    bad_payloads = os.path.join(scratch_dir, "bad_payloads")
    jobs.quarantine_invalid_payloads(spark, sf001, bad_payloads)
    assert spark.read.parquet(bad_payloads).count() == ingest.payload_validation(spark, sf001).where(
        ~F.col("is_valid")).count()
    path = jobs.load_address_with_branches(spark, sf001, root)
    assert spark.read.parquet(path).count() == address.dim_address_with_branches(spark, sf001).count()
    assert warehouse.key_integrity(spark, sf001).where(F.col("problem") == "orphan").count() == 0


def test_published_dimensions_equal_the_stored_ones(spark, sf0001, scratch_dir):
    jobs.load_head_office_addresses(spark, sf0001, scratch_dir)
    for _ in range(2):
        assert jobs.publish_dimensions(spark, scratch_dir, "published") == ["dim_endereco"]
    stored = jobs.current_version(spark, scratch_dir, "dim_endereco")
    assert _rows(spark.table("published.dim_endereco"), stored.columns) == _rows(stored)
    # Columns in another order land under their own names.
    extra = stored.limit(3).select(*reversed(stored.columns))
    insert_by_name(extra, "published.dim_endereco")
    assert _rows(spark.table("published.dim_endereco"), stored.columns) == _rows(stored.unionByName(extra))
