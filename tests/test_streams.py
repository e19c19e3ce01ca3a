"""Streaming jobs end equal to their batch counterparts, and resume from checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lastro.plans import address, ingest, reports
from lastro.schemas import ADDRESS_DIM_COLUMNS, raw_schema
from lastro.streaming import branches, feeds
from lastro.streaming import reports as report_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_branch_stream_equals_batch_dimension(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "branches")
    streamed = branches.branch_address_stream(spark, sf001, state)
    batch = address.dim_address_with_branches(spark, sf001).where(F.col("address_type") == "AGENCIA")
    assert _rows(streamed.select(*ADDRESS_DIM_COLUMNS)) == _rows(batch.select(*ADDRESS_DIM_COLUMNS))
    # A restart from the checkpoint finds nothing new and keeps the same rows.
    again = branches.branch_address_stream(spark, sf001, state)
    assert _rows(again.select(*ADDRESS_DIM_COLUMNS)) == _rows(batch.select(*ADDRESS_DIM_COLUMNS))


def test_bank_stream_equals_ingest_into_empty_table(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "bancos")
    streamed = feeds.bancos_stream_ingest(spark, sf001, state)
    batch = ingest.new_states(ingest.payloads(spark, sf001), spark.createDataFrame([], raw_schema("bancos")), "bancos")
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
    assert _rows(feeds.bancos_stream_ingest(spark, sf001, state)) == _rows(streamed)


def test_report_stream_equals_statement_load(spark, sf001, scratch_dir):
    state = os.path.join(scratch_dir, "reports")
    streamed = report_stream.statement_stream_load(spark, sf001, state)
    batch = reports.statement_load(spark, sf001)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_branch_stream_over_a_folder_of_files_with_restart(spark, sf001, scratch_dir):
    """The branch table split into several files arrives in several micro-batches, older
    position days after newer ones (late rows), stopped and resumed from the checkpoint."""
    from lastro.sources.tables import read_table

    folder = os.path.join(scratch_dir, "raw")
    rows = read_table(spark, sf001, "agencias")
    # Four files, each a slice of position days, written out of day order.
    for lo, hi in [("2021", "2023"), ("", "2019"), ("2023", "9999"), ("2019", "2021")]:
        rows.where((F.col("data") >= lo) & (F.col("data") < hi)).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "agencias.parquet"))
    state = os.path.join(scratch_dir, "state")
    stream = branches.table_stream(spark, folder, "agencias")
    first = (stream.writeStream.foreachBatch(branches.make_batch_handler(spark, state))
             .option("checkpointLocation", f"{state}/_checkpoint").trigger(processingTime="1 second").start())
    first.processAllAvailable()
    first.stop()
    branches.run_branch_stream(spark, folder, state)
    streamed = branches.final_dimension(spark, state)
    batch = address.dim_address_with_branches(spark, sf001).where(F.col("address_type") == "AGENCIA")
    assert _rows(streamed.select(*ADDRESS_DIM_COLUMNS)) == _rows(batch.select(*ADDRESS_DIM_COLUMNS))


def test_bank_stream_in_fetch_order_over_several_batches(spark, sf001, scratch_dir):
    from lastro.sources.tables import read_table

    folder = os.path.join(scratch_dir, "raw")
    payloads = read_table(spark, sf001, "feed_payloads")
    for lo, hi in [("2000", "2019"), ("2019", "2022"), ("2022", "9999")]:
        part = payloads.where((F.date_format("fetched_at", "yyyy") >= lo) & (F.date_format("fetched_at", "yyyy") < hi))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_payloads.parquet"))
    state = os.path.join(scratch_dir, "state")
    streamed = feeds.bancos_stream_ingest(spark, folder, state)
    batch = ingest.new_states(ingest.payloads(spark, sf001), spark.createDataFrame([], raw_schema("bancos")), "bancos")
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_report_arriving_again_replaces_its_rows(spark, sf001, scratch_dir):
    from lastro.sources.tables import read_table

    folder = os.path.join(scratch_dir, "raw")
    files = read_table(spark, sf001, "report_files")
    files.coalesce(1).write.mode("append").parquet(os.path.join(folder, "report_files.parquet"))
    first_path = sorted(r.file_path for r in files.select("file_path").collect() if r.file_path.endswith("03-2000.csv"))[0]
    # The same file downloaded again with only its header lines left.
    again = files.where(F.col("file_path") == first_path).withColumn(
        "content", F.concat_ws("\n", F.slice(F.split("content", "\r?\n"), 1, 3)))
    again.coalesce(1).write.mode("append").parquet(os.path.join(folder, "report_files.parquet"))
    state = os.path.join(scratch_dir, "state")
    streamed = report_stream.statement_stream_load(spark, folder, state)
    batch = reports.statement_load(spark, sf001).where(F.col("file_path") != first_path)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))
