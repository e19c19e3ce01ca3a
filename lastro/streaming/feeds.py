"""Bank head-office payloads ingested as a stream.

Each micro-batch parses the valid bank-feed payloads it received, reduces them to
record states with their earliest fetch time and appends them.  A state that several
batches hold is stored by each and read with the earliest time of all, so the order of
files does not matter and no batch reads earlier ones.  Batches are written to their own
folders with overwrite, so a retried batch never stores a state twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.plans.ingest import PAYLOAD_TABLE, new_states
from lastro.schemas import RAW_COLUMNS, raw_schema, state_columns
from lastro.session import fresh_folder
from lastro.streaming.common import read_batches, run_to_completion, table_stream, write_batch

TABLE = "bancos"


def make_batch_handler(spark: SparkSession, sink: str):
    schema = raw_schema(TABLE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(new_states(batch, spark.createDataFrame([], schema), TABLE), sink, batch_id)

    handle.schema = schema
    return handle


def run_bancos_stream(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int = 1) -> None:
    stream = table_stream(spark, folder, PAYLOAD_TABLE, max_files_per_trigger)
    run_to_completion(stream, make_batch_handler(spark, f"{state}/{TABLE}"), f"{state}/_checkpoint")


def stored_states(spark: SparkSession, state: str) -> DataFrame:
    batches = read_batches(spark, f"{state}/{TABLE}", raw_schema(TABLE))
    return batches.groupBy(*state_columns(TABLE)).agg(F.min("data").alias("data")).select(*RAW_COLUMNS[TABLE])


def bancos_stream_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The bancos raw table as built by streaming every bronze payload."""
    state = state or fresh_folder(spark, "bancos_stream_ingest")
    run_bancos_stream(spark, folder, state)
    return stored_states(spark, state)
