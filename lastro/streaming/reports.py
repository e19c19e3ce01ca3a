"""Statement reports loaded as they arrive, read as a stream of report files.

Each micro-batch quarantines misnamed ``.csv`` files and parses the matching
reports into statement rows in its own batch folder.  A file path that arrives
again replaces its earlier rows: the final table keeps, per file, the rows of the
copy modified last, in whatever order the copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.plans.reports import REPORT_TABLE
from lastro.session import fresh_folder
from lastro.sources.reports import STATEMENT_LOAD_SCHEMA, load_statements, matching_reports, misnamed_reports
from lastro.streaming.common import read_batches, run_to_completion, table_stream, write_batch

ARRIVAL_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampNTZType())])


def make_batch_handler(state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = F.max_by(F.struct("modified_at", "content"), F.struct("modified_at", "content")).alias("_latest")
        batch = batch.groupBy("file_path").agg(latest).select("file_path", "_latest.*")
        write_batch(misnamed_reports(batch).select("file_path", "modified_at"), f"{state}/quarantine", batch_id)
        write_batch(matching_reports(batch).select("file_path", "modified_at"), f"{state}/files", batch_id)
        write_batch(load_statements(batch), f"{state}/statements", batch_id)

    return handle


def run_report_stream(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int = 1) -> None:
    stream = table_stream(spark, folder, REPORT_TABLE, max_files_per_trigger)
    run_to_completion(stream, make_batch_handler(state), f"{state}/_checkpoint")


def loaded_statements(spark: SparkSession, state: str) -> DataFrame:
    """Statement rows of the copy of each file that was modified last."""
    files = read_batches(spark, f"{state}/files", ARRIVAL_SCHEMA)
    latest = files.groupBy("file_path").agg(F.max_by("batch_id", F.struct("modified_at", "batch_id")).alias("batch_id"))
    rows = read_batches(spark, f"{state}/statements", STATEMENT_LOAD_SCHEMA)
    return rows.join(latest, ["file_path", "batch_id"], "left_semi").drop("batch_id")


def statement_stream_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The statement table as built by streaming every report file."""
    state = state or fresh_folder(spark, "statement_stream_load")
    run_report_stream(spark, folder, state)
    return loaded_statements(spark, state)
