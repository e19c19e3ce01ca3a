"""Shared pieces of the streaming jobs: file sources and idempotent batch sinks.

Every micro-batch writes its output to its own ``batch_id=<n>`` folder with
overwrite, so a batch that is retried after a failure replaces its earlier
attempt instead of adding rows twice.  Together with the query checkpoint this
gives exactly-once results for the final tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lastro.operators.history import null_safe_match
from lastro.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream, oldest files first.

    A micro-batch takes ``max_files_per_trigger`` files or, if given, files of
    ``max_bytes_per_trigger`` in all (one file at least).  A table stored as a folder of part files is streamed from that folder; a table
    stored as one file is streamed from its parent folder, filtered to that name.
    """
    batch = read_table(spark, folder, table)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = spark.readStream.schema(batch.schema).option(*limit)
    if single_file:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(table_path(folder, table))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """All batch folders written so far (with ``batch_id``), optionally up to a batch."""
    full = schema if "batch_id" in schema.fieldNames() else T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if upto is None else df.where(F.col("batch_id") <= upto)


def run_to_completion(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_per_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of each key's most recent batch."""
    latest = df.groupBy(*key_cols).agg(F.max("batch_id").alias("batch_id"))
    return df.alias("d").join(latest.alias("l"), null_safe_match("d", "l", [*key_cols, "batch_id"]), "left_semi")
