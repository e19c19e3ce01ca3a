"""Reading the stored tables of a warehouse folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Readers
return lazy DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table as a DataFrame."""
    return spark.read.parquet(table_path(folder, table))
