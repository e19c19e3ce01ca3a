"""Operational-database tables through JDBC: parallel partitioned reads and batched writes.

Reads split the table on a numeric, date or timestamp column into
``num_partitions`` ranges, so each executor pulls one slice; without a partition
column the read is a single query, fine only for small tables.  Credentials come
from the caller, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, fetch_size: int = 10000) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def partition_options(column: str, lower, upper, num_partitions: int) -> dict[str, str]:
    """Options that split a read into ``num_partitions`` ranges of ``column``.

    The bounds only set the stride; rows outside them still land in the first or
    last partition, so no row is lost.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
    }


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower=None, upper=None, num_partitions: int = 1, **conn) -> DataFrame:
    """A database table as a DataFrame, read in parallel ranges when a column is given."""
    reader = spark.read.format("jdbc").options(**jdbc_options(url, table, **conn))
    if partition_column is not None:
        reader = reader.options(**partition_options(partition_column, lower, upper, num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = False,
               batch_size: int = 10000, num_partitions: int | None = None, **conn) -> None:
    """Write a DataFrame to a database table.

    ``mode="append"`` adds rows; ``mode="overwrite"`` with ``truncate=True`` empties
    and refills the table keeping its definition.  The caller must not overwrite a
    table the DataFrame is still reading: write a materialised copy instead.
    """
    writer = df if num_partitions is None else df.coalesce(num_partitions)
    (writer.write.format("jdbc").options(**jdbc_options(url, table, **conn))
     .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()).mode(mode).save())
