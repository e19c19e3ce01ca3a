"""The branch part of the address dimension, maintained from the branch table as a stream.

A micro-batch adds its dated observations to a state kept in buckets of the branch.  It reads and
rewrites nothing that came before, so a backlog of any length costs in proportion to its rows.
A bucket that many batches have added to is cut down to one row per branch and day, the
observation that counts on that day.

The stored versions follow the state when the dimension is asked for: buckets that took in rows
since then are rebuilt from all their days, the others stay.  Rebuilding (rather than merging) is
what keeps late rows exact: a row whose position day is older than days already processed may
split or close earlier versions.  Taking in the same rows twice changes no version, so a batch
that is repeated after a failure gives the same dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.operators.buckets import BucketTable
from lastro.plans.address import address_dimension, branch_observations
from lastro.schemas import ADDRESS_ATTRS, ADDRESS_DIM_COLUMNS, ADDRESS_KEY, BRANCH_TABLE
from lastro.session import fresh_folder
from lastro.streaming.common import run_to_completion, table_stream

#: Waiting files are taken in together up to this size: small files share a batch and its tasks,
#: and a stop costs one batch at most.
BATCH_BYTES = 1 << 30

_TYPES = {"number": T.IntegerType(), "day": T.DateType(), "ts": T.TimestampNTZType(), "registration_date": T.DateType(), "date_end": T.DateType()}


def _schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES.get(name, T.StringType())) for name in names])


def state_table(spark: SparkSession, state: str) -> BucketTable:
    """The observations of every branch, in time one for each day."""
    return BucketTable(spark, f"{state}/days", _schema([*ADDRESS_KEY, "day", "ts", *ADDRESS_ATTRS]), ADDRESS_KEY)


def version_table(spark: SparkSession, state: str) -> BucketTable:
    """The versions of every branch."""
    return BucketTable(spark, f"{state}/versions", _schema(ADDRESS_DIM_COLUMNS), ADDRESS_KEY)


def one_per_day(observations: DataFrame) -> DataFrame:
    """The observation that counts on each day of a branch: the latest, then the greatest."""
    best = F.max(F.struct("ts", F.struct(*ADDRESS_ATTRS).alias("attrs"))).alias("best")
    days = observations.where("day IS NOT NULL").groupBy(*ADDRESS_KEY, "day").agg(best)
    return days.select(*ADDRESS_KEY, "day", "best.ts", "best.attrs.*")


def make_batch_handler(spark: SparkSession, state: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        state_table(spark, state).append(branch_observations(batch).where("day IS NOT NULL"), merge=False)

    return handle


def update_versions(spark: SparkSession, state: str) -> BucketTable:
    """The stored versions, after rebuilding those in buckets whose state has changed since."""
    days, versions = state_table(spark, state), version_table(spark, state)
    if crowded := days.crowded():
        days.replace(one_per_day(days.read(crowded)), crowded)
    stale = [bucket for bucket, version in days.changed.items() if version > versions.changed.get(bucket, 0)]
    if stale:
        # Dealt out by branch once, the rows need no further exchange for their days and versions.
        versions.replace(address_dimension(days.read(stale).repartition(*ADDRESS_KEY)), stale, days.version)
    return versions


def final_dimension(spark: SparkSession, state: str) -> DataFrame:
    """The current branch dimension."""
    return update_versions(spark, state).read().select(*ADDRESS_DIM_COLUMNS)


def run_branch_stream(spark: SparkSession, folder: str, state: str, max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Consume the branch table as a stream into the state folder (resumable)."""
    stream = table_stream(spark, folder, BRANCH_TABLE, max_bytes_per_trigger=max_bytes_per_trigger)
    run_to_completion(stream, make_batch_handler(spark, state), f"{state}/_checkpoint")


def branch_address_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Branch address versions after streaming the whole branch table."""
    state = state or fresh_folder(spark, "branch_address_stream")
    run_branch_stream(spark, folder, state)
    return final_dimension(spark, state)
