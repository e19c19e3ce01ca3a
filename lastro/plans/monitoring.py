"""Monitoring that does not reread history: branch activity from stored daily summaries.

Each new set of branch rows is reduced to one small sketch per state and day and added to the
stored ones.  Sketches of any days merge into the count of distinct branches over all of them,
so every twelve-month window is put together from summaries alone.  A late row adds a sketch
for its own day; repeated rows leave a sketch as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.dates import parse_iso_day
from lastro.operators.buckets import BucketTable
from lastro.plans.raw import branch_keys
from lastro.schemas import BRANCH_TABLE
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

#: A standard error of 0.8 percent, at 8 KB for a day with very many branches.
SKETCH_BITS = 14
WINDOW_MONTHS = 12


def summary_table(spark: SparkSession, root: str) -> BucketTable:
    """Stored summaries, in buckets of the day."""
    return BucketTable(spark, root, T.StructType().add("state", "string").add("day", "date").add("branches", "binary"), ["day"])


def summarise_days(rows: DataFrame) -> DataFrame:
    """(state, day, branches): a sketch of the branches with a row of that state and day."""
    valid = branch_keys(rows).withColumn("day", parse_iso_day(F.col("data"))).where("root IS NOT NULL AND day IS NOT NULL")
    branch = F.concat_ws("|", "root", F.coalesce("seq", F.lit("")))
    return valid.groupBy(F.upper(F.trim("uf")).alias("state"), "day").agg(F.hll_sketch_agg(branch, SKETCH_BITS).alias("branches"))


def add_branch_rows(table: BucketTable, rows: DataFrame) -> None:
    """Take newly arrived branch rows into the summaries; no earlier row is read."""
    table.append(summarise_days(rows))


def activity_trend(summaries: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """(state, month, n_branches) for every month whose window of ``months`` holds a row of the state."""
    monthly = summaries.groupBy("state", F.trunc("day", "month").alias("seen")).agg(F.hll_union_agg("branches").alias("branches"))
    last = F.lit(summaries.agg(F.trunc(F.max("day"), "month")).first()[0]).cast("date")
    until = F.least(last, F.add_months("seen", months - 1))
    in_windows = monthly.select("state", "branches", F.explode(F.sequence("seen", until, F.expr("interval 1 month"))).alias("month"))
    return in_windows.groupBy("state", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("branches")).alias("n_branches"))


def branch_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """About how many branches of each state had a record in the past twelve months, month by month?"""
    table = summary_table(spark, fresh_folder(spark, "branch-days"))
    add_branch_rows(table, read_table(spark, folder, BRANCH_TABLE))
    return activity_trend(table.read())
