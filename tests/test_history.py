"""Type-2 history rules, incremental merges and insert-if-absent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastro.operators.history import build_versions, insert_if_absent, merge_versions

D = dt.date
TS = dt.datetime

OBS = [
    (TS(2024, 1, 1, 8), "A"),
    (TS(2024, 1, 5, 8), "A"),
    (TS(2024, 1, 10, 8), "C"),
    (TS(2024, 1, 10, 17), "B"),
    (TS(2024, 2, 1, 8), "A"),
]
WANT = [
    (D(2024, 1, 1), D(2024, 1, 9), "A"),
    (D(2024, 1, 10), D(2024, 1, 31), "B"),
    (D(2024, 2, 1), None, "A"),
]


def _obs(spark, rows):
    df = spark.createDataFrame([("k", None, ts, v) for ts, v in rows],
                               "k string, b string, ts timestamp_ntz, v string")
    return df.withColumn("day", F.to_date("ts"))


def _versions(df):
    return sorted((r.registration_date, r.date_end, r.v) for r in df.collect())


def test_versions_from_observations(spark):
    out = build_versions(_obs(spark, OBS), ["k", "b"], "day", ["v"], ts_col="ts")
    assert _versions(out) == WANT


def test_order_and_partitioning_do_not_matter(spark):
    out = build_versions(_obs(spark, list(reversed(OBS))).repartition(5), ["k", "b"], "day", ["v"], ts_col="ts")
    assert _versions(out) == WANT


def test_any_cut_into_two_batches_gives_the_same_versions(spark):
    for cut in range(1, len(OBS)):
        first = build_versions(_obs(spark, OBS[:cut]), ["k", "b"], "day", ["v"], ts_col="ts")
        merged, _ = merge_versions(first, _obs(spark, OBS[cut:]), ["k", "b"], "day", ["v"], ts_col="ts")
        assert _versions(merged) == WANT, cut
        again, changes = merge_versions(merged, _obs(spark, OBS[cut:]), ["k", "b"], "day", ["v"], ts_col="ts")
        assert _versions(again) == WANT, cut
        assert changes.count() == 0


def test_insert_if_absent(spark):
    stored = spark.createDataFrame([(1, "x", D(2020, 1, 1)), (2, None, D(2020, 1, 1))], "a int, b string, d date")
    batch = spark.createDataFrame(
        [(1, "x", D(2021, 1, 1)), (2, None, D(2021, 1, 1)), (3, "y", D(2021, 1, 3)), (3, "y", D(2021, 1, 2))],
        "a int, b string, d date")
    got = sorted(tuple(r) for r in insert_if_absent(batch, stored, ["a", "b"], "d").collect())
    assert got == [(3, "y", D(2021, 1, 2))]
    got = sorted(tuple(r) for r in insert_if_absent(batch, stored, ["a", "b"], "d", nulls_equal=False).collect())
    assert got == [(2, None, D(2021, 1, 1)), (3, "y", D(2021, 1, 2))]
