"""Check-digit, padding and date vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from lastro.functions.dates import parse_period
from lastro.functions.ids import cnpj_complete, zero_pad


def _brute_cnpj(root: str) -> str:
    base = root.zfill(8) + "0001"
    for weights in ((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)):
        r = sum(int(d) * w for d, w in zip(base, weights)) % 11
        base += "0" if r < 2 else str(11 - r)
    return base


def test_cnpj_vectors(spark):
    roots = ["07207996", "00000000", "00360305", "60701190", "7207996", None, "", "12A", "123456789"]
    df = spark.createDataFrame([(r,) for r in roots], "r string")
    got = [row[0] for row in df.select(cnpj_complete(F.col("r"))).collect()]
    assert got == ["07207996000150", "00000000000191", "00360305000104", "60701190000104",
                   "07207996000150", None, None, None, None]


def test_cnpj_matches_brute_force(spark):
    roots = [str(i * 7919 % 100000000) for i in range(1, 400)]
    df = spark.createDataFrame([(r,) for r in roots], "r string")
    got = [row[0] for row in df.select(cnpj_complete(F.col("r"))).collect()]
    assert got == [_brute_cnpj(r) for r in roots]


def test_zero_pad(spark):
    df = spark.createDataFrame([("1",), ("123",), ("12345",), ("12345678",), ("123456789",)], "c string")
    got = [r[0] for r in df.select(zero_pad(F.col("c"), 8)).collect()]
    assert got == ["00000001", "00000123", "00012345", "12345678", None]


def test_period(spark):
    df = spark.createDataFrame([("03/2024",), ("xx",), (None,), ("13/2024",)], "c string")
    got = [r[0] for r in df.select(parse_period(F.col("c"))).collect()]
    import datetime as dt
    assert got == [dt.date(2024, 3, 1), None, None, None]
