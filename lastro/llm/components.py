"""Connected components of a large graph by alternating star operations.

Each step links the neighbours of every vertex to the smallest of them, with aggregates and
joins alone, so a vertex with any number of links is dealt over many tasks.  Edges are
written to the shared folder after each round; a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.session import fresh_folder


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex of ``edges`` (a, b) that is not its component's smallest.

    ``component`` is the smallest id reachable.  Loops and repeated edges are allowed, edges
    with a null end are left out, and no edges give no rows.
    """
    spark = edges.sparkSession
    folder = fresh_folder(spark, "components")
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        stars.write.parquet(f"{folder}/{turn}")
        stars = spark.read.parquet(f"{folder}/{turn}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, turn = now, turn + 1
        stars = small_star(large_star(stars))


def large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to its smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them (``a > b`` in every edge)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return linked.unionAll(smallest.select("a", F.col("low").alias("b"))).distinct()
