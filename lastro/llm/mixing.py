"""Order a corpus so that every stretch of it holds its sources at their target weights.

Each source's documents are cut into blocks of equal text volume.  A block may take the slots
that keep its source less than one block away from its weight, and each slot goes to the block
with the earliest last slot.  Among n sources a limit of 1 - 1 / (2n - 2) blocks can always be
kept (Tijdeman's chairman assignment), however many sources there are and however long the
corpus is.  The driver plans the blocks with exact fractions and hands the plan to shared
storage a stretch at a time, so it holds no more for a larger corpus; a terabyte has about
four million blocks.

All documents come out once.  From the slot where the first source has run out, the others
go on at their own pace; ``on_target`` is false from there.  Sources of weight zero follow
after all others.

Defined results: a null source counts as an empty one and a null text as an empty text;
repeated rows keep their number; an empty table gives no rows; input columns keep their
values, and those named like a column added here are replaced.  The order depends on the rows
alone, not on how they are stored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.session import fresh_folder
from lastro.sources.tables import read_table

BLOCK_CHARS = 1 << 18
#: Text volume ordered by one task; large sources are dealt over many such shares.
SHARE_CHARS = 1 << 23
#: Blocks that the driver plans before it stores them.
STRETCH_BLOCKS = 1 << 18
ADDED = ("slot", "place", "on_target")


def plan_slots(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[tuple[int, str, int]]:
    """(slot, source, block) for every block, slot by slot: the earliest deadline among released blocks."""
    exact = {name: Fraction(weights[name]) for name in sorted(blocks)}
    if any(weight < 0 for weight in exact.values()):
        raise ValueError("target weights must not be negative")
    # Whole numbers in the ratio of the weights.
    unit = lcm(*(weight.denominator for weight in exact.values()))
    parts = {name: int(weight * unit) for name, weight in exact.items()}
    total = sum(parts.values())
    # One step is the distance of the limit from a whole block.
    steps = max(2, 2 * sum(map(bool, parts.values())) - 2)

    def release(name: str, block: int) -> int:
        return -(-(block * steps + 1) * total // (steps * parts[name])) - 1

    def deadline(name: str, block: int) -> int:
        return ((block + 1) * steps - 1) * total // (steps * parts[name])

    waiting = [(release(name, 0), name, 0) for name, part in parts.items() if part]  # release slot, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline(name, block), name, block))
        _, name, block = heapq.heappop(ready)
        yield slot, name, block
        slot += 1
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, (release(name, block + 1), name, block + 1))
    for name, part in parts.items():
        if not part:
            yield from ((slot + block, name, block) for block in range(blocks[name]))
            slot += blocks[name]


def stored_plan(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, float]) -> tuple[DataFrame, int]:
    """The plan as a stored table (mix_source, block, slot), and the last slot of the first source to run out."""
    folder, plan, first_end = fresh_folder(spark, "source-mix"), plan_slots(blocks, weights), None
    while True:
        stretch = list(islice(plan, STRETCH_BLOCKS))
        if first_end is None:
            first_end = next((slot for slot, name, block in stretch if weights[name] and block + 1 == blocks[name]), None)
        slot, name, block = zip(*stretch) if stretch else ((), (), ())
        part = pa.table({"mix_source": pa.array(name, pa.string()), "block": pa.array(block, pa.int64()), "slot": pa.array(slot, pa.int64())})
        spark.createDataFrame(part).coalesce(1).write.mode("append").parquet(folder)
        if len(stretch) < STRETCH_BLOCKS:
            return spark.read.parquet(folder), first_end or 0


def mix(
    docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
    block_chars: int = BLOCK_CHARS, share_chars: int = SHARE_CHARS,
) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) with the ``slot`` of each row's block and its ``place`` there.

    Without ``weights``, a source weighs its text volume to the power ``smoothing``; given
    weights must name every source.  What the driver gathers is one row per source.
    """
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    source, size = F.coalesce(F.col("source"), F.lit("")), F.coalesce(F.length("text"), F.lit(0)) + F.lit(1)
    volumes = {row["name"]: row["chars"] for row in docs.groupBy(source.alias("name")).agg(F.sum(size).alias("chars")).toLocalIterator()}
    if weights is not None and (missing := volumes.keys() - weights.keys()):
        raise ValueError(f"no target weight for sources {sorted(missing)[:10]}")
    if weights is None:
        weights = {name: chars**smoothing for name, chars in volumes.items()}
    plan, first_end = stored_plan(spark, {name: -(-chars // block_chars) for name, chars in volumes.items()}, weights)

    sources = spark.createDataFrame([(name, -(-chars // share_chars)) for name, chars in volumes.items()], "mix_source string, mix_shares long")
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    # Rows alike in id and text still differ in the other values.
    plain = [f"`{f.name}`" for f in docs.schema if isinstance(f.dataType, T.AtomicType) and not isinstance(f.dataType, T.VariantType)]
    dealt = docs.select(
        row.alias("row"), source.alias("mix_source"), size.alias("size"), F.xxhash64("doc_id", "text").alias("draw"), F.xxhash64(*plain).alias("tie"),
    ).join(F.broadcast(sources), "mix_source").withColumn("share", F.pmod("draw", "mix_shares"))

    # Each share gets the slots of the blocks it reaches into.
    earlier = Window.partitionBy("mix_source").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = dealt.groupBy("mix_source", "share").agg(F.sum("size").alias("chars")).withColumn("start", F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    reached = F.sequence(F.floor(F.col("start") / block_chars), F.floor((F.col("start") + F.col("chars") - 1) / block_chars))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("block", "slot"))), lambda planned: planned["slot"])
    slots = shares.withColumn("block", F.explode(reached)).join(plan, ["mix_source", "block"]).groupBy("mix_source", "share").agg(
        F.first("start").alias("start"), F.min("block").alias("first_block"), in_order.alias("mix_slots"),
    )

    before = Window.partitionBy("mix_source", "share").orderBy("draw", "row.doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(slots, ["mix_source", "share"])
    at = F.col("start") + F.col("before")
    slot = F.get("mix_slots", (F.floor(at / block_chars) - F.col("first_block")).cast("int"))
    return placed.select("row.*", slot.alias("slot"), (at % block_chars).alias("place")).withColumn("on_target", F.col("slot") < first_end)


def in_reading_order(mixed: DataFrame) -> DataFrame:
    """Rows dealt and sorted so that files written from them, read in order, follow the slots."""
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """In which order should training read the documents, so that large sources do not drown small ones?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "slot", "place", "on_target")
