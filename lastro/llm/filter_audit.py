"""What each filter of a chain removes, in every order in which the chain could run.

A document is reduced to a mask of the filters that it fails.  A mask decides what happens at
every step of every order, so it stands for one wide integer with a 64-bit field for each of
the 600 steps: 1 where the document is removed, else 0.  Adding up these integers counts all
steps at once, and no field runs over into the next, as no table has 2**63 rows.  Equal masks
of a part are counted before they are shuffled, so a part brings at most 128 of them to a task.

Defined results: a null text is empty, a null source is the part ``''``; a document without a
label counts as neither good nor toxic, one with several labels as good or toxic if any of
them says so; rows that repeat a ``doc_id`` are judged one by one and are not copies of each
other; a row without a ``doc_id`` is never a copy; an empty table gives no rows; other columns play no part.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.session import fresh_folder
from lastro.sources.tables import read_table

#: Filters by letter; the last one needs the other texts of the table.
FILTERS = "ABCDE"
STEPS = [(order, step) for order in permutations(range(len(FILTERS))) for step in range(len(FILTERS))]
FIELD_BYTES = 8

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def failed_by_text(text: Column) -> list[Column]:
    """Conditions A to D: too few words, too many repeated ones, too many capitals, symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    # The words are made once, whatever the optimizer does with a column that is used three times.
    few_or_repeated = F.element_at(F.transform(F.array(words), lambda w: F.struct(
        (F.size(w) < 200).alias("few"), (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).alias("repeated")
    )), 1)
    return [few_or_repeated["few"], few_or_repeated["repeated"], 100 * capitals > 2 * F.length(text), text.rlike(r"[#$%&*|]")]


def packed_outcomes(mask: int) -> int:
    """One document's outcomes at all steps; the field after the last step counts the document."""
    fields = np.zeros(len(STEPS) + 1, dtype="<i8")
    fields[-1] = 1
    for at, (order, step) in enumerate(STEPS):
        fields[at] = mask >> order[step] & 1 and not any(mask >> earlier & 1 for earlier in order[:step])
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes."""
    return np.frombuffer(total.to_bytes((len(STEPS) + 1) * FIELD_BYTES, "little"), dtype="<i8")


def step_counts(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part from its (part, mask, good, toxic, n)."""
    packed = {mask: packed_outcomes(mask) for mask in masks["mask"].unique().tolist()}
    total = good = toxic = 0
    for row in masks.itertuples():
        outcomes = packed[row.mask] * row.n
        total += outcomes
        good += outcomes * row.good
        toxic += outcomes * row.toxic
    size = len(FILTERS)
    removed = unpacked(total)[:-1].reshape(-1, size)
    orders = np.array([order for order, step in STEPS if step == 0])
    # A filter that runs first removes all that fail it; one that runs last, what no other removes.
    fails, alone, shapley = np.zeros((3, size), dtype=np.int64)
    fails[orders[:, 0]], alone[orders[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, orders, removed)
    counts = (
        unpacked(total)[-1] - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders],
        unpacked(good)[:-1], unpacked(toxic)[:-1], shapley[orders],
    )
    names = np.array(list(FILTERS))[orders]
    return pd.DataFrame({
        "part": masks["part"].iloc[0], "filter_order": np.repeat(["".join(order) for order in names], size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
    } | {name: np.ravel(values) for name, values in zip(COUNTS, counts)})


def failed_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of every row of ``docs`` (doc_id, text, source); bit i of the mask is filter i."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "filter-audit")
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failed_by_text(text))), F.lit(0))
    docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    first = measured.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # The id is part of the key, so that many copies of one text don't meet in one task.
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return measured.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << 4).otherwise(0)).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every part, order and step for ``docs`` (doc_id, text, source) and ``labels`` (doc_id, quality, toxic)."""
    flags = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))))
    judged = failed_masks(docs).join(flags, "doc_id", "left")
    masks = judged.groupBy("part", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(F.count("*").alias("n"))
    return masks.groupBy("part").applyInPandas(step_counts, RESULT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much would each document filter remove in every order, and what good or toxic text goes with it?"""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
