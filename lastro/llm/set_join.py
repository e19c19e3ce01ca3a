"""Exact Jaccard join of documents on their word shingles, with work shared between related sets.

1. Screen.  Of every set, the shingles that come first in hash order go to an index.  Two sets that
   link have a known number of these in common, so a document with fewer indexed shingles that
   stand in any other set can link with nothing.  Most documents end here, for the price of a
   part of their shingles.
2. Index lists.  Shingles of the rest are ordered from rare to frequent.  Linked sets share one at
   an early position, so only these positions are listed.  A list, sorted by set size, is
   skipped wherever the next size is out of reach.  Sets that meet in lists form a cluster.
3. Answers.  A cluster's sets are compared in tasks.  The overlaps of a set with all others follow
   from those of a similar set that was answered before it, by reading the lists of the few
   shingles in which the two differ.

A cluster of many sets is cut into blocks.  Each block is answered with a few sets that visit all
blocks and tie a dense cluster together; what then lies outside its main component is
compared with all blocks.  Only links that connect something new leave a task.

Defined results: null and blank texts have no shingles and are linked to nothing; a text shorter
than a shingle is one shingle; repeated rows are exact copies and share a component; different
texts under one ``doc_id`` each get the component of their own text; a null ``doc_id`` gets a null
component and links nothing; an empty table gives no rows; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.components import components
from lastro.llm.ids import join_ids
from lastro.llm.near_duplicates import shingle_sets
from lastro.llm.words import byte_texts, mixed, pieces, signed, spans
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles compared in one task, and what a set counts for besides its own.
BLOCK_SHINGLES = 1 << 20
SET_WEIGHT = 256
#: Sets of a large cluster that visit all its blocks.
VISITORS = 64


def least_shared(n, percent: int):
    """Shingles that a set of ``n`` has in common with any set it links to, at least."""
    return -(-n * percent // 100)


def extra_indexed(n, percent: int):
    """How many indexed shingles two sets share at least, if sets of ``n`` index this many beyond the first that must meet."""
    return 1 + n * (100 - percent) // 100


def described(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, set1, set2): size and two hashes of every document's set."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n long, set1 long, set2 long").fields])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *set_hashes(members, sizes)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def set_hashes(members: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64))) for values in (members, ~members)]
    at = spans(sizes)
    return [signed(total[at[1:]] - total[at[:-1]]) for total in sums]


def indexed_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(shingle, owner) of the first shingles of every set in hash order; copies in one task count once."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            owners = set_hashes(members, sizes)[0].to_numpy()
            fresh = [owner not in seen and not seen.add(owner) for owner in owners.tolist()]
            kept = np.where(fresh, np.minimum(sizes, sizes - least_shared(sizes, percent) + extra_indexed(sizes, percent)), 0)
            at = np.repeat(spans(sizes)[:-1] - spans(kept)[:-1], kept) + np.arange(kept.sum())
            yield pa.RecordBatch.from_arrays([signed(members[at]), pa.array(np.repeat(owners, kept))], names=["shingle", "owner"])

    return docs.select("text").mapInArrow(work, "shingle long, owner long")


def shared_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(owner, hits) from rows sorted by shingle: how many of a set's shingles stand in other sets too."""
    last, owner, held, shared = None, None, 0, False  # the shingle that a batch may have begun
    for batch in batches:
        if not batch.num_rows:
            continue
        shingles, owners = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        lengths = np.diff(starts, append=len(shingles))
        low, high = np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)
        many, goes_on, before = low < high, shingles[0] == last, []
        if goes_on:
            many[0] |= shared or low[0] != owner
            if many[0] and not shared:
                before = [owner] * held
        found, hits = np.unique(np.concatenate((np.array(before, dtype=np.int64), owners[np.repeat(many, lengths)])), return_counts=True)
        held = 0 if many[-1] else int(lengths[-1]) + (held if goes_on and len(starts) == 1 else 0)
        last, owner, shared = shingles[-1], owners[-1], bool(many[-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(hits)], names=["owner", "hits"])


def candidates(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id) of the sets in ``classes`` that have enough shingles in common with others to link at all."""
    indexed = indexed_shingles(docs.where("doc_id is not null"), size, percent)
    hits = indexed.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(shared_counts, "owner long, hits long")
    hits = hits.groupBy(F.col("owner").alias("set1")).agg(F.sum("hits").alias("hits"))
    needed = F.expr(f"1 + (({percent} * n + 99) div 100) * {100 - percent} div 100")
    return classes.join(hits, "set1").where(F.col("hits") >= needed).select(F.col("same_as").alias("doc_id")).distinct()


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, set1, members) of every document."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n long, set1 long, members array<long>").fields])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            lists = pa.ListArray.from_arrays(pa.array(spans(sizes), pa.int32()), signed(members))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), set_hashes(members, sizes)[0], lists], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): neighbours in the index lists of early positions; linked sets are connected by them."""
    postings = sets.select("doc_id", "set1", "n", F.explode("members").alias("shingle"))
    frequency = postings.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shared = postings.join(frequency, "shingle").groupBy("doc_id", "set1", "n").agg(F.sort_array(F.collect_list(F.struct("held_by", "shingle"))).alias("shared"))
    # Shingles of one set alone come first in the order, and nothing can be met there.
    early = F.expr(f"greatest(0, size(shared) + 1 - ({percent} * n + 99) div 100)").cast("int")
    listed = shared.select("doc_id", "n", F.explode(F.slice("shared", F.lit(1), early)).alias("at")).select("doc_id", "n", "at.shingle")
    in_list = Window.partitionBy("shingle").orderBy("n", "doc_id")
    following = listed.select("doc_id", "n", F.lag("doc_id").over(in_list).alias("before"), F.lag("n").over(in_list).alias("smaller"))
    return following.where(f"before != doc_id AND 100 * smaller >= {percent} * n").select(F.col("doc_id").alias("a"), F.col("before").alias("b")).distinct()


def new_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked ``sets``, given from small to large; none closes a circle."""
    sizes = np.array([len(s) for s in sets])
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(shingles, np.cumsum(sizes)[:-1])
    holders, lists = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingles, kind="stable")], spans(np.bincount(shingles))

    def held(these: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has."""
        found = [holders[lists[s]:lists[s + 1]] for s in these.tolist()]
        return np.bincount(np.concatenate(found), minlength=len(sets)) if found else np.zeros(len(sets), dtype=np.int64)

    links, component = [], np.arange(len(sets))
    answered: dict[int, np.ndarray] = {}
    closest, common = np.zeros(len(sets), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
    for at, shingles in enumerate(own):
        like = int(closest[at])
        if sizes[at] + sizes[like] - 2 * common[at] < sizes[at] and like in answered:
            overlap = answered[like] + held(np.setdiff1d(shingles, own[like])) - held(np.setdiff1d(own[like], shingles))
        else:
            overlap = answered[at] = held(shingles)
            better = overlap > common
            closest[better], common[better] = at, overlap[better]
        linked = np.flatnonzero(100 * overlap >= percent * (sizes[at] + sizes - overlap))
        reached, first = np.unique(component[linked], return_index=True)
        if len(reached) > 1:
            links += [(at, int(other)) for other in linked[first] if component[other] != component[at]]
            component[np.isin(component, reached)] = reached[0]
    return links


def linked_in_groups(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(a, b): links within each group of ``rows`` (doc_id, n, members, ...)."""
    id_type = rows.schema["doc_id"].dataType

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        sets = [np.array(members) for members in table["members"].to_numpy()]
        links = np.array(new_links(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table([table["doc_id"].take(pa.array(column)) for column in links.T], names=["a", "b"])

    return rows.groupBy(*keys).applyInArrow(answer, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))


def in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (cluster, doc_id, set1, n) with the number of their block, by size within the cluster."""
    before = Window.partitionBy("cluster").orderBy("n", "doc_id", "set1").rowsBetween(Window.unboundedPreceding, -1)
    total: Column = F.coalesce(F.sum(F.col("n") + SET_WEIGHT).over(before), F.lit(0))
    return rows.withColumn(name, F.floor(total / BLOCK_SHINGLES))


def cluster_links(sets: DataFrame, clusters: DataFrame, percent: int, folder: str) -> DataFrame:
    """All links that matter within ``clusters`` (doc_id, cluster) of ``sets``."""
    spark = sets.sparkSession
    key = ["doc_id", "set1", "n"]
    in_blocks(clusters.join(sets.select(key), "doc_id"), "block").write.parquet(f"{folder}/blocks")
    placed = spark.read.parquet(f"{folder}/blocks")
    large = placed.groupBy("cluster").agg(F.max("block").alias("last")).where("last > 0")
    drawn = Window.partitionBy("cluster").orderBy(F.xxhash64("doc_id", "set1"))
    visitors = placed.join(large, "cluster").withColumn("draw", F.row_number().over(drawn)).where(F.col("draw") <= VISITORS)
    visits = visitors.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).where("other != block").select("cluster", F.col("other").alias("block"), *key)
    within = placed.select("cluster", "block", *key).unionAll(visits).join(sets, key)
    linked_in_groups(within, ["cluster", "block"], percent).write.parquet(f"{folder}/within")
    links = spark.read.parquet(f"{folder}/within")
    if large.isEmpty():
        return links

    joined = placed.join(large, "cluster").join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    counted = joined.groupBy("cluster", "component").agg(F.count("*").alias("inside"))
    main = counted.groupBy("cluster").agg(F.max_by("component", F.struct("inside", "component")).alias("main"))
    in_blocks(joined.join(main, "cluster").where("component != main"), "outer").write.parquet(f"{folder}/outside")
    outside = spark.read.parquet(f"{folder}/outside")
    outer = outside.groupBy("cluster").agg(F.max("outer").alias("last_outer"))
    pairs = ["cluster", "outer", "block", *key]
    guests = outside.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).where("other != block").drop("block").withColumnRenamed("other", "block").select(pairs)
    hosts = joined.join(outer, "cluster").withColumn("outer", F.explode(F.sequence(F.lit(0), "last_outer"))).select(pairs)
    linked_in_groups(guests.unionAll(hosts).join(sets, key), ["cluster", "outer", "block"], percent).write.parquet(f"{folder}/across")
    return links.unionAll(spark.read.parquet(f"{folder}/across"))


def linked_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked where their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest id reachable over links.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "set-join")
    described(docs, size).write.parquet(f"{folder}/described")
    known = spark.read.parquet(f"{folder}/described")
    known.where("n > 0 and doc_id is not null").groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("same_as")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    candidates(docs, classes, size, percent).write.parquet(f"{folder}/candidates")
    full_sets(join_ids(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/candidates"), "left_semi"), size).dropDuplicates(["doc_id", "set1", "n"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    met = components(meetings(sets, percent)).toDF("doc_id", "cluster")
    met.unionAll(met.select(F.col("cluster").alias("doc_id"), "cluster").distinct()).write.parquet(f"{folder}/clusters")
    links = cluster_links(sets, spark.read.parquet(f"{folder}/clusters"), percent, folder)

    reached = components(links).toDF("same_as", "reached")
    of_set = classes.join(reached, "same_as", "left").select("set1", "set2", "n", F.coalesce("reached", "same_as").alias("reached"))
    found = known.join(of_set, ["set1", "set2", "n"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id")).alias("component_id"))


def document_links(spark: SparkSession, folder: str, size: int = 4, percent: int = 85) -> DataFrame:
    """Which documents share nearly all of their word sequences, directly or through others?"""
    return linked_documents(read_table(spark, folder, "documents"), size, percent)
