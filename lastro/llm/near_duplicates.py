"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its shingles.  In each of several independent trees it walks down
from the root, at every level choosing the shingle with the lowest hash, where the hash
depends on the path so far; similar sets tend to take the same path.  Documents that meet in
a small node are all compared; a large node is split by the next level.  A pair at the
similarity threshold takes the same first step in one tree with probability 0.8, so with 16
trees it misses all first nodes once in 10**11.

Work that grows with the square of a group is avoided without losing links: equal sets are
handled as one; then each document is linked to one good partner, which joins dense groups;
after that only nodes that still hold different components are looked at, and only pairs
across them.  Candidate pairs are confirmed on their full sets.

Defined results: null and blank texts have no shingles and are linked to nothing; a text
shorter than a shingle is one shingle; repeated rows are exact copies and share a component;
a null ``doc_id`` gets a null component; an empty table gives no rows; other columns play no
part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.components import components
from lastro.llm.ids import join_ids
from lastro.llm.words import byte_texts, hashed_words, mixed, pieces, range_hashes, shingle_hashes, signed, spans
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

TREES = 16
LEVELS = 4
SMALL_NODE = 64
#: Level at which documents first look for one partner each.
PARTNER_LEVEL = 2
PARTNER_TREES = 8
#: Two-bit symbols in a sketch, 32 in each column; sets at the threshold agree on 218 of 256
#: on average, with a deviation of 6, so fewer than 184 equal symbols rule a pair out.
SKETCH_SYMBOLS = 256
LEAST_EQUAL_SYMBOLS = 184
SKETCH = tuple(f"sketch{part}" for part in range(1, SKETCH_SYMBOLS // 32 + 1))
#: Shingles that decide whether a likely pair is confirmed on its texts.  How many of them longer
#: documents have in common varies with a deviation of about 13, so 100 fewer than expected rule a pair out.
LOWEST_SHINGLES = 1024
MISSING_LOWEST = 100
#: Tasks that may share the partners of one document when pairs are confirmed.
PARTNER_SHARES = 256

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and how many each has."""
    words, lengths = hashed_words([text.translate(_LOWER) for text in texts])
    starts = spans(lengths)
    shingles = shingle_hashes(words, size)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = dict(zip(short.tolist(), range_hashes(words, starts[short], lengths[short]))) if len(short) else {}
    sets = [
        np.array([whole[at]], dtype=np.uint64) if at in whole else np.unique(shingles[starts[at]:max(starts[at], starts[at + 1] - size + 1)])
        for at in range(len(texts))
    ]
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), sizes


class LowestHashes:
    """Lowest hash per set under many hash functions; empty sets are left out."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self.members, self.sizes = members, sizes
        self.starts = spans(sizes)[:-1]

    def lowest(self, keys: np.ndarray) -> np.ndarray:
        """``keys`` has one hash function per set."""
        return np.minimum.reduceat(self.scrambled(np.repeat(keys, self.sizes)), self.starts)

    def scrambled(self, keys) -> np.ndarray:
        values = (self.members ^ keys) * np.uint64(0x9FB21C651E98DF25)
        return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def paths(self, tree: int) -> list[np.ndarray]:
        """The node each set reaches at every level of a tree."""
        node = np.full(len(self.sizes), mixed(np.array([tree + 1]))[0])
        nodes = []
        for _ in range(LEVELS):
            node = mixed(node + self.lowest(node))
            nodes.append(node)
        return nodes

    def sketch(self) -> list[np.ndarray]:
        """Two bits of the lowest hash under each of many functions, packed into 64-bit parts."""
        halves = (self.members >> np.uint64(32)).astype(np.uint32)
        parts = [np.zeros(len(self.sizes), dtype=np.uint64) for _ in SKETCH]
        for symbol, key in enumerate(mixed(np.arange(1000, 1000 + SKETCH_SYMBOLS))):
            scrambled = (halves ^ np.uint32(key >> np.uint64(32))) * np.uint32(key & np.uint64(0xFFFFFFFF) | np.uint64(1))
            lowest = mixed(np.minimum.reduceat(scrambled, self.starts).astype(np.uint64) + key)
            parts[symbol // 32] |= (lowest & np.uint64(3)) << np.uint64(symbol % 32 * 2)
        return parts


def describe(docs: DataFrame, size: int) -> DataFrame:
    """Set size, two independent hashes of the whole set, sketch and tree nodes of every document."""
    levels = [f"level{level}" for level in range(1, LEVELS + 1)]
    fields = ", ".join([*(f"{name} long" for name in ("n", "set1", "set2", *SKETCH)), *(f"{name} array<long>" for name in levels)])
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(fields).fields])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            filled = np.flatnonzero(sizes)
            numbers = np.zeros((2 + len(SKETCH), batch.num_rows), dtype=np.uint64)
            nodes = np.zeros((LEVELS, batch.num_rows, TREES), dtype=np.uint64)
            if len(filled):
                sets = LowestHashes(members, sizes[filled])
                numbers[:, filled] = [np.add.reduceat(mixed(members), sets.starts), np.add.reduceat(mixed(~members), sets.starts), *sets.sketch()]
                for tree in range(TREES):
                    for level, node in enumerate(sets.paths(tree)):
                        nodes[level, filled, tree] = node
            cuts = pa.array(np.arange(batch.num_rows + 1) * TREES, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), *map(signed, numbers),
                *(pa.ListArray.from_arrays(cuts, signed(level.ravel())) for level in nodes),
            ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def could_link(a: str, b: str) -> Column:
    """False only for pairs whose sizes or sketches rule the similarity out."""
    def equal(name: str) -> Column:
        differing = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        either = differing.bitwiseOR(F.shiftrightunsigned(differing, 1)).bitwiseAND(F.lit(0x5555555555555555))
        return F.lit(32) - F.bit_count(either)

    sizes = (100 * F.least(f"{a}.n", f"{b}.n")) >= SIMILARITY_PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (sum(map(equal, SKETCH)) >= LEAST_EQUAL_SYMBOLS)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, folder: str) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are similar enough.

    The texts of a document's partners are dealt over several tasks, each led by the
    document itself, and compared one after the other.
    """
    spark = pairs.sparkSession
    pairs.distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").withColumn("share", F.pmod(F.xxhash64("b"), F.lit(PARTNER_SHARES)))
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(f"{folder}/involved")
    involved = spark.read.parquet(f"{folder}/involved")
    join_ids(docs.select("doc_id", "text"), involved, "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    leaders = pairs.select("a", "share").distinct().withColumn("b", F.lit(None).cast(pairs.schema["b"].dataType))
    rows = (
        leaders.join(texts, F.col("a") == F.col("doc_id")).select("a", "share", "b", "text")
        .unionAll(pairs.join(texts, F.col("b") == F.col("doc_id")).select("a", "share", "b", "text"))
        .repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = np.empty(0, dtype=np.uint64)
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            starts, linked = spans(sizes), []
            for at, partner in enumerate(batch.column(2).to_pylist()):
                own = members[starts[at]:starts[at + 1]]
                if partner is None:
                    leader = own
                    continue
                common = len(np.intersect1d(leader, own, assume_unique=True))
                if 100 * common >= SIMILARITY_PERCENT * (len(leader) + len(own) - common):
                    linked.append(at)
            if linked:
                kept = batch.take(pa.array(linked))
                yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(2)], names=["a", "b"])

    rows.mapInArrow(compare, pairs.select("a", "b").schema).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def partners(sets: DataFrame) -> DataFrame:
    """For each set at most one likely partner with a smaller id."""
    nodes = sets.select("doc_id", F.explode(F.slice(f"level{PARTNER_LEVEL}", 1, PARTNER_TREES)).alias("node"))
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("node", "first")
    met = nodes.join(first, "node").where("first < doc_id").groupBy("doc_id", "first").agg(F.count("*").alias("meetings"))
    sketches = sets.select("doc_id", "n", *SKETCH)
    likely = (
        met.join(sketches.alias("x"), "doc_id").join(sketches.alias("y"), F.col("first") == F.col("y.doc_id"))
        .where(could_link("x", "y")).select("x.doc_id", "first", "meetings")
    )
    return likely.groupBy("doc_id").agg(F.max_by("first", F.struct("meetings", "first")).alias("a")).select("a", F.col("doc_id").alias("b"))


def lowest_shingles(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, lowest) with the shingles of lowest hash of every document, all of them if it has few."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n long, lowest array<int>").fields])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            members, sizes = shingle_sets(byte_texts(batch), size)
            kept = np.minimum(sizes, LOWEST_SHINGLES)
            at = np.repeat(spans(sizes)[:-1] - spans(kept)[:-1], kept) + np.arange(kept.sum())
            lowest = pa.ListArray.from_arrays(pa.array(spans(kept), pa.int32()), pa.array(members[at].astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), lowest], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def should_link(a: str, b: str) -> Column:
    """False only for pairs whose lowest shingles rule the similarity out.

    Documents with no more shingles than are kept are compared in full, but for one
    shingle, as two may share their 32 bits.
    """
    common = F.size(F.array_intersect(f"{a}.lowest", f"{b}.lowest")) + 1
    both, larger = F.col(f"{a}.n") + F.col(f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    whole = 100 * common >= SIMILARITY_PERCENT * (both - common)
    # Sets at the threshold share this part of both sizes, and the lowest shingles their part of that.
    expected = both * (SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT)) * LOWEST_SHINGLES / larger
    return F.when(larger <= LOWEST_SHINGLES, whole).otherwise(common >= expected - MISSING_LOWEST)


def small_nodes(sets: DataFrame, own: DataFrame, folder: str) -> DataFrame:
    """(node, doc_id, component, main) of all nodes to compare; ``main`` is a large node's largest component.

    A node is small if few of its members lie outside its largest component: only those are
    compared with all members, which takes time linear in the node.
    """
    spark = sets.sparkSession
    levels = [f"level{level}" for level in range(1, LEVELS + 1)]
    # Every document carries its whole path through a tree, so that going deeper needs no join.
    found, walkers = [], sets.select("doc_id", F.explode(F.arrays_zip(*levels)).alias("path")).join(own, "doc_id")
    for level in range(1, LEVELS + 1):
        walkers = walkers.select("doc_id", "component", "path", F.col(f"path.level{level}").alias("node"))
        nodes = walkers.groupBy("node").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        walkers.join(nodes.where("low < high").select("node", "members"), "node").write.parquet(f"{folder}/level{level}")
        met = spark.read.parquet(f"{folder}/level{level}")
        largest = (
            met.where(F.col("members") > SMALL_NODE).groupBy("node", "component").agg(F.count("*").alias("inside"))
            .groupBy("node").agg(F.max(F.struct("inside", "component")).alias("largest")).select("node", "largest.*").withColumnRenamed("component", "main")
        )
        met = met.join(largest, "node", "left").withColumn("outside", F.col("members") - F.coalesce("inside", F.lit(0)))
        # What is still large at the last level is compared as well, so that no link is lost.
        small = met.where(F.col("outside") <= SMALL_NODE) if level < LEVELS else met
        found.append(small.select("node", "doc_id", "component", "main"))
        walkers = met.where(F.col("outside") > SMALL_NODE)
    return reduce(DataFrame.unionAll, found)


def differing_nodes(members: DataFrame) -> DataFrame:
    """``members`` (node, doc_id, ...) of one node of each group of nodes that hold the same documents.

    Near copies meet in most of the trees, and one meeting is enough to compare them.
    """
    held = members.groupBy("node").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("ids"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("mixed")
    )
    return members.join(held.groupBy("n", "ids", "mixed").agg(F.min("node").alias("node")).select("node"), "node", "left_semi")


def crossing_pairs(sets: DataFrame, own: DataFrame, docs: DataFrame, size: int, folder: str) -> DataFrame:
    """Likely pairs of ``sets`` that meet in a node but not in a component; ``own`` has (doc_id, component).

    Sketches first tell which members of a node have any likely partner there.  Only those
    get their shingles, which then decide pair by pair, so that a large group of documents
    just below the threshold gives few pairs.
    """
    spark = sets.sparkSession
    small_nodes(sets, own, folder).join(sets.select("doc_id", "n", *SKETCH), "doc_id").write.parquet(f"{folder}/small")
    small = spark.read.parquet(f"{folder}/small")
    outside = F.col("main").isNull() | (F.col("component") != F.col("main"))

    def with_partner(members: DataFrame, others: DataFrame) -> DataFrame:
        likely = (F.col("x.node") == F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & could_link("x", "y")
        return members.alias("x").join(others.alias("y"), likely, "left_semi")

    with_partner(small.where(outside), small).write.parquet(f"{folder}/outsiders")
    outsiders = spark.read.parquet(f"{folder}/outsiders")
    columns = ["node", "doc_id", "component", "main"]
    outsiders.select(columns).unionAll(with_partner(small.where(~outside), outsiders).select(columns)).write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")
    likely.select("doc_id").distinct().write.parquet(f"{folder}/involved")
    lowest_shingles(join_ids(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/involved"), "left_semi"), size).write.parquet(f"{folder}/lowest")
    members = differing_nodes(likely).join(spark.read.parquet(f"{folder}/lowest"), "doc_id")
    across = (F.col("x.component") < F.col("y.component")) | ((F.col("x.component") != F.col("y.component")) & (F.col("y.component") == F.col("y.main")))
    return (
        members.where(outside).alias("x").join(members.alias("y"), (F.col("x.node") == F.col("y.node")) & F.when(across, should_link("x", "y")))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Documents are linked where their shingle sets share at least 80 percent of their union;
    ``component_id`` is the smallest id reachable over links, and its document is kept.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    describe(docs, size).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    filled = described.where("n > 0 and doc_id is not null")
    filled.groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("same_as")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    firsts = join_ids(filled, classes.select(F.col("same_as").alias("doc_id")), "left_semi")
    firsts.dropDuplicates(["doc_id", "n", "set1", "set2"]).drop("set1", "set2").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    joined = components(confirmed(partners(sets), docs, size, f"{folder}/partners")).withColumnRenamed("id", "doc_id")
    own = classes.select(F.col("same_as").alias("doc_id")).distinct().join(joined, "doc_id", "left")
    own.select("doc_id", F.coalesce("component", "doc_id").alias("component")).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")

    links = confirmed(crossing_pairs(sets, own, docs, size, f"{folder}/nodes"), docs, size, f"{folder}/crossing")
    across = (
        links.join(own.toDF("a", "low"), "a").join(own.toDF("b", "high"), "b").select(F.col("low").alias("a"), F.col("high").alias("b"))
    )
    merged = components(across).toDF("component", "merged")
    of_class = own.join(merged, "component", "left").select(F.col("doc_id").alias("same_as"), F.coalesce("merged", "component").alias("reached"))
    of_set = classes.join(of_class, "same_as").select("set1", "set2", "n", "reached")
    found = described.select("doc_id", "n", "set1", "set2").join(of_set, ["set1", "set2", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and all columns.

    Of rows that repeat a ``doc_id`` with the same text one stays; with different texts, each
    stays while any of them is not a copy of another document.  Rows without an id all stay.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "one-of-each")
    judged = near_duplicates(docs, size).where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"))
    judged.where("not kept").select("doc_id").write.parquet(f"{folder}/copies")
    docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").write.parquet(f"{folder}/repeated")
    copies, repeated = (spark.read.parquet(f"{folder}/{name}") for name in ("copies", "repeated"))
    first = join_ids(docs, copies, "left_anti")
    once = join_ids(first, repeated, "left_anti").select(docs.columns)
    return once.unionAll(join_ids(first, repeated, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays?"""
    return near_duplicates(read_table(spark, folder, "documents"), size)
