"""Remove passages that occur more than once in a corpus (relative Lempel-Ziv parsing).

The reference is the corpus itself, kept as short blocks of text that are indexed by a seed,
a sequence of a few words chosen by its hash.  Every document is parsed into factors: a
stretch around a seed that equals an indexed block as a whole is one factor.  Where only the
seed is known, a factor ends nearby, and the windows at that boundary are compared one by
one.  The factors of at least ``window`` words are the repeated passages, exactly.

Equal text always yields equal seeds and blocks, so factors are looked up by joins on
hashes; no group of documents is ever gathered, and copies of a passage in any number cost
one row per block each.

Defined results: null, empty and short texts lose nothing; rows that repeat a ``doc_id``
are taken as copies of one text, and a row without one keeps its text; an empty table gives
no rows; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.ids import with_details
from lastro.llm.words import byte_texts, hashed_words, pieces, range_hashes, shingle_hashes, signed, spans
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

WINDOW_WORDS = 50
SEED_WORDS = 8


def window_seeds(seeds: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring seeds, the position of the one with the lowest hash.

    The first of equals wins, so that equal text has its seed at the same place.
    """
    lowest = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Windows:
    """All windows of some texts, numbered by their first word, and the seed each depends on."""

    def __init__(self, texts: list[bytes], size: int):
        self.words, lengths = hashed_words(texts)
        self.starts = spans(lengths)
        self.size = size
        ends = np.repeat(self.starts[1:], lengths)
        self.seeds = shingle_hashes(self.words, SEED_WORDS)
        chosen = window_seeds(self.seeds, size - SEED_WORDS + 1) if len(self.words) >= size else np.empty(0, np.int64)
        self.at = np.flatnonzero(np.arange(len(chosen)) + size <= ends[:len(chosen)])
        self.seed_at = chosen[self.at]

    def blocks(self) -> tuple[np.ndarray, ...]:
        """(text, first word in it, number of windows, seed, hash of all words) per run of windows with one seed."""
        text = np.searchsorted(self.starts, self.at, side="right") - 1
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (np.diff(self.seed_at) != 0) | (np.diff(text) != 0)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(self.at)))
        start, text = self.at[first], text[first]
        hashes = range_hashes(self.words, start, count + (self.size - 1))
        return text, start - self.starts[text], count, self.seeds[self.seed_at[first]], hashes


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, start, end) of the repeated passages of ``docs`` (doc_id, text), in words.

    Spans of one document may overlap; together they cover each word of every window of
    ``window`` words that also starts anywhere else.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    doc_id = docs.schema["doc_id"]
    folder = fresh_folder(spark, "repeated-passages")

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, start, count, seed, block = Windows(byte_texts(batch), window).blocks()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), pa.array(start, pa.int32()), pa.array(count, pa.int32()), signed(seed), signed(block),
            ], names=["doc_id", "start", "windows", "seed", "block"])

    parsed_schema = T.StructType([doc_id, *T._parse_datatype_string("start int, windows int, seed long, block long").fields])
    docs.mapInArrow(parse, parsed_schema).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    # A seed that occurs once belongs to no repeated passage.
    known = blocks.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    blocks.join(known, "seed").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    indexed = candidates.groupBy("seed", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first")
    )
    indexed.write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")

    repeated = indexed.where("n > 1").select("seed", "block")
    whole = candidates.join(repeated, ["seed", "block"]).select("doc_id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))

    # Boundaries: the windows of blocks met once, against those of all blocks with that seed.
    several = indexed.groupBy("seed").agg(F.count("*").alias("blocks"), F.min("n").alias("least")).where("blocks > 1 and least = 1").select("seed")
    unsure = indexed.join(several, "seed").select("first.*", (F.col("n") == 1).alias("open"))
    unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "open")).alias("runs")).write.parquet(f"{folder}/unsure")
    wanted = spark.read.parquet(f"{folder}/unsure")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = Windows(byte_texts(batch), window)
            runs = batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            start, count, is_open = (column.to_numpy(zero_copy_only=False) for column in runs.flatten().flatten())
            at = np.repeat(found.starts[owner] + start - spans(count)[:-1], count) + np.arange(count.sum())
            owner, is_open = np.repeat(owner, count), np.repeat(is_open, count)
            hashes = shingle_hashes(found.words, window)
            # Repeats of an id may hold other texts; their windows can lie outside.
            fits = at + window <= found.starts[owner + 1]
            at, owner, is_open = at[fits], owner[fits], is_open[fits]
            seed = found.seeds[found.seed_at[np.searchsorted(found.at, at)]]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), pa.array(at - found.starts[owner], pa.int32()), pa.array(is_open), signed(seed), signed(hashes[at]),
            ], names=["doc_id", "start", "open", "seed", "hash"])

    compared_schema = T.StructType([doc_id, *T._parse_datatype_string("start int, open boolean, seed long, hash long").fields])
    with_details(docs, wanted, keep_others=False).mapInArrow(compare, compared_schema).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    met = windows.groupBy("seed", "hash").agg(F.count("*").alias("n")).where("n > 1").select("seed", "hash")
    partial = windows.where("open").join(met, ["seed", "hash"]).select("doc_id", "start", (F.col("start") + window).alias("end"))
    return whole.unionAll(partial)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word counts and the remaining words, joined by spaces, of every row of ``docs`` (doc_id, text)."""
    folder = fresh_folder(docs.sparkSession, "repeated-spans")
    repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).write.parquet(folder)
    covered = docs.sparkSession.read.parquet(folder)
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_words long, n_removed long, kept_text string").fields])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, n_removed, kept_texts = [], [], []
            for text, found in zip(byte_texts(batch), batch.column(2)):
                words = text.split()
                if found.is_valid:
                    start, end = (column.to_numpy(zero_copy_only=False) for column in found.values.flatten())
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, np.minimum(start, len(words)), 1)
                    np.add.at(depth, np.minimum(end, len(words)), -1)
                    kept = [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                else:
                    kept = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string()),
            ], names=schema.names)

    return with_details(docs.select("doc_id", "text"), covered, keep_others=True).mapInArrow(remove, schema)


def document_repeated_passages(spark: SparkSession, folder: str, window: int = 35) -> DataFrame:
    """How much of each document is left without passages of ``window`` words that stand elsewhere too?"""
    return without_repeats(read_table(spark, folder, "documents"), window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
