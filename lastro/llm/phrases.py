"""Collocations: phrases whose words stand together more often than apart.

Every task indexes its texts in shards.  A shard is a text of word ids, kept as the
Burrows-Wheeler transforms of itself and of its reverse (a bidirectional FM-index), sorted no
deeper than the longest phrase.  A phrase is an interval in both; extending all intervals by
the words before or after them lists each longer phrase once, with its count.  Counts of equal
phrases are then summed over all shards.

A phrase cannot be frequent unless its words are, nor unless its word pairs are.  Texts are
therefore read three times: for words, for pairs of frequent words, and for longer phrases of
frequent pairs.  What was frequent reaches the tasks as a bitmap of fixed size.  Bits that
several phrases share only let more phrases through; all counts stay exact.

Defined results: a null text is empty, a null lang is ``und``; repeated rows count as often as
they stand there; an empty table gives no rows; other columns play no part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm.words import byte_texts, hashed_words, mixed, spans
from lastro.operators.history import top_k_per_group
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one has this share of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
#: Text indexed at once; one longer text still goes through whole.
SHARD_BYTES = 8 << 20
#: 16 MB, whatever the size of the corpus.
BITMAP_BITS = 1 << 27
BITMAP_ROW_BITS = 1 << 15

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b"\x20\t")] = 1
_KINDS[list(b".,;:!?\n\v\f\r")] = 2
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ids of all words from 1 on, whether each one starts a piece, and the words by id."""
    letters = np.frombuffer(b"\n".join([*texts, b""]).translate(_LOWER), dtype=np.uint8)
    kinds = _KINDS[letters]
    gap = np.concatenate(([True], kinds > 0))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[0::2], edges[1::2]
    offsets = spans(ends - starts).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[~gap[1:]])]).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kinds == 2), starts)
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1, np.diff(piece, prepend=-1) != 0, words.dictionary


class Transform:
    """Burrows-Wheeler transform of ``symbols``, whose cyclic suffixes are sorted by their first ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        ranks, sorted_by = symbols, 1
        while sorted_by < depth:
            keys = ranks * (ranks.max() + 1) + np.roll(ranks, -sorted_by)
            order = np.argsort(keys)
            keys = keys[order]
            ranks = np.empty_like(symbols)
            ranks[order] = np.cumsum(np.concatenate(([False], keys[1:] != keys[:-1])))
            sorted_by *= 2
        self.before = symbols[order - 1]

    @cached_property
    def places(self) -> np.ndarray:
        return np.sort(self.before * len(self.before) + np.arange(len(self.before)))

    def first_row(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where suffixes start that put ``symbol`` before those from ``row`` on."""
        return np.searchsorted(self.places, symbol * len(self.places) + row)


class PhraseIndex:
    """Phrases of one shard as intervals of both transforms; 0 in ``symbols`` separates pieces."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.depth = depth
        # Pairs need the words before a word only.
        self.sides = [Transform(text, depth) for text in (symbols, symbols[::-1])[:depth - 1]]
        self.counts = np.bincount(symbols)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word ids in a row per phrase, counts) of all phrases of 2 words, then of 3 and so on."""
        words, sizes = np.flatnonzero(self.counts[1:]) + 1, self.counts[1:][self.counts[1:] > 0]
        rows = [spans(self.counts)[words]] * 2
        words = words[:, None]
        for length in range(2, self.depth + 1):
            side = length % 2  # one word before, then one after, and so on
            of, word, rows, sizes = self.extended(side, rows, sizes, length == self.depth)
            words = np.column_stack((words[of], word) if side else (word, words[of]))
            yield words, sizes

    def extended(self, side: int, rows: list[np.ndarray], sizes: np.ndarray, last: bool):
        """All extensions on one side (0: before, 1: after) of the phrases with these first rows in each transform.

        The ``last`` ones are not located, as nothing extends them.
        """
        starts = spans(sizes)
        of = np.repeat(np.arange(len(sizes)), sizes)
        transform = self.sides[side]
        symbols = transform.before[rows[side][of] + np.arange(starts[-1]) - starts[of]]
        keys = np.sort(of * len(self.counts) + symbols)
        at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
        new_sizes = np.diff(at, append=len(keys))
        of, symbol = np.divmod(keys[at], len(self.counts))
        inside = symbol > 0
        at, of, symbol = at[inside], of[inside], symbol[inside]
        if last:
            return of, symbol, [], new_sizes[inside]
        new_rows = [None, None]
        new_rows[side] = transform.first_row(symbol, rows[side][of])
        # In the other transform, extensions by smaller words stand before this one.
        new_rows[1 - side] = rows[1 - side][of] + at - starts[of]
        return of, symbol, new_rows, new_sizes[inside]


def bits_of(lang: str, hashes: list[np.ndarray]) -> np.ndarray:
    """Bit number of phrases, given the hashes of their first words, second words and so on."""
    total = np.full(len(hashes[0]), xxhash.xxh3_64_intdigest(lang), dtype=np.uint64)
    for column in hashes:
        total = mixed(total * _MULTIPLIER + column)
    return (total % np.uint64(BITMAP_BITS)).astype(np.int64)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits of all ``phrases`` (lang, phrase), which have equally many words."""

    def located(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes, lengths = hashed_words(byte_texts(batch, "phrase"))
                table, langs = hashes.reshape(-1, lengths[0]), np.array(batch.column(0).to_pylist())
                for lang in np.unique(langs):
                    row, position = np.divmod(bits_of(str(lang), list(table[langs == lang].T)), BITMAP_ROW_BITS)
                    yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(position)], names=["row", "position"])

    rows = phrases.select("lang", "phrase").mapInArrow(located, "row long, position long").groupBy("row").agg(F.bitmap_construct_agg("position").alias("bits"))
    bits = np.zeros((BITMAP_BITS // BITMAP_ROW_BITS, BITMAP_ROW_BITS // 8), dtype=np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def shard_phrases(lang: str, texts: list[bytes], lengths: range, allowed: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(length, phrases, counts) of one shard.

    ``allowed`` has the bits of all frequent phrases one word shorter than the shortest of ``lengths``.
    """
    ids, starts, names = word_ids(texts)
    if lengths[0] == 1:
        yield 1, names, np.bincount(ids, minlength=len(names) + 1)[1:]
        return
    hashes = hashed_words(names.to_pylist())[0][ids - 1]
    bits = bits_of(lang, [hashes] if lengths[0] == 2 else [hashes[:-1], hashes[1:]])
    frequent = (allowed[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
    joined = (frequent[1:] & frequent[:-1] if lengths[0] == 2 else frequent) & ~starts[1:]
    kept = np.concatenate((joined, [False])) | np.concatenate(([False], joined))
    if not kept.any():
        return
    # A separator goes before every word that is not joined to the one before it.
    apart = np.concatenate(([True], ~joined))[kept]
    symbols = np.zeros(len(apart) + apart.sum() + 1, dtype=np.int64)
    symbols[np.arange(len(apart)) + np.cumsum(apart)] = ids[kept]
    for words, counts in PhraseIndex(symbols, lengths[-1]).phrases():
        if words.shape[1] in lengths:
            yield words.shape[1], pc.binary_join_element_wise(*(names.take(pa.array(column - 1)) for column in words.T), b" "), counts


def count_phrases(docs: DataFrame, lengths: range, allowed: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, length, n) summed over all shards."""
    bits = docs.sparkSession.sparkContext.broadcast(allowed)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), byte_texts(batch)):
                held[lang].append(text)
                size += len(text)
                if size >= SHARD_BYTES:
                    yield from counted(held)
                    held, size = defaultdict(list), 0
        yield from counted(held)

    def counted(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            for length, phrases, counts in shard_phrases(lang, texts, lengths, bits.value):
                table = pa.table([pa.repeat(lang, len(counts)), phrases.cast(pa.string()), pa.repeat(pa.scalar(length, pa.int32()), len(counts)), pa.array(counts, pa.int64())], names=["lang", "phrase", "length", "n"])
                yield from table.to_batches(max_chunksize=1 << 16)

    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(work, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, folder: str, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words with their counts, and (lang, words): how many words each lang has."""
    spark = docs.sparkSession
    enough = F.col("n") >= least_count
    count_phrases(docs, range(1, 2)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    count_phrases(docs, range(2, 3), bitmap(words.where(enough))).where(enough).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    count_phrases(docs, range(3, LONGEST + 1), bitmap(pairs)).where(enough).write.parquet(f"{folder}/longer")
    phrases = words.where(enough).unionAll(pairs).unionAll(spark.read.parquet(f"{folder}/longer"))
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("words"))


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, length, a, l, r, score) of phrases of two words or more, cut where the parts hold together least."""
    cuts = phrases.where("length > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = phrases.select("lang", "phrase", "n")
    scored = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Wide decimals, as the product may pass 64 bits.
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return scored.groupBy("lang", "phrase", "length", "a").agg(weakest.alias("cut")).select("lang", "phrase", "length", "a", "cut.l", "cut.r", "cut.score")


def uncovered(phrases: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` without the phrases that mostly occur inside one longer phrase.

    What a longer phrase covers is also covered by a phrase one word longer, so only those are looked at.
    """
    ends = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    around = phrases.where("length > 2").select("lang", F.explode(ends).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    return scored.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {COVERED_PERCENT} * a").drop("around")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The best (lang, rank, phrase, a, l, r, n, score) of each lang in ``docs`` (text, lang)."""
    phrases, totals = frequent_phrases(docs, fresh_folder(docs.sparkSession, "phrases"), least_count)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_k_per_group(uncovered(phrases, weakest_cuts(phrases)), ["lang"], order, top, salt_col="phrase")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Which word sequences are set phrases in each language of the documents?"""
    return collocations(read_table(spark, folder, "documents"))
