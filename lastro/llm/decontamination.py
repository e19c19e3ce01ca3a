"""Find documents that contain benchmark items, also when the copy was edited.

Short word sequences of an item serve as seeds.  Where a document holds one, even with a word
put in between, the passage around it is aligned with the item by Smith-Waterman, which
rewards words in the same order and tolerates changed, added and missing ones.

Rare seeds come first: counts over the whole corpus say which seeds of an item are the most
frequent, and as many of these are left out as a copy can do without.  An alignment of
similarity s keeps at least (2 s - 1) n - 2 of the seeds of an item of n words: each
point that its score lacks destroys one seed at most.  So leaving out fewer than that loses
no copy; from 15 words on the results at the usual similarity are those of aligning
every document with every item.  Shorter items use all their seeds.

Passages that lack too many of the item's words to reach the wanted similarity in any order
are passed over first, which changes no result.  Items go to the executors in blocks of
bounded size, so documents never move and any number of items can be checked.  A long item is
aligned in parts of several hundred words, whose scores add up to the item's.

Defined results: null and empty texts, and items shorter than one seed, match nothing;
repeated documents each give their own rows, repeated items count once; empty tables give no
rows; other columns play no part.  Case and punctuation are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.words import byte_texts, hashed_words, pattern_hashes, pieces, spans
from lastro.sources.tables import read_table

#: Where the words of a seed stand in an item, and in documents, where one word may be added.
SEED = (0, 1, 2)
SEED_IN_TEXT = (SEED, (0, 1, 3), (0, 2, 3))
SIMILARITY = 0.6
PART_WORDS = 512
BLOCK_ITEMS = 50_000
BLOCK_WORDS = 5_000_000

MATCH, MISMATCH, GAP = 2, -1, 1
ALIGNED_CELLS = 1 << 22
#: Seed hits of documents with items that are looked at together.
HITS_AT_ONCE = 1 << 20

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes that ignore case and punctuation."""
    return hashed_words([text.decode(errors="replace").lower().encode().translate(_PLAIN) for text in texts])


def seeds_of(hashes: np.ndarray, lengths: np.ndarray, offsets: tuple[int, ...] = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes inside the texts and where they start."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    seeds = pattern_hashes(hashes, offsets)
    inside = np.flatnonzero(np.arange(len(seeds)) + offsets[-1] < ends[:len(seeds)])
    return seeds[inside], inside


class ItemIndex:
    """Parts of the items of one block as word hashes, with their seeds in ascending order.

    ``owner`` numbers the item of each part; the parts of one item follow each other.
    """

    def __init__(self, texts: list[bytes], owner: list[int]):
        self.words, lengths = plain_words(texts)
        self.starts, self.owner = spans(lengths), np.array(owner, dtype=np.int64)
        self.item_words = np.bincount(self.owner, lengths)
        seeds, at = seeds_of(self.words, lengths)
        # A seed a part repeats counts where it stands first.
        order = np.lexsort((at, self.part_of(at), seeds))
        seeds, at = seeds[order], at[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | np.diff(self.part_of(at)).astype(bool)
        self.repeats = np.bincount(self.part_of(at[~new]), minlength=len(texts))
        self.hold_seeds(seeds[new], at[new])

    def hold_seeds(self, seeds: np.ndarray, at: np.ndarray) -> None:
        self.at = at
        self.seeds, first = np.unique(seeds, return_index=True)
        self.first = np.append(first, len(at))
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def keep_rare(self, counts: np.ndarray, similarity: float) -> None:
        """Leave out the most frequent seeds of each part that its copies can do without.

        ``counts`` has the number of occurrences of each seed in the corpus.
        """
        fan = np.diff(self.first)
        part, count, seeds = self.part_of(self.at), np.repeat(counts, fan), np.repeat(self.seeds, fan)
        surviving = np.ceil((2 * similarity - 1) * np.diff(self.starts) - len(SEED) + 1 - 1e-6)
        order = np.lexsort((-count, part))
        rank = np.arange(len(part)) - np.searchsorted(part[order], part[order])
        kept = np.sort(order[rank >= (surviving - 1 - self.repeats)[part[order]]])
        self.hold_seeds(seeds[kept], self.at[kept])

    def part_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, side="right") - 1

    def hits(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``words``, number of the seed) wherever a seed starts."""
        found = []
        for offsets in SEED_IN_TEXT if len(self.seeds) else ():
            seeds, position = seeds_of(words, lengths, offsets)
            near = np.flatnonzero(self.hint[(seeds >> np.uint64(44)).astype(np.int64)])
            number = np.minimum(np.searchsorted(self.seeds, seeds[near]), len(self.seeds) - 1)
            same = self.seeds[number] == seeds[near]
            found.append((position[near[same]], number[same]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.int64))

    def matches(self, texts: list[bytes], similarity: float) -> list[tuple[int, int, float]]:
        """(text, item, similarity) of every text that holds a passage close enough to an item."""
        words, lengths = plain_words(texts)
        position, number = self.hits(words, lengths)
        if not len(position):
            return []
        passages = Passages(words, spans(lengths))
        best: dict[tuple[int, int], float] = {}

        def align_parts(least: float, wanted: np.ndarray | None = None) -> None:
            # A seed of several parts leads to each of them.
            fan = self.first[number + 1] - self.first[number]
            cuts = np.flatnonzero(np.diff(np.cumsum(fan) // HITS_AT_ONCE)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(position)]):
                some = fan[start:end]
                at = self.at[np.repeat(self.first[number[start:end]] - spans(some)[:-1], some) + np.arange(some.sum())]
                text_at = np.repeat(position[start:end], some)
                if wanted is not None:
                    pair = (np.searchsorted(passages.starts, text_at, side="right") - 1) * len(self.owner) + self.part_of(at)
                    at, text_at = at[np.isin(pair, wanted)], text_at[np.isin(pair, wanted)]
                for text, part, score in self.aligned(passages, at, text_at, least) if len(at) else ():
                    best[text, part] = max(best.get((text, part), 0.0), score)

        align_parts(similarity)
        # If an item is close enough, so is one of its parts at least; the others count too.
        others = [
            text * len(self.owner) + part for text, item in {(text, self.owner[part]) for text, part in best}
            for part in range(*np.searchsorted(self.owner, (item, item + 1))) if (text, part) not in best
        ]
        if others:
            align_parts(0.0, np.array(others))
        total: dict[tuple[int, int], float] = defaultdict(float)
        for (text, part), score in best.items():
            item = int(self.owner[part])
            total[text, item] += score * (self.starts[part + 1] - self.starts[part]) / self.item_words[item]
        return [(*key, float(score)) for key, score in total.items() if score >= similarity - 1e-9]

    def aligned(self, passages: Passages, item_at: np.ndarray, text_at: np.ndarray, similarity: float) -> Iterator[tuple[int, int, float]]:
        """(text, part, similarity) of the passages around these common seeds that are close enough."""
        item = self.part_of(item_at)
        text = np.searchsorted(passages.starts, text_at, side="right") - 1
        # Hits of one copy lie near one diagonal; each band of diagonals is aligned once.
        band = (text_at - passages.starts[text] - (item_at - self.starts[item])) // (self.starts[item + 1] - self.starts[item])
        text, item, band = np.unique(np.column_stack((text, item, band)), axis=0).T
        size = self.starts[item + 1] - self.starts[item]
        first, last = passages.starts[text], passages.starts[text + 1]
        # A close copy has fewer added words than the item has words.
        low = np.clip(first + (band - 1) * size, first, last)
        high = np.clip(first + (band + 3) * size, first, last)
        order, close = np.argsort(size, kind="stable"), []
        step = max(1, ALIGNED_CELLS // int(size.max()))
        for now in (order[at:at + step] for at in range(0, len(order), step)):
            limits = highest_scores(passages.hold(cut(self.words, self.starts[item[now]], size[now], 1), low[now, None], high[now, None]))
            close.append(now[limits / (MATCH * size[now]) >= similarity])
        order = np.concatenate(close)
        while len(order):
            width = int((high - low)[order].max())
            step = max(1, ALIGNED_CELLS // max(1, width))
            now, order = order[:step], order[step:]
            scores = align(cut(self.words, self.starts[item[now]], size[now], 1), cut(passages.words, low[now], (high - low)[now], 2))
            for which, score in zip(now, scores / (MATCH * size[now])):
                if score >= similarity:
                    yield int(text[which]), int(item[which]), float(score)


class Passages:
    """Words of several texts end to end, where each text starts, and where each word occurs."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.words, self.starts = words, starts
        self.distinct, number = np.unique(words, return_inverse=True)
        self.places = np.sort(number * len(words) + np.arange(len(words)))

    def hold(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Does each word occur at a position from ``low`` to below ``high``?"""
        number = np.minimum(np.searchsorted(self.distinct, words), len(self.distinct) - 1)
        next_place = np.searchsorted(self.places, number * len(self.words) + low)
        found = self.places[np.minimum(next_place, len(self.places) - 1)] - number * len(self.words)
        return (self.distinct[number] == words) & (found >= low) & (found < high)


def highest_scores(present: np.ndarray) -> np.ndarray:
    """Scores that no alignment exceeds, given which words of each item (a row) its passage has.

    An alignment covers a stretch of the item, where a word matches at most once and only if it
    is present; any other word there costs a mismatch or a gap.
    """
    total = np.cumsum(np.where(present, MATCH, max(MISMATCH, -GAP)), axis=1)
    return (total - np.minimum(np.minimum.accumulate(total, axis=1), 0)).max(axis=1)


def cut(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, filler: int) -> np.ndarray:
    """The slices as rows of one matrix, filled up with a value that matches nothing."""
    columns = np.arange(sizes.max())
    at = np.minimum(starts[:, None] + columns, len(words) - 1)
    return np.where(columns < sizes[:, None], words[at], np.uint64(filler))


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row pair (Smith-Waterman with linear gaps)."""
    slope = GAP * np.arange(passages.shape[1], dtype=np.int32)
    above = np.zeros((len(items), passages.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for column in range(items.shape[1]):
        step = np.where(passages == items[:, column:column + 1], MATCH, MISMATCH).astype(np.int32)
        here = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] - GAP), 0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope  # gaps along the passage
        best = np.maximum(best, here.max(axis=1))
        above[:, 1:] = here
    return best


def item_blocks(items: DataFrame) -> Iterator[tuple[list, ItemIndex]]:
    """Ids and index of the items, a block of bounded size at a time."""
    ids, texts, owner, n_words = [], [], [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = (text or "").encode(errors="replace").split()
        if ids and (len(ids) >= BLOCK_ITEMS or n_words + len(words) > BLOCK_WORDS):
            yield ids, ItemIndex(texts, owner)
            ids, texts, owner, n_words = [], [], [], 0
        n_parts = max(1, round(len(words) / PART_WORDS))
        cuts = [len(words) * part // n_parts for part in range(n_parts + 1)]
        texts += [b" ".join(words[start:end]) for start, end in zip(cuts, cuts[1:])]
        owner += [len(ids)] * n_parts
        ids.append(item_id)
        n_words += len(words)
    if ids:
        yield ids, ItemIndex(texts, owner)


def rare_indexes(docs: DataFrame, items: DataFrame, similarity: float) -> Iterator[tuple[list, ItemIndex]]:
    """The blocks of ``items`` without the seeds that are most frequent in ``docs``."""
    for ids, index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def count(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(shared.value.seeds), dtype=np.int64)
            for batch in pieces(batches):
                counts += np.bincount(shared.value.hits(*plain_words(byte_texts(batch)))[1], minlength=len(counts))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["seed", "n"])

        counted = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(index.seeds), dtype=np.int64)
        counts[counted["seed"].to_numpy()] = counted["n"].to_numpy()
        index.keep_rare(counts, similarity)
        yield ids, index


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item (item_id, text) it contains.

    ``similarity`` is the alignment score as a share of a perfect copy's.
    """
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("similarity", T.DoubleType())])
    found = []
    for block in rare_indexes(docs, items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in pieces(batches):
                best: dict = {}
                for text, item, score in index.matches(byte_texts(batch), similarity):
                    best[text, ids[item]] = max(score, best.get((text, ids[item]), 0.0))
                if best:
                    text, item = zip(*best)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), pa.array(item), pa.array(best.values(), pa.float64())], names=schema.names,
                    )

        found.append(docs.select("doc_id", "text").mapInArrow(search, schema))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that contain none of the ``items``, with all their columns."""
    clean = docs
    for _, index in rare_indexes(docs, items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def drop(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[text for text, _, _ in shared.value.matches(byte_texts(batch), similarity)]] = False
                yield batch.filter(pa.array(kept))

        clean = clean.mapInArrow(drop, docs.schema)
    return clean


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark items, and how closely?"""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
