"""Token counts by byte-pair merging, without producing token ids.

A word starts as one symbol per byte.  A heap of adjacent pairs and a linked list of
symbols merge the pair of lowest rank until none is left; the word then counts as its
bytes less its merges.  Words seen before are looked up.

Defined results: a null or empty text has 0 bytes and 0 tokens; texts of any length are
counted whole; repeated rows each give one result row; an empty table gives no rows; other
columns play no part.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.words import byte_texts, pieces
from lastro.sources.tables import read_table

# How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


class MergeTable:
    """The merges of a byte-level tokenizer file and its special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, cut = stored["model"], stored["pre_tokenizer"]
        plain = cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        if model["type"] != "BPE" or not plain or stored["normalizer"] or model["ignore_merges"]:
            raise ValueError(f"not a plain byte-level merge table: {path}")
        if any(token[flag] for token in stored["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"special strings with matching options are not supported: {path}")
        ids = model["vocab"]
        self.size = len(ids)
        self.specials = [token["content"] for token in stored["added_tokens"]]
        self.bytes = [ids[letter] for letter in byte_letters()]
        self.ranks = {ids[left] * self.size + ids[right]: rank for rank, (left, right) in enumerate(model["merges"])}
        self.merged = [ids[left + right] for left, right in model["merges"]]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordCounts(dict):
    """Tokens per word; computes words it does not hold."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> int:
        count = self.merge(word.encode(errors="replace"))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merge(self, word: bytes) -> int:
        ranks, merged, size = self.table.ranks, self.table.merged, self.table.size
        symbols = [self.table.bytes[byte] for byte in word]
        count = end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of = ranks.get
        heap = [
            (rank, at) for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair[0] * size + pair[1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            # Entries of symbols that have changed since are out of date.
            if symbols[at] < 0 or right >= end or rank_of(symbols[at] * size + symbols[right]) != rank:
                continue
            symbols[at], symbols[right] = merged[rank], -1
            count -= 1
            after[at] = right = after[right]
            if right < end:
                before[right] = at
                if (next_rank := rank_of(symbols[at] * size + symbols[right])) is not None:
                    heapq.heappush(heap, (next_rank, at))
            if (left := before[at]) >= 0 and (next_rank := rank_of(symbols[left] * size + symbols[at])) is not None:
                heapq.heappush(heap, (next_rank, left))
        return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """UTF-8 bytes and tokens of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level tokenizer file.  Its merge table is bounded by
    the vocabulary and sent to the executors.  Special strings inside a text count as one token.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable(tokenizer))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(table.value)
        words = regex.compile(WORD_PATTERN).findall
        specials = regex.compile("|".join(map(regex.escape, sorted(table.value.specials, key=len, reverse=True))) or r"(?!)")
        for batch in pieces(batches):
            texts = byte_texts(batch)
            tokens = []
            for text in texts:
                parts = specials.split(text.decode(errors="replace"))
                tokens.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, words(part))) for part in parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """How many tokens has each document, and does it exceed a context of ``limit`` tokens?"""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
