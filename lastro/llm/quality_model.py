"""Quality classifier: a factorisation machine over hashed words and text structure.

The score of a text is the logistic of a weight per feature plus pairwise interactions of
low rank.  The interactions of all pairs come from the identity

    sum over pairs <v_i, v_j> x_i x_j = 1/2 * sum over factors ((sum v x)^2 - sum (v x)^2)

so a text costs time linear in its words.  The model is fitted on a bounded sample of
labelled rows and sent to the executors, which score every text whole.

Defined results: a null or empty text has all features at 0 and still gets a score;
repeated rows score alike, one result row each; an empty table gives no rows; without
labels of both kinds the score is the share of good ones (0.5 with none); other columns
play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.words import byte_texts, hashed_words, pieces, spans
from lastro.sources.tables import read_table

WORD_FEATURES = 4096
STRUCTURE = (
    "log_words", "word_length", "upper_share", "digit_share", "punctuation_share", "distinct_share", "same_as_previous_share",
    "top_word_share", "log_lines", "line_length",
)
FEATURES = WORD_FEATURES + len(STRUCTURE)
FACTORS = 8
#: Labelled rows the model is fitted on at most: the ones with the smallest hash of their id.
SAMPLE_ROWS = 6000


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) of all features that are not 0, ordered by text."""
    hashes, lengths = hashed_words(texts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    n = np.maximum(lengths, 1)

    keys, counts = np.unique(owner * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    word_text = keys // WORD_FEATURES

    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    runs = np.flatnonzero(new)
    top = np.zeros(len(texts))
    np.maximum.at(top, owner[order][runs], np.diff(np.append(runs, len(order))))
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])

    size = np.maximum([len(text) for text in texts], 1)
    lines = np.array([text.count(b"\n") + bool(text) for text in texts])

    def share(pattern: bytes) -> np.ndarray:
        return np.array([len(text) - len(text.translate(None, pattern)) for text in texts]) / size

    structure = np.column_stack([
        np.log1p(lengths) / 5, np.minimum(size / n, 50) / 10, share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share(b"0123456789"),
        5 * share(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"), np.bincount(owner[order][runs], minlength=len(texts)) / n,
        np.bincount(owner[again], minlength=len(texts)) / n, top / n, np.log1p(lines) / 5,
        np.log1p(lengths / np.maximum(lines, 1)) / 5,
    ]) * np.minimum(lengths, 1)[:, None]
    place = np.arange(structure.size)
    text = np.concatenate((word_text, place // len(STRUCTURE)))
    feature = np.concatenate((keys % WORD_FEATURES, WORD_FEATURES + place % len(STRUCTURE)))
    value = np.concatenate((counts / np.sqrt(n[word_text] * counts.clip(1)) , structure.ravel()))
    by_text = np.argsort(text, kind="stable")
    return text[by_text], feature[by_text], value[by_text].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        text, feature, value = features(texts)
        starts = spans(np.bincount(text, minlength=len(texts)))[:-1]  # every text has its structure features
        linear = np.add.reduceat(self.weights[feature] * value, starts)
        scaled = self.factors[feature] * value[:, None]
        pairs = np.add.reduceat(scaled, starts) ** 2 - np.add.reduceat(scaled**2, starts)
        return logistic(self.bias + linear + pairs.sum(axis=1) / 2)

    @staticmethod
    def fit(x: np.ndarray, good: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 7):
        """Fit by Adam on the logistic loss; ``x`` has a row per text."""
        random = np.random.default_rng(seed)
        share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
        bias = np.array([np.log(share / (1 - share))])
        weights = np.zeros(x.shape[1], dtype=np.float32)
        factors = random.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)
        if len(set(good.tolist())) < 2:
            return FactorisationMachine(float(bias[0]), weights, factors * 0)
        parts = [bias, weights, factors]
        moments = [(np.zeros_like(part), np.zeros_like(part)) for part in parts]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for start in range(0, len(x), batch):
                rows = x[order[start:start + batch]]
                squares, sums = rows**2, rows @ factors
                raw = bias[0] + rows @ weights + (sums**2 - squares @ factors**2).sum(axis=1) / 2
                error = ((logistic(raw) - good[order[start:start + batch]]) / len(rows)).astype(np.float32)
                slopes = [
                    np.array([error.sum()]), rows.T @ error + decay * weights,
                    rows.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + decay * factors,
                ]
                step += 1
                for part, slope, (first, second) in zip(parts, slopes, moments):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    part -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return FactorisationMachine(float(bias[0]), weights, factors)


def logistic(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_quality_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` rows of ``labelled`` (doc_id, text, good: 0 or 1).

    Features are computed on the executors; what the driver gathers is bounded by
    ``sample_rows`` times the fixed number of features.
    """
    sample = labelled.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    schema = "good int, feature array<int>, value array<float>"

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, feature, value = features(byte_texts(batch))
            cuts = pa.array(spans(np.bincount(text, minlength=batch.num_rows)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(batch.schema.get_field_index("good")),
                pa.ListArray.from_arrays(cuts, pa.array(feature, pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(value, pa.float32())),
            ], names=["good", "feature", "value"])

    rows = sample.select("text", F.col("good").cast("int").alias("good")).mapInArrow(extract, schema).toArrow()
    x = np.zeros((rows.num_rows, FEATURES), dtype=np.float32)
    for at, (feature, value) in enumerate(zip(rows["feature"], rows["value"])):
        x[at, feature.values.to_numpy()] = value.values.to_numpy()
    return FactorisationMachine.fit(x, rows["good"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``score`` (0 to 1, higher is better) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = shared.value.score(byte_texts(batch)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document by a model that never saw a fifth of the labels?"""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("good"))
    # The sample is fixed by its ids, before any text moves.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    model = fit_quality_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
