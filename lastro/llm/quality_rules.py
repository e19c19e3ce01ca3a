"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so a scan, the measures and
the verdict run in one stage without a shuffle.

Defined results: a null or blank text has no words, measures of 0 and is rejected; repeated
rows are judged alike, one result row each; an empty table gives no rows; other columns of
the input play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.sources.tables import read_table

GAP_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Frequent function words of English, German, French and Spanish, in lower case.
STOP_WORDS = (
    "a and as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
)


class Threshold(NamedTuple):
    """Keep a text only if ``low <= ratio <= high``."""

    ratio: str
    low: float
    high: float


#: Ratios are defined in :func:`ratios`.
THRESHOLDS = (
    Threshold("mean_word_chars", 2.0, 20.0),
    Threshold("symbols_per_word", 0.0, 0.2),
    Threshold("stop_word_share", 0.03, 1.0),
    Threshold("repeated_line_share", 0.0, 0.5),
)


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of the characters replaced; much faster than translate on long texts."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words in windows of ``size`` words that occur twice or more in ``words``."""

    def covered(hashes: Column) -> Column:
        def marked(ordered: Column) -> Column:
            same = F.filter(ordered, lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
                            | F.coalesce(x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)))
            return F.aggregate(
                F.sort_array(F.transform(same, lambda x: x["at"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                lambda done, at: F.struct(
                    (at + size).alias("end"), (done["total"] + F.least(F.lit(size), at + size - done["end"])).alias("total")
                ),
                lambda done: done["total"],
            )

        located = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(F.sort_array(located), marked))

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
        lambda word, at: F.xxhash64(word, *(F.get(words, at + offset) for offset in range(1, size))),
    )
    return F.when(F.size(words) < size, 0).otherwise(bound(windows, covered))


def measures(text: Column) -> Column:
    """Counts of one whole text as a struct, computed once per row."""
    text = F.coalesce(text, F.lit(""))
    stop_words = sorted(set(STOP_WORDS.split()))
    words = F.filter(F.split(replaced(text, GAP_CHARACTERS[1:], " "), " "), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        numbers = {
            "n_words": F.size(words),
            "word_chars": F.length(replaced(text, GAP_CHARACTERS, "")),
            "n_symbols": F.length(text) - F.length(replaced(text, SYMBOLS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_window_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in numbers.items()))

    return bound(F.struct(words.alias("words"), lines.alias("lines")), counts)


def ratios(measured: Column) -> dict[str, Column]:
    """The ratios a threshold may name; 0 where there is nothing to divide by."""
    n_words, n_lines = measured["n_words"], measured["n_lines"]

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return {
        "mean_word_chars": share(measured["word_chars"], n_words),
        "symbols_per_word": share(measured["n_symbols"], n_words),
        # One assumed stop word keeps the share fair to texts of a few words.
        "stop_word_share": share(measured["n_stop_words"] + 1, n_words + 1),
        "repeated_line_share": share(measured["n_dup_lines"], n_lines),
    }


def verdict(measured: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> tuple[Column, Column]:
    """(too short or too repetitive, kept): the fixed rule first, then every row of the table."""
    n_words, n_repeat = measured["n_words"], measured["n_repeat_words"]
    failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    by_name = ratios(measured)
    kept = ~failed
    for rule in thresholds:
        kept = kept & by_name[rule.ratio].between(rule.low, rule.high)
    return failed, kept


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Counts, ratios and verdict of every row of ``docs`` (doc_id, text)."""
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    m = F.col("m")
    failed, kept = verdict(m, thresholds)
    return measured.select(
        "doc_id", *(m[name].alias(name) for name in COUNTS), failed.alias("base_failed"), kept.alias("kept"),
        *(value.alias(name) for name, value in ratios(m).items()),
    )


def passing(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that every rule keeps, with all their columns."""
    return docs.where(bound(measures(docs["text"]), lambda m: verdict(m, thresholds)[1]))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents do the quality rules keep, and what did they measure?"""
    return judge(read_table(spark, folder, "documents"))
