"""Collocations against counts of every phrase by plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lastro.llm import phrases

from .test_operators import ODD_TEXTS


def brute_force(rows, least, top):
    pieces = defaultdict(list)
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        pieces["und" if lang is None else lang] += [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]
    best = []
    for lang, split in pieces.items():
        count = Counter(tuple(p[at:at + size]) for p in split for size in range(1, 5) for at in range(len(p) - size + 1))
        frequent = [p for p, a in count.items() if len(p) > 1 and a >= least]
        inside = defaultdict(int)
        for p in frequent:
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], count[p])
        scored = []
        for p in frequent:
            a = count[p]
            if not (inside[p] and 100 * inside[p] >= 80 * a):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        n = sum(map(len, split))
        best += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(best)


def corpus(seed, size):
    draw = random.Random(seed)
    words = ["the", "The", "of", "é", "日本", "new", "york", "time", "a", "b", "\U0001F600", "end."]
    return [
        ("".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " ! "]) for _ in range(draw.randrange(1, 60))), draw.choice(["en", "en", "en", "fr", None, ""]))
        for _ in range(size)
    ]


@pytest.mark.parametrize("shard_bytes", [1, 700, phrases.SHARD_BYTES])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rows = corpus(7, 300) + [(text, "en") for text in ODD_TEXTS] + [("the new york times " * 40, "en")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, phrase string")
    assert sorted(map(tuple, phrases.collocations(docs, 12, 40).collect())) == brute_force(rows, 12, 40)


def test_no_text_gives_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None), (" ,. ", "fr")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0


def test_index_lists_every_phrase_once():
    draw = np.random.default_rng(5)
    symbols = np.concatenate(([0], draw.integers(0, 5, 3000), [0]))
    for words, counts in phrases.PhraseIndex(symbols, 4).phrases():
        size = words.shape[1]
        expected = Counter(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(symbols, size).tolist() if 0 not in w)
        assert dict(zip(map(tuple, words.tolist()), counts.tolist())) == expected and len(words) == len(expected)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9 * 10**15
    rows = [("en", "a", 1, big + 1), ("en", "b", 1, big + 3), ("en", "a b", 2, big)]
    scored = phrases.weakest_cuts(spark.createDataFrame(rows, "lang string, phrase string, length int, n long")).collect()
    assert [row["score"] for row in scored] == [2_000_000 * big // (2 * big + 4)]
