"""The set join against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lastro.llm import set_join

from .test_operators import ODD_TEXTS, by_id, prose, table


def edited(draw, base, most):
    copy = list(base)
    for _ in range(draw.randrange(most + 1)):
        copy[draw.randrange(len(copy))] = f"e{draw.randrange(999)}"
    return copy


def brute_force(texts, size, percent):
    words = [(text or "").lower().encode().split() for text in texts]
    sets = [set(zip(*(w[k:] for k in range(size)))) if len(w) >= size else {tuple(w)} - {()} for w in words]
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component, list(map(len, sets))


def family_texts():
    draw, texts = random.Random(5), list(ODD_TEXTS)
    passage = prose(77, 30)
    for family in range(8):
        base = prose(family, draw.choice([7, 9, 12, 40, 120, 300]))
        texts += [" ".join(edited(draw, base, 1 + len(base) // 60)) for _ in range(8)]
        texts.append(" ".join(base[:len(base) // 2] + passage + base[len(base) // 2:]))
    return texts


@pytest.mark.parametrize("block,visitors", [(set_join.BLOCK_SHINGLES, 64), (1500, 2), (600, 0)])
def test_components_equal_brute_force(spark, monkeypatch, block, visitors):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(set_join, "VISITORS", visitors)
    texts = family_texts()
    found = by_id(set_join.linked_documents(table(spark, texts), 4, 85))
    component, sizes = brute_force(texts, 4, 85)
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert [found[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_missing_and_repeated_ids(spark):
    text = " ".join(prose(1, 50))
    rows = [(None, text), (5, text), (5, text), (3, text + " more"), (9, "other words here"), (9, text), (None, None)]
    found = set_join.linked_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"]) == [(3, 3), (5, 3), (5, 3), (9, 3), (9, 9)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None, None]
    assert set_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_enough_indexed_shingles_are_shared(percent):
    draw = np.random.default_rng(percent)
    for _ in range(3000):
        sizes = draw.integers(1, 60, 2)
        universe = draw.permutation(90)
        common = draw.integers(0, min(sizes) + 1)
        a, b = universe[:sizes[0]], np.concatenate((universe[:common], universe[sizes[0]:sizes[0] + sizes[1] - common]))
        if len(b) == sizes[1] and 100 * common >= percent * (sum(sizes) - common):
            early = [set(np.sort(s)[:len(s) - set_join.least_shared(len(s), percent) + set_join.extra_indexed(len(s), percent)]) for s in (a, b)]
            for n in sizes.tolist():
                assert len(early[0] & early[1]) >= set_join.extra_indexed(set_join.least_shared(n, percent), percent)


def test_shared_counts_across_batches():
    draw = np.random.default_rng(3)
    shingles, owners = np.sort(draw.integers(0, 40, 300)), draw.integers(0, 3, 300)
    owners[shingles < 10] = 7
    expected = {}
    for s in range(40):
        here = owners[shingles == s]
        for owner in here if len(set(here)) > 1 else []:
            expected[owner] = expected.get(owner, 0) + 1
    for step in (1, 3, 300):
        found = {}
        batches = (pa.RecordBatch.from_arrays([pa.array(shingles[i:i + step]), pa.array(owners[i:i + step])], names=["shingle", "owner"]) for i in range(0, 300, step))
        for batch in set_join.shared_counts(batches):
            for owner, hits in zip(*(column.to_pylist() for column in batch.columns)):
                found[owner] = found.get(owner, 0) + hits
        assert found == expected
