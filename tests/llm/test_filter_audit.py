"""The filter audit against a plain run of every order.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from lastro.llm import filter_audit

from .test_operators import ODD_TEXTS, prose, table

TEXTS = [
    *ODD_TEXTS, " ".join(prose(1, 250)), " ".join(prose(1, 250)), " ".join(prose(2, 250)) + " #", "Ab " * 150, "A bc " * 150, "x|y",
    " ".join(prose(3, 400, 150)), " ".join(prose(4, 200, 9000)), " ".join(prose(5, 199, 9000)), " ".join(prose(4, 200, 9000)),
]


def brute_force(rows, good, toxic):
    """Every order, one document after the other."""
    failed = []
    for doc, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        failed.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows),
        })
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = set(range(len(rows)))
        for step, letter in enumerate(order, 1):
            gone = {i for i in left if failed[i][letter]}
            for part in {source or "" for *_, source in rows}:
                own = {i for i, (*_, source) in enumerate(rows) if (source or "") == part}
                expected[part, order, step] = (
                    len((left - gone) & own), len(gone & own), sum(failed[i][letter] for i in own - left),
                    sum(failed[i][letter] and sum(failed[i].values()) == 1 for i in own),
                    sum(rows[i][0] in good for i in gone & own), sum(rows[i][0] in toxic for i in gone & own),
                )
                shapley[part, letter] += len(gone & own)
            left -= gone
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def found(frame):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[name] for name in filter_audit.COUNTS) for r in frame.collect()}


def test_every_order_equals_a_plain_run(spark):
    docs = table(spark, TEXTS).selectExpr("*", "1 as part", "'x' as mask", "doc_id as good")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 30, 3)] + [(3, 0, 0), (4, None, 1)], "doc_id long, quality int, toxic int")
    rows = [(r["doc_id"], r["text"], r["source"]) for r in docs.collect()]
    assert found(filter_audit.audit_filters(docs, labels)) == brute_force(rows, {3, 9, 15, 21, 27}, {0, 15, 4})
    assert filter_audit.audit_filters(docs.where("false"), labels).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "one", "a"), (1, "one", "a"), (1, "two", "b"), (2, "two", None), (None, "one", "a"), (None, "one", "b"), (3, "one", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert found(filter_audit.audit_filters(docs, labels)) == brute_force(rows, set(), set())


def test_fields_hold_counts_beyond_32_bits():
    total = filter_audit.packed_outcomes(31) * (1 << 40) + filter_audit.packed_outcomes(1) * 7
    fields = filter_audit.unpacked(total)
    assert fields[-1] == (1 << 40) + 7
    assert {int(n) for n in fields[:-1].reshape(-1, 5)[:, 0]} == {(1 << 40) + 7, 1 << 40}
