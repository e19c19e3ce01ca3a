"""Corpus operators against plain-Python versions on small rows, odd ones included.

All texts, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.llm import (
    components, decontamination, mixing, near_duplicates, pseudonyms, quality_model, quality_rules, repeated_passages,
    secret_scan, token_counts, url_filter,
)

ODD_TEXTS = [None, "", "   \n\t", "one", "x" * 50_000, "a b " * 20_000, "  é\u0000 w", "one"]


def table(spark, texts):
    """Documents with columns whose names could clash with those of an operator."""
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 3}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")


def prose(seed, size, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(size)]


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


OPERATORS = [
    quality_rules.judge, quality_rules.passing, secret_scan.scan, secret_scan.mask_secrets, mixing.mix,
    lambda docs: pseudonyms.pseudonymise(docs, "key"), near_duplicates.near_duplicates, near_duplicates.one_of_each,
    repeated_passages.without_repeats,
    lambda docs: decontamination.find_items(docs, docs.where("doc_id != 5").selectExpr("doc_id as item_id", "text")),
]


@pytest.mark.parametrize("number", range(len(OPERATORS)))
def test_odd_and_empty_tables(spark, number):
    docs = table(spark, ODD_TEXTS)
    rows = OPERATORS[number](docs).collect()
    assert len(rows) == len(ODD_TEXTS) or number in (1, 7, 9)
    assert OPERATORS[number](docs.where("false")).count() == 0


def test_quality_counts_match_plain_python(spark):
    texts = ODD_TEXTS + [" ".join(prose(1, 60)) + "\n" + " ".join(prose(1, 12)) + "\n#$ x\n#$ x", "a b c d e a b c d e f"]
    found = by_id(quality_rules.judge(table(spark, texts)))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        starts = Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4))
        covered = {at + k for at in range(len(words) - 4) if starts[tuple(words[at:at + 5])] > 1 for k in range(5)}
        expected = (len(words), sum(len(w.decode()) for w in words), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][name] for name in quality_rules.COUNTS) == expected


def test_url_rules(spark):
    urls = [
        "https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://a.example.com/fr", "http://x.net/es/a#b", "http://net.org/es/",
        "http://notnet/es/", None, "no scheme", "http://b.com?q=/en/", "http://b.com/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.SITE_RULES).collect()}
    assert rows == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("a.example.com", "/fr", "com/", "allow"), 3: ("x.net", "/es/a", "net/es/", "block"), 4: ("net.org", "/es/", None, "allow"),
        5: ("notnet", "/es/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b.com", "", None, "allow"),
        9: ("b.com", "/", "com/", "allow"),
    }


def test_url_rules_equal_brute_force(spark):
    draw = random.Random(8)
    names, parts = ["a", "b", "com", "net", ""], ["/", "/en/", "/en", "/e", "", "/en/x?/", "#/en/"]
    site = lambda most: ".".join(draw.choices(names, k=draw.randrange(1, most))) + draw.choice(parts[:5])
    rules = [url_filter.Rule(draw.choice(["allow", "block"]), site(4)) for _ in range(60)]
    urls = [f"http://{site(6)}{draw.choice(parts)}" for _ in range(400)] + ["http://" + "a." * 100_000 + "com/en/", "http://com/" + "e" * 100_000, None, ""]
    urls += urls[:20]
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    for row in found.values():
        fitting = []
        for verdict, site in rules:
            host, slash, path = site.partition("/")
            if row["host"] and f".{row['host']}".endswith(f".{host}") and row["path"].startswith(slash + path):
                fitting.append((len(site), len(host), verdict == "block", site, verdict))
        best = max(fitting, default=(0, 0, False, None, "allow"))
        assert (row["rule"], row["verdict"]) == best[3:]
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [], "block").collect()} == {"block"}


def test_secrets_are_confirmed_by_structure():
    def der(tag, body):
        size = len(body).to_bytes(2)
        return bytes([tag, 0x82]) + size + body

    key = der(0x30, b"\x02\x01\x00" + der(0x02, b"\x05" * 200) + der(0x02, b"\x03" * 9))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    kinds = lambda text: [span.kind for span in secret_scan.find_secrets(text)]
    assert kinds(base64.b64encode(key).decode()) == ["key"]
    assert kinds(base64.encodebytes(key).decode()) == ["key"]
    assert kinds(base64.b64encode(key[:-1]).decode()) == []
    assert kinds(f"{header}.e30abc.sig") == ["signed"]
    assert kinds("abcdefghijkl.abcdef.abc") == []
    text = "é Token = 'abcdefghijkl' password: token: abcdefghijklm AKIAABCDEFGHIJKLMN 0123456789abcdef"
    assert [str(s) for s in secret_scan.find_secrets(text)] == ["assign:2:23", "access:56:74", "hex:75:91"]
    assert "abcdefghijkl'" not in secret_scan.masked(text, secret_scan.find_secrets(text))


def test_wrapped_keys_are_found_in_every_layout():
    # Keys made up for the test: their parts are constant bytes.
    part = lambda size, byte: b"\x02\x81" + bytes([size]) + bytes([byte]) * size
    field = lambda body: len(body).to_bytes(4) + body
    for last in (120, 121, 122):
        body = b"\x02\x01\x00" + part(200, 5) + part(last, 3)
        der = b"\x30\x82" + len(body).to_bytes(2) + body
        ssh = b"openssh-key-v1\x00" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"s" * last)
        for key in (der, ssh):
            lines = base64.encodebytes(key).decode().split()
            pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
            layouts = [
                pem, pem.replace("\n", "\r\n"), json.dumps({"key": pem}), json.dumps(json.dumps({"key": pem})), json.dumps("\n".join(lines)),
                json.dumps(pem.replace("\n", "\r\n")), "key: |\n  " + pem.replace("\n", "\n  "), "\n".join([*lines, "word", "words", "more text"]),
                "\n".join([*lines, *lines]),
            ]
            for number, text in enumerate(layouts):
                spans = [span for span in secret_scan.find_secrets(text) if span.kind == "key"]
                assert len(spans) == (2 if number == 8 else 1)
                assert all(text.startswith(lines[0], s.start) and text.endswith(lines[-1], 0, s.end) for s in spans)


def test_broken_keys_take_no_longer_than_their_text():
    # Encodings made up for the test: a stated length beyond the text, and parts that never add up.
    heads = [b"\x30\x83\xff\x00\x00\x02\x01\x00", b"\x30\x83\x01\x00\x00\x02\x01\x00" + b"\x04\x82\x01\x00" * 9]
    for head in heads:
        text = (base64.b64encode(head.ljust(48, b"\x05")).decode() + "\n") * 16_000
        started = time.process_time()
        assert secret_scan.find_secrets(text) == []
        assert time.process_time() - started < 5


def slots_by_source(blocks, weights):
    """Slots of each source's blocks, which come in order and one to a slot."""
    slots, last = {name: [] for name in blocks}, -1
    for slot, name, block in mixing.plan_slots(blocks, weights):
        assert slot > last and block == len(slots[name])
        slots[name].append(slot)
        last = slot
    return slots


@pytest.mark.parametrize("weights", [
    {"a": 0.61, "b": 0.3, "c": 0.0899, "d": 0.0001},
    {"large": 0.5} | {f"s{i}": 0.5 / 9 for i in range(9)},
    {"large": 0.5} | {f"s{i}": 0.5 / 1200 for i in range(1200)},
])
def test_mix_stays_within_one_block_of_the_weights(weights):
    n_slots = np.arange(10_001)
    plan = slots_by_source({name: int(weight * 10_000) + 2 for name, weight in weights.items()}, weights)
    for name, slots in plan.items():
        assert np.abs(np.searchsorted(slots, n_slots) - n_slots * weights[name]).max() < 1


def test_mix_goes_on_when_sources_run_out():
    plan = slots_by_source({"a": 3, "b": 50, "c": 2}, {"a": 0.9, "b": 0.1, "c": 0})
    assert [len(plan[name]) for name in "abc"] == [3, 50, 2]
    assert len(set().union(*plan.values())) == 55
    assert all(abs(block + 1 - (slot + 1) / 10) < 1 for block, slot in enumerate(plan["b"]))
    assert min(plan["c"]) > max(plan["b"])


def test_mix_keeps_all_rows(spark):
    docs = table(spark, [" ".join(prose(i, 30)) for i in range(300)])
    rows = mixing.mix(docs, block_chars=500, share_chars=2000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(300))
    assert len({r["slot"] for r in rows}) > 20


def test_mix_does_not_depend_on_storage_or_stretches(spark, monkeypatch):
    texts = [" ".join(prose(i % 40, 30)) for i in range(200)]
    # Ids repeat, with the same text and with others.
    docs = spark.createDataFrame([(i % 50, text, f"s{i % 3}", i) for i, text in enumerate(texts)], "doc_id long, text string, source string, n long")
    weights = {"s0": 0.5, "s1": 0.3, "s2": 0.2}
    order = lambda rows: {r["n"]: (r["slot"], r["place"], r["on_target"]) for r in mixing.mix(rows, weights, block_chars=500, share_chars=2000).collect()}
    once = order(docs)
    monkeypatch.setattr(mixing, "STRETCH_BLOCKS", 7)
    assert order(docs.orderBy(F.desc("n")).repartition(5)) == once
    # Positions count characters, so each block holds its share of the source and no two rows start at one place.
    assert len({(slot, place) for slot, place, _ in once.values()}) == 200
    chars = Counter()
    for n, (slot, _, on_target) in once.items():
        chars[f"s{n % 3}"] += on_target * (len(texts[n]) + 1)
    assert all(abs(chars[name] / sum(chars.values()) - weight) < 0.05 for name, weight in weights.items())


def test_classifier_separates_held_out_texts(spark):
    good = [" ".join(prose(i, 80, 4000)) for i in range(200)]
    bad = [" ".join([f"w{i}"] * 40 + ["$$$"] * 20) for i in range(200)]
    rows = [(i, text, int(i < 200)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality_model.fit_quality_model(docs.where("doc_id % 4 != 0"))
    scores = by_id(quality_model.score_quality(docs.where("doc_id % 4 = 0"), model))
    assert all((row["score"] > 0.5) == (i < 200) for i, row in scores.items())
    assert all(0 <= row["score"] <= 1 for row in quality_model.score_quality(table(spark, ODD_TEXTS), model).collect())


def test_pairwise_identity_equals_the_sum_over_pairs():
    draw = np.random.default_rng(3)
    weights, factors = draw.normal(size=quality_model.FEATURES), draw.normal(size=(quality_model.FEATURES, 3))
    _, feature, value = quality_model.features([b"a b c a\nd"])
    pairs = sum(
        factors[f] @ factors[g] * x * y for i, (f, x) in enumerate(zip(feature, value)) for g, y in list(zip(feature, value))[i + 1:]
    )
    score = quality_model.FactorisationMachine(0.1, weights, factors).score([b"a b c a\nd"])[0]
    assert score == pytest.approx(quality_model.logistic(0.1 + weights[feature] @ value + pairs), abs=1e-4)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + ["it's  <|endoftext|> 12\r\n\n é日本 \U0001F600!!", " ".join(prose(2, 50))]
    library = tokenizers.Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(table(spark, texts), path))
    for i, text in enumerate(texts):
        assert found[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_pseudonyms_keep_format_and_links(spark):
    text = "jo@ex.com 10.0.0.255 4111 1111 1111 1111 and 4111111111111112 on 2020-02-29, +1 (988) 555-2485"
    one, two = (r["text"] for r in pseudonyms.pseudonymise(table(spark, [text, "see " + text]), "key").orderBy("doc_id").collect())
    assert two == "see " + one
    assert "4111111111111112" in one and "2485" not in one and "jo@" not in one and "@ex.com" in one and "on 2020-" in one
    digits = [int(d) for d in one.split(" and ")[0][-19:].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert numbers.select(pseudonyms.permute_digits(F.col("d"), "key", "x").alias("p")).distinct().count() == 1000


def test_phone_numbers_are_linked_whatever_their_spacing(spark):
    # Numbers made up for the test.
    texts = ["+49 30 1234567", "+49301234567", "+1 (988) 555-2485", "+19885552485", "a@" + "b." * 100_000 + "c"]
    rows = by_id(pseudonyms.pseudonymise(table(spark, texts), "key"))
    digits = ["".join(filter(str.isdigit, rows[i]["text"])) for i in range(4)]
    assert digits[0] == digits[1] != "49301234567" and digits[0].startswith("49")
    assert digits[2] == digits[3] != "19885552485" and digits[2].startswith("1")
    assert rows[4]["text"] != texts[4]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r["id"], r["component"]) for r in components.components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(5), list(ODD_TEXTS)
    for family in range(12):
        base = prose(family, 120)
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"e{draw.randrange(999)}"
            texts.append(" ".join(copy))
    sets = [set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else {tuple(w)} - {()} for w in ((t or "").lower().encode().split() for t in texts)]
    label = list(range(len(texts)))
    for _ in label:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_duplicates.near_duplicates(table(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))


def test_lowest_shingles_keep_every_similar_pair(spark):
    draw, texts = random.Random(6), []
    for words, most in ((60, 8), (1600, 160)):
        base = prose(words, words)
        for _ in range(12):
            copy = list(base)
            for at in draw.sample(range(words), draw.randrange(most)):
                copy[at] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    lowest = near_duplicates.lowest_shingles(table(spark, texts), 5)
    pairs = lowest.alias("x").join(lowest.alias("y"), (F.col("x.doc_id") < F.col("y.doc_id")) & near_duplicates.should_link("x", "y"))
    kept = {tuple(row) for row in pairs.select("x.doc_id", "y.doc_id").collect()}
    sets = [set(zip(*(text.split()[k:] for k in range(5)))) for text in texts]
    similarity = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in range(len(sets)) for i in range(j)}
    assert {pair for pair, share in similarity.items() if share >= 0.8} <= kept
    assert min(similarity[pair] for pair in kept) > 0.6


def test_nodes_with_the_same_documents_are_compared_once(spark):
    rows = [(1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (3, 9), (4, 7), (4, 8), (4, 9)]
    left = near_duplicates.differing_nodes(spark.createDataFrame(rows, "node long, doc_id long"))
    assert sorted(map(tuple, left.select("node", "doc_id").collect())) == [row for row in rows if row[0] != 2]


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(99, 45)
    texts = ODD_TEXTS + [" ".join(prose(i, 30) + shared[i % 4:40 + i % 6] + prose(i + 50, 20)) for i in range(12)] + [" ".join(prose(200, 40) * 2)]
    words = [(t or "").encode().split() for t in texts]
    starts = Counter(tuple(w[at:at + 35]) for w in words for at in range(len(w) - 34))
    found = by_id(repeated_passages.without_repeats(table(spark, texts), 35))
    for i, w in enumerate(words):
        covered, reach = set(), 0
        for at in range(len(w) - 34):
            if starts[tuple(w[at:at + 35])] > 1:
                covered.update(range(max(at, reach), at + 35))
                reach = at + 35
        kept = b" ".join(word for at, word in enumerate(w) if at not in covered).decode()
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(covered))
        assert hashlib.sha256(found[i]["kept_text"].encode()).digest() == hashlib.sha256(kept.encode()).digest()


def test_edited_benchmark_copies_are_found(spark):
    items = [prose(i, 40, 5000) for i in range(5)]
    edited = [word if at % 8 else "changed" for at, word in enumerate(items[2])]
    texts = [" ".join(prose(9, 200, 5000) + part + prose(8, 90, 5000)) for part in ([], items[1], edited, items[3][:12])]
    benchmark = spark.createDataFrame([(i, " ".join(item).upper() + ".") for i, item in enumerate(items)], "item_id long, text string")
    docs = table(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert {r["doc_id"] for r in decontamination.without_items(docs, benchmark).collect()} == {0, 3}


def test_copies_that_keep_only_frequent_seeds_are_found(spark):
    item = prose(1, 20, 5000)
    edited = [f"new{at}" if at % 4 == 3 else word for at, word in enumerate(item)]
    # The seeds that survive the edit stand in many other documents, those it destroys in none.
    others = [" ".join(prose(i, 30, 5000) + edited[at:at + 3] + prose(i + 50, 30, 5000)) for i, at in enumerate([0, 4, 8, 12, 16] * 4, 2)]
    docs = table(spark, [" ".join(prose(99, 50, 5000) + edited + prose(98, 50, 5000)), *others])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [tuple(row) for row in decontamination.find_items(docs, benchmark).collect()] == [(0, 7, 0.65)]
    assert {r["doc_id"] for r in decontamination.without_items(docs, benchmark).collect()} == set(range(1, 21))


def edited_copy(draw, item, share):
    """``item`` with up to this share of its words replaced or missing, and new ones put in."""
    out, replaced, missing, added = [], *(draw.random() * share for _ in range(2)), draw.random() * 2 * share
    for word in item:
        luck = draw.random()
        out += [] if luck < missing else [f"r{draw.randrange(10**6)}"] if luck < missing + replaced else [word]
        out += [f"n{draw.randrange(10**6)}"] if draw.random() < added else []
    return out


def test_copies_found_are_those_of_aligning_everything(spark):
    draw = random.Random(12)
    # A small vocabulary, so that many seeds are frequent.
    items = [prose(i, draw.randrange(15, 70), 60) for i in range(40)]
    every_second = [word for at, word in enumerate(items[0]) for word in ([word, f"new{at}"] if at % 2 else [word])]
    copies = [every_second] + [edited_copy(draw, draw.choice(items), 0.2) for _ in range(300)]
    texts = [prose(i + 100, 40, 60) + copy + prose(i + 500, 30, 60) for i, copy in enumerate(copies)]
    hashes = [decontamination.plain_words([" ".join(words).encode()])[0] for words in texts]
    wide = decontamination.cut(np.concatenate(hashes), np.cumsum([0, *map(len, hashes[:-1])]), np.array(list(map(len, hashes))), 2)
    expected = {}
    for i, item in enumerate(items):
        words = decontamination.plain_words([" ".join(item).encode()])[0]
        scores = decontamination.align(np.tile(words, (len(texts), 1)), wide) / (2 * len(item))
        expected |= {(int(at), i): scores[at] for at in np.flatnonzero(scores >= 0.6)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_items(table(spark, [" ".join(words) for words in texts]), benchmark).collect()
    assert len(expected) > 100 and (0, 0) in expected
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == pytest.approx(expected)


def test_long_items_are_judged_whole(spark):
    items = [prose(i, size, 5000) for i, size in enumerate((760, 780, 2000))]
    # Half of an item is no copy, whatever its length; seven tenths are one.
    texts = [" ".join(prose(9, 50, 5000) + item[:int(len(item) * share)]) for item in items for share in (0.5, 0.7)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_items(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (3, 1), (5, 2)}
    assert all(abs(r["similarity"] - 0.7) < 0.01 for r in found)


def test_score_limit_is_never_below_the_alignment():
    draw = np.random.default_rng(4)
    items, passages = draw.integers(0, 30, (500, 12)).astype(np.uint64), draw.integers(0, 30, (500, 25)).astype(np.uint64)
    texts = decontamination.Passages(passages.ravel(), np.arange(501) * 25)
    present = texts.hold(items, texts.starts[:-1, None], texts.starts[1:, None])
    assert (present == (items[:, :, None] == passages[:, None, :]).any(axis=2)).all()
    assert (decontamination.highest_scores(present) >= decontamination.align(items, passages)).all()
