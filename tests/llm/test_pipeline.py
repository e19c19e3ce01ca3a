"""The corpus pipeline over odd rows.  All texts and keys are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

from .test_operators import ODD_TEXTS, prose

STOP = "the of and to in is it that for a"


def text(seed):
    """Prose with enough stop words to pass the quality rules."""
    return " ".join(f"{word} {stop}" for word, stop in zip(prose(seed, 80, 4000), STOP.split() * 8))


def run(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, text(50)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_every_stage_takes_effect_on_odd_rows(spark, tmp_path):
    secret = text(3) + " password = abcdefghijklmnop1234"
    rows = [
        (1, text(1), "a", "x"), (1, text(1), "a", "x"), (2, text(1) + " more", "b", None), (3, secret, None, "y"), (4, text(4) + " " + text(50), "a", "z"),
        (None, text(5), "a", "n"), (6, text(6), "b", "k"), *((100 + i, odd, "a", "odd") for i, odd in enumerate(ODD_TEXTS)),
    ]
    found = run(spark, tmp_path, rows, "doc_id long, text string, source string, slot string")
    kept = {row["doc_id"]: row for row in found.collect()}
    assert found.count() == 4 and set(kept) == {1, 3, None, 6}
    assert "abcdefghijklmnop1234" not in kept[3]["text"] and kept[6]["text"] == text(6)


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [], "doc_id long, text string, source string, n_chars long").count() == 0
