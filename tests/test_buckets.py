"""Bucketed tables: small batches touch few files, and results equal full rebuilds.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.operators import buckets
from lastro.operators.buckets import BucketTable, StateIndex
from lastro.operators.history import insert_if_absent
from lastro.plans import address, jobs
from lastro.schemas import ADDRESS_DIM_COLUMNS, HEAD_OFFICE_TABLES

PAIR = T.StructType().add("k", "string").add("v", "long")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_append_and_read_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(buckets, "MOST_PARTS", 3)
    table = BucketTable(spark, f"{scratch_dir}/t", PAIR, ["k"], 7)
    assert not table.is_stored and table.read().count() == 0
    expected = [(None if i == 3 else f"k{i}", i) for i in range(40)]
    table.replace(spark.createDataFrame(expected, PAIR))
    for turn in range(5):
        table.append(spark.createDataFrame([("k1", 100 + turn), ("k2", None)], PAIR))
        expected += [("k1", 100 + turn), ("k2", None)]
        table = BucketTable(spark, f"{scratch_dir}/t", PAIR, ["k"], 99)  # a stored table keeps its 7 buckets
        assert rows_of(table.read()) == sorted(expected, key=repr)
    assert table.n_buckets == 7 and max(map(len, table.parts.values())) <= 3

    old, one = table.read(), table.buckets_of(spark.createDataFrame([("k1", 0)], PAIR))
    untouched = {bucket: parts for bucket, parts in table.parts.items() if bucket not in one}
    kept = rows_of(table.read(set(table.parts) - set(one)))
    table.replace(spark.createDataFrame([], PAIR), one)
    table = BucketTable(spark, f"{scratch_dir}/t", PAIR, ["k"])
    assert {bucket: parts for bucket, parts in table.parts.items() if parts} == untouched
    assert rows_of(table.read()) == kept and rows_of(old) == sorted(expected, key=repr)


def test_daily_load_rewrites_one_bucket(spark, scratch_dir):
    folder, root = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "wh")
    fields = "cnpj string, data timestamp_ntz, endereco string, complemento string, bairro string, cep string, municipio string, uf string"

    def store(rows):
        for table in HEAD_OFFICE_TABLES:
            own = [(cnpj, day, street, None, "B", "1", "M", "SP") for cnpj, day, street in rows if table == "bancos"]
            spark.createDataFrame(own, fields).write.mode("append").parquet(f"{folder}/{table}.parquet")

    store([(str(i), dt.datetime(2024, 1, 1), f"RUA A {i}") for i in range(1, 200)])
    jobs.load_head_office_addresses(spark, folder, root)
    before = dict(jobs.address_table(spark, root).parts)
    store([("7", dt.datetime(2024, 2, 1), "RUA NOVA 7")])
    spark.createDataFrame([(dt.date(2024, 1, 15), "dim_endereco", "sede")], "load_date date, table_name string, data_type string").write.mode("append").parquet(f"{root}/dw_load_control")
    changes = jobs.load_head_office_addresses(spark, folder, root)
    assert sorted(r["change"] for r in changes.collect()) == ["close", "insert"]
    after = jobs.address_table(spark, root).parts
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1 and len(before) > 30
    now = jobs.current_version(spark, root, "dim_endereco").select(*ADDRESS_DIM_COLUMNS)
    assert rows_of(now) == rows_of(address.dim_address_first_load(spark, folder))


@pytest.mark.parametrize("n_buckets", [1, 16])  # with one bucket all digests collide
def test_index_finds_the_same_states_as_the_whole_table(spark, scratch_dir, n_buckets):
    schema = T.StructType().add("a", "string").add("b", "string")
    stored = spark.createDataFrame([(f"a{i % 50}", None if i % 7 == 0 else str(i % 3), str(i)) for i in range(300)], "a string, b string, data string")
    stored.repartition(3).write.parquet(f"{scratch_dir}/raw")
    table = spark.read.parquet(f"{scratch_dir}/raw")
    index = StateIndex(spark, f"{scratch_dir}/index", schema, n_buckets)
    assert index.catch_up(table) == 3 and index.catch_up(table) == 0
    batch = spark.createDataFrame([("a1", "9", "5"), ("a1", "9", "4"), ("a1", None, "1"), ("a2", "0", "1"), (None, None, "1")], "a string, b string, data string")
    new = index.unseen(batch, "data")
    assert rows_of(new) == rows_of(insert_if_absent(batch, table, ["a", "b"], "data")) and new.count() > 1
    if n_buckets > 1:
        read = index.states.read(index.states.buckets_of(batch)).count()
        assert 0 < read < index.states.read().count() / 2
    new.write.mode("append").parquet(f"{scratch_dir}/raw")
    again = StateIndex(spark, f"{scratch_dir}/index", schema)
    assert again.catch_up(spark.read.parquet(f"{scratch_dir}/raw")) > 0 and again.unseen(batch, "data").count() == 0


def test_stream_batch_leaves_the_state_of_other_branches(spark, scratch_dir, sf0001):
    from lastro.sources.tables import read_table
    from lastro.streaming import branches

    rows = read_table(spark, sf0001, "agencias")
    handle = branches.make_batch_handler(spark, scratch_dir)
    handle(rows, 0)
    before = dict(branches.state_table(spark, scratch_dir).parts)
    one = rows.orderBy("cnpj", "cod_comp").limit(1)
    handle(one.withColumn("data", F.lit("1999-01-01")), 1)
    after = branches.state_table(spark, scratch_dir).parts
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    expected = address.address_dimension(address.branch_observations(rows.unionByName(one.withColumn("data", F.lit("1999-01-01")))))
    assert rows_of(branches.final_dimension(spark, scratch_dir)) == rows_of(expected)


@pytest.mark.parametrize(("batch_bytes", "n_batches"), [(None, 1), (1, 4)])
def test_branch_stream_takes_small_files_together_and_only_adds_to_its_state(spark, scratch_dir, monkeypatch, batch_bytes, n_batches):
    from lastro.schemas import raw_schema
    from lastro.streaming import branches

    schema, folder, state = raw_schema("agencias"), f"{scratch_dir}/raw", f"{scratch_dir}/state"
    for day in ("2024-03-01", "2024-01-01", "2024-04-01", "2024-02-01"):  # late days among them
        known = [{"cnpj": str(10_000_000 + i), "cod_comp": "1", "endereco": f"RUA {day if i % 2 else 'A'}", "data": day} for i in range(200)]
        spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in known], schema).coalesce(1).write.mode("append").parquet(f"{folder}/agencias.parquet")
    branches.run_branch_stream(spark, folder, state, **({"max_bytes_per_trigger": batch_bytes} if batch_bytes else {}))
    assert len([name for name in os.listdir(f"{state}/_checkpoint/commits") if name.isdigit()]) == n_batches
    # Each batch added its own files to a branch's bucket and rewrote none.
    assert {len(parts) for parts in branches.state_table(spark, state).parts.values()} == {n_batches}
    expected = rows_of(address.address_dimension(address.branch_observations(spark.read.parquet(f"{folder}/agencias.parquet"))))
    assert len(expected) == 500
    monkeypatch.setattr(buckets, "MOST_PARTS", 3)  # the four parts are now too many
    assert rows_of(branches.final_dimension(spark, state)) == expected
    days, versions = branches.state_table(spark, state), dict(branches.version_table(spark, state).parts)
    assert {len(parts) for parts in days.parts.values()} == {1} and days.read().count() == 800
    assert rows_of(branches.final_dimension(spark, state)) == expected
    assert branches.version_table(spark, state).parts == versions
