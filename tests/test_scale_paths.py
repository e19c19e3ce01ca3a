"""Large members, files in many splits, whole JSON values and the fact's version sweep.  All data is made up."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import tarfile
import tracemalloc
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastro.operators.history import carry_versions
from lastro.plans import statements, warehouse
from lastro.sources import archives, feeds, files, reports

LINE = b"0123456789" * 10 + b"\r\n"


def packed(kind, size):
    """An archive with one member of ``size`` lines."""
    buffer = io.BytesIO()
    if kind == "zip":
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive, archive.open("big.txt", "w", force_zip64=True) as member:
            for _ in range(size // 1000):
                member.write(LINE * 1000)
    else:
        with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
            info = tarfile.TarInfo("big.txt")
            info.size = size * len(LINE)
            archive.addfile(info, io.BytesIO(LINE * size))
    return buffer.getvalue()


@pytest.mark.parametrize("kind", ["zip", "tgz"])
def test_large_members_are_read_in_parts(kind):
    size = 800_000  # 82 MB
    batch = pd.DataFrame({"archive_path": ["a"], "content": [packed(kind, size)]})
    tracemalloc.start()
    last = count = 0
    for frame in archives._expand(iter([batch])):
        count += len(frame)
        last = frame["line_no"].iloc[-1]
        assert frame["line"].iloc[0] == LINE.decode().strip()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (count, last) == (size, size) and peak < 25e6


def test_lines_are_numbered_over_splits(spark, scratch_dir):
    texts = {"a.txt": [f"line {i}" for i in range(5000)], "b.txt": ["x", "", "y"], "c.txt": []}
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        rows = files.read_lines(spark, scratch_dir)
        assert spark.read.text(f"{scratch_dir}/a.txt").select("_metadata.file_block_start").distinct().count() > 3
        found = sorted((r["member"], r["line_no"], r["line"], r["first_line"]) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, i, line, lines[0]) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_report_folder_equals_reports_read_whole(spark, scratch_dir, sf0001):
    table = spark.read.parquet(f"{sf0001}/report_files.parquet")
    for row in table.collect():
        with open(os.path.join(scratch_dir, row["file_path"].rsplit("/", 1)[-1]), "w", newline="") as file:
            file.write(row["content"])
    name = F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_path")
    pair = [df.select(name, "line_no", "period", *[c for c in df.columns if c not in ("file_path", "line_no", "period")]) for df in (
        reports.load_report_folder(spark, scratch_dir), reports.load_statements(table))]
    rows = [sorted(map(repr, (tuple(r) for r in df.distinct().collect()))) for df in pair]
    assert rows[0] == rows[1] and len(rows[0]) > 100


@pytest.mark.parametrize("body,valid", [
    ('{"value":[]}', True), (' {"value":[{"a":1}]} \n', True), ('{"value":[]} {"x":1}', False), ('{"value":[{}]}}', False), ('{"value":[NaN]}', False),
    ('{"value":[]},{"value":[]}', False), ('{"value":1}', False), ('[{"value":[]}]', False), ("", False), ("{'value':[]}", False), ('{"value":[', False),
])
def test_a_payload_is_one_whole_value(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(feeds.is_valid(F.col("body"))).first()[0] is valid


def test_carried_versions_equal_a_range_join(spark):
    draw, day = random.Random(4), lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    versions = {name: [] for name in "xy"}
    for rows in versions.values():
        for key in "abc":
            starts = sorted(draw.sample(range(60), 8))
            rows += [(key, day(s), None if e == 99 else day(e - draw.choice([1, 1, 3])), f"{key}{s}") for s, e in zip(starts, [*starts[1:], 99]) if e - s > 3]
        rows.append((None, day(0), None, "none"))
    facts = [(i, draw.choice(["a", "b", "c", "d", None]), day(draw.randrange(-3, 70))) for i in range(400)]
    frames = {name: spark.createDataFrame(rows, "key string, start date, end date, value string") for name, rows in versions.items()}
    found = carry_versions(spark.createDataFrame(facts, "i int, k string, d date"), "k", "d", frames).collect()

    def valid(rows, key, on):
        return next((v for k, start, end, v in rows if k is not None and k == key and start <= on and (end is None or on <= end)), None)

    assert sorted(map(tuple, found), key=repr) == sorted(((i, k, d, *(valid(versions[name], k, d) for name in "xy")) for i, k, d in facts), key=repr)


def test_fact_measures_are_those_of_the_statements(spark, sf0001):
    def number(text):
        digits = (text or "").strip().replace(".", "").replace(",", ".")
        try:
            return round(float(digits), 2)
        except ValueError:
            return None

    rows = statements.clean_statements(statements.statements(spark, sf0001)).collect()
    columns = {
        "credit_operations_revenue": "rendas_operacoes_credito_a1", "leasing_operations_revenue": "rendas_operacoes_arrendamento_mercantil_a2",
        "tvm_operations_revenue": "rendas_operacoes_com_tvm_a3", "derivatives_operations_revenue": "rendas_operacoes_instrumentos_financeiros_derivativos_a4",
        "foreign_exchange_operations_revenue": "resultado_operacoes_cambio_a5", "compulsory_applications_revenue": "rendas_aplicacoes_compulsorias_a6",
        "service_provision_revenue": "rendas_prestacao_servico_d1", "bank_fee_revenue": "rendas_tarifas_bancarias_d2",
        "other_operating_revenues": "outras_receitas_operacionais_d7", "net_income": "lucro_liquido_soma_g_h_i",
    }
    expected = sorted(repr((r["root"], r["date"], *(number(r[column]) for column in columns.values()))) for r in rows)
    fact = warehouse.fact_revenue_profit(spark, sf0001).collect()
    assert sorted(repr((r["cnpj"], r["date"], *(None if r[name] is None else float(r[name]) for name in columns))) for r in fact) == expected
