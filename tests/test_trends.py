"""Branch activity, conglomerate history, market concentration and the daily company load, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lastro.plans import company, jobs, monitoring, statements, warehouse
from lastro.schemas import COMPANY_DIM_COLUMNS, FACT_MEASURES
from lastro.sources.reports import load_statements
from lastro.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def folder_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def root_of(text):
    text = (text or "").strip(" ")
    return text.zfill(8) if re.fullmatch("[0-9]{1,8}", text) else None


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_branch_trend_is_within_its_error(spark, name):
    seen = defaultdict(set)
    for r in read_table(spark, folder_of(name), "agencias").select("cnpj", "sequencial_cnpj", "uf", "data").distinct().collect():
        try:
            month = dt.date.fromisoformat(r["data"] if re.fullmatch(r"\d{4}-\d\d-\d\d", r["data"] or "") else "").replace(day=1)
        except ValueError:
            continue
        if root := root_of(r["cnpj"]):
            state = None if r["uf"] is None else r["uf"].strip(" ").upper()
            seen[state, month.year * 12 + month.month - 1].add((root, r["sequencial_cnpj"]))
    last, exact = max(month for _, month in seen), defaultdict(set)
    for (state, month), found in seen.items():
        for other in range(month, min(last, month + 11) + 1):
            exact[state, dt.date(other // 12, other % 12 + 1, 1)] |= found
    trend = {(r["state"], r["month"]): r["n_branches"] for r in monitoring.branch_activity_trend(spark, folder_of(name)).collect()}
    assert trend.keys() == exact.keys()
    assert all(abs(trend[key] - len(found)) <= max(2, 0.05 * len(found)) for key, found in exact.items())


def test_summaries_grow_by_new_rows_only(spark, scratch_dir, sf0001):
    rows = read_table(spark, sf0001, "agencias")
    table = monitoring.summary_table(spark, scratch_dir)
    for part in (rows.where("data < '2020'"), rows.where("data >= '2020'"), rows.where("data < '2019'")):
        monitoring.add_branch_rows(table, part)
    whole = monitoring.activity_trend(monitoring.summarise_days(rows))
    assert rows_of(monitoring.activity_trend(monitoring.summary_table(spark, scratch_dir).read())) == rows_of(whole)


@pytest.mark.parametrize("name", FOLDERS)
def test_memberships(spark, name):
    best = {}
    for r in load_statements(read_table(spark, folder_of(name), "report_files")).collect():
        pair = tuple((r[c] or "").strip(" ") for c in ("codigo_conglomerado_prudencial", "codigo_conglomerado_financeiro"))
        if root := root_of(r["codigo"]):
            best[root, r["period"]] = max(pair, best.get((root, r["period"]), ("", "")))
    expected, before = [], None
    for (root, period), pair in sorted(best.items()):
        if before != (root, pair):
            if before and before[0] == root:
                expected[-1][-1] = period - dt.timedelta(1)
            expected.append([root, *(code or None for code in pair), period, None])
        before = root, pair
    assert rows_of(statements.conglomerate_membership_history(spark, folder_of(name))) == sorted(map(tuple, expected), key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_concentration(spark, name):
    sums = defaultdict(lambda: defaultdict(int))
    names = [name for name, _ in FACT_MEASURES if name != "net_income"]
    clean = statements.clean_statements(statements.statements(spark, folder_of(name)))
    for r in clean.select("*", *(statements.measure(code).alias(name) for name, code in FACT_MEASURES)).collect():
        code = (r["codigo_conglomerado_prudencial"] or "").strip(" ")
        for measure in names:
            sums[r["date"], measure][bool(code), code or r["root"]] += r[measure] or 0
    found = {(r["date"], r["measure"]): r for r in statements.market_concentration(spark, folder_of(name)).collect()}
    expected = {key: sorted((v for v in by.values() if v > 0), reverse=True) for key, by in sums.items() if max(by.values()) > 0}
    assert found.keys() == expected.keys()
    for key, amounts in expected.items():
        row, total = found[key], sum(amounts)
        assert (row["n_competitors"], row["total"]) == (len(amounts), total)
        assert row["top5_share"] == pytest.approx(float(sum(amounts[:5]) / total))
        assert row["hhi"] == pytest.approx(sum(float(a / total) ** 2 for a in amounts))


@pytest.mark.parametrize("name", FOLDERS)
def test_company_changes_lead_to_the_full_dimension(spark, name):
    folder = folder_of(name)
    mark = warehouse.read_load_mark(read_table(spark, folder, "dw_load_control"), *warehouse.COMPANY_MARK)
    old = company.company_dimension(company.company_observations(warehouse.registry_batch(company.registry(spark, folder), mark, before=True)))
    versions = {(r["cnpj"], r["registration_date"]): tuple(r) for r in old.collect()}
    changes = warehouse.dim_company_incremental(spark, folder).collect()
    assert all(((r["cnpj"], r["registration_date"]) in versions) == (r["change"] == "close") for r in changes)
    versions |= {(r["cnpj"], r["registration_date"]): tuple(r)[:-1] for r in changes}
    assert sorted(versions.values(), key=repr) == rows_of(company.dim_company(spark, folder))


def test_stored_company_dimension_follows_its_batches(spark, scratch_dir, sf0001):
    raw, root = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "wh")
    registry = read_table(spark, sf0001, "info_cadastral_entidades")
    for part in (F.col("data") < "2021", F.col("data") >= "2021"):
        registry.where(part).write.mode("append").parquet(f"{raw}/info_cadastral_entidades.parquet")
        jobs.load_company_dimension(spark, raw, root)
        stored = jobs.current_version(spark, root, "dim_empresa").select(*COMPANY_DIM_COLUMNS)
        assert rows_of(stored) == rows_of(company.dim_company(spark, raw))
    assert spark.read.parquet(f"{root}/dw_load_control").count() == 2
