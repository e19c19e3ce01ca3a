"""Warehouse runs against plain Python over the collected tables, and against full rebuilds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from lastro.plans import address, audits, company, refresh, statements, warehouse
from lastro.plans.jobs import load_log, warehouse_table
from lastro.schemas import ADDRESS_DIM_COLUMNS, COMPANY_DIM_COLUMNS, FACT_MEASURES, HEAD_OFFICE_TABLES, RAW_TABLES, STATEMENT_MEASURES
from lastro.sources.reports import load_statements
from lastro.sources.tables import read_table

FOLDERS = ["odd"]
MEASURES = [name for name, _ in FACT_MEASURES]


def folder_of(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows_of(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.mark.parametrize("name", FOLDERS)
def test_daily_refresh_equals_a_rebuild_and_is_done_once(spark, scratch_dir, name):
    folder = folder_of(name)
    warehouse_table(spark, scratch_dir, "dim_endereco").replace(address.with_address_ids(address.dim_address_with_branches(spark, folder)))
    warehouse_table(spark, scratch_dir, "dim_empresa").replace(company.dim_company(spark, folder))
    report = {r["table_name"]: r for r in refresh.refresh_daily(spark, folder, scratch_dir).collect()}
    assert len(report) == 8 and all(report[table]["n_added"] for table in RAW_TABLES)

    grown = {table: refresh.raw_rows(spark, folder, scratch_dir, table) for table in RAW_TABLES}
    assert {table: rows.count() for table, rows in grown.items()} == {table: report[table]["n_after"] for table in RAW_TABLES}
    heads = address.stack_head_offices({table: grown[table] for table in HEAD_OFFICE_TABLES})
    observed = address.head_office_observations(address.clean_head_office_addresses(heads)).unionByName(address.branch_observations(grown["agencias"]))
    wanted = {
        "dim_endereco": rows_of(address.address_dimension(observed), ADDRESS_DIM_COLUMNS),
        "dim_empresa": rows_of(company.company_dimension(company.company_observations(grown["info_cadastral_entidades"])), COMPANY_DIM_COLUMNS),
    }
    for table, columns in (("dim_endereco", ADDRESS_DIM_COLUMNS), ("dim_empresa", COMPANY_DIM_COLUMNS)):
        assert rows_of(warehouse_table(spark, scratch_dir, table).read(), columns) == wanted[table]
        assert report[table]["n_after"] == wanted[table].total()
    n_marks = load_log(spark, scratch_dir).count()
    assert n_marks == 3
    for row in refresh.refresh_daily(spark, folder, scratch_dir).collect():
        assert (row["n_added"], row["n_changed"], row["n_removed"]) == (0, 0, 0) and row["n_after"] == report[row["table_name"]]["n_after"]
    assert load_log(spark, scratch_dir).count() == n_marks


def test_full_load_again_replaces_the_tables(spark, scratch_dir, sf0001):
    reports = []
    for _ in range(2):
        refresh.load_warehouse(spark, sf0001, scratch_dir)
        reports.append([rows_of(warehouse_table(spark, scratch_dir, table).read()) for table in refresh.KEYS])
    assert reports[0] == reports[1]


@pytest.mark.parametrize("name", FOLDERS)
def test_quarterly_refresh(spark, scratch_dir, name):
    folder = folder_of(name)
    refresh.build_star(spark, folder, scratch_dir, branches=False)
    warehouse_table(spark, scratch_dir, "demonstracao_resultado").replace(refresh.under_quarter(statements.statements(spark, folder)))
    old = warehouse_table(spark, scratch_dir, "fato_receita_lucro").read().collect()
    files = read_table(spark, folder, "report_files")
    found = {r["date"]: tuple(r)[1:] for r in refresh.refresh_quarters(spark, files, scratch_dir).collect()}

    before, after, delivered = defaultdict(list), defaultdict(list), set()
    for r in old:
        before[r["date"]].append((r["cnpj"], tuple(r[m] for m in MEASURES)))
    codes = [statements.MEASURE_BY_CODE[code] for _, code in FACT_MEASURES]
    for r in load_statements(files).drop("file_path", "line_no").distinct().collect():
        delivered.add(r["period"])
        code = (r["codigo"] or "").strip(" ")
        if code.isascii() and code.isdigit() and len(code) <= 8:
            after[r["period"]].append((code.zfill(8), tuple(r[c] for c in codes)))
    assert found.keys() == delivered
    for day in delivered:
        sides = []
        for rows in (before[day], after[day]):
            sides.append(defaultdict(set))
            for cnpj, values in rows:
                sides[-1][cnpj].add(values)
        was, now = sides
        changed = sum(was[cnpj] != now[cnpj] for cnpj in was.keys() & now.keys())
        assert found[day] == (len(before[day]), len(now.keys() - was.keys()), len(was.keys() - now.keys()), changed, len(after[day]),
                              total(v[-1] for _, v in before[day]), total(v[-1] for _, v in after[day])), day
    kept = Counter(r for r in old if r["date"] not in delivered)
    fact = warehouse_table(spark, scratch_dir, "fato_receita_lucro").read()
    assert Counter(r for r in fact.collect() if r["date"] not in delivered) == kept
    assert refresh.star_problems(spark, scratch_dir).isEmpty()
    again = refresh.refresh_quarters(spark, files, scratch_dir).collect()
    assert all((r["n_added"], r["n_removed"], r["n_changed"]) == (0, 0, 0) and r["n_before"] == r["n_after"] for r in again)


@pytest.mark.parametrize("name", FOLDERS)
def test_repaired_fact_equals_one_built_on_the_new_history(spark, scratch_dir, name):
    folder = folder_of(name)
    refresh.build_star(spark, folder, scratch_dir, branches=False)
    fact, dim = (warehouse_table(spark, scratch_dir, table) for table in ("fato_receita_lucro", "dim_endereco"))
    rebuilt = warehouse.late_row_rebuild(spark, folder).drop("change")
    others = dim.read().select(*ADDRESS_DIM_COLUMNS).join(rebuilt.select("cnpj").distinct(), "cnpj", "left_anti")
    wanted = warehouse.revenue_fact(statements.statements(spark, folder), others.unionByName(rebuilt), company.dim_company(spark, folder),
                                    statements.dim_conglomerate(spark, folder))
    old = {r["id"]: r for r in fact.read().collect()}
    repairs = refresh.fact_address_repair(spark, folder)
    refresh.repair_fact_addresses(fact, repairs)
    assert rows_of(fact.read()) == rows_of(wanted, fact.read().columns)
    moved = Counter((r["cnpj"], r["date"], old[r["id"]]["address_id"], r["address_id"]) for r in fact.read().collect() if r["address_id"] != old[r["id"]]["address_id"])
    assert {tuple(r)[:4]: r["n_rows"] for r in repairs.collect()} == moved


@pytest.mark.parametrize("name", FOLDERS)
def test_revenue_levels(spark, name):
    folder = folder_of(name)
    states = {r["id"]: r["state"] for r in address.with_address_ids(address.dim_address_first_load(spark, folder)).collect()}
    types = {r["id"]: r["entity_type"] for r in company.with_company_ids(company.dim_company(spark, folder)).collect()}
    groups = defaultdict(list)
    for r in warehouse.fact_revenue_profit(spark, folder).collect():
        kind, state = types.get(r["company_id"]), states.get(r["address_id"])
        for key in (("total", None, None), ("entity_type", kind, None), ("state", None, state), ("entity_type_state", kind, state)):
            groups[(r["date"], *key)].append(r)
    wanted = {key: (len({r["cnpj"] for r in rows}), *(total(r[m] for r in rows) for m in MEASURES)) for key, rows in groups.items()}
    found = refresh.revenue_by_type_and_state(spark, folder).collect()
    assert len(found) == len(wanted) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == wanted


@pytest.mark.parametrize("name", FOLDERS)
def test_statement_file_audit(spark, name):
    folder = folder_of(name)
    typed = statements.statements(spark, folder).select("codigo", "data", *(statements.measure(c).alias(n) for c, n in statements.MEASURE_BY_CODE.items()))
    sides = []
    for rows in (load_statements(read_table(spark, folder, "report_files")), typed):
        held = defaultdict(set)
        for r in rows.select("codigo", "data", *STATEMENT_MEASURES).collect():
            code = (r["codigo"] or "").strip(" ")
            try:
                day = dt.datetime.strptime((r["data"] or "").strip(" "), "%m/%Y").date()
            except ValueError:
                continue
            if code.isascii() and code.isdigit() and len(code) <= 8:
                held[code.zfill(8), day].add(tuple(r)[2:])
        sides.append(held)
    files, table = sides
    wanted = {}
    for key in files.keys() | table.keys():
        f, t = files.get(key, set()), table.get(key, set())
        wanted[key] = ("table_only" if not f else "file_only" if not t else "equal" if f == t else "different", len(f), len(t))
    assert {(r["root"], r["period"]): tuple(r)[2:] for r in audits.statement_file_audit(spark, folder).collect()} == wanted
