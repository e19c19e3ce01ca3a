"""Laws of the loads over the stored tables: incremental equals full, reruns change
nothing, streams equal batches, sampling and sketches stay within their bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lastro.plans import address, company, ingest, raw, reports, statements, warehouse
from lastro.schemas import ADDRESS_DIM_COLUMNS, RAW_COLUMNS


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_each_key_has_one_open_version_and_no_gaps(spark, sf001):
    dim = address.dim_address_with_branches(spark, sf001)
    keys = ["cnpj", "address_type", "branch_code"]
    open_counts = dim.groupBy(*keys).agg(F.count_if(F.col("date_end").isNull()).alias("n")).where("n <> 1")
    assert open_counts.count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("registration_date")
    gaps = dim.withColumn("_next", F.lead("registration_date").over(w)).where(
        F.col("_next").isNotNull() & (F.date_add("date_end", 1) != F.col("_next")))
    assert gaps.count() == 0


def test_incremental_changes_rebuild_the_full_dimension(spark, sf001):
    mark = warehouse.read_load_mark(warehouse.read_table(spark, sf001, "dw_load_control"), "dim_endereco", "sede")
    rows = address.head_office_rows(spark, sf001)
    cut = F.lit(mark).cast("timestamp_ntz")
    prior = address.head_office_dimension(address.clean_head_office_addresses(rows.where(F.col("data") < cut)))
    merged, changes = warehouse.address_changes(prior, address.clean_head_office_addresses(rows.where(F.col("data") >= cut)))
    full = address.dim_address_first_load(spark, sf001)
    assert _rows(merged, ADDRESS_DIM_COLUMNS) == _rows(full, ADDRESS_DIM_COLUMNS)
    again, none = warehouse.address_changes(merged, address.clean_head_office_addresses(rows.where(F.col("data") >= cut)))
    assert none.count() == 0
    assert _rows(changes) == _rows(warehouse.dim_address_incremental(spark, sf001))


def test_ingest_rerun_appends_nothing(spark, sf001):
    for table in ["bancos", "agencias", "info_cadastral_entidades"]:
        new = ingest.new_states(ingest.payloads(spark, sf001), warehouse.read_table(spark, sf001, table), table)
        stored = warehouse.read_table(spark, sf001, table).select(*RAW_COLUMNS[table]).unionByName(new)
        assert ingest.new_states(ingest.payloads(spark, sf001), stored, table).count() == 0


def test_registry_backfill_ignores_replay_order(spark, sf001):
    p = ingest.payloads(spark, sf001)
    forward = ingest.backfill_states(p.orderBy("snapshot_date"))
    backward = ingest.backfill_states(p.orderBy(F.col("snapshot_date").desc()).repartition(3))
    assert _rows(forward) == _rows(backward)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = company.registry_sample(spark, sf001)
    b = company.registry_sample(spark, sf001)
    assert _rows(a) == _rows(b)
    n = company.registry(spark, sf001).count()
    k = a.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_approx_branch_counts_within_tolerance(spark, sf001):
    approx = {r.state: r.n_branches for r in raw.approx_branch_counts(spark, sf001).collect()}
    rows = raw.branch_keys(raw.raw(spark, sf001, "agencias")).where(F.col("root").isNotNull())
    exact = rows.groupBy(F.upper(F.trim("uf")).alias("state")).agg(
        F.count_distinct(F.struct("root", "seq")).alias("n"))
    for r in exact.collect():
        assert abs(approx[r.state] - r.n) <= max(2, 0.05 * r.n), r


def test_quantiles_within_rank_tolerance(spark, sf001):
    per = statements.net_income_by_root(statements.statements(spark, sf001))
    values = {}
    for r in per.collect():
        values.setdefault(r.period, []).append(r.net_income)
    for r in statements.approx_net_income_quantiles(spark, sf001).collect():
        vals = sorted(values[r.period])
        n = len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_reconcile_counts_add_up(spark, sf001):
    counts = {r["class"]: r.n_keys for r in company.reconcile_sources(spark, sf001).collect()}
    assert set(counts) == {"both", "statement_only", "registry_only", "unclassified"}
    reg = company.valid_registry_rows(company.registry(spark, sf001)).select(
        "root", F.year("day").alias("y"), F.month("day").alias("m"))
    st = statements.statements(spark, sf001)
    st = st.select(statements.padded_root(F.col("codigo")).alias("root"),
                   F.year(statements.parse_period(F.col("data"))).alias("y"),
                   F.month(statements.parse_period(F.col("data"))).alias("m")).where("root IS NOT NULL AND y IS NOT NULL")
    assert sum(counts.values()) == reg.unionByName(st).distinct().count()


def test_fact_keeps_statement_rows_and_has_no_orphans(spark, sf001):
    fact = warehouse.fact_revenue_profit(spark, sf001)
    clean = statements.clean_statements(statements.statements(spark, sf001))
    assert fact.count() == clean.count()
    assert fact.select("id").distinct().count() == fact.count()
    problems = warehouse.key_integrity(spark, sf001)
    assert problems.where(F.col("problem") == "orphan").count() == 0


def test_report_slice_keeps_first_rows_per_file(spark, sf001):
    sliced = reports.report_slice(spark, sf001, n_rows=3)
    per_file = sliced.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last"))
    assert per_file.where("n > 3").count() == 0
    assert "juros_capital_social_cooperativas_k" not in sliced.columns


def test_inventory_counts_match_statement_load(spark, sf001):
    inv = reports.report_folder_inventory(spark, sf001)
    loaded = reports.statement_load(spark, sf001).count()
    assert inv.agg(F.sum("n_data_lines")).first()[0] == loaded


def test_branch_incremental_rebuilds_the_full_branch_dimension(spark, sf001):
    from lastro.operators.history import merge_versions
    from lastro.schemas import ADDRESS_ATTRS, ADDRESS_KEY

    log = warehouse.read_table(spark, sf001, "dw_load_control")
    mark = warehouse.read_load_mark(log, "dim_endereco", "agencia").isoformat()
    rows = warehouse.read_table(spark, sf001, "agencias")
    prior = address.address_dimension(address.branch_observations(rows.where(F.col("data") < mark)))
    merged, _ = merge_versions(prior, address.branch_observations(rows.where(F.col("data") >= mark)),
                               ADDRESS_KEY, "day", ADDRESS_ATTRS, ts_col="ts")
    full = address.dim_address_with_branches(spark, sf001).where(F.col("address_type") == "AGENCIA")
    assert _rows(merged, ADDRESS_DIM_COLUMNS) == _rows(full, ADDRESS_DIM_COLUMNS)
    assert warehouse.dim_address_branch_incremental(spark, sf001).count() > 0


def test_fact_key_coverage_adds_up(spark, sf001):
    cov = warehouse.fact_key_coverage(spark, sf001)
    assert cov.agg(F.sum("n_rows")).first()[0] == warehouse.fact_revenue_profit(spark, sf001).count()
