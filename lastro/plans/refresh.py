"""Whole runs over the warehouse: full load, daily and quarterly refresh, repair of the fact's addresses.

All tables lie in buckets (``lastro.operators.buckets``): the dimensions by institution, statements and the
fact by quarter.  A refresh reads and writes only the buckets that it concerns.  Each run can be repeated
after a failure: what it has already written is found again, and load marks come last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_day, parse_period
from lastro.functions.ids import cnpj_complete, cnpj_root, padded_root
from lastro.operators.buckets import BucketTable
from lastro.operators.history import mark_row, read_load_mark, version_changes
from lastro.operators.relational import join_update, shared_tuples
from lastro.plans import address as addr
from lastro.plans import company as comp
from lastro.plans import ingest
from lastro.plans import statements as stm
from lastro.plans import warehouse as wh
from lastro.plans.jobs import append_mark, is_table, warehouse_table
from lastro.schemas import (
    ADDRESS_DIM_COLUMNS, ADDRESS_KEY, BRANCH_TABLE, COMPANY_DIM_COLUMNS, FACT_MEASURES, HEAD_OFFICE_TABLES, LOAD_LOG_TABLE, MEASURE_BY_CODE, RAW_TABLES,
    REGISTRY_TABLE, STATEMENT_COLUMNS, STATEMENT_DESCRIPTIVE, STATEMENT_TABLE, raw_schema,
)
from lastro.session import checkpoint_root, fresh_folder
from lastro.sources import reports as R
from lastro.sources.tables import read_table

MEASURES = [name for name, _ in FACT_MEASURES]
FOREIGN_KEYS = {"address_id": wh.ADDRESS_TABLE, "company_id": wh.COMPANY_TABLE, "conglomerate_id": wh.CONGLOMERATE_TABLE}
#: Business key of each warehouse table, and the column that dates its rows.
KEYS = {
    wh.ADDRESS_TABLE: (ADDRESS_KEY, "registration_date"),
    wh.COMPANY_TABLE: (["cnpj"], "registration_date"),
    wh.CONGLOMERATE_TABLE: (["institution_cnpj"], None),
    wh.FACT_TABLE: (["cnpj"], "date"),
}


def build_star(spark: SparkSession, folder: str, root: str, branches: bool = True) -> None:
    """Build the dimensions and the fact from the raw tables; they replace what the warehouse holds.

    The fact only refers to head offices, so ``branches`` may be left out where nothing else reads the dimension.
    """
    addresses = addr.dim_address_with_branches(spark, folder) if branches else addr.dim_address_first_load(spark, folder)
    tables = {table: warehouse_table(spark, root, table) for table in KEYS}
    tables[wh.ADDRESS_TABLE].replace(addr.with_address_ids(addresses))
    tables[wh.COMPANY_TABLE].replace(comp.dim_company(spark, folder))
    tables[wh.CONGLOMERATE_TABLE].replace(stm.dim_conglomerate(spark, folder))
    dims = [tables[table].read() for table in (wh.ADDRESS_TABLE, wh.COMPANY_TABLE, wh.CONGLOMERATE_TABLE)]
    tables[wh.FACT_TABLE].replace(wh.revenue_fact(stm.statements(spark, folder), *dims))


def star_problems(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys of the stored star schema."""
    dims = {table: warehouse_table(spark, root, table).read() for table in FOREIGN_KEYS.values()}
    dims[wh.COMPANY_TABLE] = comp.with_company_ids(dims[wh.COMPANY_TABLE])
    return wh.key_problems(warehouse_table(spark, root, wh.FACT_TABLE).read(), dims, FOREIGN_KEYS)


def _days(table: str, rows: DataFrame) -> DataFrame:
    """The days of raw rows that reach a dimension, in the column ``day``."""
    if table == REGISTRY_TABLE:
        return comp.valid_registry_rows(rows).select("day")
    day = parse_iso_day(F.col("data")) if table == BRANCH_TABLE else F.to_date("data")
    return rows.where(cnpj_root(F.col("cnpj")).isNotNull()).select(day.alias("day"))


def _log_marks(raw: dict[str, DataFrame], root: str) -> None:
    """Log the latest day of the head-office, branch and registry rows that were loaded."""
    groups = {wh.HEAD_OFFICE_MARK: HEAD_OFFICE_TABLES, wh.BRANCH_MARK: [BRANCH_TABLE], wh.COMPANY_MARK: [REGISTRY_TABLE]}
    for mark, tables in groups.items():
        days = [_days(table, raw[table]) for table in tables]
        stacked = days[0]
        for more in days[1:]:
            stacked = stacked.unionAll(more)
        append_mark(mark_row(stacked, "day", *mark), root)


def load_warehouse(spark: SparkSession, folder: str, root: str) -> None:
    """Full load of the star schema.  Broken keys stop it before any load mark is logged."""
    build_star(spark, folder, root)
    broken = star_problems(spark, root).take(5)
    if broken:
        raise ValueError(f"the star schema has broken keys, for example {broken}")
    _log_marks({table: read_table(spark, folder, table) for table in RAW_TABLES}, root)


def describe_table(rows: DataFrame, table: str) -> DataFrame:
    """One row on a warehouse table: its rows, business keys, open versions and first and last day (NULL where it has none)."""
    keys, day = KEYS[table]
    dated, ends = F.col(day) if day else F.lit(None).cast("date"), "date_end" in rows.columns
    still_open = F.col("date_end").isNull() if ends else F.lit(False)
    per_key = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(still_open).alias("_open"), F.min(dated).alias("_first"), F.max(dated).alias("_last"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.when(F.lit(ends), F.coalesce(F.sum("_open"), F.lit(0))).alias("n_open"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
    ).select(F.lit(table).alias("table_name"), "*")


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole star schema in a fresh warehouse and report what each table holds."""
    root = fresh_folder(spark, "full-load")
    load_warehouse(spark, folder, root)
    reports = [describe_table(warehouse_table(spark, root, table).read(), table) for table in KEYS]
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out


def raw_rows(spark: SparkSession, folder: str, root: str, table: str) -> DataFrame:
    """A raw table: the rows in ``folder`` and those that daily runs have appended in the warehouse."""
    stored, added = read_table(spark, folder, table).select(*raw_schema(table).names), f"{root}/raw/{table}"
    return stored.unionByName(spark.read.schema(raw_schema(table)).parquet(added)) if is_table(spark, added) else stored


def _rebuild(table: BucketTable, rebuilt: DataFrame, keys: DataFrame, columns: Sequence[str], version_key: Sequence[str], with_ids) -> dict[str, int]:
    """Put the rebuilt histories of ``keys`` in place of the stored ones; returns how many versions changed in which way."""
    touched = table.buckets_of(keys)
    if not touched:
        return {}
    stored = table.read(touched).select(*columns)
    changes = version_changes(stored.join(keys, "cnpj", "left_semi"), rebuilt, version_key)
    counts = {row["change"]: row["count"] for row in changes.groupBy("change").count().collect()}
    if counts:
        table.replace(with_ids(stored.join(keys, "cnpj", "left_anti").unionByName(rebuilt)), touched)
    return counts


def refresh_daily(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Take the feed payloads of ``folder`` into the raw tables and both dimensions; one row per table on what changed.

    Every institution with a new record state is rebuilt from all its raw rows, so back-dated rows land where they
    belong; all others keep their stored versions.  The dimensions are written before the raw rows: a run that stops
    in between finds the same new states again.
    """
    checkpoint_root(spark)
    payloads = ingest.payloads(spark, folder)
    stored = {table: raw_rows(spark, folder, root, table) for table in RAW_TABLES}
    added = {table: ingest.new_states(payloads, stored[table], table).checkpoint(eager=True) for table in RAW_TABLES}
    grown = {table: stored[table].unionByName(added[table]) for table in RAW_TABLES}
    report = [(table, stored[table].count(), added[table].count(), 0, 0) for table in RAW_TABLES]

    def keys_of(tables: Sequence[str], key: Column) -> DataFrame:
        found = added[tables[0]].select(key.alias("cnpj"))
        for table in tables[1:]:
            found = found.unionAll(added[table].select(key.alias("cnpj")))
        return found.where("cnpj IS NOT NULL").distinct().checkpoint(eager=True)

    root_key, company_key = cnpj_root(F.col("cnpj")), cnpj_complete(padded_root(F.col("cnpj_raiz")))
    moved, companies = keys_of([*HEAD_OFFICE_TABLES, BRANCH_TABLE], root_key), keys_of([REGISTRY_TABLE], company_key)

    def chosen(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
        """Rows of the institutions to rebuild, picked before they are parsed."""
        return rows.join(keys.select(F.col("cnpj").alias("_key")), key == F.col("_key"), "left_semi")

    heads = chosen(addr.stack_head_offices({table: grown[table] for table in HEAD_OFFICE_TABLES}), moved, root_key)
    observed = addr.head_office_observations(addr.clean_head_office_addresses(heads)).unionByName(
        addr.branch_observations(chosen(grown[BRANCH_TABLE], moved, root_key)))
    registry = comp.company_observations(chosen(grown[REGISTRY_TABLE], companies, company_key))
    plans = {
        wh.ADDRESS_TABLE: (addr.address_dimension(observed), moved, ADDRESS_DIM_COLUMNS, ADDRESS_KEY, addr.with_address_ids),
        wh.COMPANY_TABLE: (comp.company_dimension(registry), companies, COMPANY_DIM_COLUMNS, ["cnpj"], lambda dim: dim),
    }
    for name, (rebuilt, keys, *layout) in plans.items():
        table = warehouse_table(spark, root, name)
        before = table.read().count()
        counts = _rebuild(table, rebuilt.checkpoint(eager=True), keys, *layout)
        report.append((name, before, counts.get("insert", 0), counts.get("replace", 0) + counts.get("close", 0), counts.get("remove", 0)))
    for table, rows in added.items():
        if not rows.isEmpty():
            rows.write.mode("append").parquet(f"{root}/raw/{table}")
    _log_marks(added, root)
    found = spark.createDataFrame(report, "table_name string, n_before bigint, n_added bigint, n_changed bigint, n_removed bigint")
    return found.withColumn("n_after", F.expr("n_before + n_added - n_removed"))


def warehouse_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One daily run over the fetched payloads, on dimensions built from the raw tables as they are."""
    root = fresh_folder(spark, "daily-refresh")
    warehouse_table(spark, root, wh.ADDRESS_TABLE).replace(addr.with_address_ids(addr.dim_address_with_branches(spark, folder)))
    warehouse_table(spark, root, wh.COMPANY_TABLE).replace(comp.dim_company(spark, folder))
    return refresh_daily(spark, folder, root)


def statement_text(rows: DataFrame) -> DataFrame:
    """Loaded report rows in the layout of the stored statements: measures as text, plus the file's ``period``.

    Rows that are equal in all but their place in the files are one.
    """
    measures = [F.translate(F.col(name).cast("string"), ".", ",").alias(name) for name in MEASURE_BY_CODE.values()]
    return rows.select(*STATEMENT_DESCRIPTIVE, *measures, "period").distinct()


def under_quarter(rows: DataFrame) -> DataFrame:
    """Statement text with the quarter that its own date field names."""
    return rows.select(*STATEMENT_COLUMNS, parse_period(F.col("data")).alias("period"))


def clean_stored(rows: DataFrame) -> DataFrame:
    """Stored statements with a valid root and quarter, each once; the quarter is the one they are stored under."""
    known = rows.distinct().withColumn("root", padded_root(F.col("codigo"))).withColumnRenamed("period", "date")
    return known.where("root IS NOT NULL AND date IS NOT NULL")


def refresh_quarters(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Take report files into the statements, the conglomerates and the fact; one row per delivered quarter.

    A quarter with any report row is replaced as a whole, all others stay.  Misnamed files are listed in quarantine.
    """
    checkpoint_root(spark)
    R.misnamed_reports(files).select("file_path", "modified_at").write.mode("append").parquet(f"{root}/quarantine/report_files")
    delivered = statement_text(R.load_statements(files)).checkpoint(eager=True)
    quarters = delivered.select("period").distinct().checkpoint(eager=True)
    statements, fact = warehouse_table(spark, root, STATEMENT_TABLE), warehouse_table(spark, root, wh.FACT_TABLE)
    touched = statements.buckets_of(quarters)
    if touched:
        kept = statements.read(touched).join(quarters, "period", "left_anti")
        statements.replace(kept.unionByName(delivered), touched)

    conglomerates = warehouse_table(spark, root, wh.CONGLOMERATE_TABLE)
    conglomerates.replace(stm.conglomerates_of(clean_stored(statements.read())))
    dims = [warehouse_table(spark, root, table).read() for table in (wh.ADDRESS_TABLE, wh.COMPANY_TABLE)]
    days = quarters.withColumnRenamed("period", "date")
    new = wh.facts_of(clean_stored(delivered), *dims, conglomerates.read()).checkpoint(eager=True)
    touched = fact.buckets_of(days)
    stored = fact.read(touched)
    if touched:
        fact.replace(stored.join(days, "date", "left_anti").unionByName(new), touched)
    return quarter_changes(days, stored.join(days, "date", "left_semi"), new)


def quarter_changes(days: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh changed in each quarter of ``days``, from the fact rows before and after it."""
    per_root = shared_tuples(before, after, ["date", "cnpj"], MEASURES)
    differs = (F.col("left_tuples") != F.col("shared")) | (F.col("right_tuples") != F.col("shared"))
    rows = per_root.groupBy("date").agg(
        F.sum("left_rows").alias("n_before"), F.sum("right_rows").alias("n_after"),
        F.count_if(F.col("left_rows") == 0).alias("n_added"), F.count_if(F.col("right_rows") == 0).alias("n_removed"),
        F.count_if((F.col("left_rows") > 0) & (F.col("right_rows") > 0) & differs).alias("n_changed"),
    )
    out = days.join(rows, "date", "left")
    for name, side in (("net_income_before", before), ("net_income_after", after)):
        out = out.join(side.groupBy("date").agg(F.sum("net_income").cast("decimal(38,2)").alias(name)), "date", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_before", "n_added", "n_removed", "n_changed", "n_after")]
    return out.select("date", *counts, "net_income_before", "net_income_after")


def warehouse_quarterly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One quarterly run over the downloaded reports, on a warehouse built from the statements as they are stored."""
    root = fresh_folder(spark, "quarterly-refresh")
    build_star(spark, folder, root, branches=False)
    warehouse_table(spark, root, STATEMENT_TABLE).replace(under_quarter(stm.statements(spark, folder)))
    return refresh_quarters(spark, read_table(spark, folder, "report_files"), root)


def address_repairs(clean: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(cnpj, date) of cleaned statements whose address version is another one in the ``new`` dimension than in the ``old``."""
    versions = {
        name: addr.with_address_ids(dim).select(F.col("cnpj").alias("key"), F.col("registration_date").alias("start"), F.col("date_end").alias("end"), F.col("id").alias("value"))
        for name, dim in (("old_address_id", old), ("new_address_id", new))
    }
    found = wh.carry_versions(clean.select(F.col("root").alias("cnpj"), "date"), "cnpj", "date", versions)
    moved = found.where(~F.col("old_address_id").eqNullSafe(F.col("new_address_id")))
    return moved.groupBy("cnpj", "date", "old_address_id", "new_address_id").agg(F.count(F.lit(1)).alias("n_rows"))


def repair_fact_addresses(fact: BucketTable, repairs: DataFrame) -> None:
    """Write the new address ids into the stored fact; all other columns and rows stay."""
    touched = fact.buckets_of(repairs)
    if touched:
        fact.replace(join_update(fact.read(touched), repairs, ["cnpj", "date"], "address_id", "new_address_id"), touched)


def fact_address_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the fact that must name another address version after late head-office rows; the stored fact is mended.

    Only institutions with late rows are looked at, since no other history has changed.
    """
    fact = warehouse_table(spark, fresh_folder(spark, "address-repair"), wh.FACT_TABLE)
    fact.replace(wh.fact_revenue_profit(spark, folder))
    arrivals = read_table(spark, folder, wh.ARRIVALS_TABLE)
    late = wh.late_roots(arrivals, read_load_mark(read_table(spark, folder, LOAD_LOG_TABLE), *wh.HEAD_OFFICE_MARK))
    rebuilt = wh.rebuild_addresses(addr.head_office_rows(spark, folder), arrivals, late)
    statements = stm.clean_statements(stm.statements(spark, folder)).join(late, F.col("root") == F.col("late_root"), "left_semi")
    old = addr.dim_address_first_load(spark, folder).join(late, F.col("cnpj") == F.col("late_root"), "left_semi")
    repairs = address_repairs(statements, old, rebuilt).checkpoint(eager=True)
    repair_fact_addresses(fact, repairs)
    return repairs


def revenue_levels(fact: DataFrame, addresses: DataFrame, companies: DataFrame) -> DataFrame:
    """Quarterly sums of the fact in total, by institution type, by head-office state and by both.

    Sums are taken per institution first, so that the four levels expand few rows.
    """
    states = addresses.select(F.col("id").alias("address_id"), "state")
    types = comp.with_company_ids(companies).select(F.col("id").alias("company_id"), "entity_type")
    placed = fact.join(states, "address_id", "left").join(types, "company_id", "left")
    per_root = placed.groupBy("date", "entity_type", "state", "cnpj").agg(*(F.sum(m).alias(m) for m in MEASURES))
    date, kind, state = F.col("date"), F.col("entity_type"), F.col("state")
    level = F.element_at(F.array(*map(F.lit, ("entity_type_state", "entity_type", "state", "total"))), (F.grouping_id() + 1).cast("int"))
    rows = per_root.groupingSets([[date], [date, kind], [date, state], [date, kind, state]], date, kind, state).agg(
        level.alias("level"), F.count_distinct("cnpj").alias("n_institutions"), *(F.sum(m).cast("decimal(38,2)").alias(m) for m in MEASURES))
    return rows.select("date", "level", "entity_type", "state", "n_institutions", *MEASURES)


def revenue_by_type_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly revenue and profit by institution type and head-office state, each as it was in that quarter."""
    addresses = addr.with_address_ids(addr.dim_address_first_load(spark, folder))
    return revenue_levels(wh.fact_revenue_profit(spark, folder), addresses, comp.dim_company(spark, folder))


# Check SQL (DuckDB, tables as views by name).
_SQL_FACT_ROWS = f"""SELECT {stm._SQL_ROOT} AS cnpj, {stm._SQL_PERIOD} AS date FROM {stm._SQL_DISTINCT} s
  WHERE {stm._SQL_PERIOD} IS NOT NULL AND {stm._SQL_ROOT} IS NOT NULL"""

WAREHOUSE_FULL_LOAD_SQL = f"""
SELECT 'dim_endereco' AS table_name, count(*) AS n_rows, count(DISTINCT (cnpj, address_type, coalesce(branch_code, ''))) AS n_keys,
  count(*) FILTER (WHERE date_end IS NULL) AS n_open, min(registration_date) AS first_date, max(registration_date) AS last_date
FROM ({addr.DIM_ADDRESS_WITH_BRANCHES_SQL})
UNION ALL
SELECT 'dim_empresa', count(*), count(DISTINCT cnpj), count(*) FILTER (WHERE date_end IS NULL), min(registration_date), max(registration_date)
FROM ({comp.DIM_COMPANY_SQL})
UNION ALL
SELECT 'dim_conglomerado', count(*), count(DISTINCT institution_cnpj), NULL, NULL, NULL FROM ({stm.DIM_CONGLOMERATE_SQL})
UNION ALL
SELECT 'fato_receita_lucro', count(*), count(DISTINCT cnpj), NULL, min(date), max(date) FROM ({_SQL_FACT_ROWS})
"""
