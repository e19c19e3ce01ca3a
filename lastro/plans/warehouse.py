"""Star schema: revenue-and-profit fact, key checks, warehouse tables and load marks.

The fact ties each cleaned statement row to the address, company and
conglomerate versions valid on its quarter.  The temporal lookups are one sweep: statements and
versions are sorted together by institution and day, and the last version is carried forward.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.ids import cnpj_root
from lastro.functions.keys import surrogate_id
from lastro.operators.history import carry_versions, load_marks, mark_row, merge_versions, open_versions, read_load_mark
from lastro.plans import address as addr
from lastro.plans import company as comp
from lastro.plans import statements as stm
from lastro.schemas import (
    ADDRESS_ATTRS, ADDRESS_DIM_COLUMNS, ADDRESS_KEY, BRANCH_TABLE, COMPANY_ATTRS, COMPANY_DIM_COLUMNS, FACT_MEASURES, LOAD_LOG_TABLE, STATEMENT_COLUMNS,
    WAREHOUSE_TABLES,
)
from lastro.session import fresh_folder
from lastro.sources.tables import read_table

ARRIVALS_TABLE = "head_office_arrivals"
ADDRESS_TABLE = "dim_endereco"
COMPANY_TABLE = "dim_empresa"
CONGLOMERATE_TABLE = "dim_conglomerado"
FACT_TABLE = "fato_receita_lucro"

HEAD_OFFICE_MARK = (ADDRESS_TABLE, "sede")
COMPANY_MARK = (COMPANY_TABLE, "registro")


def revenue_fact(statement_rows: DataFrame, address_dim: DataFrame, company_dim: DataFrame,
                 conglomerate_dim: DataFrame) -> DataFrame:
    """Fact rows: one per cleaned statement row, with the ten measures and foreign keys.

    ``id`` holds 56 bits of a digest of the whole statement row and, in the last 7 bits,
    the row's number among those that share the digest, so equal digests still get
    different ids.
    """
    return facts_of(stm.clean_statements(statement_rows), address_dim, company_dim, conglomerate_dim)


def facts_of(clean: DataFrame, address_dim: DataFrame, company_dim: DataFrame, conglomerate_dim: DataFrame) -> DataFrame:
    """``revenue_fact`` of statements that are cleaned already, each with its ``root`` and ``date``."""
    clean = clean.withColumn("_row", F.to_json(F.struct(*STATEMENT_COLUMNS)))
    clean = clean.withColumn("_digest", F.shiftright(surrogate_id(F.col("_row")), 4))
    number = F.row_number().over(Window.partitionBy("_digest").orderBy("_row"))
    facts = clean.select(
        (F.shiftleft("_digest", 7) + number - 1).alias("id"),
        F.col("root").alias("cnpj"),
        "date",
        *[stm.measure(code).alias(name) for name, code in FACT_MEASURES],
    )
    valid = [F.col("registration_date").alias("start"), F.col("date_end").alias("end"), F.col("id").alias("value")]
    versions = {
        "address_id": addr.with_address_ids(address_dim).where(F.col("address_type") == addr.HEAD_OFFICE).select(F.col("cnpj").alias("key"), *valid),
        "company_id": comp.with_company_ids(company_dim).select(F.substring("cnpj", 1, 8).alias("key"), *valid),
    }
    congl = conglomerate_dim.select(F.col("institution_cnpj").alias("g_root"), F.col("id").alias("conglomerate_id"))
    out = carry_versions(facts, "cnpj", "date", versions).join(congl, F.col("cnpj") == F.col("g_root"), "left")
    cols = [c for c, _ in WAREHOUSE_TABLES[FACT_TABLE]]
    return out.select(*cols)


def fact_revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue-and-profit fact over every stored statement."""
    return revenue_fact(
        stm.statements(spark, folder),
        addr.dim_address_first_load(spark, folder),
        comp.dim_company(spark, folder),
        stm.dim_conglomerate(spark, folder),
    )


def key_problems(fact: DataFrame, dims: dict[str, DataFrame], foreign_keys: dict[str, str]) -> DataFrame:
    """Duplicate dimension ids and orphan fact foreign keys.

    ``dims`` maps a dimension table name to a frame with an ``id`` column;
    ``foreign_keys`` maps each fact column to the dimension it references.
    """
    ids = reduce(DataFrame.unionAll, [dim.select(F.lit(table).alias("table_name"), "id") for table, dim in dims.items()])
    held = ids.where(F.col("id").isNotNull()).groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n_rows"))
    duplicates = held.where(F.col("n_rows") > 1).select(
        "table_name", F.lit("id").alias("column_name"), F.col("id").alias("key_value"),
        F.lit("duplicate_key").alias("problem"), "n_rows")
    references = F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(table).alias("dimension"), F.col(column).alias("key_value"))
        for column, table in foreign_keys.items()
    ])
    used = (
        fact.select(F.explode(references).alias("_ref")).select("_ref.*").where(F.col("key_value").isNotNull())
        .groupBy("column_name", "dimension", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = held.select(F.col("table_name").alias("dimension"), F.col("id").alias("key_value"))
    orphans = used.join(known, ["dimension", "key_value"], "left_anti").select(
        F.lit(FACT_TABLE).alias("table_name"), "column_name", "key_value", F.lit("orphan").alias("problem"), "n_rows")
    return duplicates.unionByName(orphans)


def key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the star schema.

    The dimensions are built once and stored, since both the fact and the checks read them.
    """
    built = fresh_folder(spark, "key-integrity")

    def stored(dim: DataFrame, table: str) -> DataFrame:
        dim.write.parquet(f"{built}/{table}")
        return spark.read.parquet(f"{built}/{table}")

    address_dim = stored(addr.dim_address_first_load(spark, folder), ADDRESS_TABLE)
    company_dim = stored(comp.dim_company(spark, folder), COMPANY_TABLE)
    congl = stored(stm.dim_conglomerate(spark, folder), CONGLOMERATE_TABLE)
    fact = revenue_fact(stm.statements(spark, folder), address_dim, company_dim, congl)
    dims = {
        ADDRESS_TABLE: addr.with_address_ids(address_dim),
        COMPANY_TABLE: comp.with_company_ids(company_dim),
        CONGLOMERATE_TABLE: congl,
    }
    fks = {"address_id": ADDRESS_TABLE, "company_id": COMPANY_TABLE, "conglomerate_id": CONGLOMERATE_TABLE}
    return key_problems(fact, dims, fks)


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in WAREHOUSE_TABLES[table]])


def load_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Last load date per warehouse table and data type."""
    return load_marks(read_table(spark, folder, LOAD_LOG_TABLE))


def head_office_batch(spark: SparkSession, folder: str, mark) -> DataFrame:
    """Cleaned head-office rows dated on or after the mark day (all rows without a mark).

    The filter compares the bare ``data`` column with a literal so it reaches the scan.
    """
    rows = addr.head_office_rows(spark, folder)
    if mark is not None:
        rows = rows.where(F.col("data") >= F.lit(mark).cast("timestamp_ntz"))
    return rows


def load_mark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after a daily head-office batch: existing rows plus the new mark."""
    log = read_table(spark, folder, LOAD_LOG_TABLE)
    mark = read_load_mark(log, *HEAD_OFFICE_MARK)
    batch = head_office_batch(spark, folder, mark)
    new = mark_row(batch, "data", *HEAD_OFFICE_MARK)
    return log.select("load_date", "table_name", "data_type").unionByName(new)


def address_changes(prior_dim: DataFrame, batch_cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge cleaned head-office batch rows into a stored head-office dimension.

    Returns ``(new dimension, changes)``; only keys present in the batch are rebuilt.
    """
    obs = addr.head_office_observations(batch_cleaned)
    dim, changes = merge_versions(prior_dim, obs, ADDRESS_KEY, "day", ADDRESS_ATTRS, ts_col="ts")
    return dim.select(*ADDRESS_DIM_COLUMNS), changes.select(*ADDRESS_DIM_COLUMNS, "change")


def dim_address_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Versions inserted or closed by the daily incremental head-office load.

    The stored dimension is stood in for by the build over rows dated before the
    mark day; the batch is every row dated on or after it.
    """
    log = read_table(spark, folder, LOAD_LOG_TABLE)
    mark = read_load_mark(log, *HEAD_OFFICE_MARK)
    rows = addr.head_office_rows(spark, folder)
    if mark is None:
        prior_rows, batch_rows = rows.limit(0), rows
    else:
        cut = F.lit(mark).cast("timestamp_ntz")
        prior_rows, batch_rows = rows.where(F.col("data") < cut), rows.where(F.col("data") >= cut)
    prior = addr.head_office_dimension(addr.clean_head_office_addresses(prior_rows))
    _, changes = address_changes(prior, addr.clean_head_office_addresses(batch_rows))
    return changes


def late_roots(arrivals: DataFrame, mark) -> DataFrame:
    """Institutions with an arrival dated before the mark day (every one without a mark)."""
    late = arrivals if mark is None else arrivals.where(F.col("data") < F.lit(mark).cast("timestamp_ntz"))
    return late.select(cnpj_root(F.col("cnpj")).alias("late_root")).where(F.col("late_root").isNotNull()).distinct()


def rebuild_addresses(rows: DataFrame, arrivals: DataFrame, roots: DataFrame) -> DataFrame:
    """Address history of the institutions in ``roots`` from every stored and arrived row.

    Rows are chosen before they are parsed, so the work follows the late institutions.
    """
    known = rows.unionByName(arrivals.select(*rows.columns))
    chosen = known.join(roots, cnpj_root(F.col("cnpj")) == F.col("late_root"), "left_semi")
    return addr.head_office_dimension(addr.clean_head_office_addresses(chosen))


def late_row_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt address history of institutions that received back-dated rows since the last load.

    An incremental load only reads rows dated on or after the mark, so an arrival that
    carries an earlier date would never be merged.  The institutions of such arrivals
    are rebuilt from all their rows (not merged) and returned with ``change = 'rebuilt'``.
    """
    mark = read_load_mark(read_table(spark, folder, LOAD_LOG_TABLE), *HEAD_OFFICE_MARK)
    arrivals = read_table(spark, folder, ARRIVALS_TABLE)
    rebuilt = rebuild_addresses(addr.head_office_rows(spark, folder), arrivals, late_roots(arrivals, mark))
    return rebuilt.withColumn("change", F.lit("rebuilt"))


def institution_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Current directory of supervised institutions with their present head office."""
    companies = open_versions(comp.dim_company(spark, folder))
    heads = addr.current_head_offices(spark, folder).select(
        F.col("cnpj").alias("h_root"), "street", "number", "city", "state", "postalcode",
        F.col("since").alias("address_since"),
    )
    joined = companies.join(heads, F.substring("cnpj", 1, 8) == F.col("h_root"), "left")
    return joined.select(
        "cnpj", "registration_name", "entity_type", "legal_status", "control_type",
        "street", "number", "city", "state", "postalcode", "address_since",
    )


def registry_batch(rows: DataFrame, mark, before: bool = False) -> DataFrame:
    """Registry rows dated on or after the mark day (all without a mark), or those ``before`` it.

    Days are ``yyyy-MM-dd`` texts, so the bare column is compared and the filter reaches the scan.
    """
    if mark is None:
        return rows.where("false") if before else rows
    return rows.where(F.col("data") < str(mark) if before else F.col("data") >= str(mark))


def company_changes(prior_dim: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge registry rows into a stored company dimension; returns ``(new dimension, changes)``."""
    dim, changes = merge_versions(prior_dim, comp.company_observations(batch), ["cnpj"], "day", COMPANY_ATTRS)
    return dim.select(*COMPANY_DIM_COLUMNS), changes.select(*COMPANY_DIM_COLUMNS, "change")


def dim_company_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Company versions inserted or closed by the daily load since the last mark.

    The build over earlier rows stands in for the stored dimension.
    """
    mark = read_load_mark(read_table(spark, folder, LOAD_LOG_TABLE), *COMPANY_MARK)
    rows = comp.registry(spark, folder)
    prior = comp.company_dimension(comp.company_observations(registry_batch(rows, mark, before=True)))
    return company_changes(prior, registry_batch(rows, mark))[1]


# Reference SQL (DuckDB, tables as views by name) for the load-log queries.
LOAD_MARK_SQL = """
SELECT table_name, data_type, max(load_date) AS last_load_date
FROM dw_load_control
GROUP BY table_name, data_type
"""

LOAD_MARK_ADVANCE_SQL = """
WITH mark AS (
  SELECT max(load_date) AS m FROM dw_load_control
  WHERE table_name = 'dim_endereco' AND data_type = 'sede'
),
heads AS (
  SELECT data FROM bancos UNION ALL SELECT data FROM cooperativas_credito
  UNION ALL SELECT data FROM sociedades UNION ALL SELECT data FROM administradoras_consorcio
),
batch AS (
  SELECT max(CAST(data AS DATE)) AS d FROM heads, mark
  WHERE mark.m IS NULL OR data >= CAST(mark.m AS TIMESTAMP)
)
SELECT load_date, table_name, data_type FROM dw_load_control
UNION ALL
SELECT d, 'dim_endereco', 'sede' FROM batch WHERE d IS NOT NULL
"""


BRANCH_MARK = (ADDRESS_TABLE, "agencia")


def dim_address_branch_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Versions inserted or closed by the daily incremental load of the branch addresses.

    Mark M is the latest ('dim_endereco', 'agencia') load date.  The stored branch
    dimension is stood in for by the build over branch rows positioned before M;
    the batch is the rows positioned on or after M, compared as ``yyyy-MM-dd`` text
    so the filter reaches the scan (malformed dates are dropped by the build).  Only
    branches in the batch are rebuilt.
    """
    mark = read_load_mark(read_table(spark, folder, LOAD_LOG_TABLE), *BRANCH_MARK)
    rows = read_table(spark, folder, BRANCH_TABLE)
    if mark is None:
        prior_rows, batch_rows = rows.limit(0), rows
    else:
        cut = F.lit(mark.isoformat())
        prior_rows, batch_rows = rows.where(F.col("data") < cut), rows.where(F.col("data") >= cut)
    prior = addr.address_dimension(addr.branch_observations(prior_rows))
    _, changes = merge_versions(prior, addr.branch_observations(batch_rows), ADDRESS_KEY, "day",
                                ADDRESS_ATTRS, ts_col="ts")
    return changes.select(*ADDRESS_DIM_COLUMNS, "change")


def key_coverage(fact: DataFrame) -> DataFrame:
    """Per quarter: fact rows, and rows that found no address, company or conglomerate."""
    return fact.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("address_id").isNull()).alias("n_without_address"),
        F.count_if(F.col("company_id").isNull()).alias("n_without_company"),
        F.count_if(F.col("conglomerate_id").isNull()).alias("n_without_conglomerate"),
    )


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where the dimensions lag the statements: fact rows without each foreign key, per quarter."""
    return key_coverage(fact_revenue_profit(spark, folder))


INSTITUTION_DIRECTORY_SQL = f"""
SELECT c.cnpj, c.registration_name, c.entity_type, c.legal_status, c.control_type,
  h.street, h.number, h.city, h.state, h.postalcode, h.since AS address_since
FROM ({comp.DIM_COMPANY_SQL}) c
LEFT JOIN ({addr.CURRENT_HEAD_OFFICES_SQL}) h ON h.cnpj = substr(c.cnpj, 1, 8)
WHERE c.date_end IS NULL
"""

_SQL_HEAD_MARK = ("(SELECT max(load_date) FROM dw_load_control "
                  "WHERE table_name = 'dim_endereco' AND data_type = 'sede')")

DIM_ADDRESS_INCREMENTAL_SQL = f"""
WITH p AS ({addr.sql_head_office_dimension(f'{_SQL_HEAD_MARK} IS NOT NULL AND data < CAST({_SQL_HEAD_MARK} AS TIMESTAMP)')}),
n AS ({addr.DIM_ADDRESS_FIRST_LOAD_SQL})
SELECT n.*, 'insert' AS change FROM n
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cnpj = n.cnpj AND p.registration_date = n.registration_date)
UNION ALL
SELECT n.*, 'close' FROM n JOIN p ON p.cnpj = n.cnpj AND p.registration_date = n.registration_date
WHERE p.date_end IS DISTINCT FROM n.date_end
"""

FACT_KEY_COVERAGE_SQL = f"""
WITH f AS (
  SELECT {stm._SQL_ROOT} AS root, {stm._SQL_PERIOD} AS date FROM {stm._SQL_DISTINCT} s
  WHERE {stm._SQL_PERIOD} IS NOT NULL AND {stm._SQL_ROOT} IS NOT NULL
),
a AS (SELECT cnpj, registration_date, date_end FROM ({addr.DIM_ADDRESS_FIRST_LOAD_SQL})),
c AS (SELECT substr(cnpj, 1, 8) AS root, registration_date, date_end FROM ({comp.DIM_COMPANY_SQL})),
g AS (SELECT institution_cnpj FROM ({stm.DIM_CONGLOMERATE_SQL}))
SELECT f.date, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.cnpj = f.root AND a.registration_date <= f.date
                                     AND f.date <= coalesce(a.date_end, f.date))) AS n_without_address,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.root = f.root AND c.registration_date <= f.date
                                     AND f.date <= coalesce(c.date_end, f.date))) AS n_without_company,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.institution_cnpj = f.root)) AS n_without_conglomerate
FROM f GROUP BY f.date
"""

_SQL_BRANCH_MARK = ("(SELECT strftime(max(load_date), '%Y-%m-%d') FROM dw_load_control "
                    "WHERE table_name = 'dim_endereco' AND data_type = 'agencia')")

DIM_ADDRESS_BRANCH_INCREMENTAL_SQL = f"""
WITH p AS ({addr.sql_address_dimension(False, f'{_SQL_BRANCH_MARK} IS NOT NULL AND data < {_SQL_BRANCH_MARK}')}),
n AS ({addr.sql_address_dimension(False)})
SELECT n.*, 'insert' AS change FROM n
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cnpj = n.cnpj AND p.branch_code IS NOT DISTINCT FROM n.branch_code
                  AND p.registration_date = n.registration_date)
UNION ALL
SELECT n.*, 'close' FROM n JOIN p ON p.cnpj = n.cnpj AND p.branch_code IS NOT DISTINCT FROM n.branch_code
  AND p.registration_date = n.registration_date
WHERE p.date_end IS DISTINCT FROM n.date_end
"""
