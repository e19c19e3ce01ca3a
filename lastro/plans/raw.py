"""Data-quality and freshness reports over the six raw registry tables, and branch reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.dates import parse_iso_day, parse_iso_or_br_day
from lastro.functions.ids import check_digits, check_digits_sql, cnpj_root, padded_root, zero_pad
from lastro.functions.text import is_blank
from lastro.schemas import BRANCH_TABLE, HEAD_OFFICE_TABLES, RAW_COLUMNS, RAW_TABLES, REGISTRY_TABLE, state_columns
from lastro.sources.tables import read_table


def raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, table)


def row_day(df: DataFrame, table: str) -> F.Column:
    """A raw row's day: the date of the load time, or the ``yyyy-MM-dd`` date text."""
    if table in HEAD_OFFICE_TABLES:
        return F.to_date(F.col("data"))
    return parse_iso_day(F.col("data"))


def fill_rate(df: DataFrame, table: str) -> DataFrame:
    """Filled and empty counts per column of one table, from a single aggregate pass."""
    filled = []
    for field in df.schema.fields:
        c = F.col(field.name)
        ok = ~is_blank(c) if isinstance(field.dataType, T.StringType) else c.isNotNull()
        filled.append(F.count_if(ok).alias(field.name))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *filled)
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_filled"))
                            for f in df.schema.fields])).alias("_c"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        "_c.column_name",
        F.col("_rows").alias("n_rows"),
        F.col("_c.n_filled").alias("n_filled"),
        (F.col("_rows") - F.col("_c.n_filled")).alias("n_empty"),
        F.try_divide(F.lit(100.0) * F.col("_c.n_filled"), F.col("_rows")).alias("pct_filled"),
    )


def raw_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fill counts and percentages for every column of the six raw tables."""
    return reduce(DataFrame.unionByName, [fill_rate(raw(spark, folder, t), t) for t in RAW_TABLES])


def repeated_states(df: DataFrame, table: str) -> DataFrame:
    """Per stored cnpj: states stored more than once and the extra rows they cost.

    Copies of a state are counted with a partial aggregate, so a state repeated
    a huge number of times is pre-reduced before the shuffle.
    """
    states = df.groupBy(*state_columns(table)).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return states.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_repeated_states"), F.sum(F.col("_n") - 1).alias("n_extra_rows")
    ).select(F.lit(table).alias("table_name"), "cnpj", "n_repeated_states", "n_extra_rows")


def duplicate_record_states(spark: SparkSession, folder: str) -> DataFrame:
    """Record states stored more than once in each raw table."""
    return reduce(DataFrame.unionByName, [repeated_states(raw(spark, folder, t), t) for t in RAW_TABLES])


def _daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for t in RAW_TABLES:
        df = raw(spark, folder, t)
        parts.append(df.groupBy(row_day(df, t).alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(t).alias("table_name"), "day", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored per raw table and day (NULL day for rows without a readable date)."""
    return _daily_counts(spark, folder)


def latest_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored day of each raw table, its row count and the table's total."""
    daily = _daily_counts(spark, folder)
    return daily.groupBy("table_name").agg(
        F.max("day").alias("latest_day"),
        F.max_by("n_rows", "day").alias("n_rows_latest"),
        F.sum("n_rows").alias("n_rows"),
    )


def head_office_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Roots whose head office appears in more than one head-office feed."""
    parts = [raw(spark, folder, t).select(cnpj_root(F.col("cnpj")).alias("root"), F.lit(t).alias("t"))
             for t in HEAD_OFFICE_TABLES]
    pairs = reduce(DataFrame.unionByName, parts).where(F.col("root").isNotNull()).distinct()
    return pairs.groupBy("root").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"), F.sort_array(F.collect_list("t")).alias("tables")
    ).where(F.col("n_tables") >= 2)


def cep_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes linked to more than one city code across the registry feeds."""
    parts = []
    for t in [*HEAD_OFFICE_TABLES, BRANCH_TABLE]:
        city = "cod_ibge_municipio" if t == BRANCH_TABLE else "municipio_ibge"
        parts.append(raw(spark, folder, t).select(
            F.regexp_replace("cep", r"[-. ]", "").alias("postalcode"), F.trim(F.col(city)).alias("city")))
    pairs = reduce(DataFrame.unionByName, parts).where(
        F.col("postalcode").rlike("^[0-9]{8}$") & F.col("city").isNotNull() & (F.col("city") != "")
    ).distinct()
    return pairs.groupBy("postalcode").agg(
        F.count(F.lit(1)).cast("int").alias("n_cities"), F.sort_array(F.collect_list("city")).alias("city_codes")
    ).where(F.col("n_cities") >= 2)


def branch_keys(df: DataFrame) -> DataFrame:
    """Adds ``root`` (trimmed cnpj, 1 to 8 digits, padded) and ``seq`` (sequencial padded to 4)."""
    return df.withColumn("root", padded_root(F.col("cnpj"))).withColumn(
        "seq", zero_pad(F.trim(F.col("sequencial_cnpj")), 4))


def branch_check_digit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Branch records whose stored check digits do not match root and branch number."""
    rows = branch_keys(raw(spark, folder, BRANCH_TABLE)).where(F.col("root").isNotNull() & F.col("seq").isNotNull())
    staged = rows.select("root", "seq", F.trim("digitos_verificadores_cnpj").alias("stored_digits"))
    counted = staged.groupBy("root", "seq", "stored_digits").agg(F.count(F.lit(1)).alias("n_rows"))
    checked = counted.withColumn("expected", check_digits(F.concat("root", "seq")))
    return checked.where(~F.col("stored_digits").eqNullSafe(F.col("expected"))).select(
        "root", F.col("seq").alias("sequencial"), "stored_digits", "expected", "n_rows")


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts that are not real days in the expected shape, with their row counts."""
    reg = raw(spark, folder, REGISTRY_TABLE)
    br = raw(spark, folder, BRANCH_TABLE)
    checks = [
        (reg, REGISTRY_TABLE, "data", parse_iso_day(F.col("data")).isNull()),
        (br, BRANCH_TABLE, "data", parse_iso_day(F.col("data")).isNull()),
        (br, BRANCH_TABLE, "data_inicio",
         F.col("data_inicio").isNotNull() & parse_iso_or_br_day(F.col("data_inicio")).isNull()),
    ]
    parts = [
        df.where(bad).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows")
        for df, t, col, bad in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def current_branch_rows(branches: DataFrame) -> DataFrame:
    """Each branch's row with the latest position day; ties go to the greatest row."""
    cols = RAW_COLUMNS[BRANCH_TABLE]
    keyed = branch_keys(branches).withColumn("_day", parse_iso_day(F.col("data")))
    keyed = keyed.where(F.col("root").isNotNull() & F.col("_day").isNotNull())
    best = keyed.groupBy("root", "seq").agg(F.max(F.struct("_day", *cols)).alias("_b"))
    return best.select("root", "seq", *[F.col(f"_b.{c}").alias(c) for c in cols])


def branch_network_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current number of branches of each institution in each state."""
    current = current_branch_rows(raw(spark, folder, BRANCH_TABLE))
    return current.groupBy("root", F.upper(F.trim("uf")).alias("state")).agg(F.count(F.lit(1)).alias("n_branches"))


def branches_per_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct branches and cities of each institution, and its first and last day."""
    rows = branch_keys(raw(spark, folder, BRANCH_TABLE)).where(F.col("root").isNotNull())
    city = F.trim(F.col("cod_ibge_municipio"))
    day = parse_iso_day(F.col("data"))
    return rows.groupBy("root").agg(
        F.count_distinct("seq").alias("n_branches"),
        F.count_distinct(F.when(city != "", city)).alias("n_cities"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def branch_openings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Branches by the year they opened, from their current records."""
    current = current_branch_rows(raw(spark, folder, BRANCH_TABLE))
    return current.groupBy(F.year(parse_iso_or_br_day(F.col("data_inicio"))).alias("year")).agg(
        F.count(F.lit(1)).alias("n_branches"))


APPROX_RSD = 0.01


def approx_branch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct branches ever seen in each state (HyperLogLog++)."""
    rows = branch_keys(raw(spark, folder, BRANCH_TABLE)).where(F.col("root").isNotNull())
    return rows.groupBy(F.upper(F.trim("uf")).alias("state")).agg(
        F.approx_count_distinct(F.concat_ws("|", "root", F.coalesce("seq", F.lit(""))), APPROX_RSD).alias("n_branches"))


# Reference SQL (DuckDB, tables as views by name).  Per-table parts are generated
# from the raw column lists.
def _sql_day(table: str) -> str:
    if table in HEAD_OFFICE_TABLES:
        return "CAST(data AS DATE)"
    return "CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data AS DATE) END"


def _sql_filled(table: str, column: str) -> str:
    if column == "data" and table in HEAD_OFFICE_TABLES:
        return f"count({column})"
    return f"count(*) FILTER (WHERE coalesce(trim({column}, ' '), '') <> '')"


RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_sql_day(t)} AS day, count(*) AS n_rows FROM {t} GROUP BY 2" for t in RAW_TABLES
)

LATEST_SNAPSHOT_DATES_SQL = f"""
WITH daily AS ({RAW_ROW_COUNTS_SQL})
SELECT table_name, max(day) AS latest_day,
       arg_max(n_rows, day) FILTER (WHERE day IS NOT NULL) AS n_rows_latest,
       CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM daily GROUP BY table_name
"""

RAW_FILL_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, {_sql_filled(t, c)} AS n_filled, "
    f"count(*) - {_sql_filled(t, c)} AS n_empty, CAST(100.0 * {_sql_filled(t, c)} / count(*) AS DOUBLE) AS pct_filled FROM {t}"
    for t in RAW_TABLES for c in RAW_COLUMNS[t]
)

DUPLICATE_RECORD_STATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, cnpj, count(*) AS n_repeated_states, CAST(sum(n - 1) AS BIGINT) AS n_extra_rows FROM ("
    f"SELECT cnpj, count(*) AS n FROM {t} GROUP BY {', '.join(state_columns(t))} HAVING count(*) > 1) "
    f"GROUP BY cnpj"
    for t in RAW_TABLES
)

_SQL_ROOT = ("CASE WHEN regexp_full_match(trim(cnpj), '[0-9]{14}') THEN substr(trim(cnpj), 1, 8) "
             "WHEN regexp_full_match(trim(cnpj), '[0-9]{1,8}') THEN lpad(trim(cnpj), 8, '0') END")

HEAD_OFFICE_FEED_OVERLAP_SQL = f"""
WITH pairs AS (
  {' UNION '.join(f"SELECT {_SQL_ROOT} AS root, '{t}' AS t FROM {t}" for t in HEAD_OFFICE_TABLES)}
)
SELECT root, CAST(count(*) AS INTEGER) AS n_tables, list_sort(list(t)) AS tables
FROM pairs WHERE root IS NOT NULL GROUP BY root HAVING count(*) >= 2
"""

CEP_CITY_CONFLICTS_SQL = f"""
WITH pairs AS (
  {' UNION '.join(f"SELECT regexp_replace(cep, '[-. ]', '', 'g') AS postalcode, trim(municipio_ibge) AS city FROM {t}" for t in HEAD_OFFICE_TABLES)}
  UNION SELECT regexp_replace(cep, '[-. ]', '', 'g'), trim(cod_ibge_municipio) FROM agencias
)
SELECT postalcode, CAST(count(*) AS INTEGER) AS n_cities, list_sort(list(city)) AS city_codes
FROM pairs
WHERE regexp_full_match(postalcode, '[0-9]{{8}}') AND city IS NOT NULL AND city <> ''
GROUP BY postalcode HAVING count(*) >= 2
"""

_SQL_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
_SQL_BR = ("CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
           "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")

INVALID_DATES_SQL = f"""
SELECT 'info_cadastral_entidades' AS table_name, 'data' AS column_name, data AS value, count(*) AS n_rows
FROM info_cadastral_entidades WHERE {_SQL_ISO.format(c='data')} IS NULL GROUP BY data
UNION ALL
SELECT 'agencias', 'data', data, count(*) FROM agencias WHERE {_SQL_ISO.format(c='data')} IS NULL GROUP BY data
UNION ALL
SELECT 'agencias', 'data_inicio', data_inicio, count(*) FROM agencias
WHERE data_inicio IS NOT NULL
  AND coalesce({_SQL_ISO.format(c='data_inicio')}, {_SQL_BR.format(c='data_inicio')}) IS NULL
GROUP BY data_inicio
"""

_SQL_BRANCH_KEYS = (
    "CASE WHEN regexp_full_match(trim(cnpj), '[0-9]{1,8}') THEN lpad(trim(cnpj), 8, '0') END AS root, "
    "CASE WHEN regexp_full_match(trim(sequencial_cnpj), '[0-9]{1,4}') THEN lpad(trim(sequencial_cnpj), 4, '0') END AS seq"
)

BRANCHES_PER_INSTITUTION_SQL = f"""
WITH b AS (SELECT *, {_SQL_BRANCH_KEYS}, {_SQL_ISO.format(c='data')} AS day FROM agencias)
SELECT root, count(DISTINCT seq) AS n_branches,
       count(DISTINCT CASE WHEN trim(cod_ibge_municipio) <> '' THEN trim(cod_ibge_municipio) END) AS n_cities,
       min(day) AS first_day, max(day) AS last_day
FROM b WHERE root IS NOT NULL GROUP BY root
"""

_SQL_CURRENT_BRANCHES = f"""
WITH b AS (SELECT *, {_SQL_BRANCH_KEYS}, {_SQL_ISO.format(c='data')} AS _day FROM agencias),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root, seq ORDER BY _day DESC,
    {', '.join(f'{c} DESC NULLS LAST' for c in RAW_COLUMNS[BRANCH_TABLE])}) AS rn
  FROM b WHERE root IS NOT NULL AND _day IS NOT NULL
),
cur AS (SELECT * FROM ranked WHERE rn = 1)
"""

BRANCH_NETWORK_BY_STATE_SQL = _SQL_CURRENT_BRANCHES + """
SELECT root, upper(trim(uf)) AS state, count(*) AS n_branches FROM cur GROUP BY 1, 2
"""

BRANCH_OPENINGS_BY_YEAR_SQL = _SQL_CURRENT_BRANCHES + f"""
SELECT CAST(year(coalesce({_SQL_ISO.format(c='data_inicio')}, {_SQL_BR.format(c='data_inicio')})) AS INTEGER) AS year,
       count(*) AS n_branches
FROM cur GROUP BY 1
"""

BRANCH_CHECK_DIGIT_ERRORS_SQL = f"""
WITH b AS (SELECT {_SQL_BRANCH_KEYS}, trim(digitos_verificadores_cnpj) AS stored_digits FROM agencias),
c AS (SELECT root, seq, stored_digits, count(*) AS n_rows FROM b
      WHERE root IS NOT NULL AND seq IS NOT NULL GROUP BY ALL)
SELECT root, seq AS sequencial, stored_digits, expected, n_rows FROM (
  SELECT *, {check_digits_sql('(root || seq)')} AS expected FROM c
) WHERE stored_digits IS DISTINCT FROM expected
"""
