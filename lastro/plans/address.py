"""Address dimension: cleaning head-office and branch addresses into type-2 versions.

The head-office feeds (banks, credit unions, finance companies, consortium
managers) are stacked, their free-text street lines parsed into street, house
number and complement, and each institution's address history is kept as
versions valid from one day to the day before the next change.  Branches join
the same dimension under their own key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions import address as A
from lastro.functions.dates import parse_iso_day
from lastro.functions.ids import cnpj_root
from lastro.functions.keys import surrogate_id
from lastro.functions.text import FOLD_FROM, FOLD_MARKS, FOLD_MULTI, FOLD_TO, blank_to_null, fold_upper
from lastro.operators.history import build_versions, open_versions, versions_as_of
from lastro.schemas import (
    ADDRESS_ATTRS, ADDRESS_DIM_COLUMNS, ADDRESS_KEY, BRANCH_TABLE, HEAD_OFFICE_TABLES,
)
from lastro.sources.tables import read_table

HEAD_OFFICE = "SEDE"
BRANCH = "AGENCIA"

_ADDRESS_INPUT = ["cnpj", "data", "endereco", "complemento", "bairro", "cep", "municipio", "uf"]


def head_office_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The four head-office tables stacked by name, tagged with their table in ``source``."""
    return stack_head_offices({t: read_table(spark, folder, t) for t in HEAD_OFFICE_TABLES})


def stack_head_offices(tables: dict[str, DataFrame]) -> DataFrame:
    """Head-office tables, given by name, as one frame of the columns that addresses need."""
    return reduce(DataFrame.unionByName, [rows.select(F.lit(t).alias("source"), *_ADDRESS_INPUT) for t, rows in tables.items()])


def parse_address(df: DataFrame, line: str = "endereco", complement: str = "complemento") -> DataFrame:
    """Add ``_rule``, ``street``, ``number`` and ``complement`` parsed from a street line.

    Stages are separate projections with named intermediates, so each regular
    expression runs once per row.
    """
    staged = df.withColumn("_line", A.expand_street_type(F.col(line)))
    staged = staged.withColumn("_rule", A.house_number_rule(F.col("_line")))
    staged = staged.withColumn("_number_text", A.number_text(F.col("_line"), F.col("_rule")))
    staged = staged.withColumn(
        "_before", A.text_before_number(F.col("_line"), F.col("_rule"), F.col("_number_text"))
    )
    return staged.withColumns({
        "street": A.clean_street(A.street_part(F.col("_line"), F.col("_number_text"), F.col("_before"))),
        "number": A.number_to_int(F.col("_number_text")),
        "complement": fold_upper(
            A.complement_merge(A.tail_part(F.col("_line"), F.col("_number_text"), F.col("_before")),
                               F.col(complement))
        ),
    }).drop("_line", "_number_text", "_before")


def clean_location(df: DataFrame) -> DataFrame:
    """Add folded ``city``/``state``, the untouched ``neighborhood`` and the hyphen-free
    ``postalcode``."""
    return df.withColumns({
        "neighborhood": F.col("bairro"),
        "city": fold_upper(F.col("municipio")),
        "state": fold_upper(F.col("uf")),
        "postalcode": blank_to_null(F.translate(F.col("cep"), "-", "")),
    })


def clean_head_office_addresses(rows: DataFrame, keep_rule: bool = False) -> DataFrame:
    """Cleaned head-office address rows: one per input row, repeats kept."""
    out = clean_location(parse_address(rows.withColumn("cnpj", cnpj_root(F.col("cnpj")))))
    cols = ["source", "cnpj", "data", "street", "number", "complement", "neighborhood",
            "city", "state", "postalcode"]
    return out.select(*cols, *(["_rule"] if keep_rule else []))


def address_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Every head-office address row parsed and standardised."""
    return clean_head_office_addresses(head_office_rows(spark, folder))


def head_office_observations(cleaned: DataFrame) -> DataFrame:
    """Cleaned head-office rows as dimension observations (key, day, load time, attributes)."""
    return cleaned.where(F.col("cnpj").isNotNull()).select(
        "cnpj",
        F.lit(HEAD_OFFICE).alias("address_type"),
        F.lit(None).cast("string").alias("branch_code"),
        F.to_date("data").alias("day"),
        F.col("data").alias("ts"),
        *ADDRESS_ATTRS,
    )


def branch_observations(branches: DataFrame) -> DataFrame:
    """Branch rows as dimension observations keyed by (root, 'AGENCIA', branch code).

    The branch feed's own ``numero`` wins when it is plain digits that fit an int;
    otherwise the number comes from the street line.
    """
    parsed = clean_location(parse_address(branches.withColumn("cnpj", cnpj_root(F.col("cnpj")))))
    own_number = F.trim(F.col("numero"))
    own_int = F.when(own_number.rlike("^[0-9]+$"), own_number.try_cast("int"))
    number = F.coalesce(own_int, F.col("number"))
    return parsed.where(F.col("cnpj").isNotNull()).select(
        "cnpj",
        F.lit(BRANCH).alias("address_type"),
        blank_to_null(F.trim(F.col("cod_comp"))).alias("branch_code"),
        parse_iso_day(F.col("data")).alias("day"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        "street",
        number.alias("number"),
        *[a for a in ADDRESS_ATTRS if a not in ("street", "number")],
    ).select("cnpj", "address_type", "branch_code", "day", "ts", *ADDRESS_ATTRS)


def address_dimension(observations: DataFrame) -> DataFrame:
    """Type-2 address versions from observations; one row per version."""
    versions = build_versions(observations, ADDRESS_KEY, "day", ADDRESS_ATTRS, ts_col="ts")
    return versions.select(*ADDRESS_DIM_COLUMNS)


def head_office_dimension(cleaned: DataFrame) -> DataFrame:
    """Head-office address versions from cleaned rows."""
    return address_dimension(head_office_observations(cleaned))


def dim_address_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """The full head-office address dimension, rebuilt from every stored row."""
    return head_office_dimension(address_clean(spark, folder))


def dim_address_with_branches(spark: SparkSession, folder: str) -> DataFrame:
    """One address dimension for head offices and branches."""
    heads = head_office_observations(address_clean(spark, folder))
    branches = branch_observations(read_table(spark, folder, BRANCH_TABLE))
    return address_dimension(heads.unionByName(branches))


def current_head_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Where each institution's head office is now, and since when."""
    return open_versions(dim_address_first_load(spark, folder)).select(
        "cnpj", F.col("registration_date").alias("since"),
        "street", "number", "complement", "neighborhood", "city", "state", "postalcode",
    )


DEFAULT_AS_OF = dt.date(2022, 12, 31)


def address_as_of(spark: SparkSession, folder: str, day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Head-office address of each institution as it stood on ``day``."""
    return versions_as_of(dim_address_first_load(spark, folder), day).select(
        "cnpj", "registration_date", "date_end",
        "street", "number", "complement", "neighborhood", "city", "state", "postalcode",
    )


def with_address_ids(dim: DataFrame) -> DataFrame:
    """Add the 60-bit surrogate ``id`` of each address version."""
    return dim.withColumn(
        "id",
        surrogate_id(F.col("cnpj"), F.col("address_type"), F.coalesce(F.col("branch_code"), F.lit("")),
                     F.date_format("registration_date", "yyyy-MM-dd")),
    )


def address_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stable surrogate ids of every head-office and branch address version."""
    return with_address_ids(dim_address_with_branches(spark, folder)).select(
        "id", "cnpj", "address_type", "branch_code", "registration_date"
    )


def house_number_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of head-office rows with a house number, per source table."""
    counts = address_clean(spark, folder).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("number").alias("n_with_number"),
    )
    return counts.select(
        "source", "n_rows", "n_with_number",
        (F.col("n_rows") - F.col("n_with_number")).alias("n_without"),
        (F.lit(100.0) * F.col("n_with_number") / F.col("n_rows")).alias("pct_with_number"),
    )


def postal_code_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Head-office rows whose cleaned postal code holds a non-alphanumeric character."""
    rows = head_office_rows(spark, folder)
    cleaned = rows.select(
        "source", F.col("cnpj").alias("cnpj_raw"), "data", "cep",
        blank_to_null(F.translate(F.col("cep"), "-", "")).alias("postalcode"),
    )
    return cleaned.where(F.col("postalcode").rlike("[^A-Za-z0-9]"))


def house_number_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each house-number rule decides, and finds, the number, per source."""
    cleaned = clean_head_office_addresses(head_office_rows(spark, folder), keep_rule=True)
    return cleaned.groupBy("source", F.col("_rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("number").alias("n_with_number")
    )


def address_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, first and last start and distinct cities of each institution's address."""
    return dim_address_first_load(spark, folder).groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("registration_date").alias("first_registration_date"),
        F.max("registration_date").alias("last_registration_date"),
        F.count_distinct("city").alias("n_cities"),
    )


# Check SQL (DuckDB, tables as views by name) for the house-number reports.
def _sql_expanded() -> str:
    out = "endereco"
    for pattern, replacement in A.STREET_PREFIXES:
        out = f"regexp_replace({out}, '{pattern}', '{replacement}')"
    return out


_SQL_RULE = f"""CASE
  WHEN coalesce(trim(line), '') = '' THEN 'no_address'
  WHEN line LIKE '%BR %' OR line LIKE '%BR/%' OR line LIKE '%RODOVIA%'
       OR regexp_matches(line, '^({"|".join(A.STREET_TYPES)}) [0-9]')
       OR (line LIKE '%QUADRA%' AND line NOT LIKE '%LOTE%') OR regexp_matches(line, '[0-9]-[0-9]') THEN 'no_number'
  WHEN line LIKE '%QUADRA%' AND line LIKE '%LOTE%' THEN 'quadra_lote'
  WHEN line LIKE '%N %' OR line LIKE '%N.' OR line LIKE '%Nº' THEN 'n_marker'
  ELSE 'first_digits' END"""

_SQL_NUMBER = """CASE rule
  WHEN 'quadra_lote' THEN regexp_extract(line, '(?s).LOTE ([0-9]+)', 1)
  WHEN 'n_marker' THEN regexp_extract(line, 'N[ .º]?([0-9]+)', 1)
  WHEN 'first_digits' THEN regexp_extract(line, '([0-9]+(?:\\.[0-9]+)?)', 1) END"""

_SQL_HEAD_LINES = " UNION ALL ".join(f"SELECT '{t}' AS source, endereco FROM {t}" for t in HEAD_OFFICE_TABLES)

_SQL_NUMBERED = f"""
WITH l AS (SELECT source, {_sql_expanded()} AS line FROM ({_SQL_HEAD_LINES})),
r AS (SELECT source, line, {_SQL_RULE} AS rule FROM l),
n AS (SELECT source, rule, TRY_CAST(replace(nullif({_SQL_NUMBER}, ''), '.', '') AS INTEGER) AS number FROM r)
"""

HOUSE_NUMBER_RULE_COUNTS_SQL = _SQL_NUMBERED + """
SELECT source, rule, count(*) AS n_rows, count(number) AS n_with_number FROM n GROUP BY source, rule
"""

HOUSE_NUMBER_FILL_RATE_SQL = _SQL_NUMBERED + """
SELECT source, count(*) AS n_rows, count(number) AS n_with_number, count(*) - count(number) AS n_without,
       CAST(100.0 * count(number) / count(*) AS DOUBLE) AS pct_with_number
FROM n GROUP BY source
"""


def _sql_fold_upper(expr: str) -> str:
    """Accent folding and upper-casing as DuckDB SQL, from the same character map."""
    out = f"translate({expr}, '{FOLD_FROM}{FOLD_MARKS}', '{FOLD_TO}')"
    for ch, target in FOLD_MULTI.items():
        out = f"replace({out}, '{ch}', '{target}')"
    return f"nullif(upper({out}), '')"


_SQL_BEFORE = """CASE rule
  WHEN 'quadra_lote' THEN regexp_extract(line, '(?s)^(.+?LOTE )[0-9]+', 1)
  WHEN 'n_marker' THEN regexp_extract(line, '(?s)^(.*?N[ .º]?)[0-9]+', 1)
  WHEN 'first_digits' THEN regexp_extract(line, '(?s)^(.*?)[0-9]+', 1) END"""

_SQL_HEAD_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS source, cnpj, data, endereco, complemento, bairro, cep, municipio, uf FROM {t}"
    for t in HEAD_OFFICE_TABLES)

def sql_address_clean(rows_sql: str, extra: str = "") -> str:
    """The address-cleaning steps as DuckDB SQL over any rows with the address columns;
    ``extra`` lists further columns to carry through (with a leading comma)."""
    return f"""
WITH l AS (SELECT *, {_sql_expanded()} AS line FROM ({rows_sql})),
r AS (SELECT *, {_SQL_RULE} AS rule FROM l),
n AS (SELECT *, nullif({_SQL_NUMBER}, '') AS number_text FROM r),
b AS (SELECT *, CASE WHEN number_text IS NOT NULL THEN {_SQL_BEFORE} END AS before FROM n),
p AS (
  SELECT *,
    trim(regexp_replace(trim(CASE WHEN number_text IS NOT NULL THEN before ELSE line END),
                        '(?:[^\\p{{L}}\\p{{M}}\\p{{Nd}}_\\s]|[ºª])$', '')) AS street_raw,
    nullif(regexp_replace(CASE WHEN number_text IS NOT NULL
                               THEN substr(line, length(before) + length(number_text) + 1) END,
                          '^(?:[^\\p{{L}}\\p{{M}}\\p{{Nd}}]|[ºª])+', ''), '') AS tail
  FROM b
)
SELECT source,
  CASE WHEN regexp_full_match(trim(cnpj), '[0-9]{{14}}') THEN substr(trim(cnpj), 1, 8)
       WHEN regexp_full_match(trim(cnpj), '[0-9]{{1,8}}') THEN lpad(trim(cnpj), 8, '0') END AS cnpj,
  data,
  {_sql_fold_upper('street_raw')} AS street,
  TRY_CAST(replace(number_text, '.', '') AS INTEGER) AS number,
  {_sql_fold_upper("nullif(concat_ws(' - ', tail, nullif(complemento, '')), '')")} AS complement,
  bairro AS neighborhood,
  {_sql_fold_upper('municipio')} AS city,
  {_sql_fold_upper('uf')} AS state,
  nullif(replace(cep, '-', ''), '') AS postalcode{extra}
FROM p
"""


ADDRESS_CLEAN_SQL = sql_address_clean(_SQL_HEAD_ROWS)

POSTAL_CODE_VIOLATIONS_SQL = f"""
SELECT source, cnpj AS cnpj_raw, data, cep, postalcode FROM (
  SELECT source, cnpj, data, cep, nullif(replace(cep, '-', ''), '') AS postalcode FROM ({_SQL_HEAD_ROWS})
) WHERE regexp_matches(postalcode, '[^A-Za-z0-9]')
"""

_SQL_ATTRS = ", ".join(ADDRESS_ATTRS)
_SQL_ATTRS_DESC = ", ".join(f"{a} DESC NULLS LAST" for a in ADDRESS_ATTRS)

def sql_head_office_dimension(where: str = "TRUE") -> str:
    """Head-office versions as DuckDB SQL over the cleaned rows whose ``data`` satisfies ``where``."""
    return f"""
WITH c AS ({ADDRESS_CLEAN_SQL}),
o AS (SELECT cnpj, CAST(data AS DATE) AS day, data, {_SQL_ATTRS} FROM c WHERE cnpj IS NOT NULL AND ({where})),
best AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj, day ORDER BY data DESC, {_SQL_ATTRS_DESC}) AS rn FROM o
),
s AS (SELECT * EXCLUDE (rn) FROM best WHERE rn = 1),
chg AS (
  SELECT *, lag(row({_SQL_ATTRS})) OVER (PARTITION BY cnpj ORDER BY day) AS prev FROM s
),
kept AS (SELECT * FROM chg WHERE prev IS NULL OR prev IS DISTINCT FROM row({_SQL_ATTRS}))
SELECT cnpj, 'SEDE' AS address_type, day AS registration_date,
  CAST(lead(day) OVER (PARTITION BY cnpj ORDER BY day) - INTERVAL 1 DAY AS DATE) AS date_end,
  {_SQL_ATTRS}, CAST(NULL AS VARCHAR) AS branch_code
FROM kept
"""


DIM_ADDRESS_FIRST_LOAD_SQL = sql_head_office_dimension()

CURRENT_HEAD_OFFICES_SQL = f"""
SELECT cnpj, registration_date AS since, {_SQL_ATTRS}
FROM ({DIM_ADDRESS_FIRST_LOAD_SQL}) WHERE date_end IS NULL
"""

ADDRESS_AS_OF_SQL = f"""
SELECT cnpj, registration_date, date_end, {_SQL_ATTRS}
FROM ({DIM_ADDRESS_FIRST_LOAD_SQL})
WHERE registration_date <= DATE '{DEFAULT_AS_OF}' AND (date_end IS NULL OR date_end >= DATE '{DEFAULT_AS_OF}')
"""

ADDRESS_CHANGE_COUNTS_SQL = f"""
SELECT cnpj, count(*) AS n_versions, min(registration_date) AS first_registration_date,
  max(registration_date) AS last_registration_date, count(DISTINCT city) AS n_cities
FROM ({DIM_ADDRESS_FIRST_LOAD_SQL}) GROUP BY cnpj
"""


_SQL_BRANCH_ROWS = ("SELECT 'agencias' AS source, cnpj, data, endereco, complemento, bairro, cep, municipio, uf, "
                    "numero, cod_comp FROM agencias")

def sql_address_dimension(include_heads: bool = True, branch_where: str = "TRUE") -> str:
    """Head-office and branch versions as DuckDB SQL; ``branch_where`` filters the branch rows."""
    heads = f"""
  SELECT cnpj, 'SEDE' AS address_type, CAST(NULL AS VARCHAR) AS branch_code, CAST(data AS DATE) AS day,
         data AS ts, {_SQL_ATTRS}
  FROM ({ADDRESS_CLEAN_SQL}) WHERE cnpj IS NOT NULL
  UNION ALL""" if include_heads else ""
    rows = f"SELECT * FROM ({_SQL_BRANCH_ROWS}) WHERE {branch_where}"
    return f"""
WITH b AS ({sql_address_clean(rows, ", numero, cod_comp")}),
o AS ({heads}
  SELECT cnpj, 'AGENCIA' AS address_type, nullif(trim(cod_comp), '') AS branch_code,
         CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(data AS DATE) END AS day,
         CAST(NULL AS TIMESTAMP) AS ts, street,
         coalesce(CASE WHEN regexp_full_match(trim(numero), '[0-9]+') THEN TRY_CAST(trim(numero) AS INTEGER) END,
                  number) AS number,
         complement, neighborhood, city, state, postalcode
  FROM b WHERE cnpj IS NOT NULL
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj, address_type, branch_code, day
                               ORDER BY ts DESC NULLS LAST, {_SQL_ATTRS_DESC}) AS rn
  FROM o WHERE day IS NOT NULL
),
s AS (SELECT * EXCLUDE (rn) FROM best WHERE rn = 1),
chg AS (SELECT *, lag(row({_SQL_ATTRS})) OVER (PARTITION BY cnpj, address_type, branch_code ORDER BY day) AS prev FROM s),
kept AS (SELECT * FROM chg WHERE prev IS NULL OR prev IS DISTINCT FROM row({_SQL_ATTRS}))
SELECT cnpj, address_type, day AS registration_date,
  CAST(lead(day) OVER (PARTITION BY cnpj, address_type, branch_code ORDER BY day) - INTERVAL 1 DAY AS DATE) AS date_end,
  {_SQL_ATTRS}, branch_code
FROM kept
"""


DIM_ADDRESS_WITH_BRANCHES_SQL = sql_address_dimension()

ADDRESS_SURROGATE_KEYS_SQL = f"""
SELECT ('0x' || substr(md5(cnpj || '|' || address_type || '|' || coalesce(branch_code, '') || '|'
        || strftime(registration_date, '%Y-%m-%d')), 1, 15))::BIGINT AS id,
  cnpj, address_type, branch_code, registration_date
FROM ({DIM_ADDRESS_WITH_BRANCHES_SQL})
"""

BRANCH_ADDRESS_STREAM_SQL = f"""
SELECT * FROM ({DIM_ADDRESS_WITH_BRANCHES_SQL}) WHERE address_type = 'AGENCIA'
"""

