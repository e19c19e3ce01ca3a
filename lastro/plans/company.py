"""Company dimension and registry reports from the supervised-entity registry.

The registry stores one row per observed state of each entity.  Names are
normalised, the 14-digit head-office tax ID is completed from the root, and the
history is kept as type-2 versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_day, parse_period
from lastro.functions.ids import check_digits_sql, cnpj_complete, padded_root
from lastro.functions.keys import surrogate_id
from lastro.functions.text import FOLD_FROM, FOLD_MARKS, FOLD_MULTI, FOLD_TO, is_blank, normalize_text
from lastro.operators.history import build_versions, open_versions, read_load_mark
from lastro.schemas import COMPANY_ATTRS, COMPANY_DIM_COLUMNS, LOAD_LOG_TABLE, RAW_COLUMNS, REGISTRY_TABLE, STATEMENT_TABLE
from lastro.sources.tables import read_table

PUBLIC = "EMPRESA PUBLICA"
PRIVATE = "EMPRESA PRIVADA"

# Source column of each company attribute.
_ATTRIBUTE_SOURCES = {
    "entity_type": "nome_tipo_entidade",
    "legal_status": "descricao_situacao",
    "registration_name": "nome_entidade",
    "company_name": "nome_fantasia",
    "company_type": "descricao_natureza_juridica",
}


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY_TABLE)


def valid_registry_rows(rows: DataFrame) -> DataFrame:
    """Registry rows with a ``yyyy-MM-dd`` day and a 1-to-8-digit root, with ``day`` and
    the padded ``root`` added."""
    return (
        rows.withColumn("day", parse_iso_day(F.col("data")))
        .withColumn("root", padded_root(F.col("cnpj_raiz")))
        .where(F.col("day").isNotNull() & F.col("root").isNotNull())
    )


def company_observations(rows: DataFrame) -> DataFrame:
    """Valid registry rows as normalised company observations (cnpj, day, attributes)."""
    valid = valid_registry_rows(rows)
    attrs = {name: normalize_text(F.col(src)) for name, src in _ATTRIBUTE_SOURCES.items()}
    attrs["control_type"] = F.when(F.trim(F.col("empresa_publica")) == "1", F.lit(PUBLIC)).otherwise(F.lit(PRIVATE))
    return valid.select(
        cnpj_complete(F.col("root")).alias("cnpj"), "day", *[attrs[a].alias(a) for a in COMPANY_ATTRS]
    )


def company_dimension(observations: DataFrame) -> DataFrame:
    """Type-2 company versions from observations."""
    return build_versions(observations, ["cnpj"], "day", COMPANY_ATTRS).select(*COMPANY_DIM_COLUMNS)


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """The company dimension built from the whole registry."""
    return company_dimension(company_observations(registry(spark, folder)))


def with_company_ids(dim: DataFrame) -> DataFrame:
    """Add the 60-bit surrogate ``id`` of each company version (cnpj and start day)."""
    return dim.withColumn(
        "id", surrogate_id(F.col("cnpj"), F.date_format("registration_date", "yyyy-MM-dd"))
    )


# Registry and statement sides of the reconciliation, and their classes.
RECONCILE_CLASSES = ["both", "statement_only", "registry_only", "unclassified"]


def reconcile(registry_rows: DataFrame, statements: DataFrame) -> DataFrame:
    """Count institution-months present in the registry, the statements, or both.

    Each side is reduced to one row per (root, year, month) with a flag telling
    whether any of its rows carries a name; the two sides are then aligned with a
    full outer join.  Keys with no name on any side are 'unclassified', so the
    four counts add up to the number of distinct keys.
    """
    reg = (
        valid_registry_rows(registry_rows)
        .groupBy("root", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.max(~is_blank(F.col("nome_entidade"))).alias("reg_named"))
    )
    stm = (
        statements.withColumn("period", parse_period(F.col("data")))
        .withColumn("root", padded_root(F.col("codigo")))
        .where(F.col("period").isNotNull() & F.col("root").isNotNull())
        .groupBy("root", F.year("period").alias("year"), F.month("period").alias("month"))
        .agg(F.max(~is_blank(F.col("instituicao"))).alias("stm_named"))
    )
    joined = reg.join(stm, ["root", "year", "month"], "full_outer")
    reg_named = F.coalesce(F.col("reg_named"), F.lit(False))
    stm_named = F.coalesce(F.col("stm_named"), F.lit(False))
    labelled = joined.select(
        F.when(reg_named & stm_named, "both")
        .when(stm_named, "statement_only")
        .when(reg_named, "registry_only")
        .otherwise("unclassified").alias("class")
    )
    counts = labelled.groupBy("class").agg(F.count(F.lit(1)).alias("n_keys"))
    spark = registry_rows.sparkSession
    classes = spark.createDataFrame([(c,) for c in RECONCILE_CLASSES], "class string")
    return classes.join(counts, "class", "left").select(
        "class", F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys")
    )


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Institution-months by presence in the registry and in the income statements."""
    return reconcile(registry(spark, folder), read_table(spark, folder, STATEMENT_TABLE))


def registry_cnpj_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows whose stored tax ID differs from the ID computed from their root."""
    rows = registry(spark, folder)
    expected = cnpj_complete(padded_root(F.col("cnpj_raiz")))
    return (
        rows.select("data", "cnpj_raiz", "cnpj", expected.alias("expected_cnpj"))
        .where(F.col("expected_cnpj").isNotNull() & F.col("cnpj").isNotNull())
        .where(F.trim(F.col("cnpj")) != F.col("expected_cnpj"))
    )


def registry_root_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Roots paired with more than one full tax ID in the registry."""
    rows = registry(spark, folder)
    pairs = (
        rows.select(padded_root(F.col("cnpj_raiz")).alias("root"), F.trim(F.col("cnpj")).alias("id"))
        .where(F.col("root").isNotNull() & F.col("id").isNotNull() & (F.col("id") != ""))
        .distinct()
    )
    return (
        pairs.groupBy("root")
        .agg(F.count(F.lit(1)).cast("int").alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


OLDEST_ROWS = 50


def oldest_registry_rows(spark: SparkSession, folder: str, k: int = OLDEST_ROWS) -> DataFrame:
    """The ``k`` oldest registry rows, ranked; ties broken by every column in order."""
    cols = RAW_COLUMNS[REGISTRY_TABLE]
    rows = registry(spark, folder).withColumn("_day", parse_iso_day(F.col("data"))).where(F.col("_day").isNotNull())
    order = [F.col("_day").asc(), *[F.col(c).asc_nulls_first() for c in cols]]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240630


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed, the row's values and the number of the copy among equal
    rows, so it is the same on every run and for every way the table is stored.
    """
    buckets = 1 << 30
    copies = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.to_json(F.struct(*rows.columns)), "_copy"), F.lit(buckets))
    return numbered.where(draw < F.lit(int(fraction * buckets))).select(*rows.columns)


def registry_sample(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible random sample of registry rows, without replacement."""
    return sample_rows(registry(spark, folder).select(*RAW_COLUMNS[REGISTRY_TABLE]), fraction, seed)


def registry_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Supervised entities by entity type and current legal status."""
    current = open_versions(dim_company(spark, folder))
    return current.groupBy("entity_type", "legal_status").agg(F.count_distinct("cnpj").alias("n_entities"))


def daily_changes(dim: DataFrame) -> DataFrame:
    """Per start day: versions that are the first of their cnpj, and the others."""
    first = F.min("registration_date").over(Window.partitionBy("cnpj"))
    flagged = dim.select("registration_date", (F.col("registration_date") == first).alias("is_first"))
    return flagged.groupBy(F.col("registration_date").alias("day")).agg(
        F.count_if(F.col("is_first")).alias("n_new"),
        F.count_if(~F.col("is_first")).alias("n_changed"),
    )


def registry_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many entities first appeared, and how many changed, on each day."""
    return daily_changes(dim_company(spark, folder))


def entity_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, version count and current legal status of each entity."""
    obs = company_observations(registry(spark, folder))
    sightings = obs.groupBy("cnpj").agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"))
    dim = company_dimension(obs)
    versions = dim.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max_by("legal_status", F.col("registration_date")).alias("legal_status"),
    )
    return sightings.join(versions, "cnpj", "inner").select(
        "cnpj", "first_seen", "last_seen", "n_versions", "legal_status"
    )


def change_status(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Status of each batch (cnpj, day) against the current open version of its cnpj."""
    cur = current.select("cnpj", F.struct(*COMPANY_ATTRS).alias("_cur"))
    b = batch.select("cnpj", "day", F.struct(*COMPANY_ATTRS).alias("_new"))
    joined = b.join(cur, "cnpj", "left")
    status = (
        F.when(F.col("_cur").isNull(), "new")
        .when(F.col("_cur").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("changed")
    )
    return joined.select("cnpj", "day", status.alias("status"))


def one_per_day(observations: DataFrame) -> DataFrame:
    """One observation per (cnpj, day): the greatest attribute tuple."""
    best = observations.groupBy("cnpj", "day").agg(F.max(F.struct(*COMPANY_ATTRS)).alias("_a"))
    return best.select("cnpj", "day", *[F.col(f"_a.{a}").alias(a) for a in COMPANY_ATTRS])


def hash_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Mark registry records loaded since the last company load as new, changed or unchanged."""
    mark = read_load_mark(read_table(spark, folder, LOAD_LOG_TABLE), "dim_empresa", "registro")
    obs = company_observations(registry(spark, folder))
    if mark is None:
        prior = obs.limit(0)
        batch = obs
    else:
        prior = obs.where(F.col("day") < F.lit(mark))
        batch = obs.where(F.col("day") >= F.lit(mark))
    current = open_versions(company_dimension(prior))
    return change_status(current, one_per_day(batch))


def statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT_TABLE)


# Reference SQL (DuckDB, tables as views by name).
_SQL_REG_DAY = ("CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data AS DATE) END")
_SQL_REG_ROOT = ("CASE WHEN regexp_full_match(trim(cnpj_raiz), '[0-9]{1,8}') THEN lpad(trim(cnpj_raiz), 8, '0') END")

RECONCILE_SOURCES_SQL = f"""
WITH reg AS (
  SELECT root, year(d) AS y, month(d) AS m, bool_or(coalesce(trim(nome_entidade), '') <> '') AS named
  FROM (SELECT *, {_SQL_REG_DAY} AS d, {_SQL_REG_ROOT} AS root FROM info_cadastral_entidades)
  WHERE d IS NOT NULL AND root IS NOT NULL GROUP BY 1, 2, 3
),
stm AS (
  SELECT root, year(d) AS y, month(d) AS m, bool_or(coalesce(trim(instituicao), '') <> '') AS named
  FROM (SELECT *,
          CASE WHEN regexp_full_match(data, '[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime('01/' || data, '%d/%m/%Y') AS DATE) END AS d,
          CASE WHEN regexp_full_match(trim(codigo), '[0-9]{{1,8}}') THEN lpad(trim(codigo), 8, '0') END AS root
        FROM demonstracao_resultado)
  WHERE d IS NOT NULL AND root IS NOT NULL GROUP BY 1, 2, 3
),
labelled AS (
  SELECT CASE WHEN coalesce(r.named, false) AND coalesce(s.named, false) THEN 'both'
              WHEN coalesce(s.named, false) THEN 'statement_only'
              WHEN coalesce(r.named, false) THEN 'registry_only'
              ELSE 'unclassified' END AS class
  FROM reg r FULL OUTER JOIN stm s ON r.root = s.root AND r.y = s.y AND r.m = s.m
),
classes AS (SELECT unnest(['both', 'statement_only', 'registry_only', 'unclassified']) AS class)
SELECT c.class, CAST(count(l.class) AS BIGINT) AS n_keys
FROM classes c LEFT JOIN labelled l ON l.class = c.class GROUP BY c.class
"""

REGISTRY_ROOT_CONFLICTS_SQL = f"""
SELECT root, CAST(count(*) AS INTEGER) AS n_ids, list_sort(list(id)) AS ids FROM (
  SELECT DISTINCT {_SQL_REG_ROOT} AS root, trim(cnpj) AS id FROM info_cadastral_entidades
) WHERE root IS NOT NULL AND id IS NOT NULL AND id <> '' GROUP BY root HAVING count(*) >= 2
"""

OLDEST_REGISTRY_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d, {', '.join(f'{c} ASC NULLS FIRST' for c in RAW_COLUMNS[REGISTRY_TABLE])}) AS INTEGER) AS rank,
  {', '.join(RAW_COLUMNS[REGISTRY_TABLE])}
FROM (SELECT *, {_SQL_REG_DAY} AS d FROM info_cadastral_entidades) WHERE d IS NOT NULL
ORDER BY rank LIMIT 50
"""

_SQL_EXPECTED = (f"CASE WHEN {_SQL_REG_ROOT} IS NOT NULL THEN {_SQL_REG_ROOT} || '0001' || "
                 f"{check_digits_sql(f'({_SQL_REG_ROOT} || {chr(39)}0001{chr(39)})')} END")

REGISTRY_CNPJ_MISMATCH_SQL = f"""
SELECT data, cnpj_raiz, cnpj, expected_cnpj FROM (
  SELECT data, cnpj_raiz, cnpj, {_SQL_EXPECTED} AS expected_cnpj FROM info_cadastral_entidades
) WHERE expected_cnpj IS NOT NULL AND cnpj IS NOT NULL AND trim(cnpj) <> expected_cnpj
"""


def _sql_normalize(expr: str) -> str:
    out = f"translate({expr}, '{FOLD_FROM}{FOLD_MARKS}', '{FOLD_TO}')"
    for ch, target in FOLD_MULTI.items():
        out = f"replace({out}, '{ch}', '{target}')"
    return f"nullif(upper(trim({out})), '')"


_SQL_COMPANY_OBS = f"""
SELECT {_SQL_EXPECTED} AS cnpj, {_SQL_REG_DAY} AS day,
  {_sql_normalize('nome_tipo_entidade')} AS entity_type,
  CASE WHEN trim(empresa_publica) = '1' THEN '{PUBLIC}' ELSE '{PRIVATE}' END AS control_type,
  {_sql_normalize('descricao_situacao')} AS legal_status,
  {_sql_normalize('nome_entidade')} AS registration_name,
  {_sql_normalize('nome_fantasia')} AS company_name,
  {_sql_normalize('descricao_natureza_juridica')} AS company_type
FROM info_cadastral_entidades
WHERE {_SQL_REG_DAY} IS NOT NULL AND {_SQL_REG_ROOT} IS NOT NULL
"""

_SQL_COMPANY_ATTRS = ", ".join(COMPANY_ATTRS)

def _sql_company_dimension(where: str = "TRUE") -> str:
    """Company versions over the observations whose ``day`` satisfies ``where``."""
    return f"""
WITH o AS (SELECT * FROM ({_SQL_COMPANY_OBS}) WHERE {where}),
best AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj, day ORDER BY {', '.join(f'{a} DESC NULLS LAST' for a in COMPANY_ATTRS)}) AS rn
  FROM o
),
s AS (SELECT * EXCLUDE (rn) FROM best WHERE rn = 1),
chg AS (SELECT *, lag(row({_SQL_COMPANY_ATTRS})) OVER (PARTITION BY cnpj ORDER BY day) AS prev FROM s),
kept AS (SELECT * FROM chg WHERE prev IS NULL OR prev IS DISTINCT FROM row({_SQL_COMPANY_ATTRS}))
SELECT cnpj, entity_type, control_type, legal_status, day AS registration_date, registration_name,
  company_name, company_type, CAST(lead(day) OVER (PARTITION BY cnpj ORDER BY day) - INTERVAL 1 DAY AS DATE) AS date_end
FROM kept
"""


DIM_COMPANY_SQL = _sql_company_dimension()

REGISTRY_STATUS_COUNTS_SQL = f"""
SELECT entity_type, legal_status, count(DISTINCT cnpj) AS n_entities
FROM ({DIM_COMPANY_SQL}) WHERE date_end IS NULL GROUP BY entity_type, legal_status
"""

REGISTRY_DAILY_CHANGES_SQL = f"""
SELECT registration_date AS day, count(*) FILTER (WHERE is_first) AS n_new, count(*) FILTER (WHERE NOT is_first) AS n_changed
FROM (SELECT registration_date,
             registration_date = min(registration_date) OVER (PARTITION BY cnpj) AS is_first
      FROM ({DIM_COMPANY_SQL}))
GROUP BY registration_date
"""

ENTITY_LIFECYCLE_SQL = f"""
WITH o AS ({_SQL_COMPANY_OBS}), d AS ({DIM_COMPANY_SQL})
SELECT s.cnpj, s.first_seen, s.last_seen, c.n_versions, v.legal_status FROM
  (SELECT cnpj, min(day) AS first_seen, max(day) AS last_seen FROM o GROUP BY cnpj) s
  JOIN (SELECT cnpj, count(*) AS n_versions FROM d GROUP BY cnpj) c ON s.cnpj = c.cnpj
  JOIN (SELECT cnpj, legal_status FROM d WHERE date_end IS NULL) v ON s.cnpj = v.cnpj
"""


_SQL_MARK = ("(SELECT max(load_date) FROM dw_load_control "
             "WHERE table_name = 'dim_empresa' AND data_type = 'registro')")

HASH_CHANGE_DETECT_SQL = f"""
WITH cur AS (
  SELECT * FROM ({_sql_company_dimension(f'{_SQL_MARK} IS NOT NULL AND day < {_SQL_MARK}')}) WHERE date_end IS NULL
),
o AS ({_SQL_COMPANY_OBS}),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj, day ORDER BY {', '.join(f'{a} DESC NULLS LAST' for a in COMPANY_ATTRS)}) AS rn
    FROM o WHERE {_SQL_MARK} IS NULL OR day >= {_SQL_MARK}
  ) WHERE rn = 1
)
SELECT b.cnpj, b.day,
  CASE WHEN cur.cnpj IS NULL THEN 'new'
       WHEN row({', '.join(f'cur.{a}' for a in COMPANY_ATTRS)}) IS NOT DISTINCT FROM row({', '.join(f'b.{a}' for a in COMPANY_ATTRS)})
       THEN 'unchanged' ELSE 'changed' END AS status
FROM b LEFT JOIN cur ON cur.cnpj = b.cnpj
"""
