"""Reports over the stored quarterly income statements.

Statement measures are stored as text in the Brazilian format; they are typed on
read with ``parse_decimal`` and grouped by institution root and quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import parse_period
from lastro.functions.ids import check_digits_sql, cnpj_complete, padded_root
from lastro.functions.keys import surrogate_id
from lastro.functions.numbers import parse_decimal
from lastro.functions.text import blank_to_null, is_blank
from lastro.operators.history import build_versions, top_k_per_group
from lastro.schemas import FACT_MEASURES, MEASURE_BY_CODE, MEASURE_TYPE, STATEMENT_COLUMNS, STATEMENT_TABLE
from lastro.sources.reports import load_statements
from lastro.sources.tables import read_table


def statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT_TABLE)


def measure(code: str) -> F.Column:
    """A statement measure, by its code, parsed to decimal(20,2)."""
    return parse_decimal(F.col(MEASURE_BY_CODE[code]))


def clean_statements(rows: DataFrame) -> DataFrame:
    """Stored statements without exact duplicates, with a valid period and root.

    Adds ``date`` (first day of the closing month) and ``root`` (padded to 8).
    """
    return (
        rows.select(*STATEMENT_COLUMNS).distinct()
        .withColumn("date", parse_period(F.col("data")))
        .withColumn("root", padded_root(F.col("codigo")))
        .where(F.col("date").isNotNull() & F.col("root").isNotNull())
    )


def statement_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reporting institutions with full head-office ID and first quarter."""
    rows = statements(spark, folder).withColumn("period", parse_period(F.col("data"))).where(F.col("period").isNotNull())
    rows = rows.withColumn("cnpj_completo", cnpj_complete(F.trim(F.col("codigo"))))
    return rows.groupBy("codigo", "cnpj_completo", "instituicao", "tc", "conglomerado").agg(
        F.min("period").alias("data_trimestral")
    ).select("data_trimestral", "codigo", "cnpj_completo", "instituicao", "tc", "conglomerado")


# Subtotal rules: (rule name, result code, operand codes).
SUBTOTAL_RULES = [
    ("a", "a", ["a1", "a2", "a3", "a4", "a5", "a6"]),
    ("b", "b", ["b1", "b2", "b3", "b4", "b5"]),
    ("c", "c", ["a", "b"]),
    ("d", "d", ["d1", "d2", "d3", "d4", "d5", "d6", "d7", "d8"]),
    ("c_d", "c_d", ["c", "d"]),
    ("g", "g", ["c_d", "f"]),
    ("net", "net", ["g", "h", "i"]),
]


def statement_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows whose subtotals do not add up to their parts, one row per failed rule."""
    rows = statements(spark, folder).select(*STATEMENT_COLUMNS).distinct()
    codes = sorted({c for _, r, ops in SUBTOTAL_RULES for c in [r, *ops]})
    typed = rows.select("codigo", "data", "instituicao", *[measure(c).alias(f"m_{c}") for c in codes])
    checks = []
    for name, result, operands in SUBTOTAL_RULES:
        total = None
        for op in operands:
            total = F.col(f"m_{op}") if total is None else total + F.col(f"m_{op}")
        all_present = None
        for c in [result, *operands]:
            cond = F.col(f"m_{c}").isNotNull()
            all_present = cond if all_present is None else all_present & cond
        checks.append(
            F.when(all_present & (F.col(f"m_{result}") != total),
                   F.struct(F.lit(name).alias("rule"), F.col(f"m_{result}").alias("reported"),
                            total.cast("decimal(22,2)").alias("expected")))
        )
    failed = typed.select("codigo", "data", "instituicao", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
    return failed.select("codigo", "data", "instituicao", "f.rule", "f.reported", "f.expected")


def statement_quarterly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """System-wide totals of the ten fact measures per quarter."""
    rows = statements(spark, folder).select(*STATEMENT_COLUMNS).distinct()
    rows = rows.withColumn("period", parse_period(F.col("data"))).where(F.col("period").isNotNull())
    sums = [F.sum(measure(code)).cast("decimal(38,2)").alias(name) for name, code in FACT_MEASURES]
    return rows.groupBy("period").agg(
        F.count_distinct(padded_root(F.col("codigo"))).alias("n_institutions"), *sums
    )


def net_income_by_root(rows: DataFrame) -> DataFrame:
    """Largest non-NULL net income per (root, period)."""
    typed = rows.select(
        padded_root(F.col("codigo")).alias("root"),
        parse_period(F.col("data")).alias("period"),
        measure("net").alias("net"),
    ).where(F.col("root").isNotNull() & F.col("period").isNotNull() & F.col("net").isNotNull())
    return typed.groupBy("root", "period").agg(F.max("net").cast(MEASURE_TYPE).alias("net_income"))


TOP_K = 10


def net_income_top10(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` institutions with the largest net income in each quarter."""
    per_root = net_income_by_root(statements(spark, folder))
    order = [F.col("net_income").desc(), F.col("root").asc()]
    ranked = top_k_per_group(per_root, ["period"], order, k, salt_col="root")
    return ranked.select("period", "rank", "root", "net_income")


def net_income_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each institution's quarterly net income."""
    cur = net_income_by_root(statements(spark, folder))
    prev = cur.select(
        "root", F.add_months("period", 12).alias("period"), F.col("net_income").alias("prev_net_income")
    )
    joined = cur.join(prev, ["root", "period"], "left")
    growth = F.when(
        F.col("prev_net_income").isNotNull() & (F.col("prev_net_income") != 0),
        ((F.col("net_income") - F.col("prev_net_income")) / F.abs(F.col("prev_net_income"))).cast("double"),
    )
    return joined.select("root", "period", "net_income", "prev_net_income", growth.alias("growth"))


def statement_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Institution-quarters stored more than once, and how many distinct copies they have.

    Exact copies are collapsed first, so a heavily repeated row is pre-reduced
    before the group is counted.
    """
    rows = statements(spark, folder).select(*STATEMENT_COLUMNS)
    copies = rows.groupBy(*STATEMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    groups = copies.groupBy(F.trim(F.col("codigo")).alias("codigo"), F.trim(F.col("data")).alias("data")).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return groups.where(F.col("n_rows") > 1)


QUANTILE_ACCURACY = 10000


def approx_net_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of institutions' net income per quarter."""
    per_root = net_income_by_root(statements(spark, folder))
    q = F.percentile_approx("net_income", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return per_root.groupBy("period").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "period", "n",
        F.col("_q")[0].cast(MEASURE_TYPE).alias("q25"),
        F.col("_q")[1].cast(MEASURE_TYPE).alias("q50"),
        F.col("_q")[2].cast(MEASURE_TYPE).alias("q75"),
    )


def conglomerate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly net income and member count per prudential conglomerate."""
    rows = clean_statements(statements(spark, folder))
    rows = rows.where(~is_blank(F.col("codigo_conglomerado_prudencial")))
    return rows.groupBy(F.trim(F.col("codigo_conglomerado_prudencial")).alias("conglomerate"), "date").agg(
        F.count_distinct("root").alias("n_institutions"),
        F.sum(measure("net")).cast("decimal(38,2)").alias("net_income"),
    )


def conglomerate_dimension(rows: DataFrame) -> DataFrame:
    """Institution-to-conglomerate rows from each root's latest clean statement."""
    return conglomerates_of(clean_statements(rows))


def conglomerates_of(clean: DataFrame) -> DataFrame:
    """``conglomerate_dimension`` of statements that are cleaned already."""
    latest = clean.groupBy("root").agg(
        F.max(F.struct("date", F.trim("instituicao").alias("i"), F.trim("conglomerado").alias("c"))).alias("_l")
    )
    return latest.select(
        surrogate_id(F.col("root")).alias("id"),
        F.col("root").alias("institution_cnpj"),
        blank_to_null(F.col("_l.i")).alias("institution_name"),
        F.lit(None).cast("string").alias("conglomerate_cnpj"),
        blank_to_null(F.col("_l.c")).alias("name"),
    )


def dim_conglomerate(spark: SparkSession, folder: str) -> DataFrame:
    """Institution-to-conglomerate dimension."""
    return conglomerate_dimension(statements(spark, folder))


def membership_history(rows: DataFrame) -> DataFrame:
    """Which conglomerate each institution belonged to, and when, from loaded statement rows.

    A membership is the pair of prudential and financial codes; an institution without codes
    stands alone, which is a membership too.
    """
    codes = {"prudential_code": "codigo_conglomerado_prudencial", "financial_code": "codigo_conglomerado_financeiro"}
    seen = rows.select(padded_root(F.col("codigo")).alias("institution_cnpj"), "period", *(blank_to_null(F.trim(column)).alias(name) for name, column in codes.items()))
    history = build_versions(seen.where("institution_cnpj IS NOT NULL"), ["institution_cnpj"], "period", list(codes))
    return history.select("institution_cnpj", *codes, "registration_date", "date_end")


def conglomerate_membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which conglomerate did each institution belong to, and from when to when?"""
    return membership_history(load_statements(read_table(spark, folder, "report_files")))


def concentration(rows: DataFrame) -> DataFrame:
    """Shares of the competitors in each kind of revenue and quarter; a conglomerate is one competitor."""
    group = blank_to_null(F.trim("codigo_conglomerado_prudencial"))
    competitor = F.struct(group.isNull().alias("alone"), F.coalesce(group, "root").alias("code"))
    kinds = [(name, code) for name, code in FACT_MEASURES if name != "net_income"]
    amounts = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), measure(code).alias("amount")) for name, code in kinds)))
    each = (
        clean_statements(rows).select("date", competitor.alias("competitor"), amounts.alias("a")).select("date", "competitor", "a.*")
        .groupBy("date", "measure", "competitor").agg(F.sum("amount").alias("amount")).where("amount > 0")
    )
    # Sums by competitor are few: one row for each in a quarter.
    ranked = each.withColumn("place", F.row_number().over(Window.partitionBy("date", "measure").orderBy(F.desc("amount"))))
    size, total = F.col("amount").cast("double"), F.sum("amount")
    return ranked.groupBy("date", "measure").agg(
        F.count("*").alias("n_competitors"), total.cast("decimal(38,2)").alias("total"),
        (F.sum(F.when(F.col("place") <= 5, size)) / total.cast("double")).alias("top5_share"),
        (F.sum(size * size) / F.pow(total.cast("double"), F.lit(2.0))).alias("hhi"),
    )


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated is each kind of revenue in each quarter?"""
    return concentration(statements(spark, folder))


# Reference SQL (DuckDB, tables as views by name).
def _sql_measure(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '-?([0-9]{{1,3}}(\\.[0-9]{{3}})*|[0-9]+)(,[0-9]{{1,2}})?') "
            f"THEN TRY_CAST(replace(replace({column}, '.', ''), ',', '.') AS DECIMAL(20,2)) END")


_SQL_PERIOD = ("CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{4}') "
               "THEN CAST(try_strptime('01/' || data, '%d/%m/%Y') AS DATE) END")
_SQL_ROOT = "CASE WHEN regexp_full_match(trim(codigo), '[0-9]{1,8}') THEN lpad(trim(codigo), 8, '0') END"
_SQL_DISTINCT = f"(SELECT DISTINCT {', '.join(STATEMENT_COLUMNS)} FROM demonstracao_resultado)"
_SQL_NET = _sql_measure(MEASURE_BY_CODE["net"])

STATEMENT_QUARTERLY_TOTALS_SQL = f"""
SELECT {_SQL_PERIOD} AS period, count(DISTINCT {_SQL_ROOT}) AS n_institutions,
  {', '.join(f'CAST(sum({_sql_measure(MEASURE_BY_CODE[code])}) AS DECIMAL(38,2)) AS {name}' for name, code in FACT_MEASURES)}
FROM {_SQL_DISTINCT} s
WHERE {_SQL_PERIOD} IS NOT NULL
GROUP BY 1
"""

_SQL_NET_BY_ROOT = f"""
SELECT root, period, max(net) AS net_income FROM (
  SELECT {_SQL_ROOT} AS root, {_SQL_PERIOD} AS period, {_SQL_NET} AS net FROM demonstracao_resultado
) WHERE root IS NOT NULL AND period IS NOT NULL AND net IS NOT NULL GROUP BY root, period
"""

NET_INCOME_TOP10_SQL = f"""
SELECT period, CAST(rank AS INTEGER) AS rank, root, net_income FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY net_income DESC, root ASC) AS rank
  FROM ({_SQL_NET_BY_ROOT})
) WHERE rank <= 10
"""

NET_INCOME_YOY_SQL = f"""
WITH n AS ({_SQL_NET_BY_ROOT})
SELECT c.root, c.period, c.net_income, p.net_income AS prev_net_income,
  CASE WHEN p.net_income IS NOT NULL AND p.net_income <> 0
       THEN CAST((c.net_income - p.net_income) AS DOUBLE) / abs(CAST(p.net_income AS DOUBLE)) END AS growth
FROM n c LEFT JOIN n p ON p.root = c.root AND p.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
"""

STATEMENT_DUPLICATES_SQL = f"""
SELECT trim(codigo) AS codigo, trim(data) AS data, count(*) AS n_rows,
  count(DISTINCT row({', '.join(STATEMENT_COLUMNS)})) AS n_distinct
FROM demonstracao_resultado GROUP BY 1, 2 HAVING count(*) > 1
"""

CONGLOMERATE_TOTALS_SQL = f"""
SELECT trim(codigo_conglomerado_prudencial) AS conglomerate, {_SQL_PERIOD} AS date,
  count(DISTINCT {_SQL_ROOT}) AS n_institutions, CAST(sum({_SQL_NET}) AS DECIMAL(38,2)) AS net_income
FROM {_SQL_DISTINCT} s
WHERE {_SQL_PERIOD} IS NOT NULL AND {_SQL_ROOT} IS NOT NULL
  AND coalesce(trim(codigo_conglomerado_prudencial), '') <> ''
GROUP BY 1, 2
"""

DIM_CONGLOMERATE_SQL = f"""
SELECT ('0x' || substr(md5(root), 1, 15))::BIGINT AS id, root AS institution_cnpj,
  nullif(i, '') AS institution_name, CAST(NULL AS VARCHAR) AS conglomerate_cnpj, nullif(c, '') AS name
FROM (
  SELECT root, d, i, c, row_number() OVER (PARTITION BY root ORDER BY d DESC, i DESC NULLS LAST, c DESC NULLS LAST) AS rn
  FROM (SELECT {_SQL_ROOT} AS root, {_SQL_PERIOD} AS d, trim(instituicao) AS i, trim(conglomerado) AS c FROM {_SQL_DISTINCT} s)
  WHERE root IS NOT NULL AND d IS NOT NULL
) WHERE rn = 1
"""

_SQL_FULL_ID = (f"CASE WHEN {_SQL_ROOT} IS NOT NULL THEN {_SQL_ROOT} || '0001' || "
                f"{check_digits_sql(f'({_SQL_ROOT} || {chr(39)}0001{chr(39)})')} END")

STATEMENT_INSTITUTIONS_SQL = f"""
SELECT min({_SQL_PERIOD}) AS data_trimestral, codigo, {_SQL_FULL_ID} AS cnpj_completo, instituicao, tc, conglomerado
FROM demonstracao_resultado WHERE {_SQL_PERIOD} IS NOT NULL
GROUP BY codigo, instituicao, tc, conglomerado
"""


def _sql_consistency() -> str:
    parts = []
    for name, result, operands in SUBTOTAL_RULES:
        res = _sql_measure(MEASURE_BY_CODE[result])
        ops = [_sql_measure(MEASURE_BY_CODE[o]) for o in operands]
        total = " + ".join(f"({o})" for o in ops)
        present = " AND ".join(f"({e}) IS NOT NULL" for e in [res, *ops])
        parts.append(
            f"SELECT codigo, data, instituicao, '{name}' AS rule, {res} AS reported, "
            f"CAST({total} AS DECIMAL(22,2)) AS expected FROM {_SQL_DISTINCT} s "
            f"WHERE {present} AND ({res}) <> ({total})")
    return "\nUNION ALL\n".join(parts)


STATEMENT_CONSISTENCY_CHECK_SQL = _sql_consistency()
