"""Audits over the feeds, the statements and the dimensions: what drifted, what differs, what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.functions.dates import parse_period
from lastro.functions.ids import padded_root
from lastro.operators.relational import shared_tuples
from lastro.plans import address as addr
from lastro.plans import company as comp
from lastro.plans import ingest
from lastro.plans import statements as stm
from lastro.plans.reports import statement_load
from lastro.schemas import ADDRESS_ATTRS, COMPANY_ATTRS, MEASURE_BY_CODE, MEASURE_TYPE, STATEMENT_MEASURES
from lastro.sources.feeds import FEEDS, envelope


def compare_statements(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Institution-quarters of loaded report rows and of the stored statement text, side by side.

    Two sides agree when they hold the same set of measure tuples, however often and however written.
    """
    key = [padded_root(F.col("codigo")).alias("root"), parse_period(F.trim("data")).alias("period")]
    typed = stored.select(*key, *(stm.measure(code).cast(MEASURE_TYPE).alias(name) for code, name in MEASURE_BY_CODE.items()))
    sides = [side.where("root IS NOT NULL AND period IS NOT NULL") for side in (reports.select(*key, *STATEMENT_MEASURES), typed)]
    found = shared_tuples(*sides, ["root", "period"], STATEMENT_MEASURES)
    same = (F.col("left_tuples") == F.col("shared")) & (F.col("right_tuples") == F.col("shared"))
    status = F.when(F.col("right_tuples") == 0, "file_only").when(F.col("left_tuples") == 0, "table_only").when(same, "equal").otherwise("different")
    return found.select("root", "period", status.alias("status"), F.col("left_tuples").alias("n_file"), F.col("right_tuples").alias("n_table"))


def statement_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which institution-quarters do the downloaded reports and the stored statements disagree on?"""
    return compare_statements(statement_load(spark, folder), stm.statements(spark, folder))


def attribute_changes(versions: DataFrame, attributes: list[str]) -> DataFrame:
    """One row per attribute that differs between a version and the one before it of the same ``cnpj``."""
    before = F.lag(F.struct(*attributes)).over(Window.partitionBy("cnpj").orderBy("registration_date"))
    pairs = versions.withColumn("_before", before).where("_before IS NOT NULL")
    changes = F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col(f"_before.{name}")),
               F.struct(F.lit(name).alias("attribute"), F.col(f"_before.{name}").cast("string").alias("old_value"), F.col(name).cast("string").alias("new_value")))
        for name in attributes
    ])
    root = F.substring("cnpj", 1, 8).alias("root")
    return pairs.select(root, F.col("registration_date").alias("day"), F.explode(F.array_compact(changes)).alias("_c")).select("root", "day", "_c.*")


def institution_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What changed at each institution, when, and from what to what."""
    companies = attribute_changes(comp.dim_company(spark, folder), COMPANY_ATTRS)
    return companies.unionByName(attribute_changes(addr.dim_address_first_load(spark, folder), ADDRESS_ATTRS))


def _field_names(record: Column) -> Column:
    """The distinct fields of a record in its feed's usual spelling, after a NULL that stands for the record itself."""
    names = F.json_object_keys(record)
    for feed in FEEDS.values():
        for usual, other in feed.alternates:
            names = F.when(F.col("feed") == feed.name, F.transform(names, lambda n: F.when(n == other, usual).otherwise(n))).otherwise(names)
    return F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(names))


def schema_drift(payload_rows: DataFrame) -> DataFrame:
    """Fields that a feed's list lacks, on every day they appear, and fields that stopped appearing.

    A body is reduced to its field counts before anything is shuffled, and bodies that were fetched
    twice count once.  Days without records are skipped.
    """
    names = F.flatten(F.array_compact(F.transform(envelope(F.col("body")), _field_names)))
    rows = payload_rows.select("feed", "snapshot_date", F.sha2("body", 256).alias("_body"), F.monotonically_increasing_id().alias("_payload"), names.alias("_names"))
    held = rows.select("feed", "snapshot_date", "_body", "_payload", F.explode("_names").alias("field"))
    held = held.groupBy("feed", "snapshot_date", "_body", "_payload", "field").agg(F.count(F.lit(1)).alias("_n"))
    held = held.groupBy("feed", "snapshot_date", "_body", "field").agg(F.max("_n").alias("_n"))
    daily = held.groupBy("feed", "snapshot_date", "field").agg(F.sum("_n").alias("n_records"))
    # The day after each one is looked up in both the feed's days and the field's: a gap means that it stopped.
    seen = F.lead("snapshot_date").over(Window.partitionBy("feed", "field").orderBy("snapshot_date"))
    daily = daily.withColumn("_next_seen", seen)
    days = daily.where("field IS NULL").select("feed", "snapshot_date", F.col("_next_seen").alias("_next_day"))
    fields = daily.where("field IS NOT NULL").join(days, ["feed", "snapshot_date"])
    listed = F.lit(False)
    for feed in FEEDS.values():
        listed = listed | ((F.col("feed") == feed.name) & F.col("field").isin(feed.api_fields))
    stopped = F.col("_next_day").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("_next_day"))
    findings = F.array(
        F.when(~listed, F.struct("snapshot_date", F.lit("unlisted").alias("change"), "n_records")),
        F.when(stopped, F.struct(F.col("_next_day").alias("snapshot_date"), F.lit("stopped").alias("change"), F.lit(0).cast("bigint").alias("n_records"))),
    )
    found = fields.select("feed", "field", F.explode(F.array_compact(findings)).alias("_f"))
    return found.select("feed", "_f.snapshot_date", "field", "_f.change", "_f.n_records")


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day: fields that are new to the field list, and fields that stopped appearing."""
    return schema_drift(ingest.payloads(spark, folder))


def _sql_changes(versions: str, attributes: list[str]) -> str:
    """The changes between successive versions of a dimension, as DuckDB SQL."""
    steps = ", ".join(f"{a}, lag({a}) OVER w AS old_{a}" for a in attributes)
    one = " UNION ALL ".join(
        f"SELECT substr(cnpj, 1, 8) AS root, registration_date AS day, '{a}' AS attribute, CAST(old_{a} AS VARCHAR) AS old_value, "
        f"CAST({a} AS VARCHAR) AS new_value FROM v WHERE n > 1 AND {a} IS DISTINCT FROM old_{a}" for a in attributes)
    return (f"WITH v AS (SELECT cnpj, registration_date, row_number() OVER w AS n, {steps} FROM ({versions}) "
            f"WINDOW w AS (PARTITION BY cnpj ORDER BY registration_date)) {one}")


# Check SQL (DuckDB, tables as views by name).
INSTITUTION_CHANGE_LOG_SQL = f"""
SELECT * FROM ({_sql_changes(comp.DIM_COMPANY_SQL, COMPANY_ATTRS)})
UNION ALL
SELECT * FROM ({_sql_changes(addr.DIM_ADDRESS_FIRST_LOAD_SQL, ADDRESS_ATTRS)})
"""

_SQL_LISTED = " OR ".join(f"(feed = '{f.name}' AND field IN ({', '.join(repr(n) for n in f.api_fields)}))" for f in FEEDS.values())

FEED_SCHEMA_DRIFT_SQL = f"""
WITH b AS (
  SELECT DISTINCT feed, snapshot_date, body FROM feed_payloads
  WHERE coalesce(json_valid(body) AND json_type(body, '$.value') = 'ARRAY', false)
),
r AS (
  SELECT feed, snapshot_date, row_number() OVER () AS id, rec
  FROM (SELECT feed, snapshot_date, unnest(CAST(json_extract(body, '$.value[*]') AS JSON[])) AS rec FROM b) WHERE json_type(rec) = 'OBJECT'
),
k AS (
  SELECT DISTINCT feed, snapshot_date, id,
    CASE WHEN feed = 'EntidadesSupervisionadas' AND name = 'dataBase' THEN 'database' ELSE name END AS field
  FROM (SELECT *, unnest(json_keys(rec)) AS name FROM r)
),
f AS (SELECT feed, snapshot_date, field, count(*) AS n_records FROM k GROUP BY ALL),
d AS (SELECT feed, snapshot_date, lead(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS following
      FROM (SELECT DISTINCT feed, snapshot_date FROM r))
SELECT feed, snapshot_date, field, 'unlisted' AS change, n_records FROM f WHERE NOT ({_SQL_LISTED})
UNION ALL
SELECT f.feed, d.following, f.field, 'stopped', 0 FROM f JOIN d USING (feed, snapshot_date)
WHERE d.following IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM f g WHERE g.feed = f.feed AND g.field = f.field AND g.snapshot_date = d.following)
"""
