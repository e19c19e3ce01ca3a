"""Bronze payloads to raw registry tables, and feed monitoring.

A daily load keeps only record states it has not stored before (insert if
absent), stamping each with the first time it was seen.  The bronze folder keeps
every payload untouched, partitioned by feed and snapshot day, so any raw table
can be rebuilt from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_day
from lastro.operators.history import insert_if_absent
from lastro.schemas import RAW_COLUMNS, state_columns
from lastro.sources.feeds import FEED_BY_TABLE, FEEDS, Feed, envelope, feed_records
from lastro.sources.tables import read_table

PAYLOAD_TABLE = "feed_payloads"
PAYLOAD_COLUMNS = ["payload_id", "feed", "snapshot_date", "fetched_at", "body"]


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYLOAD_TABLE)


def feed_states(payload_rows: DataFrame, table: str) -> DataFrame:
    """Every record of the table's feed in the columns of the raw table.

    Head-office tables stamp a record with its fetch time; tables whose feed carries its own
    date field keep that text.
    """
    feed = FEED_BY_TABLE[table]
    records = feed_records(payload_rows, feed)
    cols = RAW_COLUMNS[table]
    if "data" in feed.columns:
        return records.select(*cols)
    return records.select(*[c for c in cols if c != "data"], F.col("fetched_at").alias("data")).select(*cols)


def new_states(payload_rows: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Record states of the table's feed that are not yet stored, each once with its earliest date."""
    cols = RAW_COLUMNS[table]
    out = insert_if_absent(feed_states(payload_rows, table), stored.select(*cols), state_columns(table), "data")
    return out.select(*cols)


def _ingest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return new_states(payloads(spark, folder), read_table(spark, folder, table), table)


def ingest_bancos(spark: SparkSession, folder: str) -> DataFrame:
    """Bank head-office states from bronze payloads that bancos does not hold yet."""
    return _ingest(spark, folder, "bancos")


def ingest_cooperativas_credito(spark: SparkSession, folder: str) -> DataFrame:
    """Credit-union head-office states not yet in cooperativas_credito."""
    return _ingest(spark, folder, "cooperativas_credito")


def ingest_sociedades(spark: SparkSession, folder: str) -> DataFrame:
    """Finance-company head-office states not yet in sociedades."""
    return _ingest(spark, folder, "sociedades")


def ingest_administradoras_consorcio(spark: SparkSession, folder: str) -> DataFrame:
    """Consortium-manager head-office states not yet in administradoras_consorcio."""
    return _ingest(spark, folder, "administradoras_consorcio")


def ingest_agencias(spark: SparkSession, folder: str) -> DataFrame:
    """Branch states not yet in agencias."""
    return _ingest(spark, folder, "agencias")


def ingest_info_cadastral(spark: SparkSession, folder: str) -> DataFrame:
    """Supervised-entity registry states not yet in info_cadastral_entidades."""
    return _ingest(spark, folder, "info_cadastral_entidades")


BACKFILL_START = dt.date(2017, 1, 1)


def backfill_states(payload_rows: DataFrame, start: dt.date = BACKFILL_START) -> DataFrame:
    """Every distinct registry state in the stored snapshots from ``start`` on, with the
    day it first appeared (``yyyy-MM-dd``).

    A record's day is its own date field when it parses, else the snapshot day.
    The result is one aggregate over all snapshots, so it does not depend on the
    order in which days are replayed.
    """
    table = "info_cadastral_entidades"
    records = feed_records(payload_rows, FEED_BY_TABLE[table])
    day = F.coalesce(parse_iso_day(F.col("data")), F.col("snapshot_date"))
    states = state_columns(table)
    kept = records.select(*states, day.alias("_day")).where(F.col("_day") >= F.lit(start))
    first = kept.groupBy(*states).agg(F.min("_day").alias("_day"))
    return first.select(F.date_format("_day", "yyyy-MM-dd").alias("data"), *states)


def registry_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The registry rebuilt from every stored daily snapshot since 2017-01-01."""
    return backfill_states(payloads(spark, folder))


def _field_checks(records: F.Column, feed: Feed) -> tuple[F.Column, F.Column]:
    """Counts of records lacking an expected field and of records adding an unknown one."""
    expected = F.array(*[F.lit(f) for f in feed.api_fields])
    renames = {alt: main for main, alt in feed.alternates}

    def keys_of(record: F.Column) -> F.Column:
        keys = F.json_object_keys(record)
        for alt, main in renames.items():
            keys = F.transform(keys, lambda k: F.when(k == alt, F.lit(main)).otherwise(k))
        return keys

    missing = F.size(F.filter(records, lambda r: F.size(F.array_except(expected, keys_of(r))) > 0))
    extra = F.size(F.filter(records, lambda r: F.size(F.array_except(keys_of(r), expected)) > 0))
    return missing, extra


def payload_checks(payload_rows: DataFrame) -> DataFrame:
    """Per payload: JSON validity, record count, and records missing or adding fields.

    Works on each payload's record array with higher-order functions, so there is
    no explode and no shuffle.
    """
    staged = payload_rows.select("payload_id", "feed", "snapshot_date", envelope(F.col("body")).alias("_records"))
    records = F.col("_records")
    per_feed_missing = None
    per_feed_extra = None
    for name, feed in FEEDS.items():
        missing, extra = _field_checks(records, feed)
        is_feed = F.col("feed") == name
        per_feed_missing = F.when(is_feed, missing) if per_feed_missing is None else per_feed_missing.when(is_feed, missing)
        per_feed_extra = F.when(is_feed, extra) if per_feed_extra is None else per_feed_extra.when(is_feed, extra)
    valid = records.isNotNull()
    return staged.select(
        "payload_id", "feed", "snapshot_date",
        valid.alias("is_valid"),
        F.when(valid, F.size(records)).cast("int").alias("n_records"),
        F.when(valid, per_feed_missing).cast("int").alias("n_incomplete"),
        F.when(valid, per_feed_extra).cast("int").alias("n_extra"),
    )


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, size and field completeness of every bronze payload."""
    return payload_checks(payloads(spark, folder))


def feed_volume(payload_rows: DataFrame) -> DataFrame:
    """Payloads, distinct bodies, invalid payloads and records per feed and snapshot day.

    Records are counted once per distinct valid body, so a payload fetched twice
    counts once.  A body is reduced to its digest and counts before anything is shuffled.
    """
    slim = payload_rows.select("feed", "snapshot_date", F.sha2("body", 256).alias("_body"), envelope(F.col("body")).alias("_r")).select(
        "feed", "snapshot_date", "_body",
        F.col("_r").isNull().alias("_invalid"),
        F.coalesce(F.size("_r"), F.lit(0)).alias("_records"),
    )
    per_body = slim.groupBy("feed", "snapshot_date", "_body", "_invalid", "_records").agg(F.count(F.lit(1)).alias("_n"))
    return per_body.groupBy("feed", "snapshot_date").agg(
        F.sum("_n").alias("n_payloads"),
        F.count(F.lit(1)).alias("n_distinct_bodies"),
        F.sum(F.when(F.col("_invalid"), F.col("_n")).otherwise(0)).alias("n_invalid"),
        F.sum(F.when(~F.col("_invalid"), F.col("_records")).otherwise(0)).cast("bigint").alias("n_records"),
    )


def feed_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily monitoring counts of the bronze feeds."""
    return feed_volume(payloads(spark, folder))


# Check SQL (DuckDB, tables as views by name).
FEED_VOLUME_DAILY_SQL = """
WITH b AS (
  SELECT feed, snapshot_date, body, count(*) AS n,
         coalesce(json_valid(body) AND json_type(body, '$.value') = 'ARRAY', false) AS ok
  FROM feed_payloads GROUP BY feed, snapshot_date, body
)
SELECT feed, snapshot_date, CAST(sum(n) AS BIGINT) AS n_payloads, count(*) AS n_distinct_bodies,
       CAST(sum(CASE WHEN ok THEN 0 ELSE n END) AS BIGINT) AS n_invalid,
       CAST(coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.value') END), 0) AS BIGINT) AS n_records
FROM b GROUP BY feed, snapshot_date
"""

BRONZE_LANDING_SQL = "SELECT payload_id, feed, snapshot_date, fetched_at, body FROM feed_payloads"


def _sql_feed_records(feed: Feed) -> str:
    """One row per record of the feed's valid payloads, mapped to raw-table columns."""
    alt = dict(feed.alternates)
    cols = []
    for column, field in feed.fields:
        value = f"rec->>'{field}'"
        if field in alt:
            value = f"coalesce({value}, rec->>'{alt[field]}')"
        cols.append(f"{value} AS {column}")
    return f"""
SELECT snapshot_date, fetched_at, {', '.join(cols)} FROM (
  SELECT snapshot_date, fetched_at, unnest(CAST(json_extract(body, '$.value[*]') AS JSON[])) AS rec
  FROM feed_payloads
  WHERE feed = '{feed.name}' AND coalesce(json_valid(body) AND json_type(body, '$.value') = 'ARRAY', false)
)"""


def sql_new_states(table: str) -> str:
    """States of the table's feed not yet stored, each with its first date, as DuckDB SQL."""
    feed = FEED_BY_TABLE[table]
    states = state_columns(table)
    stamp = "min(data)" if "data" in feed.columns else "min(fetched_at)"
    match = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in states)
    return f"""
WITH s AS (SELECT {', '.join(states)}, {stamp} AS data FROM ({_sql_feed_records(feed)}) GROUP BY ALL)
SELECT {', '.join(RAW_COLUMNS[table])} FROM s
WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})
"""


INGEST_BANCOS_SQL = sql_new_states("bancos")
INGEST_COOPERATIVAS_CREDITO_SQL = sql_new_states("cooperativas_credito")
INGEST_SOCIEDADES_SQL = sql_new_states("sociedades")
INGEST_ADMINISTRADORAS_CONSORCIO_SQL = sql_new_states("administradoras_consorcio")
INGEST_AGENCIAS_SQL = sql_new_states("agencias")
INGEST_INFO_CADASTRAL_SQL = sql_new_states("info_cadastral_entidades")

_REGISTRY_STATES = state_columns("info_cadastral_entidades")

REGISTRY_BACKFILL_SQL = f"""
WITH r AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(data AS DATE) END,
                     snapshot_date) AS day
  FROM ({_sql_feed_records(FEED_BY_TABLE['info_cadastral_entidades'])})
)
SELECT strftime(min(day), '%Y-%m-%d') AS data, {', '.join(_REGISTRY_STATES)}
FROM r WHERE day >= DATE '{BACKFILL_START}' GROUP BY ALL
"""

BANCOS_STREAM_INGEST_SQL = f"""
SELECT {', '.join(state_columns('bancos'))}, min(fetched_at) AS data
FROM ({_sql_feed_records(FEED_BY_TABLE['bancos'])}) GROUP BY ALL
"""
