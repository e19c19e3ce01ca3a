"""Write-side steps: warehouse tables, dimension loads with load marks, landings and extracts.

Parquet tables accept no ``UPDATE`` or ``MERGE``, so a dimension load computes the
new dimension as a pure function, writes it to a fresh version folder, records
that folder in an append-only version log, and appends the load mark last.  A run
that stops before the mark can be rerun: it starts again from the same mark, and
the merge is idempotent.  A path that is being read is never overwritten.

Layout of a warehouse folder ``root``:

* ``root/buckets/<table>``: the dimensions in buckets of the institution, statements and the fact in buckets
  of the quarter; a load reads and writes only those in its batch;
* ``root/versions/<table>/<stamp>``: versions of other rebuilt tables; ``current_version`` reads both kinds;
* ``root/_versions``: (table_name, path, written_at) for every finished version;
* ``root/dw_load_control``: the load log;
* other tables are plain Parquet folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.dates import parse_iso_day, parse_iso_or_br_day
from lastro.operators.buckets import BucketTable, StateIndex
from lastro.operators.history import mark_row, null_safe_match, read_load_mark, version_changes
from lastro.operators.relational import conform_schema, insert_by_name
from lastro.plans import address as addr
from lastro.plans import company as comp
from lastro.plans import ingest
from lastro.plans import toll
from lastro.plans import warehouse as wh
from lastro.schemas import ADDRESS_DIM_COLUMNS, ADDRESS_KEY, COMPANY_DIM_COLUMNS, LOAD_LOG_TABLE, RAW_COLUMNS, STATEMENT_COLUMNS, STATEMENT_TABLE, WAREHOUSE_TABLES, raw_schema
from lastro.session import checkpoint_root, fresh_folder
from lastro.sources import reports as R
from lastro.sources.tables import read_table

VERSION_LOG = "_versions"
VERSIONS = "versions"

#: The column by whose hash each bucketed table is laid out.
BUCKET_KEYS = {wh.ADDRESS_TABLE: "cnpj", wh.COMPANY_TABLE: "cnpj", wh.CONGLOMERATE_TABLE: "institution_cnpj", wh.FACT_TABLE: "date", STATEMENT_TABLE: "period"}
#: Statement text as it was reported, and the quarter that it is stored under.
STORED_STATEMENTS = T.StructType([*(T.StructField(c, T.StringType()) for c in STATEMENT_COLUMNS), T.StructField("period", T.DateType())])


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each declared warehouse table that is absent; never touch an existing one.

    Returns the columns of every table as read back from the warehouse.
    """
    rows = []
    for table in WAREHOUSE_TABLES:
        path = _path(root, table)
        if not is_table(spark, path):
            empty = spark.createDataFrame([], wh.declared_schema(table))
            empty.write.mode("errorifexists").parquet(path)
        # The fact's partition column comes last in its files; the declared order is listed.
        declared = [name for name, _ in WAREHOUSE_TABLES[table]]
        stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
        names = declared if set(declared) == set(stored) else list(stored)
        rows.extend((table, ordinal, name, stored[name]) for ordinal, name in enumerate(names, start=1))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse beside the load log of ``folder``, in a fresh place, and list its columns."""
    root = fresh_folder(spark, "warehouse")
    read_table(spark, folder, LOAD_LOG_TABLE).write.parquet(_path(root, LOAD_LOG_TABLE))
    return create_tables(spark, root)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    path = _path(root, LOAD_LOG_TABLE)
    if is_table(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], wh.declared_schema(LOAD_LOG_TABLE))


def append_mark(mark: DataFrame, root: str) -> None:
    """Append a load-log row (a frame of zero or one row)."""
    mark.select("load_date", "table_name", "data_type").write.mode("append").parquet(_path(root, LOAD_LOG_TABLE))


def write_version(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` in the declared layout as a new version of ``table`` and record it; returns its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = _path(root, f"{VERSIONS}/{table}/{stamp}-{uuid.uuid4().hex[:8]}")
    if table in WAREHOUSE_TABLES:
        df = conform_schema(df, wh.declared_schema(table))
    df.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(table, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "table_name string, path string, written_at timestamp_ntz")
    entry.write.mode("append").parquet(_path(root, VERSION_LOG))
    return path


def warehouse_table(spark: SparkSession, root: str, table: str) -> BucketTable:
    """A table of the star schema, or its statements, in the declared layout; it need not be stored yet.

    All versions of an institution share a bucket, and so do all rows of a quarter.
    """
    schema = STORED_STATEMENTS if table == STATEMENT_TABLE else wh.declared_schema(table)
    return BucketTable(spark, _path(root, f"buckets/{table}"), schema, [BUCKET_KEYS[table]])


def address_table(spark: SparkSession, root: str) -> BucketTable:
    return warehouse_table(spark, root, wh.ADDRESS_TABLE)


def stored_addresses(dim: DataFrame) -> DataFrame:
    """Address versions in the declared layout."""
    return conform_schema(addr.with_address_ids(dim), wh.declared_schema(wh.ADDRESS_TABLE))


def current_version(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The latest recorded version of ``table``, or None before its first load."""
    if table in BUCKET_KEYS:
        stored = warehouse_table(spark, root, table)
        return stored.read() if stored.is_stored else None
    log_path = _path(root, VERSION_LOG)
    if not is_table(spark, log_path):
        return None
    row = (spark.read.parquet(log_path).where(F.col("table_name") == table)
           .orderBy(F.col("written_at").desc(), F.col("path").desc()).select("path").first())
    return None if row is None else spark.read.parquet(row["path"])


def load_head_office_addresses(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """First load or daily incremental load of the head-office address dimension.

    Without a stored dimension the whole history is built; otherwise the rows dated
    on or after the mark day are merged into it, and only the buckets of their
    institutions are read and written.  An empty batch writes and logs nothing.
    Returns the version changes of this run.
    """
    mark = read_load_mark(load_log(spark, root), *wh.HEAD_OFFICE_MARK)
    table = address_table(spark, root)
    rows = wh.head_office_batch(spark, folder, mark if table.is_stored else None)
    cleaned = addr.clean_head_office_addresses(rows)
    if table.is_stored:
        touched = table.buckets_of(cleaned)
        dim, changes = wh.address_changes(table.read(touched).select(*ADDRESS_DIM_COLUMNS), cleaned)
    else:
        touched, dim = None, addr.head_office_dimension(cleaned)
        changes = dim.withColumn("change", F.lit("insert"))
    if rows.isEmpty():
        return changes.limit(0)
    table.replace(stored_addresses(dim), touched)
    append_mark(mark_row(rows, "data", *wh.HEAD_OFFICE_MARK), root)
    return changes


def apply_late_addresses(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Rebuild the stored addresses of institutions whose arrivals are dated before the mark.

    Their histories come from all stored and arrived rows; every other institution keeps
    its stored versions.  Returns the changes, none when run again; the mark stays.
    """
    table = address_table(spark, root)
    if not table.is_stored:
        raise ValueError("load the address dimension before applying late rows")
    arrivals = read_table(spark, folder, wh.ARRIVALS_TABLE)
    roots = wh.late_roots(arrivals, read_load_mark(load_log(spark, root), *wh.HEAD_OFFICE_MARK))
    rebuilt = wh.rebuild_addresses(addr.head_office_rows(spark, folder), arrivals, roots)
    touched = table.buckets_of(rebuilt)
    stored = table.read(touched).select(*ADDRESS_DIM_COLUMNS)
    keys = rebuilt.select(*ADDRESS_KEY).distinct()
    match = null_safe_match("s", "k", ADDRESS_KEY)
    prior = stored.alias("s").join(keys.alias("k"), match, "left_semi")
    others = stored.alias("s").join(keys.alias("k"), match, "left_anti")
    changes = version_changes(prior, rebuilt, ADDRESS_KEY)
    if not changes.isEmpty():
        table.replace(stored_addresses(others.unionByName(rebuilt)), touched)
    return changes


def load_company_dimension(spark: SparkSession, folder: str, root: str) -> None:
    """First load or daily incremental load of the company dimension, then its load mark.

    Only the buckets of the batch's companies are read and written; an empty batch writes and logs nothing.
    """
    table = warehouse_table(spark, root, wh.COMPANY_TABLE)
    mark = read_load_mark(load_log(spark, root), *wh.COMPANY_MARK) if table.is_stored else None
    batch = wh.registry_batch(comp.registry(spark, folder), mark)
    obs = comp.company_observations(batch)
    touched = table.buckets_of(obs)
    if not touched:
        return
    prior = table.read(touched).select(*COMPANY_DIM_COLUMNS)
    dim = wh.company_changes(prior, batch)[0] if table.is_stored else comp.company_dimension(obs)
    new = conform_schema(comp.with_company_ids(dim), wh.declared_schema(wh.COMPANY_TABLE))
    table.replace(new, touched if table.is_stored else None)
    append_mark(mark_row(obs, "day", *wh.COMPANY_MARK), root)


def land_bronze(payloads: DataFrame, bronze: str) -> None:
    """Keep payloads untouched by feed and snapshot day; only the partitions present in
    ``payloads`` are replaced, so landing the same input twice changes nothing."""
    (payloads.select(*ingest.PAYLOAD_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("feed", "snapshot_date").parquet(bronze))


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every fetched payload in a fresh bronze folder and return what the folder holds."""
    bronze, rows = fresh_folder(spark, "bronze"), ingest.payloads(spark, folder).select(*ingest.PAYLOAD_COLUMNS)
    land_bronze(rows, bronze)
    return spark.read.schema(rows.schema).parquet(bronze).select(*ingest.PAYLOAD_COLUMNS)


def quarantine_invalid_payloads(spark: SparkSession, folder: str, target: str) -> None:
    """Write the payloads whose body is not a valid envelope to ``target``."""
    checks = ingest.payload_validation(spark, folder).where(~F.col("is_valid")).select("payload_id")
    bad = ingest.payloads(spark, folder).join(checks, "payload_id", "left_semi")
    bad.write.mode("overwrite").parquet(target)


def ingest_feed(spark: SparkSession, folder: str, table: str, table_path: str, index_path: str | None = None) -> int:
    """Append the feed's unseen record states to a stored raw table; returns rows added.

    Whether a state is stored is looked up in an index beside the table (``index_path``), so a
    run reads the part of it that the batch's digests fall into, not the table.  Reruns add
    nothing, because the index first takes in the files that were just appended.
    """
    schema = raw_schema(table)
    states = T.StructType([field for field in schema.fields if field.name in ingest.state_columns(table)])
    index = StateIndex(spark, index_path or f"{table_path.rstrip('/')}.states", states)
    if is_table(spark, table_path):
        index.catch_up(spark.read.parquet(table_path))
    # The batch is used twice and appended to a table that later runs read: store it first.
    checkpoint_root(spark)
    batch = ingest.feed_states(ingest.payloads(spark, folder), table).groupBy(*states.names).agg(F.min("data").alias("data")).checkpoint(eager=True)
    new = index.unseen(batch, "data").select(*RAW_COLUMNS[table]).checkpoint(eager=True)
    count = new.count()
    if count:
        new.write.mode("append").parquet(table_path)
    return count


def load_statement_files(spark: SparkSession, folder: str, target: str, quarantine: str) -> None:
    """Load report files into a statement table partitioned by period and source file.

    Reloading a file replaces only that file's rows (dynamic partition overwrite on
    the file's partition).  A file without data lines leaves one row without a line
    number, so that it replaces its earlier rows too; ``stored_statements`` leaves such
    rows out.  Misnamed ``.csv`` files go to ``quarantine``.
    """
    files = read_table(spark, folder, "report_files")
    R.misnamed_reports(files).select("file_path", "modified_at").write.mode("overwrite").parquet(quarantine)
    blank = R.matching_reports(files).where(F.coalesce(F.size(R.data_line_array(F.col("content"))), F.lit(0)) <= 0)
    blank = blank.select("file_path", R.report_period(R.file_name(F.col("file_path"))).alias("period"))
    rows = R.load_statements(files).unionByName(blank, allowMissingColumns=True)
    (rows.withColumn("source_file", F.sha2("file_path", 256)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period", "source_file").parquet(target))


def stored_statements(spark: SparkSession, target: str) -> DataFrame:
    """The statement rows of a table written by ``load_statement_files``."""
    return spark.read.parquet(target).where(F.col("line_no").isNotNull()).drop("source_file")


def write_csv(df: DataFrame, path: str) -> None:
    """A headed CSV extract."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_toll_extracts(spark: SparkSession, folder: str, out: str) -> None:
    """Headed CSV extracts of the three toll files and the consolidated passages.

    The archives are expanded once; the four outputs reuse the expanded lines.
    """
    lines = toll.archive_lines(spark, folder)
    checkpoint_root(spark)
    lines = lines.checkpoint(eager=True)
    write_csv(toll.vehicles(lines), _path(out, "csv_data"))
    write_csv(toll.plazas(lines), _path(out, "tsv_data"))
    write_csv(toll.payments(lines), _path(out, "fixed_width_data"))
    write_csv(toll.consolidate(lines), _path(out, "transformed_data"))


def quarantine_invalid_dates(spark: SparkSession, folder: str, target: str) -> None:
    """Write the registry and branch rows that hold an invalid date text, by table."""
    reg = comp.registry(spark, folder)
    reg.where(parse_iso_day(F.col("data")).isNull()).write.mode("overwrite").parquet(_path(target, "info_cadastral_entidades"))
    br = spark.read.parquet(f"{folder.rstrip('/')}/agencias.parquet")
    bad = parse_iso_day(F.col("data")).isNull() | (
        F.col("data_inicio").isNotNull() & parse_iso_or_br_day(F.col("data_inicio")).isNull())
    br.where(bad).write.mode("overwrite").parquet(_path(target, "agencias"))


def write_registry_backfill(spark: SparkSession, folder: str, table_path: str) -> None:
    """Write the registry rebuilt from the stored snapshots (invalid payloads skipped)."""
    ingest.registry_backfill(spark, folder).write.mode("errorifexists").parquet(table_path)


def load_address_with_branches(spark: SparkSession, folder: str, root: str) -> str:
    """Write the combined head-office and branch address dimension as a new version."""
    dim = addr.with_address_ids(addr.dim_address_with_branches(spark, folder))
    return write_version(spark, dim, root, "dim_endereco_completo")


def publish_dimensions(spark: SparkSession, root: str, database: str) -> list[str]:
    """Fill the catalog's dimension tables with what the warehouse holds now; returns those filled.

    Tables are created in their declared layout if absent, so SQL users see the same names and
    types from one load to the next.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    filled = []
    for table in (wh.ADDRESS_TABLE, wh.COMPANY_TABLE, wh.CONGLOMERATE_TABLE):
        current = current_version(spark, root, table)
        if current is not None:
            columns = ", ".join(f"{name} {kind}" for name, kind in WAREHOUSE_TABLES[table])
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet")
            insert_by_name(current, f"{database}.{table}", overwrite=True)
            filled.append(table)
    return filled
