"""Relational helpers used by the warehouse jobs.

Most steps are plain ``select``/``join``/``groupBy`` calls; these wrappers exist
where a step has a rule worth naming: typed placeholders, conforming to a target
schema with ``try_cast``, tagged unions, explicit earliest/latest deduplication,
set-based updates instead of row-by-row ones, and several counts in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.text import is_blank


def constant_columns(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add constant columns, each ``name -> (value, type)``; ``None`` gives a typed NULL.

    An untyped NULL column cannot be written to most sinks, so every constant is cast.
    """
    return df.withColumns({name: F.lit(value).cast(dtype) for name, (value, dtype) in values.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to warehouse names."""
    return df.withColumnsRenamed(dict(mapping))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in the target's order and types; values that do not convert become NULL.

    Missing columns are added as typed NULLs; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def filter_blank(df: DataFrame, column: str, blank: bool = True) -> DataFrame:
    """Rows whose value is NULL or blank (``blank=True``), or the filled ones."""
    cond = is_blank(F.col(column))
    return df.where(cond if blank else ~cond)


def filter_since(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows at or after the load mark; the bare column compared with a literal, so the
    filter reaches the scan.  No mark keeps every row."""
    if mark is None:
        return df
    dtype = df.schema[column].dataType.simpleString()
    return df.where(F.col(column) >= F.lit(mark).cast(dtype))


def filter_pattern(df: DataFrame, column: str, like: Sequence[str] = (), rlike: Sequence[str] = (),
                   exclude: Sequence[str] = (), any_of: bool = True) -> DataFrame:
    """Rows matching LIKE / regex patterns (any or all of them) and none of ``exclude``."""
    c = F.col(column)
    tests = [c.like(p) for p in like] + [c.rlike(p) for p in rlike]
    cond = None
    for t in tests:
        cond = t if cond is None else (cond | t if any_of else cond & t)
    for p in exclude:
        neg = ~c.like(p)
        cond = neg if cond is None else cond & neg
    return df if cond is None else df.where(cond)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "address_type") -> DataFrame:
    """Stack frames by column name, each tagged with its key."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def dedup_by_date(df: DataFrame, date_col: str, keep: str = "earliest") -> DataFrame:
    """One row per combination of all other columns, with the earliest or latest date.

    An explicit ``min``/``max`` instead of sort-then-drop-duplicates: one shuffle,
    and the kept date is defined.
    """
    others = [c for c in df.columns if c != date_col]
    agg = F.min(date_col) if keep == "earliest" else F.max(date_col)
    return df.groupBy(*others).agg(agg.alias(date_col)).select(*df.columns)


def shared_tuples(left: DataFrame, right: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the rows of either frame and their distinct ``values`` tuples (NULLs equal).

    Adds ``left_rows``, ``right_rows``, ``left_tuples``, ``right_tuples`` and ``shared``, the tuples that both
    hold.  Equal rows are counted before they are shuffled, so a heavily repeated one costs no more than another.
    """
    cols = [*key, *values]
    both = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    tuples = both.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return tuples.groupBy(*key).agg(
        F.sum("_l").alias("left_rows"), F.sum("_r").alias("right_rows"),
        F.count_if(F.col("_l") > 0).alias("left_tuples"), F.count_if(F.col("_r") > 0).alias("right_tuples"),
        F.count_if((F.col("_l") > 0) & (F.col("_r") > 0)).alias("shared"),
    )


def join_update(target: DataFrame, source: DataFrame, keys: Sequence[str], column: str,
                value: str) -> DataFrame:
    """Set ``column`` from ``source.value`` on target rows whose keys match; others keep theirs.

    A set-based left join, instead of one ``UPDATE`` per matched row.
    """
    src = source.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_matched")).dropDuplicates(list(keys))
    joined = target.join(src, list(keys), "left")
    return joined.withColumn(column, F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(column))).select(
        *target.columns)


def counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Total rows and rows matching each predicate, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(p).alias(n) for n, p in predicates.items()])


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Groups of ``cols`` that occur more than once, with their row counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def key_uniqueness(df: DataFrame, key: str, column: str) -> DataFrame:
    """Keys holding more than one distinct value of ``column``."""
    return df.groupBy(key).agg(F.count_distinct(column).alias("n_values")).where(F.col("n_values") > 1)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal table with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def insert_by_name(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into a catalog table, column by column name, whatever their order in either."""
    how = "OVERWRITE" if overwrite else "INTO"
    df.sparkSession.sql(f"INSERT {how} TABLE {table} BY NAME SELECT * FROM {{rows}}", rows=df)
