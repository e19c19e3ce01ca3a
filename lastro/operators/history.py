"""Type-2 history, insert-if-absent loads and load marks.

Versions are computed as a pure function of observations, so a dimension can be
rebuilt or merged without ``UPDATE``: the caller writes the result to a fresh
location and advances the load mark last.

Rules for turning observations into versions, per business key:

* one observation per key and day survives: a higher ``priority`` wins (stored
  versions rank below new rows), then the latest timestamp, then the greatest
  attribute tuple (NULL lowest, strings in code-point order);
* a surviving day whose attributes equal the previous surviving day's (NULLs
  equal) is dropped, so only consecutive repeats merge and A->B->A keeps three
  versions;
* every remaining day starts a version that ends the day before the next one
  starts; the last version is open (``date_end`` NULL).

The per-day reduction is a partial aggregate (map-side combine) on (key, day), so
a hot key is pre-reduced before it is shuffled; the windows then see at most one
row per key and calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_match(left: str, right: str, cols: Sequence[str]) -> Column:
    """Join condition ``left.c <=> right.c`` for every column, on two aliased frames."""
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def build_versions(
    observations: DataFrame,
    key_cols: Sequence[str],
    day_col: str,
    attr_cols: Sequence[str],
    ts_col: str | None = None,
    priority_col: str | None = None,
    start_col: str = "registration_date",
    end_col: str = "date_end",
) -> DataFrame:
    """Versions of each key from dated observations (see module rules).

    Returns ``key_cols + [start_col, end_col] + attr_cols``.
    """
    rank_fields = []
    if priority_col is not None:
        rank_fields.append(F.col(priority_col).alias("_priority"))
    if ts_col is not None:
        rank_fields.append(F.col(ts_col).alias("_ts"))
    attrs = F.struct(*[F.col(a) for a in attr_cols]).alias("_attrs")
    best = (
        observations.where(F.col(day_col).isNotNull())
        .groupBy(*key_cols, F.col(day_col).alias("_day"))
        .agg(F.max(F.struct(*rank_fields, attrs)).alias("_best"))
        .select(*key_cols, "_day", F.col("_best._attrs").alias("_attrs"))
    )
    by_key = Window.partitionBy(*key_cols).orderBy("_day")
    changed = best.withColumn("_prev", F.lag("_attrs").over(by_key)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_attrs"))
    )
    return changed.select(
        *key_cols,
        F.col("_day").alias(start_col),
        F.date_sub(F.lead("_day").over(by_key), 1).alias(end_col),
        *[F.col(f"_attrs.{a}").alias(a) for a in attr_cols],
    )


def merge_versions(
    stored: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    day_col: str,
    attr_cols: Sequence[str],
    ts_col: str | None = None,
    start_col: str = "registration_date",
    end_col: str = "date_end",
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of observations into a stored dimension.

    Only keys present in the batch are recomputed: their stored versions are
    replayed as observations ranked below batch rows on the same day, then the
    version rules run over the union.  Returns ``(dimension, changes)``; see
    ``version_changes`` for the kinds of change.
    For batches dated on or after every stored version the result equals a full
    rebuild over all observations.
    """
    touched = batch.select(*key_cols).distinct()
    st, tk = stored.alias("s"), touched.alias("t")
    stored_touched = st.join(tk, null_safe_match("s", "t", key_cols), "left_semi")
    ts_type = batch.schema[ts_col].dataType.simpleString() if ts_col else None
    replay = stored_touched.select(
        *key_cols,
        F.col(start_col).alias(day_col),
        *([F.lit(None).cast(ts_type).alias(ts_col)] if ts_col else []),
        *attr_cols,
        F.lit(0).alias("_priority"),
    )
    fresh = batch.select(
        *key_cols, day_col, *([ts_col] if ts_col else []), *attr_cols, F.lit(1).alias("_priority")
    )
    rebuilt = build_versions(
        replay.unionByName(fresh), key_cols, day_col, attr_cols, ts_col=ts_col,
        priority_col="_priority", start_col=start_col, end_col=end_col,
    )
    out_cols = [*key_cols, start_col, end_col, *attr_cols]
    changes = version_changes(stored_touched.select(*out_cols), rebuilt, key_cols, start_col, end_col)
    untouched = st.join(tk, null_safe_match("s", "t", key_cols), "left_anti").select(*out_cols)
    dimension = untouched.unionByName(rebuilt.select(*out_cols))
    return dimension, changes


def version_changes(prior: DataFrame, new: DataFrame, key_cols: Sequence[str],
                    start_col: str = "registration_date", end_col: str = "date_end") -> DataFrame:
    """Difference between two builds of one dimension.

    Versions of ``new`` missing from ``prior`` are an ``insert``; versions whose
    attributes changed on the same start day are a ``replace`` and those whose end
    moved a ``close``, both carrying the new row; versions missing from ``new`` are a
    ``remove`` and carry the stored row.  Applying them to ``prior`` gives ``new``.
    """
    match = [*key_cols, start_col]
    attrs = [c for c in new.columns if c not in (*match, end_col)]
    joined = new.withColumn("_there", F.lit(True)).alias("n").join(
        prior.withColumn("_there", F.lit(True)).alias("p"), null_safe_match("n", "p", match), "full")
    removed = F.col("n._there").isNull()
    differs = ~F.struct(*[F.col(f"n.{c}") for c in attrs]).eqNullSafe(F.struct(*[F.col(f"p.{c}") for c in attrs]))
    change = (
        F.when(F.col("p._there").isNull(), F.lit("insert"))
        .when(removed, F.lit("remove"))
        .when(differs, F.lit("replace"))
        .when(~F.col(f"n.{end_col}").eqNullSafe(F.col(f"p.{end_col}")), F.lit("close"))
    )
    rows = [F.when(removed, F.col(f"p.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in new.columns]
    return joined.select(*rows, change.alias("change")).where(F.col("change").isNotNull())


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their rank.

    The ranking runs in two stages: first within (group, bucket), where the bucket
    is a hash of ``salt_col``, keeping ``k`` rows per bucket; then within the group
    over at most ``k * buckets`` survivors.  A group holding a large share of the
    rows is thus never sorted in one task.
    """
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
        staged = df.withColumn("_bucket", bucket)
        first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        df = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def open_versions(dim: DataFrame, end_col: str = "date_end") -> DataFrame:
    """The current version of each key."""
    return dim.where(F.col(end_col).isNull())


def versions_as_of(dim: DataFrame, day, start_col: str = "registration_date",
                   end_col: str = "date_end") -> DataFrame:
    """Versions valid on ``day`` (both ends inclusive)."""
    d = F.lit(day).cast("date")
    return dim.where((F.col(start_col) <= d) & (F.col(end_col).isNull() | (F.col(end_col) >= d)))


def carry_versions(facts: DataFrame, key_col: str, day_col: str, versions: dict[str, DataFrame]) -> DataFrame:
    """``facts`` with one column per entry of ``versions``: the value valid on the fact's day, or NULL.

    Each version frame has (key, start, end, value), with intervals of one key that don't overlap.
    Facts and versions are sorted together by key and day, and the last version seen is carried
    forward, so a fact meets one version of each kind instead of its key's whole history.
    """
    columns = facts.columns
    rows = facts.select(F.col(key_col).alias("_key"), F.col(day_col).alias("_day"), F.struct(*columns).alias("_fact"))
    for name, frame in versions.items():
        own = frame.where("key IS NOT NULL").select(F.col("key").alias("_key"), F.col("start").alias("_day"), F.struct("end", "value").alias(name))
        rows = rows.unionByName(own, allowMissingColumns=True)
    # A version that starts on the fact's day is valid on it: versions sort first.
    so_far = Window.partitionBy("_key").orderBy("_day", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.select("_day", "_fact", *(F.last(name, ignorenulls=True).over(so_far).alias(name) for name in versions)).where("_fact IS NOT NULL")
    valid = {name: F.when(F.coalesce(F.col(f"{name}.end") >= F.col("_day"), F.col(name).isNotNull()), F.col(f"{name}.value")) for name in versions}
    return carried.select("_fact.*", *(value.alias(name) for name, value in valid.items()))


def insert_if_absent(batch: DataFrame, stored: DataFrame, state_cols: Sequence[str],
                     date_col: str, nulls_equal: bool = True) -> DataFrame:
    """Record states of ``batch`` not present in ``stored``, each once with its earliest date.

    A state is the tuple of ``state_cols``.  With ``nulls_equal`` (the default) NULL
    matches NULL; with ``nulls_equal=False`` a state holding a NULL never matches,
    as under a SQL ``UNIQUE`` constraint.  The in-batch reduction is a partial
    aggregate, and the stored side is reduced to distinct states (also a partial
    aggregate) before the anti join, so a state stored many times is not shuffled
    to one task in full.
    """
    states = batch.groupBy(*state_cols).agg(F.min(date_col).alias(date_col))
    s, t = states.alias("b"), stored.select(*state_cols).distinct().alias("t")
    if nulls_equal:
        cond = null_safe_match("b", "t", state_cols)
    else:
        cond = None
        for c in state_cols:
            term = F.col(f"b.{c}") == F.col(f"t.{c}")
            cond = term if cond is None else cond & term
    new = s.join(t, cond, "left_anti")
    return new.select(*[F.col(f"b.{c}").alias(c) for c in state_cols], F.col(f"b.{date_col}").alias(date_col))


def load_marks(control: DataFrame) -> DataFrame:
    """Latest non-NULL load date per (table_name, data_type) of the load log."""
    return control.groupBy("table_name", "data_type").agg(F.max("load_date").alias("last_load_date"))


def read_load_mark(control: DataFrame, table_name: str, data_type: str):
    """The load mark of one table and data type as a Python date, or None."""
    row = (
        control.where((F.col("table_name") == table_name) & (F.col("data_type") == data_type))
        .agg(F.max("load_date").alias("m"))
        .first()
    )
    return None if row is None else row["m"]


def mark_row(batch: DataFrame, day_col: str, table_name: str, data_type: str) -> DataFrame:
    """The load-log row for a finished batch: (latest batch day, table, type); empty if the
    batch is empty."""
    return (
        batch.agg(F.max(F.col(day_col).cast("date")).alias("load_date"))
        .where(F.col("load_date").isNotNull())
        .select("load_date", F.lit(table_name).alias("table_name"), F.lit(data_type).alias("data_type"))
    )
