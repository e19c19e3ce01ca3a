"""Stored tables in hash buckets of a key, so that a small batch touches a small part of them.

The rows of a bucket are the files that the table's log names for it.  A write puts new files
into a folder of their own and then appends one log entry for each bucket that it concerns,
all in one file; until that file is there, readers see the table as it was.  Data files are
never changed, so a frame that was read before a write stays valid, and a write that is
repeated after a failure starts from the same rows.  One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.operators.history import insert_if_absent

LOG_SCHEMA = "version long, bucket int, path string, replaces boolean, n_buckets int"
#: Appends to a bucket before its files are written as one again.
MOST_PARTS = 16

_BUCKET = "_bucket"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BucketTable:
    """The table under ``root``; ``n_buckets`` holds for a new one, a stored one keeps its own."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], n_buckets: int = 64):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, list(key)
        self.version, self.n_buckets = 0, n_buckets
        self.parts: dict[int, list[str]] = defaultdict(list)
        #: The version of the last write to each bucket.
        self.changed: dict[int, int] = {}
        log = _stored(spark, f"{self.root}/_log", LOG_SCHEMA)
        if log is not None:
            since = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("bucket"))
            for row in log.withColumn("since", since).where("since IS NULL OR version >= since").orderBy("version").toLocalIterator():
                self.version, self.n_buckets = max(self.version, row["version"]), row["n_buckets"]
                self.changed[row["bucket"]] = row["version"]
                if row["path"] is not None:
                    self.parts[row["bucket"]].append(row["path"])

    @property
    def is_stored(self) -> bool:
        return self.version > 0

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold, or would hold, the keys of ``rows``."""
        return sorted(row[0] for row in rows.select(self.bucket()).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets only."""
        paths = [path for bucket in (self.parts if buckets is None else buckets) for path in self.parts.get(bucket, [])]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: Iterable[int] | None = None, version: int | None = None) -> None:
        """Make ``rows`` the content of ``buckets``, by default of the whole table.

        A table derived from another one can take over its ``version``, which must be a later one than its own.
        """
        self._write(rows, set(range(self.n_buckets) if buckets is None else buckets), version)

    def crowded(self) -> set[int]:
        """The buckets in many parts."""
        return {bucket for bucket, parts in self.parts.items() if len(parts) >= MOST_PARTS}

    def append(self, rows: DataFrame, merge: bool = True) -> None:
        """Add ``rows``.  With ``merge``, buckets in many parts are written as one again."""
        crowded = self.crowded() if merge else set()
        if crowded:
            crowded &= set(self.buckets_of(rows))
        self._write(self.read(crowded).unionByName(rows.select(self.schema.names)) if crowded else rows, crowded)

    def _write(self, rows: DataFrame, replaced: set[int], version: int | None = None) -> None:
        folder = f"{self.root}/{uuid.uuid4().hex}"
        # Rebalancing splits a bucket with very many rows over tasks and joins small ones.
        dealt = rows.select(*self.schema.names, self.bucket().alias(_BUCKET)).hint("rebalance", F.col(_BUCKET))
        dealt.write.partitionBy(_BUCKET).parquet(folder)
        files = self.spark.read.schema(self.schema).parquet(folder).inputFiles()
        filled = {int(found[1]) for file in files if (found := re.search(rf"/{_BUCKET}=(\d+)/", file))}
        self.version = self.version + 1 if version is None else version
        entries = []
        for bucket in sorted(filled | replaced):
            path = f"{folder}/{_BUCKET}={bucket}" if bucket in filled else None
            entries.append((self.version, bucket, path, bucket in replaced, self.n_buckets))
            self.changed[bucket] = self.version
            self.parts[bucket] = ([] if bucket in replaced else self.parts[bucket]) + [path] * (path is not None)
        if entries:
            self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")


class StateIndex:
    """The distinct record states of a growing table, in buckets of their digest.

    The index follows the table by its files: ``catch_up`` adds the states of files that it has
    not read yet, whoever wrote them.  A run that stops half-way is thus made good by the next.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, n_buckets: int = 64):
        self.spark, self.covered = spark, f"{root.rstrip('/')}/_covered"
        self.states = BucketTable(spark, root, schema, schema.names, n_buckets)

    def catch_up(self, table: DataFrame) -> int:
        """Add what new files of ``table`` hold; returns how many there were."""
        done = _stored(self.spark, self.covered, "file string")
        new = sorted(set(table.inputFiles()) - ({row[0] for row in done.toLocalIterator()} if done is not None else set()))
        if new:
            self.states.append(self.spark.read.schema(table.schema).parquet(*new).select(self.states.schema.names).distinct())
            self.spark.createDataFrame([(file,) for file in new], "file string").coalesce(1).write.mode("append").parquet(self.covered)
        return len(new)

    def unseen(self, batch: DataFrame, date_col: str) -> DataFrame:
        """States of ``batch`` that the index lacks, each once with its earliest date.

        Only the buckets of the batch's digests are read, and states are compared by all their
        values (NULLs equal), so two states with one digest are told apart.
        """
        known = self.states.read(self.states.buckets_of(batch))
        return insert_if_absent(batch, known, self.states.schema.names, date_col)
