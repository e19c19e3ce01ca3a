"""Joins of whole documents with a list of ids, without moving the texts if the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About 100 MB on each executor.  Longer lists are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def is_short(ids: DataFrame) -> bool:
    return ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` joined on ``doc_id`` with ``ids`` (doc_id, ...), a stored table, so that counting it is cheap."""
    return docs.join(F.broadcast(ids) if is_short(ids) else ids, "doc_id", how)


def with_details(docs: DataFrame, details: DataFrame, keep_others: bool) -> DataFrame:
    """``docs`` with the columns of ``details`` (doc_id, ...), a stored table with a row per id.

    Only documents that have details move.  The others get nulls if ``keep_others``.
    """
    ids = details.select("doc_id")
    if not is_short(ids):
        return docs.join(details, "doc_id", "left" if keep_others else "inner")
    joined = docs.join(F.broadcast(ids), "doc_id", "left_semi").join(details, "doc_id")
    if not keep_others:
        return joined
    empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in details.schema if field.name != "doc_id"]
    return joined.unionAll(docs.join(F.broadcast(ids), "doc_id", "left_anti").select("doc_id", *(c for c in docs.columns if c != "doc_id"), *empty))
