"""Stable surrogate keys.

A global ``row_number`` does not scale and ``monotonically_increasing_id`` changes
between runs, so keys are the first 15 hex digits (60 bits) of an MD5 digest of the
business key, read as a base-16 integer.  The same inputs give the same id on every
run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def surrogate_id(*parts: Column) -> Column:
    """60-bit id of the text ``part1|part2|...``; NULL when any part is NULL."""
    text = F.concat_ws(KEY_SEPARATOR, *parts) if len(parts) > 1 else parts[0]
    null_part = None
    for p in parts:
        cond = p.isNull()
        null_part = cond if null_part is None else null_part | cond
    digest = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    return F.when(~null_part, digest)
