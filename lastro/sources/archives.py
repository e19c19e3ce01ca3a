"""Toll-road file drops: zip or gzip-compressed tar archives with three member files.

Archives are stored whole, one per row.  ``mapInPandas`` expands them on the
executors, one archive at a time per task, into (archive, member, line number,
line) rows; everything after that is plain DataFrame work.  The format is found
from the content's magic bytes, since some ``.tgz`` files are really zip archives.
"""

from __future__ import annotations

import io
import sys
import tarfile
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The expansion helpers below run in executor Python workers.  Pickling this
# module by value ships them with the task, so executors need no install of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_LINES_SCHEMA = "archive_path string, member string, line_no int, line string, first_line string"

_ZIP_MAGIC = b"PK"
_GZIP_MAGIC = b"\x1f\x8b"


def archive_members(content: bytes) -> Iterator[tuple[str, BinaryIO]]:
    """(name, stream) of each regular member file, in archive order.

    A stream is decompressed as it is read, and must be read before the next member.
    """
    if content[:2] == _ZIP_MAGIC:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    with zf.open(info) as stream:
                        yield info.filename, stream
    elif content[:2] == _GZIP_MAGIC:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r|gz") as tf:
            for member in tf:
                if member.isfile():
                    yield member.name, tf.extractfile(member)
    else:
        raise ValueError("unknown archive format")


def text_lines(stream: BinaryIO) -> Iterator[str]:
    """UTF-8 lines without their LF or CRLF terminator; a final terminator adds no line."""
    rest = b""
    while part := stream.read(READ_BYTES):
        *lines, rest = (rest + part).split(b"\n")
        for line in lines:
            yield line.removesuffix(b"\r").decode()
    if rest:
        yield rest.removesuffix(b"\r").decode()


READ_BYTES = 1 << 20
LINES_PER_FRAME = 10_000


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """No more than ``LINES_PER_FRAME`` lines of a member are held at once, however large it is."""
    for batch in batches:
        for path, content in zip(batch["archive_path"], batch["content"]):
            for name, stream in archive_members(bytes(content)):
                lines, done, first = text_lines(stream), 0, None
                while part := list(islice(lines, LINES_PER_FRAME)):
                    first = part[0] if first is None else first
                    numbers = range(done + 1, done + 1 + len(part))
                    frame = pd.DataFrame({"archive_path": path, "member": name, "line_no": numbers, "line": part, "first_line": first})
                    yield frame.astype({"line_no": "int32"})
                    done += len(part)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Every line of every member file of every archive, with the member's first line.

    Carrying the first line (a header, for headed files) on each row lets parsers
    find fields by header name without joining lines back to their header.

    Archives are hash-spread by path before expansion, so large drops expand in
    parallel rather than in the task that happened to read them.
    """
    spread = archives.select("archive_path", "content").repartition("archive_path")
    return spread.mapInPandas(_expand, MEMBER_LINES_SCHEMA)


def member_base_name(member: F.Column) -> F.Column:
    """Member name without any directory prefix."""
    return F.regexp_extract(member, r"([^/]*)$", 1)
