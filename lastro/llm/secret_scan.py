"""Secrets in text: pattern matches plus candidates confirmed by decoding their structure.

Patterns find assignments, access keys and long hex runs.  Longer base64 and hex runs are
decoded and reported as keys only if they hold a private-key encoding whose nested lengths
all add up.  A base64 key may be wrapped, with indented lines or with line breaks written as
backslash and letter, as in JSON strings; it ends where its encoding ends.  Dotted tokens are reported as signed tokens only if their header names an
algorithm.  Each text is searched whole, inside its own task.

Defined results: a null or empty text has no spans; repeated rows each give one result row;
an empty table gives no rows; other columns keep their values and play no part.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.llm.words import byte_texts, pieces
from lastro.sources.tables import read_table

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")
MASK = "[secret]"

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# A long base64 run that starts like a DER sequence (M) or an OpenSSH container (b), also right after a written escape.
KEY_START = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}+")
KEY_LINE = re.compile(r"([A-Za-z0-9+/]++)(={0,2})")
LINE_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)(?:[\x20\t]|\\+t)*")
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}+(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,}+)\.([A-Za-z0-9_-]{2,}+)\.[A-Za-z0-9_-]*+")

SEQUENCE, INTEGER = 0x30, 0x02
#: RSA keys have the most parts of all private-key encodings.
MOST_PARTS = 10
OPENSSH_MAGIC = b"openssh-key-v1\x00"
# What every private-key encoding starts with: the magic, or a sequence's length and a version number.
KEY_HEAD = re.compile(rb"(?s)openssh-key-v1\x00|0(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\x00\x01]")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    end: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def find_secrets(text: str) -> list[Span]:
    """All spans of one text by start, then kind in the order of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [Span(*m.span(), "hex") for m in HEX.finditer(text)]
    found += base64_keys(text)
    found += [Span(*m.span(), "key") for m in LONG_HEX.finditer(text) if private_key_size(bytes.fromhex(m[0]))]
    found += [Span(*m.span(), "signed") for m in SIGNED.finditer(text) if names_algorithm(m[1])]
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


class WrappedLines:
    """Consecutive base64 lines of a text from ``start`` on, with their letters joined."""

    def __init__(self, text: str, start: int):
        lines, at = [], start
        while line := KEY_LINE.match(text, at):
            lines.append(line)
            if line[2] or not (gap := LINE_BREAK.match(text, line.end())):
                break
            at = gap.end()
        self.letters = "".join(line[1] for line in lines)
        self.ends = [line.end() for line in lines]
        self.letters_to = list(accumulate(len(line[1]) for line in lines))
        self.letters_before = {line.start(): reach - len(line[1]) for line, reach in zip(lines, self.letters_to)}


class Base64Bytes:
    """The bytes that base64 ``letters`` stand for from ``start`` on, decoded only where they are read."""

    def __init__(self, letters: str, start: int):
        self.letters, self.start = letters, start

    def __len__(self) -> int:
        # A last letter alone in its group of four holds no whole byte.
        return (len(self.letters) - self.start) * 3 // 4

    def __getitem__(self, part: slice) -> bytes:
        low, high, _ = part.indices(len(self))
        group = low // 3
        letters = self.letters[self.start + 4 * group:self.start + 4 * -(-high // 3)]
        return decoded_base64(letters)[low - 3 * group:high - 3 * group]


def base64_keys(text: str) -> Iterator[Span]:
    """Private keys in base64, on one line or wrapped."""
    done, wrapped = 0, None
    for start in KEY_START.finditer(text):
        at = start.start()
        if at < done or not KEY_HEAD.match(base64.b64decode(start[0][:40])):
            continue
        # Lines that broken keys share are joined once.
        if wrapped is None or at not in wrapped.letters_before:
            wrapped = WrappedLines(text, at)
        before = wrapped.letters_before[at]
        size = private_key_size(Base64Bytes(wrapped.letters, before))
        if size:
            # Lines below the key may look like base64 too.
            done = wrapped.ends[bisect_left(wrapped.letters_to, before - (-size * 4 // 3))]
            yield Span(at, done, "key")


def decoded_base64(value: str) -> bytes:
    """The bytes of a base64 run in either alphabet; empty if it is none."""
    value = value.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(value + "=" * (-len(value) % 4), validate=True)
    except binascii.Error:
        return b""


def names_algorithm(header: str) -> bool:
    """Is this the encoded JSON header of a signed token?"""
    if not header.startswith(("eyJ", "eyA", "ewo", "ewog")):
        return False
    try:
        fields = json.loads(decoded_base64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def private_key_size(data: bytes | Base64Bytes) -> int:
    """Bytes of the complete private-key encoding that ``data`` starts with; 0 if there is none.

    Either a DER sequence that opens with a small version number and whose parts fill it
    exactly, or an OpenSSH container whose length-prefixed fields fit.
    """
    if data[:len(OPENSSH_MAGIC)] == OPENSSH_MAGIC:
        return openssh_size(data)
    outer = der_part(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE:
        return 0
    _, at, end = outer
    n_parts = 0
    while at < end:
        part = der_part(data, at, end)
        if part is None or n_parts == MOST_PARTS:
            return 0
        tag, start, at = part
        if not n_parts and not (tag == INTEGER and at - start == 1 and data[start:at] <= b"\x01"):
            return 0
        n_parts += 1
    return end if n_parts >= 3 else 0


def openssh_size(data: bytes | Base64Bytes) -> int:
    """Bytes of an OpenSSH container; all of ``data`` if it breaks off after the opening fields."""
    at = len(OPENSSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4])
    if at + 4 > len(data):
        return 0
    n_keys, at = int.from_bytes(data[at:at + 4]), at + 4
    for _ in range(n_keys + 1):  # public keys, then the private part
        if at + 4 > len(data):
            return len(data)
        at += 4 + int.from_bytes(data[at:at + 4])
    return min(at, len(data))


def der_part(data: bytes | Base64Bytes, at: int, limit: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the DER value at ``at``; None if it does not fit below ``limit``."""
    if at + 2 > limit:
        return None
    head = data[at:at + 6]
    tag, length, start = head[0], head[1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > limit:
            return None
        length, start = int.from_bytes(head[2:2 + size]), start + size
    return (tag, start, start + length) if start + length <= limit else None


def masked(text: str, found: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by one mask."""
    out, done = [], 0
    for span in found:
        if span.start >= done:
            out += [text[done:span.start], MASK]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def scan(docs: DataFrame) -> DataFrame:
    """Every span of every row of ``docs`` (doc_id, text): one row each with an array of spans."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("found", T.ArrayType(span))])
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [
                [{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(text.decode(errors="replace"))]
                for text in byte_texts(batch)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, type=kinds)], names=["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret masked in ``text``; rows, order of columns and other values stay."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            at = batch.schema.get_field_index("text")
            column = batch.column(at)
            texts = [None if text is None else masked(text, find_secrets(text)) for text in column.to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, type=column.type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold secrets?  Counts per pattern, a digest of its spans, and all spans."""

    def count(kind: str):
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda span: span["kind"].isin(*PATTERN_KINDS))
    return scan(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERN_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )
