"""URL filter: host and path rules looked up in memory-mapped sorted digest arrays.

Rules are packed into files of 64-bit xxhash keys in ascending order, followed by the rule
texts.  Spark hands each file to every executor once; tasks map it into memory, probe it
with a vectorised binary search and compare the stored text, so a hash collision never
decides.  A rule list of any length becomes several files of bounded size.

Defined results: a null url, or one without ``://``, has an empty host and path, fits no
rule and gets the default verdict; repeated rows each give one result row; empty tables give
no rows; other columns play no part.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.sources.tables import read_table

RULES_PER_FILE = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with the rule's.

    ``site`` is the host followed by the path, such as ``example.com/en/``.
    """

    verdict: str
    site: str


#: Which sites the crawl keeps.
SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


class DigestArray:
    """One packed rule file, mapped into memory.

    Layout: the number of rules, their keys in ascending order, the end of each text, then
    the texts; a text is the rule's verdict, a space and its site.
    """

    def __init__(self, path: str):
        size = int(np.memmap(path, dtype="<u8", mode="r", shape=(1,))[0])
        self.keys = np.memmap(path, dtype="<u8", mode="r", offset=8, shape=(size,)) if size else np.empty(0, "<u8")
        self.ends = np.memmap(path, dtype="<u8", mode="r", offset=8 + 8 * size, shape=(size,)) if size else self.keys
        self.texts = np.memmap(path, dtype="u1", mode="r", offset=8 + 16 * size) if size else self.keys

    @staticmethod
    def write(path: str, rules: list[Rule]) -> None:
        packed = sorted((xxhash.xxh64_intdigest(rule.site), f"{rule.verdict} {rule.site}".encode()) for rule in set(rules))
        ends = np.cumsum([len(text) for _, text in packed], dtype="<u8")
        with open(path, "wb") as file:
            for part in (np.array([len(packed)], "<u8"), np.array([key for key, _ in packed], "<u8"), ends):
                file.write(part.tobytes())
            file.write(b"".join(text for _, text in packed))

    def find(self, sites: list[str]) -> dict[str, str]:
        """The verdicts of those ``sites`` that are rules."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, sites), dtype=np.uint64, count=len(sites))
        first = np.searchsorted(self.keys, digests, side="left")
        last = np.searchsorted(self.keys, digests, side="right")
        found = {}
        for probe in np.flatnonzero(last > first):
            for at in range(first[probe], last[probe]):
                start = int(self.ends[at - 1]) if at else 0
                verdict, site = self.texts[start:int(self.ends[at])].tobytes().decode().split(" ", 1)
                if site == sites[probe]:
                    found[site] = verdict
        return found


def url_host(url: Column) -> Column:
    """The host after ``://``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path after the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_sites(host: str, path: str, depths: list[int], lengths: list[int]) -> list[str]:
    """Every rule that could fit: parent domains and path prefixes of the sizes that rules have.

    ``depths`` are numbers of labels in descending order.
    """
    labels = host.split(".")
    domains = [".".join(labels[-depth:]) for depth in depths if depth <= len(labels)]
    return [domain + path[:length] for domain in domains for length in lengths if length <= len(path)]


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages`` (page_id, url).

    The longest fitting rule wins; between equally long ones, the one with the longer host.
    Where the list gives one site both verdicts, it is blocked.
    """
    context = pages.sparkSession.sparkContext
    names, depths, lengths, rules = [], set(), set(), iter(rules)
    while block := list(islice(rules, RULES_PER_FILE)):
        names.append(f"url-rules-{uuid.uuid4().hex}")
        path = os.path.join(SparkFiles.getRootDirectory(), names[-1])
        DigestArray.write(path, block)
        context.addFile(path)
        for host, slash, path in (rule.site.partition("/") for rule in block):
            depths.add(host.count(".") + 1)
            lengths.add(len(slash + path))
    deepest_first, prefixes = sorted(depths, reverse=True), sorted(lengths)
    schema = T.StructType([
        pages.schema["page_id"], *(T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict"))
    ])

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in names]
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            sites = [fitting_sites(host, path, deepest_first, prefixes) if host else [] for host, path in zip(hosts, paths)]
            distinct = list({site for each in sites for site in each})
            verdicts: dict[str, str] = {}
            for array in arrays:
                for site, verdict in array.find(distinct).items():
                    verdicts[site] = max(verdict, verdicts.get(site, ""))  # block sorts after allow
            # Longer hosts come first, and max keeps the first of equals.
            best = [max((site for site in each if site in verdicts), key=len, default=None) for each in sites]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), batch.column(2), pa.array(best, pa.string()),
                pa.array([verdicts.get(site, default) for site in best], pa.string()),
            ], names=["page_id", "host", "path", "rule", "verdict"])

    url = F.col("url")
    return pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")).mapInArrow(probe, schema)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages does the site list let through, and by which rule?"""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
