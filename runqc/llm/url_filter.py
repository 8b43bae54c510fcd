"""URL rules and block lists in sorted digest arrays.

A list of strings is stored as a sorted array of 64-bit xxhash keys, beside
the strings themselves.  Every machine maps the files into memory once, so
tasks share one copy and load only the pages they touch.  A batch of probes is
one vectorised binary search; each hit is confirmed on the stored string, so
colliding digests change nothing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.llm.tasks import map_batches

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class DigestArray:
    """A stored list of strings, opened from its files; entries have their place in digest order."""

    def __init__(self, prefix: str):
        def mapped(part: str, kind: str) -> np.ndarray:
            path = f"{prefix}.{part}"
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)

        self._keys, self._ends, self._text = mapped("keys", "<u8"), mapped("ends", "<u8"), mapped("text", "u1")

    @staticmethod
    def write(entries: Iterable[tuple[int, str]], prefix: str) -> None:
        """Write (digest, string) pairs that arrive in order of their digests."""
        end = 0
        with open(f"{prefix}.keys", "wb") as keys, open(f"{prefix}.ends", "wb") as ends, open(f"{prefix}.text", "wb") as text:
            for key, entry in entries:
                data = entry.encode()
                end += len(data)
                keys.write(key.to_bytes(8, "little"))
                ends.write(end.to_bytes(8, "little"))
                text.write(data)

    def entry(self, place: int) -> str:
        start = int(self._ends[place - 1]) if place else 0
        return self._text[start : int(self._ends[place])].tobytes().decode()

    def find(self, probes: list[str]) -> np.ndarray:
        """The place of each probe, or -1."""
        digests = np.fromiter((digest(p) for p in probes), np.uint64, len(probes))
        place = np.searchsorted(self._keys, digests)
        found = np.full(len(probes), -1)
        inside = np.flatnonzero(place < len(self._keys))
        for i in inside[self._keys[place[inside]] == digests[inside]].tolist():
            at = int(place[i])
            # Strings with one digest stand side by side.
            while at < len(self._keys) and self._keys[at] == digests[i]:
                if self.entry(at) == probes[i]:
                    found[i] = at
                    break
                at += 1
        return found


def digest(entry: str) -> int:
    return xxhash.xxh64_intdigest(entry.encode())


def ship_entries(entries: DataFrame, label: str) -> str:
    """Store the distinct strings of ``entries.entry`` and send them to all machines.

    Spark computes and sorts the digests (xxhash with seed 0, as 16 hex digits);
    the driver only streams the sorted rows to the files.  Returns the name to
    open them by.  The list must fit a machine's disk.
    """
    spark = entries.sparkSession

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [f"{digest(e):016x}" for e in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), batch.column(0)], ["key", "entry"])

    rows = map_batches(entries.select("entry").dropna().distinct(), hashed, "key string, entry string")
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    prefix = os.path.join(tempfile.mkdtemp(prefix="runqc-digests-"), name)
    DigestArray.write(((int(r.key, 16), r.entry) for r in rows.orderBy("key", "entry").toLocalIterator()), prefix)
    for part in ("keys", "ends", "text"):
        spark.sparkContext.addFile(f"{prefix}.{part}")
    return name


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_names: DataFrame) -> DataFrame:
    """A verdict for every page.

    ``rules`` maps host and path prefix, like ``example.org/en/``, to ``allow``
    or ``block``.  A rule holds for its host and all subdomains; the longest
    that fits decides.  Without one, a page is blocked if a label of its host
    is in ``blocked_names.entry``, and allowed otherwise.  One row per page
    row: page_id, host, path, rule, verdict and the listed name, if any.  Null
    and malformed URLs have an empty host and path, which no rule fits.
    """
    spark: SparkSession = pages.sparkSession
    rule_list = ship_entries(spark.createDataFrame([(r,) for r in rules], "entry string"), "rules")
    name_list = ship_entries(blocked_names, "names")
    path_lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    schema = "page_id long, host string, path string, rule string, listed string"

    def longest_rules(hosts: list[str], paths: list[str], known: DigestArray) -> list[str | None]:
        probes, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            labels = host.split(".")
            for k in range(len(labels) if host else 0):
                suffix = ".".join(labels[k:])
                own = [suffix + path[:n] for n in path_lengths if len(path) >= n]
                probes += own
                owner += [i] * len(own)
        best: list[str | None] = [None] * len(hosts)
        for at in np.flatnonzero(known.find(probes) >= 0).tolist():
            if len(probes[at]) > len(best[owner[at]] or ""):
                best[owner[at]] = probes[at]
        return best

    def listed_names(hosts: list[str], known: DigestArray) -> list[str | None]:
        probes = [(label, i) for i, host in enumerate(hosts) for label in host.split(".")]
        found: list[str | None] = [None] * len(hosts)
        for at in np.flatnonzero(known.find([p[0] for p in probes]) >= 0).tolist():
            found[probes[at][1]] = probes[at][0]
        return found

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = (DigestArray(SparkFiles.get(f"{n}.keys").removesuffix(".keys")) for n in (rule_list, name_list))
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            found = pa.array(longest_rules(hosts, paths, known), pa.string())
            listed = pa.array(listed_names(hosts, names), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, listed], ["page_id", "host", "path", "rule", "listed"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    judged = map_batches(parts, judge, schema)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    own = F.when(F.col("listed").isNotNull(), "block").otherwise("allow")
    verdict = F.coalesce(F.get(F.array(F.element_at(by_rule, F.col("rule"))), F.lit(0)), own)
    return judged.withColumn("verdict", verdict)
