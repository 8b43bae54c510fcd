"""Shards of nearly equal bytes that keep equal texts together.

Equal texts form a group that is never split.  The groups are put in order,
largest first, and cut into contiguous runs.  The capacity of a run is the
smallest for which greedy filling needs no more runs than there are shards,
found by binary search; the first run is cut there, and the rest is treated
alike, so one huge group does not leave the other shards uneven.

Groups of equal size and count are interchangeable until their place in the
order is fixed.  The search therefore needs only the number of groups of each
kind: distinct sizes add up to the whole, so T bytes have fewer than
sqrt(2 T) of them, and far fewer in practice.  Rows are numbered in parallel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged

# Buckets of the order in which rows are numbered side by side.
BUCKET_ROWS = 50_000


class GroupRuns:
    """Kinds of groups in order: bytes and rows of one group, and how many there are."""

    def __init__(self, size: np.ndarray, rows: np.ndarray, count: np.ndarray):
        self.size, self.rows, self.count = size, rows, count
        self._bytes = np.concatenate([[0], np.cumsum(size * count)])
        self._rows = np.concatenate([[0], np.cumsum(rows * count)])

    def fill(self, start: tuple[int, int], capacity: int) -> tuple[int, int]:
        """The place (kind, groups of it) up to which groups from ``start`` on fit the capacity."""
        kind, done = start
        if kind == len(self.size):
            return start
        limit = self._bytes[kind] + done * self.size[kind] + capacity
        at = int(np.searchsorted(self._bytes, limit, side="right")) - 1
        if at >= len(self.size):
            return len(self.size), 0
        return max((at, int((limit - self._bytes[at]) // self.size[at])), start)

    def left(self, start: tuple[int, int]) -> int:
        kind, done = start
        return int(self._bytes[-1] - self._bytes[kind] - (done * self.size[kind] if done else 0))

    def row(self, place: tuple[int, int]) -> int:
        """Rows before a place."""
        kind, done = place
        return int(self._rows[kind] + (done * self.rows[kind] if done else 0))


def smallest_capacity(runs: GroupRuns, start: tuple[int, int], shards: int) -> int:
    """The least capacity at which the groups from ``start`` on fit ``shards`` contiguous runs."""
    low, high = -(-runs.left(start) // shards), runs.left(start)
    while low < high:
        middle, place = (low + high) // 2, start
        for _ in range(shards):
            place = runs.fill(place, middle)
        if runs.left(place):
            low = middle + 1
        else:
            high = middle
    return low


def cut_rows(runs: GroupRuns, shards: int) -> list[int]:
    """The row at which each shard starts."""
    place, starts = (0, 0), []
    for shard in range(shards):
        starts.append(runs.row(place))
        place = runs.fill(place, smallest_capacity(runs, place, shards - shard))
    return starts


def shard(documents: DataFrame, shards: int) -> DataFrame:
    """Every document row with its shard and its place there.

    A row's size is the UTF-8 length of its text plus one; null counts as
    empty.  Columns: doc_id, size, text_crc32, shard (from 0) and slot (from 0
    in each shard, without gaps).  Repeated rows are rows of one group.
    """
    text = F.coalesce("text", F.lit(""))
    rows = Staged(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("text_id"),
        ),
        "sizes",
    ).rows
    groups = rows.groupBy("text_id").agg(F.sum("size").alias("group_size"), F.count("*").alias("n"))
    kinds = groups.groupBy("group_size", "n").count().orderBy(F.desc("group_size"), "n").toPandas()
    starts = cut_rows(GroupRuns(*(kinds[c].to_numpy(np.int64) for c in ("group_size", "n", "count"))), shards)

    # Number the rows in the order of the groups: buckets by range, then by place in the bucket.
    total = int((kinds["n"] * kinds["count"]).sum())
    order = [F.desc("group_size"), "n", "text_id", "doc_id"]
    placed = Staged(
        rows.join(groups, "text_id")
        .repartitionByRange(total // BUCKET_ROWS + 1, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("at")),
        "order",
    ).rows
    bucket = F.shiftright("at", 33)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(bucket.alias("bucket")).count()
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    position = F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.join(F.broadcast(offsets), bucket == F.col("bucket")).withColumn("position", position)
    begins = F.array(*[F.lit(s).cast("long") for s in starts])
    found = F.size(F.filter(begins, lambda s: s <= F.col("position"))) - 1
    return numbered.withColumn("shard", found).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.get(begins, F.col("shard"))).alias("slot")
    )
