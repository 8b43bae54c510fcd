"""Exact duplicates by deterministic block naming.

Each text, without white space, is cut into fixed-size blocks.  Sorting the
blocks gives every distinct block an integer name.  Adjacent pairs of names
are sorted and named in turn, level by level, until one name per document is
left.  Two documents have the same level and name exactly if their texts are
equal, since whole blocks and whole pairs are compared, never digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, map_batches, text_key

# Bytes per block.  Most texts fit one block; a longer one takes about
# log2(length / BLOCK_BYTES) levels of naming.
BLOCK_BYTES = 16_384

# Characters that do not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bits of an integer name below the number of the task that gave it.
_TASK_SHIFT = 40

_BLOCKS = (
    "row_id long, doc_id long, text_key long, n_points long, text_sha256 string, "
    "n_blocks int, block_no int, local_id long, block binary"
)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block; of equal blocks in a batch only the first carries the bytes.

    ``local_id`` is the same for equal blocks of a batch, so a large group of
    copies sends its text to the sort once per batch and not once per document.
    """
    next_id = TaskContext.get().partitionId() << _TASK_SHIFT
    for batch in batches:
        rows, seen = [], {}
        for doc_id, text, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            data = text.encode().translate(None, WHITE_SPACE)
            digest = hashlib.sha256(data).hexdigest()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""]
            row_id = next_id
            for no, block in enumerate(blocks):
                local = seen.setdefault(block, next_id)
                new = block if local == next_id else None
                rows.append((row_id, doc_id, key, len(text), digest, len(blocks), no, local, new))
                next_id += 1
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in _BLOCKS.split(", ")]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer names for blocks that arrive sorted, with equal blocks in one task."""
    name, last = TaskContext.get().partitionId() << _TASK_SHIFT, None
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(1)
        new = np.ones(batch.num_rows, np.int64)
        new[0] = block[0].as_py() != last
        new[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
        names = name + np.cumsum(new)
        name, last = int(names[-1]), block[-1].as_py()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names)], ["local_id", "name"])


def _name_pairs(names: DataFrame) -> DataFrame:
    """Replace each row's names by the names of their adjacent pairs."""
    pairs = names.groupBy("row_id", F.floor(F.col("block_no") / 2).cast("int").alias("block_no")).agg(
        F.max(F.when(F.col("block_no") % 2 == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(F.col("block_no") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
    )
    distinct = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    named = distinct.withColumn("name", F.monotonically_increasing_id())
    return pairs.join(named, ["left", "right"]).select("row_id", "block_no", "name")


def document_names(documents: DataFrame) -> DataFrame:
    """One row per document row with its collision-free identity (``level``, ``name``).

    Also returns doc_id, text_key, n_points (code points of the text), the
    SHA-256 of the text without white space, and a row_id unique to the row.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
    blocks = Staged(map_batches(source, _cut_blocks, _BLOCKS), "blocks")
    contents = blocks.rows.where("block IS NOT NULL").select("local_id", "block")
    ordered = contents.repartition("block").sortWithinPartitions("block")
    first = map_batches(ordered, _name_sorted, "local_id long, name long")
    level = Staged(blocks.rows.drop("block").join(first, "local_id"), "names")
    blocks.delete()

    kept = ["row_id", "doc_id", "text_key", "n_points", "text_sha256"]
    found = level.rows.where("n_blocks = 1").select(*kept, F.lit(0).alias("level"), "name")
    longest = level.rows.agg(F.max("n_blocks")).first()[0] or 1
    if longest == 1:
        return found
    # A row is done at the level where one name is left; levels tell apart
    # names that were given in different rounds.
    long = level.rows.where("n_blocks > 1")
    names, left, depth = long.select("row_id", "block_no", "name"), longest, 0
    done = []
    while left > 1:
        depth, left = depth + 1, -(-left // 2)
        names = Staged(_name_pairs(names), "pairs").rows
        done.append(names.where("block_no = 0").select("row_id", F.lit(depth).alias("level"), "name"))
    tops = done[0]
    for more in done[1:]:
        tops = tops.unionByName(more)
    levels = F.ceil(F.log2(F.col("n_blocks"))).cast("int")
    whole = long.where("block_no = 0").select(*kept, levels.alias("level")).join(tops, ["row_id", "level"])
    return found.unionByName(whole.select(*kept, "level", "name"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document row: its group of equal texts and whether it stays.

    Texts are equal if they are the same without ASCII white space; null
    counts as empty.  Of a group the row with the most code points stays, then
    the smallest doc_id (null ids last); of rows that repeat in full, one.
    Columns: doc_id, text_key, keep_id, group_size, kept, text_sha256.
    """
    named = Staged(document_names(documents), "identities").rows
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    groups = named.groupBy("level", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        "text_key",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        "text_sha256",
    )
