"""Token-id files in canonical, length-limited Huffman code.

Layout of a folder written here::

    code/       token and code length, for each id that occurs
    segments/   part=<n>/: runs of whole documents in ascending order of doc_id

A segment row has its documents' ids and lengths, the number of ids before it,
the coded bits of all its ids, and a checkpoint (bit offset) for each block of
``BLOCK_IDS`` ids.  Blocks decode independently: a reader can start at any
checkpoint, and all blocks of a segment are decoded side by side with one
table lookup per id.  The code is canonical, so lengths alone define it.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, map_batches, text_key
from runqc.llm.tokens import encoder

# Longest code in bits, which bounds the decoding table to 65,536 entries.
MAX_BITS = 16
BLOCK_IDS = 128

# Ids after which a segment ends (a quarter of a megabyte, which the JVM still
# allocates as a normal object), and bytes of text for each part of the order.
SEGMENT_IDS = 60_000
PART_BYTES = 32 * 1024 * 1024

_DOCS = "doc_ids array<long>, lengths array<long>"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol with a count, at most ``max_bits``, by package-merge.

    The total length is the least that any prefix code within the limit has.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    # Per level, which of the merged items are single symbols.
    levels, items = [], weights
    single = np.ones(n, bool)
    for _ in range(max_bits - 1):
        levels.append(single)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        items, single = merged[rank], rank < n
    levels.append(single)
    # Take the 2n - 2 lightest items; a package stands for two items below it.
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


class HuffmanCode:
    """The canonical code of some tokens: shorter codes first, then by token."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        self._tokens, self._lengths = tokens[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = 1 << (MAX_BITS - self._lengths)
        starts = np.cumsum(spans) - spans
        size = int(self._tokens.max(initial=0)) + 1
        self._code, self._bits = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._code[self._tokens] = starts >> (MAX_BITS - self._lengths)
        self._bits[self._tokens] = self._lengths
        # Every MAX_BITS-bit window, by the symbol whose code it starts with.
        self._table = np.repeat(np.arange(len(order)), spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Coded bits, highest first, and the bit offset of every block."""
        bits = self._bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        # A code touches at most two 32-bit words; no two codes share a bit, so sums put them together.
        word, shift = starts >> 5, 64 - (starts & 31) - bits
        placed = self._code[ids] << shift
        n_words = (int(ends[-1]) >> 5) + 2 if len(ids) else 1
        high = np.bincount(word, (placed >> 32) & 0xFFFFFFFF, n_words)
        low = np.bincount(word + 1, placed & 0xFFFFFFFF, n_words + 1)[:n_words]
        return (high + low).astype(np.uint64).astype(">u4").tobytes(), starts[::BLOCK_IDS]

    def decode(self, data: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """The ids of all blocks, one id of each block per step."""
        words = np.append(np.frombuffer(data, ">u4").astype(np.int64), [0, 0])
        at = checkpoints.astype(np.int64)
        out = np.zeros((BLOCK_IDS, len(at)), np.int64)
        rest = n_ids - BLOCK_IDS * (len(at) - 1)
        for step in range(min(BLOCK_IDS, n_ids)):
            if step == rest:
                at = at[:-1]
            word = at >> 5
            pair = (words[word] << 16) | (words[word + 1] >> 16)
            symbol = self._table[(pair >> (32 - (at & 31))) & 0xFFFF]
            out[step, : len(at)] = self._tokens[symbol]
            at = at + self._lengths[symbol]
        return out.T.ravel()[:n_ids].astype("<u4")


def _segments(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of consecutive documents, in ascending doc_id order within and across parts."""
    end = struct.pack("<I", end_id)

    def encode_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        names = ["part", "segment", "before", "doc_ids", "lengths", "ids"]
        doc_ids, found, segment, before = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            row = [part, segment, before, doc_ids, [len(i) // 4 for i in found], b"".join(found)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                found.append(encode(text.as_py()) + end)
                held += len(found[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield flush()
                    doc_ids, found, segment, before, held = [], [], segment + 1, before + held, 0
        if doc_ids:
            yield flush()

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows that repeat an id are dealt by their text, so one id can fill several parts.
    order = ["doc_id", text_key()]
    ordered = source.repartitionByRange(math.ceil(size / PART_BYTES) or 1, *order).sortWithinPartitions(*order)
    return map_batches(ordered, encode_run, f"part int, segment int, before long, {_DOCS}, ids binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    token = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "n"])


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents, each followed by ``end_id``, under ``path``.

    ``tokenizer`` is the content of a tokenizer file.  Documents are in
    ascending order of doc_id (nulls first, repeated ids by a hash of their
    text); a null text counts as empty.
    """
    spark = documents.sparkSession
    staged = Staged(_segments(documents, tokenizer, end_id), "ids")
    # One row per id of the vocabulary, and one per part, come to the driver.
    counts = map_batches(staged.rows.select("ids"), _count_ids, "token long, n long")
    counts = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    tokens = counts["token"].to_numpy(np.int64)
    code = HuffmanCode(tokens, lengths)
    pairs = list(zip(tokens.tolist(), lengths.tolist(), strict=True))
    spark.createDataFrame(pairs, "token long, n_bits long").coalesce(1).write.parquet(f"{path}/code")

    sizes = staged.rows.select("part", F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    starts, total = [], 0
    for part, n in sorted(sizes.toDF("part", "end").groupBy("part").agg(F.max("end")).collect()):
        starts.append((part, total))
        total += n
    first = spark.createDataFrame(starts, "part int, first long")

    def pack_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [n for n in batch.schema.names if n != "ids"]
            for at, ids in enumerate(batch.column("ids")):
                bits, marks = code.encode(np.frombuffer(ids.as_buffer(), "<u4"))
                coded = [pa.array([bits], pa.binary()), pa.array([marks], pa.list_(pa.int64()))]
                kept = [batch.column(n).slice(at, 1) for n in rest]
                yield pa.RecordBatch.from_arrays([*kept, *coded], [*rest, "data", "checkpoints"])

    placed = staged.rows.join(F.broadcast(first), "part").select(
        "part", "segment", (F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids"
    )
    schema = f"part int, segment int, start long, {_DOCS}, data binary, checkpoints array<long>"
    coded = map_batches(placed, pack_bits, schema).sortWithinPartitions("part", "segment")
    coded.write.option("compression", "none").partitionBy("part").parquet(f"{path}/segments")
    staged.delete()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by :func:`write_tokens`.

    Columns: doc_id, start (ids of all documents before it), ids (with the end
    id, as little-endian unsigned 32-bit integers).
    """
    lengths = spark.read.parquet(f"{path}/code").toPandas()
    code = HuffmanCode(lengths["token"].to_numpy(np.int64), lengths["n_bits"].to_numpy(np.int64))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, sizes, data, marks = (c[row].as_py() for c in batch.columns)
                ids = code.decode(data, np.array(marks, np.int64), sum(sizes)).tobytes()
                ends = np.cumsum(sizes)
                begins = ends - sizes
                cut = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + begins), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    schema = f"segment int, start long, {_DOCS}, data binary, checkpoints array<long>, part int"
    segments = spark.read.schema(schema).parquet(f"{path}/segments")
    wanted = segments.select("start", "doc_ids", "lengths", "data", "checkpoints")
    return map_batches(wanted, unpack, "doc_id long, start long, ids binary")
