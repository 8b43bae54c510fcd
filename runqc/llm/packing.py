"""Packing documents into training sequences with related neighbours.

Every document becomes token ids and an end id.  Full windows are sequences of
their own; what is left of each document is indexed for retrieval by BM25.  A
seed piece opens a sequence, its best-scoring unused neighbours follow until the
window is full, and the last one is cut there; its rest can be used again.

The index is sharded by content, so that neighbours share a shard: pieces are
ordered by weighted min-hashes of their tokens, which alike pieces have in common,
and a shard is a stretch of that order.  Each shard fills its own windows and
hands what is left to the next, so that one sequence per task has room left.  The
work grows in proportion to the corpus.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, map_batches, text_key
from runqc.llm.tokens import encoder

# Tokens and pieces in a shard of the index, and tokens in a task: up to 32 MB of ids.
SHARD_TOKENS, SHARD_PIECES = 400_000, 8192
TASK_TOKENS = 8_000_000

# Min-hashes of a piece: the later ones order pieces that agree in the earlier.
HASHES = 3

# The usual BM25 settings: how fast repeats saturate, and how much length counts.
K1, B = 1.2, 0.75

_TASK_SHIFT = 40
_PIECES = "piece_id long, doc_id long, text_key long, start long, length int, doc_tokens long, content array<int>, ids binary"
_PACKED = "sequence_id long, offset long, doc_id long, text_key long, start long, length long, doc_tokens long, ids binary"


def _priorities(size: int) -> np.ndarray:
    """A random rank of every token id for each min-hash; the lower an id's frequency, the earlier.

    Tokenizers number their merges by falling frequency, so the id stands for it.
    """
    drawn = np.random.default_rng(5).exponential(size=(size, HASHES)) / np.log2(np.arange(size) + 2)[:, None] ** 2
    return drawn.argsort(axis=0).argsort(axis=0).astype(np.int32)


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """The ids of every document and its end id, cut at multiples of ``window``, with min-hashes."""
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = encoder(tokenizer), TaskContext.get().partitionId() << _TASK_SHIFT
        ranks = _priorities(1 << 16)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, key, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                    ids = encode(text) + end
                    for i in range(0, len(ids), 4 * window):
                        part = ids[i : i + 4 * window]
                        # Larger vocabularies share ranks, which costs neighbours but no tokens.
                        content = ranks[np.frombuffer(part, np.uint32) % len(ranks)].min(axis=0).tolist()
                        rows.append((next_id, doc_id, key, i // 4, len(part) // 4, len(ids) // 4, content, part))
                        next_id += 1
                columns = [pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=types)

    types = pa.schema(
        [("piece_id", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64())]
        + [("length", pa.int32()), ("doc_tokens", pa.int64()), ("content", pa.list_(pa.int32())), ("ids", pa.binary())]
    )
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return map_batches(source, cut, _PIECES)


def token_weights(pieces: DataFrame) -> tuple[np.ndarray, float]:
    """BM25 weight of each token id over all pieces, and the mean piece length.

    A token that stands in half of the pieces or more has weight 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                tokens = np.frombuffer(ids.as_py(), np.uint32)
                if tokens.max() >= len(counts):
                    counts = np.pad(counts, (0, int(tokens.max()) + 1 - len(counts)))
                    last = np.zeros(len(counts), np.int64)
                # Of a token that a piece repeats, the last place counts.
                places = np.arange(len(tokens))
                last[tokens] = places
                counts[tokens[last[tokens] == places]] += 1
        token = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(counts[token])], ["token", "n"])

    n, mean = pieces.agg(F.count("*"), F.avg("length")).first()
    # One row per token of the vocabulary comes back.
    found = map_batches(pieces.select("ids"), count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = found.toPandas()
    weights = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.float32)
    n_with = counts["n"].to_numpy(float)
    weights[counts["token"].to_numpy(int)] = np.maximum(np.log((n - n_with + 0.5) / (n_with + 0.5)), 0)
    return weights, float(mean or 1)


class InvertedIndex:
    """BM25 postings of one shard, by token: the pieces with it and their scores."""

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray, mean_length: float):
        lengths = np.array([len(ids) for ids in pieces])
        tokens = np.concatenate(pieces)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        weighed = weights[tokens] > 0
        # One number per token and piece, in order of tokens.
        posting, n = np.unique(tokens[weighed].astype(np.int64) * len(pieces) + piece[weighed], return_counts=True)
        token, self._pieces = np.divmod(posting, len(pieces))
        saturated = n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[self._pieces] / mean_length))
        self._scores = weights[token] * saturated
        self._ends = np.searchsorted(token, np.arange(len(weights)), "right")
        self._tokens, self._n = pieces, len(pieces)

    def neighbours(self, piece: int) -> np.ndarray:
        """All pieces by falling score against the tokens of one piece; ties by position."""
        asked = np.unique(self._tokens[piece])
        starts = np.where(asked > 0, self._ends[asked - 1], 0)
        sizes = self._ends[asked] - starts
        at = np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
        return np.argsort(-np.bincount(self._pieces[at], self._scores[at], self._n), kind="stable")


def fill_windows(
    index: InvertedIndex, lengths: list[int], window: int, last: bool = True
) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Fill windows from seeds and their neighbours until the pieces are used up.

    Returns (window, offset, piece, start in the piece, length) of all places, and
    how much of each piece is used.  Unless ``last``, what is too little for a
    window stays unused.
    """
    places, used, left, n = [], [0] * len(lengths), sum(lengths), 0
    for seed in range(len(lengths)):
        while used[seed] < lengths[seed] and left and (last or left >= window):
            offset, others = 0, None
            piece = seed
            while offset < window and left:
                take = min(lengths[piece] - used[piece], window - offset)
                if take:
                    places.append((n, offset, piece, used[piece], take))
                    used[piece], offset, left = used[piece] + take, offset + take, left - take
                if offset < window and left:
                    others = iter(index.neighbours(seed).tolist()) if others is None else others
                    piece = next(others)
            n += 1
    return places, used


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
    task_tokens: int = TASK_TOKENS,
) -> DataFrame:
    """All documents in sequences of at most ``window`` tokens, one row per piece.

    ``tokenizer`` is the content of a tokenizer file.  Each id of each document
    row lies in exactly one piece; null and empty texts have the end id only.
    Pieces of a sequence follow each other from offset 0 without gaps.
    Columns: sequence_id, offset, doc_id, text_key, start (ids of the document
    before the piece), length, doc_tokens, ids (little-endian unsigned 32-bit).
    """
    pieces = Staged(cut_documents(documents, tokenizer, end_id, window), "pieces").rows
    full = pieces.where(F.col("length") == window).select(
        # Below zero, apart from the sequences of joined pieces.
        (-F.col("piece_id") - 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *["doc_id", "text_key", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "ids"],
    )
    rests = pieces.where(F.col("length") < window)
    weights, mean_length = token_weights(rests)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _TASK_SHIFT
        waiting, n_tokens = [], 0

        def shard(last: bool) -> pa.RecordBatch:
            nonlocal next_id, waiting, n_tokens
            ids = [np.frombuffer(row[4], np.uint32) for row in waiting]
            places, used = fill_windows(InvertedIndex(ids, weights, mean_length), [len(i) for i in ids], window, last)
            rows = []
            for sequence, offset, piece, begin, taken in places:
                doc_id, key, start, doc_tokens, part = waiting[piece]
                ids = part[4 * begin : 4 * (begin + taken)]
                rows.append((next_id + sequence, offset, doc_id, key, start + begin, taken, doc_tokens, ids))
            next_id += places[-1][0] + 1 if places else 0
            # What is left of a piece goes on as a piece of its own.
            waiting = [
                (doc_id, key, start + u, doc_tokens, part[4 * u :])
                for (doc_id, key, start, doc_tokens, part), u in zip(waiting, used, strict=True)
                if 4 * u < len(part)
            ]
            n_tokens = sum(len(row[4]) // 4 for row in waiting)
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

        for batch in batches:
            for row in zip(*(column for column in batch.columns), strict=True):
                waiting.append(tuple(value.as_py() for value in row))
                n_tokens += len(waiting[-1][4]) // 4
                if n_tokens >= shard_tokens or len(waiting) >= SHARD_PIECES and n_tokens >= window:
                    yield shard(last=False)
        if waiting:
            yield shard(last=True)

    types = pa.schema(
        [(name, pa.int64()) for name in ("sequence_id", "offset", "doc_id", "text_key", "start", "length", "doc_tokens")]
        + [("ids", pa.binary())]
    )
    tasks = math.ceil((rests.agg(F.sum("length")).first()[0] or 1) / task_tokens)
    order = [*(F.col("content")[i] for i in range(HASHES)), F.col("piece_id")]
    dealt = rests.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return full.unionByName(map_batches(dealt.select("doc_id", "text_key", "start", "doc_tokens", "ids"), fill, _PACKED))
