"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint takes each of its 64 bits by majority over the hashes of a
text's word shingles.  Similar texts differ in few bits.

To find all pairs within a distance without comparing pairs, each distinct
fingerprint enumerates the small Hamming ball within each segment (half) of
its bits, the other segment unchanged, and enters the lookup table under every
value found.  Two fingerprints that differ in two bits meet in the value
halfway between them.  A table cell so holds 65 fingerprints at most, however
large a group of near copies is; matches are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runqc.llm.components import components
from runqc.llm.tasks import Staged, map_batches, text_key

SEED = 42
SEGMENT_BITS = 32

# Row b holds the eight bits of byte value b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_STEPS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Repeated shingles count as often as they occur; fewer words
    than a shingle has form one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends[: len(ends) - last - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist(), strict=True)]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + _BYTE_STEPS).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_key and signed 64-bit fingerprint of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fingerprint"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return map_batches(source, hashed, "doc_id long, text_key long, fingerprint long")


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (high, low) that join all fingerprints within ``max_distance`` bits.

    ``distinct`` has one row per fingerprint.  Fingerprints of one table cell
    are within two bits of each other, so a chain through them, in order,
    stands for all their pairs.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance is 0 (equal fingerprints) or 2")
    flips = [1 << (SEGMENT_BITS * segment + bit) for segment in range(2) for bit in range(SEGMENT_BITS)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    ball = F.array(*[F.lit(f).cast("long") for f in ([0, *signed] if max_distance else [0])])
    table = distinct.select("fingerprint", F.explode(ball).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("cell")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("cell").orderBy("fingerprint"))
    chained = table.select(F.col("fingerprint").alias("high"), before.alias("low")).where("low IS NOT NULL")
    return chained.where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document row: fingerprint, component and whether it stays.

    Components join documents over any chain of fingerprints that differ in at
    most ``max_distance`` bits.  ``component_id`` is the smallest doc_id of the
    component (null only if none has an id); that document has ``kept``.  Null
    and empty texts have fingerprint 0 and link like any other.
    Columns: doc_id, text_key, fingerprint (16 hex digits), component_id, kept.
    """
    staged = Staged(fingerprints(documents, shingle_words), "fingerprints").rows
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = Staged(staged.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct").rows
    roots = components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("high"), "left").select(
        "fingerprint", "first", F.coalesce("low", "fingerprint").alias("root")
    )
    best = rooted.groupBy("root").agg(F.min("first").alias("best"))
    found = rooted.join(best, "root").select("fingerprint", "best")
    return staged.join(found, "fingerprint").select(
        "doc_id",
        "text_key",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"),
        row.eqNullSafe(F.col("best")).alias("kept"),
    )
