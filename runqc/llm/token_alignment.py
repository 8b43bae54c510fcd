"""Alignment of two tokenizers over a corpus: which token ids stand for the same bytes.

Each text is tokenised whole by both tokenizers.  Byte offsets where tokens of
both end are shared ends.  Those before tokens that begin with a space are
anchors: they cut a document into short windows, mostly one word each.  Windows
recur, so a worker aligns each pair of id tuples once and remembers the result.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, map_batches
from runqc.llm.tokens import encoder, token_bytes

# Ids in the windows that a worker remembers; beyond that it starts anew.
REMEMBERED_IDS = 3_000_000

# A link's ids in one number: the first tokenizer's id above, the second's below.
_ID_BITS = 20
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

_LINKS = "array<struct<pair:bigint,times:int>>"
_ALIGNED = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {_LINKS}"


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model's content; the default is piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    texts = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [
        bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(text)) else text.replace("▁", " ").encode()
        for text in texts
    ]


class Vocabulary:
    """The bytes of each token id, for whole arrays of ids."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self._starts = self.lengths.cumsum() - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` in a row; each id's end there is given."""
        lengths = self.lengths[ids]
        return self._bytes[np.arange(lengths.sum()) + np.repeat(self._starts[ids] - ends + lengths, lengths)]


class Windows(dict):
    """Groups and links of pairs of id tuples (as bytes), aligned when first asked for."""

    def __init__(self, a_words: Vocabulary, b_words: Vocabulary):
        self._lengths, self.n_ids = (a_words.lengths.tolist(), b_words.lengths.tolist()), 0
        self._names = [str(i) for i in range(max(map(len, self._lengths)))]

    def __missing__(self, key: tuple[bytes, bytes]) -> tuple[str, bytes]:
        (a_lengths, b_lengths), names = self._lengths, self._names
        a_ids, b_ids = (iter(struct.unpack(f"<{len(part) // 4}I", part)) for part in key)
        groups, links = [], []
        # ``ahead``: by how many bytes the last token of ``a`` ends after that of ``b``.
        for a in a_ids:
            b = next(b_ids)
            a_names, b_names, ahead = names[a], names[b], a_lengths[a] - b_lengths[b]
            links.append(a << _ID_BITS | b)
            while ahead:
                if ahead < 0:
                    a = next(a_ids)
                    ahead += a_lengths[a]
                    a_names += "," + names[a]
                else:
                    b = next(b_ids)
                    ahead -= b_lengths[b]
                    b_names += "," + names[b]
                links.append(a << _ID_BITS | b)
            groups.append(f"{a_names}|{b_names}")
        self.n_ids += sum(map(len, key)) // 4
        self[key] = found = ";".join(groups), struct.pack(f"<{len(links)}q", *links)
        return found


def align(documents: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """The token groups and links of every document.

    ``tokenizer`` is the content of a byte-level tokenizer file, which gets a space
    and the text; ``pieces`` that of a sentencepiece model, which adds the space
    itself.  Strings of special tokens in a text are ordinary text.
    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, groups (ids between
    shared ends, like ``5,6|7;8|9``) and links (each pair of ids whose bytes overlap,
    in one number, and how often).  A null or empty text, and one that a tokenizer
    doesn't give back byte for byte, has no tokens: zeros and empty values.
    """
    plain = json.dumps(json.loads(tokenizer) | {"added_tokens": []})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, model = encoder(plain, fast_words=True), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_words, b_words = Vocabulary(token_bytes(plain)), Vocabulary(_piece_bytes(model))
        windows = Windows(a_words, b_words)

        def aligned(text: str | None) -> tuple:
            if text:
                whole, a_raw = (" " + text).encode(), encode(" " + text)
                a, b = np.frombuffer(a_raw, np.uint32), np.array(model.encode(text), np.uint32)
                a_ends, b_ends = a_words.lengths[a].cumsum(), b_words.lengths[b].cumsum()
                source = np.frombuffer(whole, np.uint8)
                if np.array_equal(a_words.spell(a, a_ends), source) and np.array_equal(b_words.spell(b, b_ends), source):
                    ends = np.zeros((2, len(whole) + 1), bool)
                    ends[0, a_ends], ends[1, b_ends] = True, True
                    # The n-th shared end is the end of these tokens.
                    a_shared, b_shared = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
                    anchors = np.append(a_words.spaced[a[1:]], True)[a_shared]
                    anchors &= np.append(b_words.spaced[b[1:]], True)[b_shared]
                    a_cuts, b_cuts = ([0, *(4 * (s[anchors] + 1)).tolist()] for s in (a_shared, b_shared))
                    b_raw = b.tobytes()
                    found = [
                        windows[a_raw[i:j], b_raw[k:m]]
                        for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:], strict=False)
                    ]
                    groups, links = zip(*found, strict=True)
                    links = np.frombuffer(b"".join(links), np.int64)
                    return len(a), len(b), len(a_shared), len(links), ";".join(groups), *np.unique(links, return_counts=True)
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)

        # Nothing here is cyclic, and the collector would walk all windows again and again.
        gc.disable()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                *columns, pairs, times = zip(*map(aligned, part.column(1).to_pylist()), strict=True)
                starts = np.cumsum([0, *map(len, pairs)])
                links = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times), pa.int32())], ["pair", "times"]
                )
                links = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns), links], names)
                if windows.n_ids > REMEMBERED_IDS:
                    windows = Windows(a_words, b_words)
        gc.enable()

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, _ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned documents with ``n_best`` and ``count_sum`` in place of their links.

    A pair of ids counts the documents that link it.  count_sum adds the counts of
    a document's links; n_best is the number of those whose count no other partner
    of their first id exceeds.
    """
    rows = Staged(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments").rows
    links = rows.select("row", F.inline("links"))
    counts = Staged(links.groupBy("pair").agg(F.count("*").alias("n")), "link-counts").rows
    first = F.shiftright("pair", _ID_BITS).alias("first")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))
    ranked = counts.select("pair", "n", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    sums = links.join(Staged(ranked, "ranked-links").bounded(), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    sums = rows.drop("links").join(sums, "row", "left").drop("row")
    return sums.withColumns({"n_best": F.coalesce("n_best", zero), "count_sum": F.coalesce("count_sum", zero)})
