"""Document quality by ordinal regression on graded ratings.

Raters give documents grades 0, 1, 2, ... in rising order.  One weight per
hashed text feature places a document on a single scale, and one threshold per
grade step cuts that scale (the cumulative-link, or proportional-odds, model):

    P(grade > k | text) = sigmoid(w . x(text) - t[k]),   t[0] < t[1] < ...

From these tail probabilities follow the expected grade and the selection:
a document stays if it reaches the wanted grade with enough probability.

The weights are fitted on a bounded sample of rated documents (at most
``max_rated`` rows, chosen by a hash of their id); every document is scored,
over its whole text, in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import map_batches

# Hashed features: 2 ** 18 weights, 1 MB in single precision.
FEATURE_BITS = 18

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_KNOWN: dict[str, int] = {}


def _feature(token: str) -> int:
    """The token's feature id, doubled, plus one for punctuation."""
    if token not in _KNOWN:
        if len(_KNOWN) > 500_000:
            _KNOWN.clear()
        mark = not (token[0].isalnum() or token[0] == "_")
        _KNOWN[token] = (zlib.crc32(token.encode()) & ((1 << FEATURE_BITS) - 1)) * 2 + mark
    return _KNOWN[token]


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature ids of a whole text.

    Features are its lower-cased words and punctuation runs, and two shares in
    steps of a tenth: tokens that repeat the one before, and punctuation.  An
    empty or null text has only the two shares.
    """
    tokens = _TOKEN.findall((text or "").lower())
    ids = np.fromiter(map(_feature, tokens), np.int32, len(tokens))
    n = max(len(ids), 1)
    marks = int(np.count_nonzero(ids & 1))
    again = int(np.count_nonzero(ids[1:] == ids[:-1]))
    shares = [_feature(f"<again {10 * again // n}>"), _feature(f"<marks {10 * marks // n}>")]
    return np.unique(np.append(ids, np.array(shares, np.int32)) >> 1)


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights and rising thresholds, one per step between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each step k; never rises with k."""
        x = text_features(text)
        z = self.weights[x].sum(dtype=np.float64) - self.thresholds
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_ordinal(
    rows: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.05, sparsity: float = 2e-3
) -> OrdinalModel:
    """Fit weights and thresholds to graded feature rows by penalised maximum likelihood.

    ``grades`` are integers from 0 upwards.  A first fit with an L1 penalty of
    ``sparsity`` per weight picks the features that the ratings support, so a
    long text does not add up noise; a second fit without it frees their
    weights.  Both use proximal Adam over full batches.  Without rows, or with
    one grade only, every document gets nearly the same odds.
    """
    k = max(int(grades.max(initial=0)), 1)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not len(rows):
        return OrdinalModel(weights, np.arange(k) * 1e-3)
    used, ids = np.unique(np.concatenate(rows), return_inverse=True)
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # Per parameter: the weights, the first threshold, and logs of the gaps
    # between thresholds, which keep their order by construction.
    v = np.zeros(len(used) + k)
    penalty = np.where(np.arange(len(v)) < len(used), sparsity, 0.0)
    mean, square = np.zeros_like(v), np.zeros_like(v)

    def cuts() -> np.ndarray:
        gaps = v[len(used) :]
        return gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])

    at = np.arange(len(rows))
    lower, upper = np.arange(k) == grades[:, None] - 1, np.arange(k) == grades[:, None]
    for i in range(1, steps + 1):
        z = np.bincount(doc, v[ids], len(rows))[:, None] - cuts()
        tail = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        padded = np.hstack([np.ones((len(z), 1)), tail, np.zeros((len(z), 1))])
        likelihood = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        by_z = tail * (1 - tail) / likelihood[:, None] * (lower * 1.0 - upper) / len(rows)
        by_cut = -by_z.sum(0)
        gaps = np.exp(v[len(used) + 1 :])
        gradient = np.concatenate(
            [
                np.bincount(ids, by_z.sum(1)[doc], len(used)),
                [by_cut.sum()],
                [gap * by_cut[j + 1 :].sum() for j, gap in enumerate(gaps)],
            ]
        )
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        pace = rate / (np.sqrt(square / (1 - 0.99**i)) + 1e-4)
        v += pace * mean / (1 - 0.9**i)
        v = np.sign(v) * np.maximum(np.abs(v) - pace * penalty, 0.0)
    weights[used] = v[: len(used)]
    if sparsity:
        picked = [row[weights[row] != 0] for row in rows]
        return fit_ordinal(picked, grades, 5 * steps, rate, sparsity=0.0)
    return OrdinalModel(weights, cuts())


def rated_sample(documents: DataFrame, ratings: DataFrame, max_rated: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature rows and grades of at most ``max_rated`` rated documents.

    Rows without a grade are left out; the sample is the lowest hashes of the
    document ids, so it is the same in every run.
    """
    chosen = (
        ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rated)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [text_features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["grade", "ids"])

    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    found = map_batches(rated, features, "grade int, ids binary").toPandas()
    rows = [np.frombuffer(b, np.int32) for b in found["ids"]]
    return rows, found["grade"].to_numpy(np.int64)


def classify(
    documents: DataFrame,
    ratings: DataFrame,
    wanted: int,
    min_probability: float = 0.5,
    max_rated: int = 10_000,
) -> DataFrame:
    """Every document with its expected grade, tail probability and selection.

    ``documents`` has doc_id and text, ``ratings`` has doc_id and grade (0 and
    up).  Adds ``expected_grade``, ``tail_probability`` (of at least the grade
    ``wanted``) and ``kept`` to the columns of ``documents``; of its own
    columns that bear one of these names, the new one wins.

    One row comes out per row read: repeated rows score alike, a null or empty
    text scores as a text without words, and without ratings everything stays.
    """
    rows, grades = rated_sample(documents, ratings, max_rated)
    model = fit_ordinal(rows, grades)
    rated = bool(len(rows)) and int(grades.max()) >= wanted
    columns = [c for c in documents.columns if c not in ("expected_grade", "tail_probability", "kept")]
    at = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(t) for t in batch.column(at).to_pylist()]
            expected = pa.array([float(t.sum()) for t in tails], pa.float64())
            tail = pa.array([float(t[wanted - 1]) if rated else 1.0 for t in tails], pa.float64())
            names = [*batch.schema.names, "expected_grade", "tail_probability"]
            yield pa.RecordBatch.from_arrays([*batch.columns, expected, tail], names)

    schema = documents.select(*columns).schema.add("expected_grade", "double").add("tail_probability", "double")
    scored = map_batches(documents.select(*columns), score, schema)
    return scored.withColumn("kept", F.col("tail_probability") >= min_probability)
