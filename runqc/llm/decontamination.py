"""Documents that contain benchmark passages, found by spaced seeds.

A spaced seed hashes some words of a window and ignores the others, so a
substitution at an ignored position does not hide the match.  Seeds of all
benchmark items and of all documents are joined on their hashes; each hit
names an alignment of a document with an item, and the aligned words around it
are then compared one by one.

The two masks below find every stretch of ``WINDOW`` aligned words with at
most two substitutions, wherever these stand: 80% equal words or more.  Items
shorter than that are found by runs of words: cut into one run more than the
substitutions they may have, one run is always unchanged.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, in_rows, text_key

# Word positions, from the start of a window, that each seed hashes.
MASKS = ((0, 3, 6, 7, 8, 9), (0, 1, 3, 4, 6, 10))

# Aligned words that make an overlap, and the share of them that must be equal.
WINDOW = 13
MIN_EQUAL = 0.8

# Words of the shortest item that tells a leak from common speech.
MIN_WORDS = 9


def word_hashes(text: Column) -> Column:
    """A hash per word (run of letters and digits, in lower case) of a whole text; empty for null."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _run(n_words: int) -> tuple[int, ...]:
    """The longest run of words that stays unchanged somewhere in a short item of ``n_words``."""
    substitutions = n_words - math.ceil(n_words * MIN_EQUAL)
    return tuple(range(n_words // (substitutions + 1)))


def _seeds(texts: DataFrame, masks: list[tuple[int, ...]], *keys: str) -> DataFrame:
    """(keys, at, seed) for each mask and each word of ``texts.words``; null seeds where a mask does not fit.

    No filter stands here, nor an inner explode, which implies one: the
    optimizer would move it down and hash the words anew for each use.
    """

    def masked(mask: tuple[int, ...]) -> Column:
        def seed(i: Column) -> Column:
            hashed = F.xxhash64(F.lit(sum(1 << o for o in mask)), *[F.get("words", i + o) for o in mask])
            return F.when(i + mask[-1] < F.size("words"), hashed)

        return F.transform(F.sequence(F.lit(0), F.size("words") - 1), seed)

    every = F.when(F.size("words") > 0, F.concat(*[masked(mask) for mask in masks]))
    windows = texts.select(*keys, F.greatest(F.size("words"), F.lit(1)).alias("n"), every.alias("s"))
    return windows.select(*keys, "n", F.posexplode_outer("s").alias("at", "seed")).select(
        *keys, (F.col("at") % F.col("n")).alias("at"), "seed"
    )


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that overlap.

    ``benchmark`` has item_id and text.  Two texts overlap if, at some
    alignment, ``WINDOW`` words in a row (or the whole of a shorter item) are
    equal in a share of ``MIN_EQUAL`` or more.  Items of fewer than
    ``min_words`` words match nothing; so do null and empty texts.  Repeated rows give one result row.
    Columns: doc_id, text_key, item_id, first_word (where the item starts in
    the document, in words from 0; negative if its start is missing),
    n_equal (equal words at this alignment) and n_words (of the item).
    """
    hashed = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words"))
    items = Staged(hashed.where(F.size("item_words") >= max(min_words, 1)), "items")
    words = items.rows.withColumnRenamed("item_words", "words")
    size = F.size("words")
    by_run: dict[tuple[int, ...], list[int]] = {}
    # At most one row per length below the window comes back.
    for (n,) in words.where(size < WINDOW).select(size).distinct().collect():
        by_run.setdefault(_run(n), []).append(n)
    item_seeds = [_seeds(words.where(size >= WINDOW), list(MASKS), "item_id")]
    item_seeds += [_seeds(words.where(size.isin(lengths)), [run], "item_id") for run, lengths in by_run.items()]
    found = reduce(DataFrame.unionByName, item_seeds).select("item_id", F.col("at").alias("item_at"), "seed")
    wanted = Staged(found.dropna(subset="seed").distinct(), "seeds").bounded()
    texts = documents.select("doc_id", text_key().alias("text_key"), word_hashes(F.col("text")).alias("words"))
    hits = _seeds(texts, [*MASKS, *by_run], "doc_id", "text_key").join(wanted, "seed")
    aligned = Staged(
        hits.select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct(),
        "alignments",
    )

    near = in_rows(documents, aligned.bounded(), "left_semi")
    near = near.select(
        F.col("doc_id").alias("_id"), text_key().alias("_key"), word_hashes(F.col("text")).alias("words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    pairs = aligned.bounded().join(near, same).join(items.bounded(), "item_id")
    equal = F.transform(
        "item_words", lambda w, k: F.get("words", F.col("first_word") + k).eqNullSafe(w).cast("int")
    )
    width = F.least(F.lit(WINDOW), F.size("equal"))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.size("equal") - width + 1),
            lambda i: F.aggregate(F.slice("equal", i, width), F.lit(0), lambda a, b: a + b),
        )
    )
    overlap = F.struct(
        (best >= F.ceil(width * MIN_EQUAL)).alias("found"),
        F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("n_equal"),
        (-F.col("first_word")).alias("before"),
        F.size("equal").alias("n_words"),
    )
    compared = pairs.select("doc_id", "text_key", "item_id", "first_word", equal.alias("equal"))
    return (
        compared.groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(overlap).alias("best"))
        .where("best.found")
        .select("doc_id", "text_key", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_equal", "best.n_words")
    )
