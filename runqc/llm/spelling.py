"""Spelling variants: frequent words grouped under the form they are one edit away from.

Exact neighbours come from a pair dictionary over two tries.  Every prefix of a
word is a node of one trie, every suffix a node of the other, and nodes are
numbered.  A word enters the dictionary under the two nodes on either side of
each gap between its letters, and of each letter that is skipped.  Words that
skip a letter at the same pair of nodes differ in that letter alone; a word that
skips one where another has a gap is that other word with a letter inserted.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.llm.tasks import Staged, map_batches

# Letters of a word, and the lower case of A to Z; other letters keep their case.
_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# A node this deep or less is numbered by its letters as digits; 90 letters
# occur, and 9 digits to base 91 fit into 63 bits.  Deeper nodes are looked up.
BASE, DIRECT_DEPTH = 91, 9

# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 50_000


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs: word and n.  A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_RUNS.findall(text.as_py() or ""))
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        words = [w.lower() if w.isascii() else w.translate(_LOWER) for w in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    counted = map_batches(documents.select("text"), count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(word: str) -> list[int]:
    return [ord(c) - 96 if c <= "z" else ord(c) - 0xC0 + 27 for c in word]


def _direct(letters: list[int]) -> list[int]:
    """Numbers of the nodes from the root down to the deepest that has one by its letters."""
    numbers = [0]
    for letter in letters[:DIRECT_DEPTH]:
        numbers.append(numbers[-1] * BASE + letter)
    return numbers


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per deeper node of a word: side, depth and a digest of the letters down to it."""
    for batch in batches:
        for word in batch.column(0).to_pylist():
            for side, letters in enumerate((_letters(word), _letters(word)[::-1])):
                digest, digests = hashlib.sha256(bytes(letters[:DIRECT_DEPTH])), []
                for letter in letters[DIRECT_DEPTH:]:
                    digest.update(bytes([letter]))
                    digests.append(digest.digest())
                depths = range(DIRECT_DEPTH + 1, len(letters) + 1)
                columns = [[word] * len(digests), [side] * len(digests), depths, digests]
                types = [pa.string(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "side", "depth", "node"]
                )


def _with_deep_numbers(words: DataFrame) -> DataFrame:
    """Words with ``deep``: the numbers of their deeper nodes, first trie first, each from the top."""
    long = words.where(F.length("word") > DIRECT_DEPTH)
    nodes = Staged(map_batches(long.select("word"), _deep_nodes, "word string, side int, depth int, node binary"), "nodes").rows
    # Numbers below zero, apart from those made of letters.
    numbered = nodes.select("side", "node").distinct().withColumn("number", -F.monotonically_increasing_id() - 1)
    numbers = Staged(numbered, "node-numbers").bounded()
    paths = nodes.join(numbers, ["side", "node"]).groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("side", "depth", "number"))).getField("number").alias("deep")
    )
    short = words.where(F.length("word") <= DIRECT_DEPTH).withColumn("deep", F.array().cast("array<bigint>"))
    return long.join(paths, "word").unionByName(short)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The dictionary entries of each word: nodes before and after each gap and each skipped letter.

    In a run of one letter only the first skip counts as an insertion, so that
    two words meet as such once.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = []
            for word, n, deep in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                letters, half = _letters(word), len(deep) // 2
                before = _direct(letters) + deep[:half]
                after = (_direct(letters[::-1]) + deep[half:])[::-1]
                rows += [(p, s, word, n, False, True) for p, s in zip(before, after, strict=True)]
                first = [i == 0 or letters[i] != letters[i - 1] for i in range(len(letters))]
                rows += [(p, s, word, n, True, f) for p, s, f in zip(before, after[1:], first, strict=False)]
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()]
            names = ["before", "after", "word", "n", "skips", "inserts"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def neighbours(words: DataFrame) -> DataFrame:
    """Per word that has any, the number of words one edit away and the most frequent of them.

    ``words`` has word and n, with lower-case words.  An edit inserts, deletes or
    replaces one letter.  Of equally frequent neighbours the first in code-point
    order is given.  Columns: word, n_near, near (struct of n and word).

    At most one word per letter of the alphabet, and one shorter word, share a
    pair of nodes, so groups stay small whatever the corpus.
    """
    schema = "before long, after long, word string, n long, skips boolean, inserts boolean"
    entries = map_batches(_with_deep_numbers(words).select("word", "n", "deep"), _pairs, schema)
    groups = (
        entries.groupBy("before", "after")
        .agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "skips", "inserts")).alias("met"))
        .where(F.size("met") > 1)
    )

    def near(entry):
        def linked(other):
            replaced = entry["skips"] & other["skips"] & (entry["word"] != other["word"])
            return replaced | ((entry["skips"] != other["skips"]) & entry["inserts"] & other["inserts"])

        found = F.filter("met", linked)
        return F.struct(entry["word"].alias("word"), F.size(found).alias("n"), F.array_min(found).alias("best"))

    met = groups.select(F.inline(F.transform("met", near))).where("n > 0")
    best = F.min("best")
    return met.groupBy("word").agg(
        F.sum("n").alias("n_near"), F.struct((-best["less"]).alias("n"), best["word"].alias("word")).alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to: word and root.

    Every round doubles the number of steps taken.
    """
    state = Staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = state.bounded().select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = state.rows.join(onward, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return state.rows
        state = Staged(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its neighbours and the form it is a variant of.

    Words are runs of Latin letters, with A to Z in lower case, that have
    ``min_length`` letters and occur ``min_count`` times or more in ``documents``
    (column text; repeated rows count again, null and empty texts have no words).
    A word's form is its most frequent neighbour, if that is at least ``ratio``
    times as frequent; root is the last word that forms lead to, or the word.
    Columns: word, form, root, n, n_near, form_n.  No documents give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    frequent = word_counts(documents).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = Staged(frequent, "words").rows
    is_form = F.col("near.n") >= ratio * F.col("n")
    found = words.join(neighbours(words), "word", "left").select(
        "word",
        F.when(is_form, F.col("near.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near.n")).alias("form_n"),
    )
    found = Staged(found, "variants").rows
    roots = _roots(found.where("form IS NOT NULL"))
    named = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return named.select("word", "form", "root", "n", "n_near", "form_n")
