"""Spelling variants against a brute-force search.  All words here are made up for the test."""

import random
import re
from collections import Counter

import pytest

from runqc.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts, min_length, min_count, ratio):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {}
    for word, n in words.items():
        near = [w for w in words if _near(w, word)]
        form = min(near, key=lambda w: (-words[w], w), default=None)
        if form is not None and words[form] < ratio * n:
            form = None
        found[word] = form, n, len(near), words.get(form)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {(w, form, root(w), *numbers) for w, (form, *numbers) in found.items()}


def _texts():
    rng = random.Random(5)
    long = "abcdefghijklmnopqrstuvwxyz" * 3
    texts = ["Colour colour colour colour COLOUR color", "Éclair Éclair éclair eclair", None, "", "1234 !"]
    # Chains of forms, doubled letters, and words that differ far from both ends.
    for n, words in ((1, ["aabb", "abbb"]), (6, ["aabbb", "abb"]), (40, ["aabbbb", "ab"]), (2, [long[:40] + "x" + long[41:]]), (9, [long])):
        texts += [" ".join(words)] * n
    return texts + [" ".join("".join(rng.choices("abcé", k=rng.randint(2, 13))) for _ in range(300)) for _ in range(8)]


@pytest.mark.parametrize(("min_length", "min_count", "ratio"), [(2, 1, 2), (3, 2, 5)])
def test_variants_equal_a_search_over_all_pairs(spark, min_length, min_count, ratio):
    texts = _texts()
    # Extra columns are named like results.
    documents = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = spelling_variants(documents, min_length, min_count, ratio)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected(texts, min_length, min_count, ratio)


def test_empty_table_and_very_long_word(spark, no_documents):
    assert spelling_variants(no_documents).count() == 0
    long = "ab" * 5000
    documents = spark.createDataFrame([(long,)] * 5 + [(long[:-1],)] * 25, "text string")
    assert {(r.word, r.form) for r in spelling_variants(documents).collect()} == {(long, long[:-1]), (long[:-1], None)}
