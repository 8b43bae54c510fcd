"""License texts in documents, by an exact set-similarity join.

Each document is seen as overlapping blocks of words, each license template as
a set of words.  A block matches a template if it contains a given share of
the template's words.  All words of templates are put in one global order,
rarest in the corpus first, and the join prunes by it without losing a match:

- prefix: a matching block has one of the template's first, rarest words;
- length: it has enough template words at all;
- position: enough words are left behind the shared word, on both sides.

What remains is verified on the whole sets.  Phrases are templates that must be
contained in full and whose words must also stand side by side.  A notice also
needs its marks, the words side by side that tell it from similar notices.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.llm.license_texts import MARKS, NOTICES, PHRASES
from runqc.llm.tasks import Staged, text_key

# Share of a notice's words that a block must contain.
MIN_CONTAINED = 0.8

# Words from one block's start to the next, for the shortest templates.  Blocks
# are twice as long, so any text of up to a step's words lies whole in the block
# in whose first half it starts.  Longer templates double the step until they fit.
MIN_STEP = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and all characters beyond ASCII."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(plain, F.lit(_WORD), F.lit(0))


def _split(text: str) -> list[str]:
    """The words of a template."""
    return re.findall(_WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def _step(size: int) -> int:
    """Words between the blocks in which a template of this many words is sought."""
    return max(MIN_STEP, 1 << (size - 1).bit_length())


def _prefixes(documents: DataFrame, templates: list[tuple]) -> tuple[list[str], list[tuple]]:
    """The templates' words in global order, and the join's index of template prefixes."""
    vocabulary = sorted({w for _, _, phrase, _, _ in templates for w in phrase})
    found = documents.select(F.explode(F.array_intersect(_literal(vocabulary), words(F.col("text")))).alias("word"))
    # At most one row per template word comes back.
    counts = dict(found.groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rank = {word: i for i, word in enumerate(order)}
    index = []
    for label, kind, phrase, share, marks in templates:
        own = sorted(set(phrase), key=rank.get)
        need = math.ceil(share * len(own))
        for position, word in enumerate(own[: len(own) - need + 1]):
            index.append((word, _step(len(phrase)), position, label, kind, phrase, own, need, marks))
    return order, index


def _literal(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def license_matches(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_contained: float = MIN_CONTAINED,
    marks: dict[str, list[str]] = MARKS,
) -> DataFrame:
    """Every match of a template: doc_id, text_key, label, kind, place and contained share.

    ``place`` is the first word of a phrase, or of the block that holds a
    notice, in words from 0.  ``notices`` may be whole license texts of any
    length; a notice without ``marks`` matches by its share of words alone.
    Repeated rows give one match.
    """
    templates = [(k, "phrase", _split(v), 1.0, []) for k, v in phrases.items()]
    templates += [(k, "notice", _split(v), min_contained, marks.get(k, [])) for k, v in notices.items()]
    order, entries = _prefixes(documents, templates)
    schema = """word string, step int, position int, label string, kind string, phrase array<string>,
                own array<string>, need int, marks array<string>"""
    index = documents.sparkSession.createDataFrame(entries, schema)
    rare = _literal(sorted({e[0] for e in entries}))
    steps = _literal(sorted({e[1] for e in entries}))

    split = documents.select("doc_id", text_key().alias("text_key"), words(F.col("text")).alias("words"))
    # Only texts with a word of some prefix are cut into blocks.
    sized = split.where(F.arrays_overlap("words", rare)).select("*", F.explode(steps).alias("step"))
    starts = F.sequence(F.lit(0), (F.ceil(F.size("words") / F.col("step")) - 1).cast("int"))
    cut = F.transform(starts, lambda k: F.slice("words", k * F.col("step") + 1, 2 * F.col("step")))
    blocks = sized.select("doc_id", "text_key", "step", F.posexplode(cut).alias("no", "block"))
    # The block's template words, in the global order.
    known = blocks.where(F.arrays_overlap("block", rare)).withColumn("known", F.array_intersect(_literal(order), "block"))
    probes = known.select("*", F.explode(F.array_intersect("known", rare)).alias("word"))
    left = F.least(F.size("own") - F.col("position"), F.size("known") - F.array_position("known", F.col("word")) + 1)
    pairs = probes.join(F.broadcast(index), ["word", "step"])
    pairs = pairs.where((F.size("known") >= F.col("need")) & (left >= F.col("need")))
    shared = F.size(F.array_intersect("known", "own"))
    line = F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" "))
    marked = F.forall("marks", lambda m: F.contains(line, F.concat(F.lit(" "), m, F.lit(" "))))
    verified = pairs.where((shared >= F.col("need")) & marked).withColumn("contained", shared / F.size("own"))
    side_by_side = F.filter(
        F.sequence(F.lit(0), F.col("step") - 1),
        lambda p: F.slice("block", p + 1, F.size("phrase")) == F.col("phrase"),
    )
    places = F.when(F.col("kind") == "phrase", side_by_side).otherwise(F.array(F.lit(0)))
    found = verified.select("doc_id", "text_key", "label", "kind", "contained", "no", "step", F.explode(places).alias("at"))
    place = (F.col("no") * F.col("step") + F.col("at")).alias("place")
    return found.select("doc_id", "text_key", "label", "kind", place, "contained").distinct()


def scan_licenses(documents: DataFrame, **templates) -> DataFrame:
    """One row per document row, with the licenses its text names.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their lowest and highest place, else null), base_labels (of
    phrases), labels (of phrases and notices), both distinct, sorted and joined
    by commas, and score (the largest contained share of any match, else 0).
    Null and empty texts have no words; repeated rows get equal results.
    ``templates`` are the settings of :func:`license_matches`.
    """
    phrase = F.col("kind") == "phrase"
    matches = license_matches(documents, **templates).groupBy("doc_id", "text_key").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("place"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("place"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("contained").alias("score"),
    )
    found = Staged(matches.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}), "licenses").bounded()
    rows = documents.select(
        "doc_id", text_key().alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key").eqNullSafe(F.col("_key")))
    return rows.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
