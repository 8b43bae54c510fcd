"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before
kept, and the folder with the labels and benchmark tables.  All but the last
return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.llm import decontamination, exact_dedup, packing, quality, simhash
from runqc.llm.queries import PACKING_END, SOUND, grades, read
from runqc.llm.tasks import Staged, in_rows, keep_rows
from runqc.llm.tokens import tokenizer_json


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to have a sound grade."""
    scored = quality.classify(docs, grades(read(spark, folder, "labels")), SOUND)
    return scored.where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash component."""
    return keep_rows(docs, simhash.near_duplicates(docs, shingle_words=3, max_distance=2))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    leaks = decontamination.benchmark_overlaps(docs, read(spark, folder, "benchmark"))
    return in_rows(docs, Staged(leaks.select("doc_id", "text_key").distinct(), "leaks").bounded(), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, related documents together."""
    return packing.pack(docs, tokenizer_json(), PACKING_END).drop("text_key")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = Staged(stage(spark, docs, folder), name.replace(" ", "-")).rows
    return STAGES[-1][1](spark, docs, folder)
