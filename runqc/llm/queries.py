"""The corpus operators over the tables of a folder, with production settings.

Each function takes the session and a folder that holds documents.parquet and
the other tables, and returns one DataFrame over all of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.llm import (
    decontamination,
    exact_dedup,
    license_scan,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
    token_alignment,
    token_files,
    url_filter,
)
from runqc.llm.tokens import tokenizer_json
from runqc.session import scratch_path

# Grades made of the two stored labels: 0 poor text, 1 sound but toxic, 2 sound.
SOUND = 2

# Token id that ends a document in packed sequences.
PACKING_END = 1

# Token id that ends a document in token files.
FILE_END = 2

# Shards that a corpus is dealt to.
SHARDS = 8

# Hosts and path prefixes with a verdict of their own.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Site names of advertising, gambling, adult and spam pages.
BLOCKED_NAMES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def grades(labels: DataFrame) -> DataFrame:
    """doc_id and grade of the labelled documents; a missing label gives no grade."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.lit(SOUND) - F.col("toxic"))
    return labels.select("doc_id", grade.alias("grade"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of a sound grade and selection of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return quality.classify(documents, grades(read(spark, folder, "labels")), SOUND).drop("text")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts and the document that stays, for every document."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum per piece."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_json(), PACKING_END)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, one row per item."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a checksum of the groups."""
    aligned = token_alignment.align(read(spark, folder, "documents"), tokenizer_json(), token_alignment.piece_model())
    checksum = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", checksum).drop("groups"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document: undisguised ones by kind, and the places of all."""
    found = personal_data.find_identifiers(read(spark, folder, "documents"))
    plain = F.filter("spans", lambda span: ~span["disguised"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places("spans").alias("spans"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read these back, and sum up each document's ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(read(spark, folder, "documents"), path, tokenizer_json(), FILE_END)
    ids = token_files.read_tokens(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return ids.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    names = spark.createDataFrame([(n,) for n in BLOCKED_NAMES], "entry string")
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES, names)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards have nearly equal bytes."""
    placed = sharding.shard(read(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
