"""Shared steps of the corpus operators: staged rows, Arrow tasks and row selection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runqc.session import scratch_path, ship_package
from runqc.warehouse import stored_bytes

# Largest stored size of a row list that a join may broadcast.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def map_batches(df: DataFrame, fn: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the tasks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


class Staged:
    """Rows written once as Parquet under the session's shared checkpoint folder.

    ``rows`` reads them back: later steps neither repeat the work above nor
    depend on the executors that did it.  ``delete`` removes the files once
    nothing reads them any more.
    """

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self.path = scratch_path(self._spark, label)
        df.write.option("compression", "zstd").parquet(self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)

    def bounded(self) -> DataFrame:
        """The rows, marked for broadcast if their files are small enough."""
        small = stored_bytes(self._spark, self.path) <= BROADCAST_MAX_BYTES
        return F.broadcast(self.rows) if small else self.rows

    def delete(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def text_key(text: Column | str = "text") -> Column:
    """A hash that, with the document id, tells rows with a repeated id apart."""
    return F.xxhash64(text)


def in_rows(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``documents`` with (``left_semi``) or without (``left_anti``) a row in ``keys``.

    ``keys`` has doc_id and text_key; the result has the columns of ``documents``.
    """
    found = keys.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (text_key(documents["text"]) == found["_key"])
    return documents.join(found, same, how)


def keep_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``decisions`` keeps, with their own columns.

    ``decisions`` has one row per document row: doc_id, text_key and kept.  A
    row that occurs several times in full stays once if any of them is kept.
    """
    by_key = decisions.groupBy("doc_id", "text_key").agg(F.max("kept").alias("any_kept"), F.count("*").alias("n"))
    keys = Staged(by_key.where("NOT any_kept OR n > 1"), "decisions").bounded()
    rest = in_rows(documents, keys, "left_anti")
    repeated = keys.where("any_kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(in_rows(documents, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
