"""As-of joins: for each row, the latest record of its key on or before its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_day(rows: DataFrame, records: DataFrame, keys: list[str], day: str, prefix: str) -> DataFrame:
    """``rows`` with the latest of ``records`` that has equal ``keys`` and a ``day_id`` up to ``rows[day]``.

    The record's other columns are added under ``prefix``, its day as
    ``<prefix>day``; all are NULL where there is none.  A found record's NULL
    values stay NULL.  Every row comes back once.

    Rows and records first shrink to one entry per key and day.  So the sort
    that carries records forward has at most two entries per key and calendar
    day, even for a key that half of all rows share, and the join back spreads
    such a key over its days.
    """
    values = [c for c in records.columns if c not in (*keys, "day_id")]
    record = F.struct(F.col("day_id").alias("day"), *values)
    known = records.groupBy(*keys, "day_id").agg(F.max(record).alias("_record"))
    asked = rows.select(*keys, F.col(day).alias("day_id")).distinct().withColumn("_record", F.lit(None).cast(known.schema["_record"].dataType))
    days = known.unionByName(asked).groupBy(*keys, "day_id").agg(F.max("_record").alias("_record"))
    so_far = Window.partitionBy(*keys).orderBy("day_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.withColumn("_record", F.last("_record", ignorenulls=True).over(so_far)).withColumnRenamed("day_id", "_day")
    found = rows.withColumn("_day", F.col(day)).join(carried, [*keys, "_day"], "left")
    added = [F.col(f"_record.{c}").alias(f"{prefix}{c}") for c in ("day", *values)]
    return found.select(*rows.columns, *added)
