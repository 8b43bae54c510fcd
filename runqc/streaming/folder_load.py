"""The folder load as a stream of arriving files.

Each micro-batch of landed rows is validated against the stored tables and
written, under its batch id, to an append-only ledger: rejected rows go to the
quarantine tables, rows that pass every check wait in the ledger as
candidates.  ``publish`` then appends to the stored tables, exactly as the
batch folder load would: per key the first candidate by file name and line
wins, metrics rows are read only when their info file has landed, and a
metrics row whose run arrives in a later file is loaded once that run is
stored.

Publishing is separate from arrival because first-wins is decided by file
name, not by arrival time: a file with an earlier name can land later.
Publishing once the stream has caught up gives exactly the batch result;
publishing more often is safe (nothing is inserted twice, no stored row is
updated) but a later-landing, earlier-named duplicate then loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runqc.operators import ingest
from runqc.streaming.landing import _write_batch
from runqc.warehouse import Warehouse, path_exists


def _ledger_batch(wh: Warehouse, kind: str, ledger: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if kind == "info":
            classified = ingest.classify_run_info(wh, batch, first_wins=False)
        else:
            classified = ingest.classify_run_metrics(wh, batch, first_wins=False, check_parent=False)
        _write_batch(classified, f"{ledger}/{kind}", batch_id)

    return handle


def start_folder_stream(wh: Warehouse, stream: DataFrame, kind: str, ledger: str, checkpoint: str, trigger=None):
    """Start the ledger stream of one kind (``info`` or ``metrics``) of landed rows."""
    return (
        stream.writeStream.foreachBatch(_ledger_batch(wh, kind, ledger))
        .option("checkpointLocation", f"{checkpoint}/{kind}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def publish(wh: Warehouse, ledger: str) -> DataFrame:
    """Append the ledger's winners to the stored tables, runs first; returns the folder outcome.

    Rerunning it inserts nothing: every key it could insert is then stored.
    """
    spark = wh.spark
    info = spark.read.parquet(f"{ledger}/info").drop("batch_id")
    metrics = (
        spark.read.parquet(f"{ledger}/metrics").drop("batch_id")
        if path_exists(spark, f"{ledger}/metrics")
        else None
    )
    info_staged = ingest._stage(wh, _decide_info(wh, info), "stream-info")
    wh.append(
        "sequencing_run",
        info_staged.where(F.col("status") == "inserted").select(*ingest.RUN_TEXT),
    )
    ingest.append_rejected(wh, ingest.INFO_QUARANTINE, ingest.rejected_rows(info_staged))
    if metrics is None:
        return info_staged
    read, skipped = ingest.paired_metrics(info, metrics)
    decided = _decide_metrics(wh, read)
    metrics_staged = ingest._stage(wh, decided, "stream-metrics")
    wh.append(
        "sequencing_qc_metrics",
        metrics_staged.where(F.col("status") == "inserted").select(
            "run_id", "day_id", "metric_id", F.col("value").alias("value_number")
        ),
    )
    ingest.append_rejected(wh, ingest.METRICS_QUARANTINE, ingest.rejected_rows(metrics_staged))
    return ingest.folder_result(info_staged, metrics_staged, skipped)


def _decide_info(wh: Warehouse, info: DataFrame) -> DataFrame:
    """First-wins among candidates whose key is not yet stored."""
    marked = ingest._flag_hits(info, wh.table("sequencing_run"), ["run_id", "day_id"], "_s").withColumn(
        "status",
        F.when(F.col("status").isNull() & F.col("_s"), F.lit("duplicate")).otherwise(F.col("status")),
    ).drop("_s")
    return ingest._first_wins(marked, ["run_id", "day_id"])


def _decide_metrics(wh: Warehouse, metrics: DataFrame) -> DataFrame:
    """Parent check against the stored runs, then first-wins among candidates."""
    flagged = ingest._flag_hits(metrics, wh.table("sequencing_run"), ["run_id", "day_id"], "_p")
    flagged = ingest._flag_hits(flagged, wh.table("sequencing_qc_metrics"), ["run_id", "day_id", "metric_id"], "_s")
    open_rows = F.col("status").isNull()
    marked = (
        flagged.withColumn(
            "reason",
            F.when(open_rows & ~F.col("_s") & ~F.col("_p"), F.lit("foreign_key")).otherwise(
                F.col("reason")
            ),
        )
        .withColumn(
            "status",
            F.when(open_rows & F.col("_s"), F.lit("duplicate"))
            .when(open_rows & ~F.col("_p"), F.lit("rejected"))
            .otherwise(F.col("status")),
        )
        .drop("_p", "_s")
    )
    return ingest._first_wins(marked, ["run_id", "day_id", "metric_id"])
