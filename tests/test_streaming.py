"""Streams over arriving files: restarts count nothing twice, late rows pass the watermark or not.

Landed rows here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from runqc.streaming import landing

SCHEMA = (
    "run_id string, run_folder string, run_description string, day_id string, instrument_id string, "
    "platform_id string, sequencing_chemistry_id string, flowcell_part_number string, "
    "reagent_kit_part_number string, num_cycles string, num_samples string, source_file string, "
    "line_no int, landed_at timestamp"
)


def _row(run, day, inst, file, line, landed):
    return (run, "/f", "P", day, inst, "ILLUMINA", "C1", None, None, "1", "1", file, line, landed)


def _drop(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_landing_counts_survive_a_restart(spark, scratch):
    folder, ledger, progress = f"{scratch}/in", f"{scratch}/ledger", f"{scratch}/progress"
    t = dt.datetime(2026, 9, 1, 23, 30)
    _drop(spark, folder, [_row("R1", "2026-09-01", "I1", "a.csv", 1, t), _row("", "2026-09-01", "I1", "a.csv", 2, t)], "1")
    like = spark.createDataFrame([], SCHEMA)
    stream = spark.readStream.schema(like.schema).parquet(folder)
    landing.run_until_caught_up(landing.start_landing_counts(stream, "info", ledger, progress))
    _drop(spark, folder, [_row("R2", "2026-09-02", "I1", "b.csv", 1, t + dt.timedelta(hours=1))], "2")
    stream = spark.readStream.schema(like.schema).parquet(folder)
    landing.run_until_caught_up(landing.start_landing_counts(stream, "info", ledger, progress))
    # A third start finds nothing new and must not count again.
    stream = spark.readStream.schema(like.schema).parquet(folder)
    landing.run_until_caught_up(landing.start_landing_counts(stream, "info", ledger, progress))
    got = {(r["landing_day"], r["kind"]): (r["rows"], r["files"], r["runs"]) for r in landing.landing_counts(spark, ledger).collect()}
    assert got == {(dt.date(2026, 9, 1), "info"): (2, 1, 1), (dt.date(2026, 9, 2), "info"): (1, 1, 1)}


def test_watermark_drops_rows_later_than_the_limit(spark, scratch):
    folder, out = f"{scratch}/in", f"{scratch}/out"
    t = dt.datetime(2026, 9, 1)
    _drop(spark, folder, [_row("R1", "2026-08-01", "I1", "a.csv", 1, t), _row("R2", "2026-08-01", "I1", "a.csv", 2, t)], "1")
    _drop(spark, folder, [_row("R3", "2026-09-20", "I1", "b.csv", 1, t)], "2")
    _drop(spark, folder, [_row("R5", "2026-09-19", "I1", "c.csv", 1, t)], "3")
    _drop(spark, folder, [_row("R4", "2026-08-01", "I1", "d.csv", 1, t)], "4")
    like = spark.createDataFrame([], SCHEMA)
    stream = spark.readStream.schema(like.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = (
        landing.daily_runs_with_watermark(stream, "10 days")
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, i: landing._write_batch(df, out, i))
        .option("checkpointLocation", f"{scratch}/progress")
        .trigger(availableNow=True)
        .start()
    )
    landing.run_until_caught_up(query)
    got = (
        spark.read.parquet(out)
        .groupBy("run_day", "instrument_id")
        .agg(F.max_by("runs", "batch_id").alias("runs"))
        .collect()
    )
    counts = {r["run_day"]: r["runs"] for r in got}
    # R4 arrives in a batch after the watermark (latest day minus 10 days)
    # passed 2026-08-01, so it is dropped.
    assert counts[dt.date(2026, 8, 1)] == 2
    assert counts[dt.date(2026, 9, 19)] == 1 and counts[dt.date(2026, 9, 20)] == 1


def test_daily_runs_count_a_run_once_on_its_own_day(spark, scratch):
    t = dt.datetime(2026, 9, 1)
    _drop(spark, f"{scratch}/in", [_row("R1", "2026-01-02", "I1", "a.csv", n, t) for n in (1, 2)], "1")
    _drop(spark, f"{scratch}/in", [_row("R1", "2026-01-02", "I1", "b.csv", 1, t), _row("", "2026-01-02", "I1", "b.csv", 2, t)], "2")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        query = (
            landing.daily_runs_with_watermark(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, i: landing._write_batch(df, f"{scratch}/out", i))
            .option("checkpointLocation", f"{scratch}/progress")
            .start()
        )
        landing.run_until_caught_up(query)
        got = {(r["run_day"], r["instrument_id"], r["runs"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(dt.date(2026, 1, 2), "I1", 1)}


def test_alerts_lie_outside_the_stored_limits(spark, scratch):
    from runqc.schema import TABLES
    from runqc.warehouse import Warehouse

    wh = Warehouse(spark, f"{scratch}/wh")
    stored = [(f"R{i}", dt.date(2026, 1, 1), "Y", 10.0 + i % 2) for i in range(20)]
    wh.create("sequencing_qc_metrics", spark.createDataFrame(stored, TABLES["sequencing_qc_metrics"].schema))
    landed = spark.createDataFrame(
        [("a.csv", i, "R", "Y", v, dt.datetime(2026, 9, 1)) for i, v in enumerate(["10", "13", "", "x", "7"])],
        "source_file string, line_no int, run_id string, metric_id string, value_number string, landed_at timestamp",
    )
    limits = landing.metric_limits(wh)
    assert "sequencing_qc_metrics" not in "".join(limits.inputFiles())
    assert {r["line_no"] for r in landing.metric_alerts(landed, limits).collect()} == {1, 4}
