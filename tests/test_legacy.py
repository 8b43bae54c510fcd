"""Legacy runs moved into the stored tables.  All rows are made up for the tests."""

import datetime as dt

from runqc.plans.legacy import LEGACY_QUARANTINE, migrate_legacy_runs
from runqc.schema import TABLES
from runqc.warehouse import Warehouse

OLD, NEW = dt.date(2018, 5, 1), dt.date(2021, 1, 1)
TABLE_ROWS = {
    "instruments": [("I1", "Seq one", "M1", "t", "ILLUMINA")],
    "sequencing_chemistry": [("C1", "FC", "p1", "KIT", "p2", "M1")],
    "runs": [("L1", "Exome", "routine"), ("L3", None, None)],
    "sequencing_run": [("L2", "/f", "Kept", OLD, "I1", "ILLUMINA", "C1", None, None, 1, 1)],
    "sequencing_qc_metrics": [("L2", OLD, "RUN_YIELD_GB", 5.0)],
    "sequencing_qc": [
        ("L1", OLD, "I1", "C1", "p1", "p2", 10, 2, 91.5, float("nan")),
        ("L2", OLD, "I1", "C1", None, None, 10, 2, 90.0, 7.0),
        ("L3", OLD, None, None, None, None, None, None, 80.0, 3.0),
        ("L4", OLD, "i1", "C1", None, None, 10, 2, 90.0, 7.0),
        ("L5", NEW, "I1", "C9", None, None, 10, 2, None, 7.0),
    ],
}
FIRST = {
    "L1": ("Exome", "inserted", 1), "L2": (None, "duplicate", 1), "L3": (None, "inserted", 2),
    "L4": (None, "rejected", 0), "L5": (None, "rejected", 0),
}


def _warehouse(spark, path):
    wh = Warehouse(spark, path)
    for name, rows in TABLE_ROWS.items():
        wh.create(name, spark.createDataFrame(rows, TABLES[name].schema))
    return wh


def _outcome(df):
    return {r.run_id: (r.run_description, r.status, r.metrics_added) for r in df.collect()}


def _stored(wh, *names):
    return [sorted(map(tuple, wh.table(n).collect()), key=repr) for n in names]


def test_legacy_runs_are_stored_once(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/wh")
    tables = ("sequencing_run", "sequencing_qc_metrics", "day", LEGACY_QUARANTINE)
    assert _outcome(migrate_legacy_runs(wh)) == FIRST
    first = _stored(wh, *tables)
    runs, values, days, rejected = first
    assert {r[0] for r in runs} == {"L1", "L2", "L3"} and TABLE_ROWS["sequencing_run"][0] in runs
    assert values == [
        ("L1", OLD, "ILMN_Q30_PCT", 91.5), ("L2", OLD, "ILMN_Q30_PCT", 90.0), ("L2", OLD, "RUN_YIELD_GB", 5.0),
        ("L3", OLD, "ILMN_Q30_PCT", 80.0), ("L3", OLD, "RUN_YIELD_GB", 3.0),
    ]
    assert min(d[0] for d in days) == OLD and len(days) == len(set(days)) == (dt.date(2051, 1, 1) - OLD).days
    assert len(rejected) == 2

    again = _outcome(migrate_legacy_runs(wh))
    assert {k: v[1:] for k, v in again.items()} == {
        k: ("rejected" if v[1] == "rejected" else "duplicate", 0) for k, v in FIRST.items()
    }
    assert _stored(wh, *tables) == first


def test_interrupted_migration_is_completed(spark, scratch, monkeypatch):
    whole, broken = _warehouse(spark, f"{scratch}/whole"), _warehouse(spark, f"{scratch}/broken")
    migrate_legacy_runs(whole)
    append = Warehouse.append

    def stop_at_metrics(self, name, *args, **kwargs):
        if name == "sequencing_qc_metrics":
            raise InterruptedError
        append(self, name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stop_at_metrics)
        try:
            migrate_legacy_runs(broken)
        except InterruptedError:
            pass
    migrate_legacy_runs(broken)
    tables = ("sequencing_run", "sequencing_qc_metrics", "day", LEGACY_QUARANTINE)
    assert _stored(broken, *tables) == _stored(whole, *tables)
