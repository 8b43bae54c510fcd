"""Rank correlations against pandas, with values ranked in many small pieces.  The runs are made up."""

import datetime as dt

import numpy as np
import pandas as pd

from runqc.operators import correlations
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def test_correlations_match_pandas_without_a_row_per_pair(spark, scratch, monkeypatch):
    rng, day, n = np.random.default_rng(2), dt.date(2026, 1, 1), 300
    wide = pd.DataFrame({"A": rng.normal(size=n), "B": rng.integers(0, 5, n).astype(float), "C": np.full(n, 7.0), "D": rng.normal(size=n)})
    wide["D"] += wide["A"]
    wide = wide.mask(rng.random(wide.shape) < 0.2)
    wh = Warehouse(spark, scratch)
    run = {c: None for c in TABLES["sequencing_run"].columns} | {"run_folder": "/f", "day_id": day}
    runs = [tuple((run | {"run_id": f"R{i}", "platform_id": "ILLUMINA"}).values()) for i in range(n)]
    values = [(f"R{i}", day, m, float(v)) for (i, m), v in wide.stack().dropna().items()]
    for name, rows in {"sequencing_run": runs, "sequencing_qc_metrics": values, "qc_metric_definitions": [], "sample_bioinfo_analyses_qc": []}.items():
        wh.create(name, spark.createDataFrame(rows, TABLES[name].schema))

    staged = []
    monkeypatch.setattr(correlations, "RUNS_PER_PIECE", 40)
    monkeypatch.setattr(correlations, "checkpointed", lambda df, label, of=correlations.checkpointed: staged.append(of(df, label)) or staged[-1])
    got = {(r.measure_a, r.measure_b): (r.n, r.rho) for r in correlations.metric_correlations(wh).collect()}
    assert all(df.count() <= n for df in staged)
    assert set(got) == {(a, b) for a in "ABCD" for b in "ABCD" if a < b}
    for (a, b), (count, rho) in got.items():
        both = wide[[a, b]].dropna().rank()
        assert count == len(both)
        assert rho is None if "C" in (a, b) else abs(rho - both.corr().iloc[0, 1]) < 1e-12
