"""Control rules and adjusted effects against direct computations, on values made up for the test."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from runqc.operators.control_rules import control_rule_violations
from runqc.operators.effects import adjusted_metric_effects
from runqc.schema import TABLES
from runqc.warehouse import Warehouse


def _create(wh, name, rows):
    columns = TABLES[name].columns
    wh.create(name, wh.spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLES[name].schema))


def _expected_rules(values):
    mean, sd = statistics.fmean(values), statistics.stdev(values)
    z = [(v - mean) / sd for v in values]

    def same_side(i, n, limit):
        part = z[i - n + 1 : i + 1] if i >= n - 1 else []
        return bool(part) and (min(part) > limit or max(part) < -limit)

    for i, now in enumerate(z):
        before = z[i - 1] if i else 0
        checks = {
            "1_3s": abs(now) > 3,
            "2_2s": same_side(i, 2, 2),
            "R_4s": min(now, before) < -2 and max(now, before) > 2,
            "4_1s": same_side(i, 4, 1),
            "10_x": same_side(i, 10, 0),
        }
        yield from ((i, rule) for rule, broken in checks.items() if broken)


@pytest.mark.parametrize("block", [10, 37, 100_000])
def test_control_rules_reach_across_blocks(spark, scratch, block):
    rng = random.Random(2)
    values = [rng.gauss(50 + 3 * (i // 40 % 3), 1) for i in range(400)]
    for i, value in ((100, 80.0), (101, 81.0), (102, 20.0), (250, 10.0), (251, 11.0), *((i, 62.0) for i in range(300, 304))):
        values[i] = value
    start = dt.date(2026, 1, 1)
    rows = [
        {"sample_id": "CTRL-POS-01", "run_id": f"R{i % 3}", "library_id": "L", "day_id": start + dt.timedelta(i // 3), "mean_coverage": v}
        for i, v in enumerate(values)
    ]
    rows += [dict(rows[0], day_id=start - dt.timedelta(1), mean_coverage=v) for v in (None, float("nan"))]
    rows += [dict(rows[0], library_id="flat", day_id=start + dt.timedelta(i), mean_coverage=1.0) for i in range(12)]
    rows += [dict(rows[0], sample_id="S1", library_id="other", day_id=start + dt.timedelta(i), mean_coverage=float(i)) for i in range(30)]
    wh = Warehouse(spark, scratch)
    _create(wh, "sample_bioinfo_analyses_qc", rows)
    found = control_rule_violations(wh, block=block).collect()
    expected = set(_expected_rules(values))
    assert {rule for _, rule in expected} == {"1_3s", "2_2s", "R_4s", "4_1s", "10_x"}
    assert len(found) == len(expected)
    assert {((r.day_id - start).days * 3 + int(r.run_id[1]), r.rule) for r in found} == expected


def test_effects_equal_the_penalised_least_squares_solution(spark, scratch):
    rng = random.Random(4)
    day = dt.date(2026, 1, 1)
    runs = [
        {
            "run_id": f"R{i}", "day_id": day, "run_folder": "f", "platform_id": "ILLUMINA",
            "instrument_id": f"I{rng.randint(0, 3)}",
            "sequencing_chemistry_id": f"C{rng.randint(0, 2)}",
            # One protocol has most runs, and many have one.
            "run_description": "main" if rng.random() < 0.5 else f"P{rng.randint(0, 90)}",
        }
        for i in range(300)
    ]
    runs += [dict(runs[0], run_id="X1", instrument_id=None), dict(runs[0], run_id="X2", run_description=None)]
    wh = Warehouse(spark, scratch)
    _create(wh, "sequencing_run", runs)
    _create(wh, "qc_metric_definitions", [{"metric_id": "M", "metric_name": "M", "scope": "run", "value_type": "number"}])
    values = {r["run_id"]: rng.gauss(20, 5) for r in runs}
    metrics = [{"run_id": run, "day_id": day, "metric_id": "M", "value_number": v} for run, v in values.items()]
    metrics += [{"run_id": "R1", "day_id": day, "metric_id": "rare", "value_number": 7.0}]
    _create(wh, "sequencing_qc_metrics", metrics)
    got = {(r.metric_label, r.factor, r.level): (r.effect, r["values"]) for r in adjusted_metric_effects(wh).collect()}

    factors = {"instrument": "instrument_id", "chemistry": "sequencing_chemistry_id", "protocol": "run_description"}
    levels = sorted({(f, r[c]) for r in runs[:300] for f, c in factors.items()})
    x = np.array([[1.0] + [float(r[factors[f]] == level) for f, level in levels] for r in runs[:300]])
    y = np.array([values[r["run_id"]] for r in runs[:300]])
    solution = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(levels)), x.T @ y)
    assert {key[1:] for key in got if key[0] == "M"} == set(levels)
    for key, effect, n in zip(levels, solution[1:], x[:, 1:].sum(0), strict=True):
        assert got["M", *key] == (pytest.approx(effect, abs=1e-9), n)
    assert [v for k, v in got.items() if k[0] == "rare"] == [(pytest.approx(0, abs=1e-9), 1)] * 3
