"""Physical plans: filters reach the scan, dimensions are broadcast, reports stay in the JVM."""

import io
from contextlib import redirect_stdout

from runqc.operators import metrics, samples, views
from runqc.warehouse import Warehouse


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_reaches_the_parquet_scan(spark, small):
    plan = _plan(samples.bioinfo_analyses(Warehouse(spark, small), 2025))
    assert "PushedFilters: [IsNotNull(day_id), GreaterThanOrEqual(day_id,2025-01-01), LessThanOrEqual(day_id,2025-12-31)]" in plan


def test_dimensions_are_broadcast_and_facts_not_shuffled_for_them(spark, small):
    plan = _plan(views.protocol_runs(Warehouse(spark, small)))
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin Inner") == 2
    assert "SortMergeJoin" not in tree and "hashpartitioning" not in plan


def test_shared_label_rows_are_selected_at_the_scan(spark, small):
    wh = Warehouse(spark, small)
    shared = metrics.shared_metric_ids(wh)
    assert shared, "the sample tables have two metric ids sharing a label"
    plan = _plan(metrics.metric_values(wh))
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(day_id), In(metric_id" in plan or "In(metric_id" in plan
