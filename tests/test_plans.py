"""Plan checks: batch mining stays in the JVM and never funnels rows into one partition."""

import pytest

from tracemine.plans import mining, monitor

BATCH = ["case_steps", "step_counts", "net_edges", "and_splits", "directly_follows_graph",
         "heuristic_net", "model_history", "case_summary", "lossy_case_counts",
         "device_net_edges"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_mining_plans(spark, sf001, name):
    plan = _plan(getattr(mining, name)(spark, sf001))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_case_order_is_one_shuffle_without_hot_cases(spark, sf001):
    plan = _plan(mining.case_steps(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(document.type), IsNotNull(document.time)]" in plan


def test_global_orders_keep_rows_partitioned(spark, sf001):
    plan = _plan(monitor.running_latency(spark, sf001))
    assert "EvalPython" not in plan
    # Rows are windowed per time bucket and slice; only the per-bucket totals
    # (one row per piece) are ordered in a single partition.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_bucket" in line and "_sub" in line for line in windows)


def test_filters_reach_the_scan(spark, sf001):
    from tracemine.plans import ingest
    plan = _plan(ingest.filter_events(spark, sf001))
    assert "EqualTo(device,gw-hall2-03)" in plan and "LessThanOrEqual(eventTime" in plan
