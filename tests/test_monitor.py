"""Latency and disorder audits against reference SQL on the sample tables."""

import pytest

from tests.compare import assert_same, duck
from tracemine.plans import monitor as M
from tracemine.plans import monitor_sql as Q

CASES = [
    ("stage_latencies", Q.STAGE_LATENCIES_SQL),
    ("latency_summary", Q.LATENCY_SUMMARY_SQL),
    ("device_latency_until", Q.DEVICE_LATENCY_UNTIL_SQL),
    ("running_latency", Q.RUNNING_LATENCY_SQL),
    ("late_events", Q.LATE_EVENTS_SQL),
    ("order_violations", Q.ORDER_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_monitor_matches_sql(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(M, name)(spark, tables), duck(tables, ["ocel_envelopes"]), sql)
