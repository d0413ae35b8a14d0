"""Table-level ingestion jobs against reference SQL."""

import pytest

from tests.compare import assert_same, duck
from tracemine.plans import ingest
from tracemine.plans import ingest_sql as Q

CASES = [
    ("filter_events", Q.FILTER_EVENTS_SQL, "ocel_envelopes"),
    ("filter_changes", Q.FILTER_CHANGES_SQL, "change_messages"),
    ("build_event_log", Q.BUILD_EVENT_LOG_SQL, "ocel_envelopes"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,table", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_sql(spark, data_root, folder, name, sql, table):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(ingest, name)(spark, tables), duck(tables, [table]), sql)


def test_build_event_log_rerun_is_idempotent(spark, sf001):
    first = ingest.build_event_log(spark, sf001).count()
    again = ingest.build_event_log(spark, sf001).count()
    assert first == again
    q = ingest.quarantined_envelopes(spark, sf001)
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"missing_document", "missing_type", "missing_time", "no_relationships",
                       "bad_relationship"}
    assert q.count() > 0


def test_event_log_table_is_partitioned_by_view(spark, sf001):
    from tracemine.session import job_dir
    from tracemine.sinks.tables import CommittedTable, input_fingerprint
    from tracemine.sources.tables import read_envelopes
    ingest.build_event_log(spark, sf001)
    env = read_envelopes(spark, sf001)
    root = job_dir(spark, "event_log", input_fingerprint(spark, env))
    path = CommittedTable(spark, f"{root}/log").committed()
    local = path[len("file:"):] if path.startswith("file:") else path
    import os
    parts = {d for d in os.listdir(local) if d.startswith("object_view=")}
    views = {r.object_view for r in ingest.build_event_log(spark, sf001)
             .select("object_view").distinct().collect()}
    assert len(parts) == len(views) > 1


def test_step_counts_are_stored(spark, sf001):
    from tracemine.plans import mining
    first = mining.step_counts(spark, sf001).count()
    assert mining.stored_step_counts(spark, sf001).count() == first
    assert mining.step_counts(spark, sf001).count() == first
