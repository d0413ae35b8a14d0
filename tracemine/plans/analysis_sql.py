"""Reference SQL (DuckDB) for the jobs in ``tracemine.plans.analysis``."""

from tracemine.plans.mining_sql import _LOG

TRACE_VARIANTS_SQL = _LOG + """,
traces AS (
  SELECT object_view, case_id, list(activity ORDER BY step_no) AS trace, epoch_us(max(event_time)) - epoch_us(min(event_time)) AS us
  FROM steps GROUP BY ALL)
SELECT object_view, min(case_id) AS example_case, len(trace) AS n_events, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY object_view) AS case_share, avg(us) / 1e6 AS mean_duration_s
FROM traces GROUP BY object_view, trace
"""

DROP_REDELIVERIES_SQL = """
SELECT * FROM ocel_envelopes
QUALIFY row_number() OVER (
  PARTITION BY document.id, CASE WHEN document.id IS NULL THEN source_partition END, CASE WHEN document.id IS NULL THEN source_offset END
  ORDER BY ingestionTime NULLS LAST, source_partition, source_offset) = 1
"""

DELAY_FACTORS_SQL = _LOG + """,
timed AS (
  SELECT object_view, prev_activity AS source, activity AS target, gap_us, source_partition, source_offset, rel_pos,
         lag(source_partition) OVER w AS p0, lag(source_offset) OVER w AS o0, row_number() OVER () AS step_id
  FROM steps WINDOW w AS (PARTITION BY object_view, case_id ORDER BY step_no)),
attributes AS (
  SELECT DISTINCT source_partition AS p, source_offset AS o, a.name AS name, a.value AS value
  FROM (SELECT source_partition, source_offset, unnest(document.attributes) AS a FROM ocel_envelopes)
  WHERE a.name IS NOT NULL AND a.value IS NOT NULL),
factors AS (
  SELECT step_id, name, value FROM timed JOIN attributes ON p = source_partition AND o = source_offset
  UNION SELECT step_id, name, value FROM timed JOIN attributes ON p = p0 AND o = o0),
with_it AS (
  SELECT object_view, source, target, name, value, count(*) AS n, sum(gap_us) AS us
  FROM timed JOIN factors USING (step_id) WHERE source IS NOT NULL GROUP BY ALL)
SELECT object_view, source, target, name, value, n AS n_steps, CAST(us AS DOUBLE) / n / 1e6 AS mean_s, frequency - n AS n_other,
       CASE WHEN frequency > n THEN CAST(gap_sum - us AS DOUBLE) / (frequency - n) / 1e6 END AS other_mean_s
FROM with_it JOIN pairs USING (object_view, source, target)
"""

WAITING_BY_HOUR_SQL = _LOG + """,
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR)) AS as_of),
waits AS (SELECT *, epoch_us(event_time) AS until, epoch_us(event_time) - gap_us AS since FROM steps WHERE prev_activity IS NOT NULL)
SELECT as_of, object_view, prev_activity AS source, activity AS target, count(*) AS n_waiting,
       avg(epoch_us(as_of) - since) / 1e6 AS mean_wait_s, max(epoch_us(as_of) - since) / 1e6 AS max_wait_s
FROM waits JOIN hours ON epoch_us(as_of) >= since AND epoch_us(as_of) < until
GROUP BY ALL
"""

MACHINE_HANDOVERS_SQL = f"""
WITH once AS ({DROP_REDELIVERIES_SQL}),
related AS (
  SELECT DISTINCT source_partition AS p, source_offset AS o, document.time AS t, lower(r.qualifier) AS kind, r.objectId AS id
  FROM (SELECT *, unnest(document.relationships) AS r FROM once WHERE document.type IS NOT NULL AND document.time IS NOT NULL)
  WHERE r.objectId IS NOT NULL),
visits AS (
  SELECT a.id AS order_id, b.id AS machine, a.t, dense_rank() OVER (PARTITION BY a.id ORDER BY a.t, a.p, a.o) AS stop
  FROM related a JOIN related b USING (p, o) WHERE a.kind = 'order' AND b.kind = 'machine')
SELECT a.machine AS from_machine, b.machine AS to_machine, count(*) AS n_moves, count(DISTINCT a.order_id) AS n_orders,
       avg(epoch_us(b.t) - epoch_us(a.t)) / 1e6 AS mean_transfer_s
FROM visits a JOIN visits b ON a.order_id = b.order_id AND b.stop = a.stop + 1
GROUP BY ALL
"""
