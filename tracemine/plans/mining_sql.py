"""Reference SQL for the batch mining jobs, as independent checks.

Each constant states, in plain SQL over the ``ocel_envelopes`` table, what
the job of the same name in ``tracemine.plans.mining`` returns.  The SQL is
written for DuckDB (list unnesting and ``epoch_us``) and is used by the
tests to compare results on sample data; it is not how the jobs run.
"""

_LOG = """
WITH rel AS (
  SELECT document, device, source_partition, source_offset,
         unnest(document.relationships) AS r,
         generate_subscripts(document.relationships, 1) - 1 AS rel_pos
  FROM ocel_envelopes
  WHERE document.type IS NOT NULL AND document.time IS NOT NULL
),
log AS (
  SELECT r.qualifier AS object_view, r.objectId AS case_id, document.id AS event_id,
         document.type AS activity, document.time AS event_time, device,
         source_partition, source_offset, CAST(rel_pos AS INTEGER) AS rel_pos
  FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL
),
steps AS (
  SELECT *,
    row_number() OVER w AS step_no,
    lag(activity, 1) OVER w AS prev_activity,
    lag(activity, 2) OVER w AS prev2_activity,
    epoch_us(event_time) - epoch_us(lag(event_time, 1) OVER w) AS gap_us
  FROM log
  WINDOW w AS (PARTITION BY object_view, case_id
               ORDER BY event_time, source_partition, source_offset, rel_pos)
),
pairs AS (
  SELECT object_view, prev_activity AS source, activity AS target,
         count(*) AS frequency, sum(gap_us) AS gap_sum
  FROM steps WHERE prev_activity IS NOT NULL GROUP BY ALL
),
occ AS (
  SELECT object_view, activity, count(*) AS occurrences FROM log GROUP BY ALL
),
dep AS (
  SELECT p.object_view, p.source, p.target, p.frequency, p.gap_sum,
    CASE WHEN p.source = p.target THEN p.frequency / (p.frequency + 1.0)
         ELSE (p.frequency - coalesce(q.frequency, 0))
              / (p.frequency + coalesce(q.frequency, 0) + 1.0) END AS dependency
  FROM pairs p LEFT JOIN pairs q
    ON q.object_view = p.object_view AND q.source = p.target AND q.target = p.source
),
edges AS (
  SELECT object_view, source, target, frequency,
         CAST(gap_sum AS DOUBLE) / (frequency * 1e6) AS mean_duration_s, dependency
  FROM dep WHERE dependency >= 0.6
),
nodes AS (
  SELECT o.object_view, o.activity, o.occurrences FROM occ o
  WHERE EXISTS (SELECT 1 FROM edges e WHERE e.object_view = o.object_view
                AND (e.source = o.activity OR e.target = o.activity))
),
triples AS (
  SELECT object_view, prev2_activity AS first, prev_activity AS middle, activity AS last,
         count(*) AS frequency
  FROM steps WHERE prev2_activity IS NOT NULL GROUP BY ALL
),
ret AS (
  SELECT object_view, first AS a, middle AS b, frequency AS m FROM triples
  WHERE first = last AND first <> middle
)
"""

FLATTEN_EVENTS_SQL = _LOG + """
SELECT r.qualifier AS object_view, r.objectId AS case_id, document.id AS event_id,
       document.type AS activity, document.time AS event_time,
       document.attributes AS attributes, device, source_partition, source_offset,
       CAST(rel_pos AS INTEGER) AS rel_pos
FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL
"""

ORDER_EVENTS_SQL = _LOG + """
SELECT object_view, case_id, step_no, event_id, activity, event_time, device,
       source_partition, source_offset, rel_pos FROM steps
"""

CASE_STEPS_SQL = _LOG + """
SELECT object_view, case_id, step_no, event_id, activity, event_time, device,
       prev_activity, prev2_activity, gap_us FROM steps
"""

CASE_SUMMARY_SQL = _LOG + """
SELECT object_view, case_id, count(*) AS n_events, min(event_time) AS first_time,
       max(event_time) AS last_time,
       arg_max_null(activity, step_no) AS last_activity,
       arg_max_null(prev_activity, step_no) AS prev_activity,
       arg_max_null(device, step_no) AS last_device
FROM steps GROUP BY ALL
"""

STEP_COUNTS_SQL = _LOG + """
SELECT object_view, prev2_activity, prev_activity, activity, count(*) AS n,
       CAST(sum(gap_us) AS DECIMAL(38,0)) AS gap_us_sum,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM steps GROUP BY ALL
"""

MODEL_HEADER_SQL = _LOG + """
SELECT object_view, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS processed_events,
       arg_max_null(device, (event_time, source_partition, source_offset, rel_pos)) AS device
FROM log GROUP BY ALL
"""

ACTIVITY_COUNTS_SQL = _LOG + "SELECT object_view, activity, occurrences FROM occ"

DIRECTLY_FOLLOWS_SQL = _LOG + "SELECT object_view, source, target, frequency FROM pairs"

TRANSITION_DURATIONS_SQL = _LOG + """
SELECT object_view, source, target, frequency AS n,
       CAST(gap_sum AS DOUBLE) / (frequency * 1e6) AS mean_duration_s FROM pairs
"""

START_ACTIVITIES_SQL = _LOG + """
SELECT object_view, activity, count(*) AS n_cases FROM steps WHERE step_no = 1 GROUP BY ALL
"""

END_ACTIVITIES_SQL = _LOG + """
SELECT object_view, activity, count(*) AS n_cases FROM (
  SELECT object_view, activity,
         row_number() OVER (PARTITION BY object_view, case_id ORDER BY step_no DESC) AS k
  FROM steps) WHERE k = 1 GROUP BY ALL
"""

TRIPLE_FOLLOWS_SQL = _LOG + "SELECT * FROM triples"

RETURN_PATTERNS_SQL = _LOG + "SELECT * FROM ret"

DEPENDENCY_MEASURES_SQL = _LOG + """
SELECT object_view, source, target, frequency, dependency FROM dep
"""

NET_EDGES_SQL = _LOG + "SELECT * FROM edges"

NET_NODES_SQL = _LOG + "SELECT * FROM nodes"

NODE_BINDINGS_SQL = _LOG + """
SELECT n.object_view, n.activity, n.occurrences,
  coalesce((SELECT list(DISTINCT e.source ORDER BY e.source) FROM edges e
            WHERE e.object_view = n.object_view AND e.target = n.activity), [])
    AS input_bindings,
  coalesce((SELECT list(DISTINCT e.target ORDER BY e.target) FROM edges e
            WHERE e.object_view = n.object_view AND e.source = n.activity), [])
    AS output_bindings
FROM nodes n
"""


def _branch_sql(node_side: str, branch_side: str, den: str) -> str:
    return _LOG + f"""
, br AS (
  SELECT e1.object_view, e1.{node_side} AS activity, e1.{branch_side} AS b,
         e2.{branch_side} AS c
  FROM edges e1 JOIN edges e2
    ON e1.object_view = e2.object_view AND e1.{node_side} = e2.{node_side}
  WHERE e1.{branch_side} < e2.{branch_side}
),
m AS (
  SELECT br.object_view, br.activity, br.b AS branch_1, br.c AS branch_2,
    (coalesce((SELECT frequency FROM pairs p WHERE p.object_view = br.object_view
               AND p.source = br.b AND p.target = br.c), 0)
     + coalesce((SELECT frequency FROM pairs p WHERE p.object_view = br.object_view
               AND p.source = br.c AND p.target = br.b), 0)) * 1.0
    / ({den} + 1.0) AS measure
  FROM br
)
SELECT * FROM m WHERE measure >= 0.6
"""


def _n(src: str, dst: str) -> str:
    return (f"coalesce((SELECT frequency FROM pairs p WHERE p.object_view = br.object_view "
            f"AND p.source = br.{src} AND p.target = br.{dst}), 0)")


AND_JOINS_SQL = _branch_sql("target", "source", f"{_n('b', 'activity')} + {_n('c', 'activity')}")

AND_SPLITS_SQL = _branch_sql("source", "target", f"{_n('activity', 'b')} + {_n('activity', 'c')}")

AND_SPLITS_COMPAT_SQL = _branch_sql("source", "target",
                                    f"{_n('b', 'activity')} + {_n('c', 'activity')}")


def _loops_sql(both_directions: bool) -> str:
    v = "(r.m + coalesce(q.m, 0))" if both_directions else "r.m"
    return _LOG + f"""
SELECT r.object_view, r.a AS activity, r.b AS via, {v} / ({v} + 1.0) AS measure,
       p.frequency
FROM ret r
LEFT JOIN ret q ON q.object_view = r.object_view AND q.a = r.b AND q.b = r.a
LEFT JOIN pairs p ON p.object_view = r.object_view AND p.source = r.a AND p.target = r.b
WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.object_view = r.object_view AND n.activity = r.a)
  AND {v} / ({v} + 1.0) >= 0
"""


LENGTH_TWO_LOOPS_SQL = _loops_sql(True)

LENGTH_TWO_LOOPS_COMPAT_SQL = _loops_sql(False)


def _frequent_sql(items: str, cols: str, weight: str) -> str:
    return _LOG + f"""
, c AS (SELECT object_view, {cols}, CAST(sum({weight}) AS BIGINT) AS count
        FROM {items} GROUP BY ALL),
v AS (SELECT *, sum(count) OVER (PARTITION BY object_view) AS n FROM c)
SELECT object_view, {cols}, count, CAST(0 AS BIGINT) AS error FROM v WHERE count > n * 0.001
"""


LOSSY_ACTIVITY_COUNTS_SQL = _frequent_sql("log", "activity AS item", "1").replace(
    "object_view, activity AS item, count, CAST", "object_view, item, count, CAST")
LOSSY_CASE_COUNTS_SQL = _frequent_sql("log", "case_id", "1")
LOSSY_PAIR_COUNTS_SQL = _frequent_sql("pairs", "source, target", "frequency")
LOSSY_TRIPLE_COUNTS_SQL = _frequent_sql("triples", "first, middle, last", "frequency")

MODEL_HISTORY_SQL = """
WITH rel AS (
  SELECT document, device, source_partition, source_offset,
         unnest(document.relationships) AS r,
         generate_subscripts(document.relationships, 1) - 1 AS rel_pos
  FROM ocel_envelopes
  WHERE document.type IS NOT NULL AND document.time IS NOT NULL
),
log AS (
  SELECT r.qualifier AS object_view, r.objectId AS case_id, document.type AS activity,
         document.time AS event_time, source_partition, source_offset, rel_pos
  FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL
),
cut AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-03 00:00:00+00',
                                TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 DAY)) AS as_of
),
lc AS (SELECT cut.as_of, log.* FROM cut JOIN log ON log.event_time < cut.as_of),
steps AS (
  SELECT *, lag(activity) OVER (PARTITION BY as_of, object_view, case_id
            ORDER BY event_time, source_partition, source_offset, rel_pos) AS prev_activity
  FROM lc
),
pairs AS (
  SELECT as_of, object_view, prev_activity AS source, activity AS target, count(*) AS frequency
  FROM steps WHERE prev_activity IS NOT NULL GROUP BY ALL
),
dep AS (
  SELECT p.*, CASE WHEN p.source = p.target THEN p.frequency / (p.frequency + 1.0)
    ELSE (p.frequency - coalesce(q.frequency, 0)) / (p.frequency + coalesce(q.frequency, 0) + 1.0)
    END AS dependency
  FROM pairs p LEFT JOIN pairs q ON q.as_of = p.as_of AND q.object_view = p.object_view
    AND q.source = p.target AND q.target = p.source
),
hdr AS (SELECT as_of, object_view, count(*) AS processed_events FROM lc GROUP BY ALL)
SELECT d.as_of, d.object_view, d.source, d.target, d.frequency, d.dependency, h.processed_events
FROM dep d JOIN hdr h ON h.as_of = d.as_of AND h.object_view = d.object_view
WHERE d.dependency >= 0.6
"""


def _dfg_sql(end_offset: int) -> str:
    return _LOG + f"""
, hdr AS (
  SELECT object_view, min(event_time) AS start_time, max(event_time) AS end_time,
         count(*) AS processed_events,
         arg_max_null(device, (event_time, source_partition, source_offset, rel_pos)) AS device
  FROM log GROUP BY ALL
),
df AS (
  SELECT object_view,
         list({{'source': source, 'target': target, 'frequency': frequency}}
              ORDER BY source, target) AS l
  FROM pairs GROUP BY ALL
),
st AS (
  SELECT object_view, map_from_entries(list({{'k': activity, 'v': n}})) AS m FROM (
    SELECT object_view, activity, count(*) AS n FROM steps WHERE step_no = 1 GROUP BY ALL)
  GROUP BY ALL
),
en AS (
  SELECT object_view, map_from_entries(list({{'k': activity, 'v': n - {end_offset}}})) AS m FROM (
    SELECT object_view, activity, count(*) AS n FROM (
      SELECT object_view, activity,
             row_number() OVER (PARTITION BY object_view, case_id ORDER BY step_no DESC) AS k
      FROM steps) WHERE k = 1 GROUP BY ALL)
  GROUP BY ALL
)
SELECT h.object_view AS objectView, h.start_time AS startTime, h.end_time AS endTime,
       h.processed_events AS processedEvents, h.device,
       coalesce(df.l, []) AS directlyFollows,
       coalesce(st.m, MAP {{}}) AS startActivities, coalesce(en.m, MAP {{}}) AS endActivities
FROM hdr h LEFT JOIN df USING (object_view) LEFT JOIN st USING (object_view)
LEFT JOIN en USING (object_view)
"""


DIRECTLY_FOLLOWS_GRAPH_SQL = _dfg_sql(0)

DIRECTLY_FOLLOWS_GRAPH_COMPAT_SQL = _dfg_sql(1)


DEVICE_NET_EDGES_SQL = _LOG.replace(
    "  FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL\n),\nsteps",
    "  FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL\n"
    "    AND device IS NOT NULL\n),\nsteps").replace(
    "WINDOW w AS (PARTITION BY object_view, case_id",
    "WINDOW w AS (PARTITION BY device, object_view, case_id").replace(
    "SELECT object_view, prev_activity AS source, activity AS target,\n"
    "         count(*) AS frequency, sum(gap_us) AS gap_sum",
    "SELECT device, object_view, prev_activity AS source, activity AS target,\n"
    "         count(*) AS frequency, sum(gap_us) AS gap_sum").replace(
    "  SELECT p.object_view, p.source, p.target, p.frequency, p.gap_sum,",
    "  SELECT p.device, p.object_view, p.source, p.target, p.frequency, p.gap_sum,").replace(
    "    ON q.object_view = p.object_view AND q.source = p.target AND q.target = p.source",
    "    ON q.device IS NOT DISTINCT FROM p.device AND q.object_view = p.object_view\n"
    "       AND q.source = p.target AND q.target = p.source").replace(
    "  SELECT object_view, source, target, frequency,\n"
    "         CAST(gap_sum AS DOUBLE) / (frequency * 1e6) AS mean_duration_s, dependency",
    "  SELECT device, object_view, source, target, frequency,\n"
    "         CAST(gap_sum AS DOUBLE) / (frequency * 1e6) AS mean_duration_s, dependency"
) + "SELECT * FROM edges"
