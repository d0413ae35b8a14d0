"""Reference SQL (DuckDB) for the monitoring jobs in ``tracemine.plans.monitor``."""

_LAT = """
WITH lat AS (
  SELECT source_partition, source_offset, device, document.id AS event_id, ingestionTime,
    CAST(floor(epoch_us(ingestionTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(sendTime) / 1000) AS BIGINT) AS upstream_ms,
    CAST(floor(epoch_us(scopeTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(ingestionTime) / 1000) AS BIGINT) AS scoping_ms,
    CAST(floor(epoch_us(abstractionTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(scopeTime) / 1000) AS BIGINT) AS abstraction_ms,
    CAST(floor(epoch_us(enrichmentTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(abstractionTime) / 1000) AS BIGINT) AS enrichment_ms,
    CAST(floor(epoch_us(correlationTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(enrichmentTime) / 1000) AS BIGINT) AS correlation_ms,
    CAST(floor(epoch_us(sinkTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(correlationTime) / 1000) AS BIGINT) AS sink_ms,
    CAST(floor(epoch_us(sinkTime) / 1000) AS BIGINT) - CAST(floor(epoch_us(ingestionTime) / 1000) AS BIGINT) AS total_ms
  FROM ocel_envelopes
  WHERE sendTime IS NOT NULL AND ingestionTime IS NOT NULL AND scopeTime IS NOT NULL
    AND abstractionTime IS NOT NULL AND enrichmentTime IS NOT NULL
    AND correlationTime IS NOT NULL AND sinkTime IS NOT NULL
)
"""

_MEANS = """
  avg(upstream_ms) AS avg_upstream_ms, avg(scoping_ms) AS avg_scoping_ms,
  avg(abstraction_ms) AS avg_abstraction_ms, avg(enrichment_ms) AS avg_enrichment_ms,
  avg(correlation_ms) AS avg_correlation_ms, avg(sink_ms) AS avg_sink_ms,
  avg(total_ms) AS avg_total_ms"""

STAGE_LATENCIES_SQL = _LAT + """
SELECT source_partition, source_offset, device, event_id, upstream_ms, scoping_ms,
       abstraction_ms, enrichment_ms, correlation_ms, sink_ms, total_ms FROM lat
"""

LATENCY_SUMMARY_SQL = _LAT + "SELECT count(*) AS n_events," + _MEANS + " FROM lat"

DEVICE_LATENCY_UNTIL_SQL = _LAT.replace(
    "WHERE sendTime IS NOT NULL",
    "WHERE device = 'gw-hall2-03' AND eventTime <= TIMESTAMPTZ '2026-03-16 00:00:00+00' "
    "AND sendTime IS NOT NULL") + (
    "SELECT 'gw-hall2-03' AS device, count(*) AS n_events," + _MEANS + " FROM lat")

RUNNING_LATENCY_SQL = _LAT + """
SELECT count(*) OVER w AS n_events,
  avg(upstream_ms) OVER w AS avg_upstream_ms, avg(scoping_ms) OVER w AS avg_scoping_ms,
  avg(abstraction_ms) OVER w AS avg_abstraction_ms,
  avg(enrichment_ms) OVER w AS avg_enrichment_ms,
  avg(correlation_ms) OVER w AS avg_correlation_ms, avg(sink_ms) OVER w AS avg_sink_ms,
  avg(total_ms) OVER w AS avg_total_ms
FROM lat
WINDOW w AS (ORDER BY ingestionTime, source_partition, source_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_EVENTS_SQL = """
WITH arr AS (
  SELECT source_partition, source_offset, document.id AS event_id, device,
         document.time AS event_time,
         max(document.time) OVER (ORDER BY ingestionTime, source_partition, source_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM ocel_envelopes WHERE ingestionTime IS NOT NULL
)
SELECT source_partition, source_offset, event_id, device, event_time, watermark,
       epoch_us(watermark) - epoch_us(event_time) AS lateness_us
FROM arr WHERE event_time < watermark
"""

ORDER_VIOLATIONS_SQL = """
WITH rel AS (
  SELECT document, device, source_partition, source_offset, ingestionTime,
         unnest(document.relationships) AS r,
         generate_subscripts(document.relationships, 1) - 1 AS rel_pos
  FROM ocel_envelopes
  WHERE document.type IS NOT NULL AND document.time IS NOT NULL AND ingestionTime IS NOT NULL
),
log AS (
  SELECT r.qualifier AS object_view, r.objectId AS case_id, document.id AS event_id,
         document.type AS activity, document.time AS event_time, ingestionTime,
         source_partition, source_offset, rel_pos
  FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL
),
s AS (
  SELECT *, lag(event_id) OVER w AS prev_event_id, lag(activity) OVER w AS prev_activity,
         lag(event_time) OVER w AS prev_event_time
  FROM log
  WINDOW w AS (PARTITION BY object_view, case_id
               ORDER BY ingestionTime, source_partition, source_offset, rel_pos)
)
SELECT object_view, case_id, event_id, activity, event_time, prev_event_id, prev_activity,
       prev_event_time, epoch_us(prev_event_time) - epoch_us(event_time) AS back_us
FROM s WHERE event_time < prev_event_time
"""
