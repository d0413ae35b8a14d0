"""Reference SQL (DuckDB) for the table-level ingestion jobs in ``tracemine.plans.ingest``."""

FILTER_EVENTS_SQL = """
SELECT * FROM ocel_envelopes
WHERE device = 'gw-hall2-03' AND eventTime <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""

FILTER_CHANGES_SQL = """
SELECT _id, operationType, fullDocument, ns.db AS db, ns.coll AS coll, clusterTime
FROM change_messages WHERE operationType IN ('insert', 'update')
"""

BUILD_EVENT_LOG_SQL = """
WITH rel AS (
  SELECT document, device, source_partition, source_offset,
         unnest(document.relationships) AS r,
         generate_subscripts(document.relationships, 1) - 1 AS rel_pos
  FROM ocel_envelopes
  WHERE document.type IS NOT NULL AND document.time IS NOT NULL
)
SELECT r.qualifier AS object_view, r.objectId AS case_id, document.id AS event_id,
       document.type AS activity, document.time AS event_time, device,
       source_partition, source_offset, CAST(rel_pos AS INTEGER) AS rel_pos
FROM rel WHERE r.objectId IS NOT NULL AND r.qualifier IS NOT NULL
"""
