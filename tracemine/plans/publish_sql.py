"""Reference SQL (DuckDB) for the model store job in ``tracemine.plans.publish``."""

UPSERT_LATEST_MODELS_SQL = """
SELECT device, objectView,
       arg_max(write_id, (written_at, write_id)) AS write_id,
       arg_max(processedEvents, (written_at, write_id)) AS processedEvents,
       arg_max(startTime, (written_at, write_id)) AS startTime,
       arg_max(endTime, (written_at, write_id)) AS endTime,
       arg_max(model, (written_at, write_id)) AS model
FROM model_writes WHERE device IS NOT NULL GROUP BY ALL
"""
