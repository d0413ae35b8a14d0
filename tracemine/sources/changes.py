"""Change-feed messages of the event collections.

Each message carries one event as JSON text in ``fullDocument``; the
collection name (``ns.coll``) is the sending device.  Inserts and updates
count as new events (an update repeats an earlier event id with changed
attributes and still counts); replaces, deletes and drops do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.functions import json_text
from tracemine.sources.events_json import event_struct, is_json_object, with_parsed

NEW_EVENT_OPERATIONS = ("insert", "update")


def filter_changes(messages: DataFrame) -> DataFrame:
    """Messages whose operationType is exactly 'insert' or 'update', with ns split."""
    return (messages.where(F.col("operationType").isin(*NEW_EVENT_OPERATIONS))
            .select("_id", "operationType", "fullDocument",
                    F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll"), "clusterTime"))


def events_from_changes(kept: DataFrame, exact_attributes: bool = True) -> DataFrame:
    """One event row per kept message whose fullDocument is a JSON object.

    The device is the collection name; envelope stage times do not exist
    on this path.
    """
    parsed = with_parsed(kept.select("_id", "clusterTime", "coll", "fullDocument"), "fullDocument")
    attrs = json_text.event_attributes(F.col("fullDocument")) if exact_attributes else None
    ev = event_struct(F.col("_v"), attrs)
    return (parsed.where(is_json_object(F.col("fullDocument"), F.col("_v")))
            .select("_id", "clusterTime", ev.alias("_ev"), F.col("coll").alias("device"))
            .select("_id", "clusterTime", "_ev.id", "_ev.type", "_ev.time", "_ev.attributes",
                    "_ev.relationships", "device"))


def as_envelopes(events: DataFrame, position: list[str]) -> DataFrame:
    """Event rows as envelope-shaped rows (a ``document`` struct) for flattening."""
    doc = F.struct("id", "type", "time", "attributes", "relationships").alias("document")
    return events.select(*position, doc, "device")
