"""The flat event log: one row per (event, related object).

An object-centric event relates to several objects; each relationship's
``qualifier`` names an *object view* and its ``objectId`` a *case* within
that view.  Every model is mined from this log, one model per view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_POSITION = ("source_partition", "source_offset")


def flatten_events(envelopes: DataFrame,
                   position: Sequence[str] = ENVELOPE_POSITION,
                   document: str = "document",
                   with_attributes: bool = True,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One log row per relationship entry of each envelope's document.

    Repeats are kept: an envelope delivered twice, or an object listed twice,
    gives two rows.  An envelope without document, type, time or
    relationships gives nothing, and so does an entry without objectId or
    qualifier.  Strings are kept exactly as sent.  ``position`` names the
    columns that locate the envelope in its source; together with
    ``rel_pos`` (the entry's 0-based index) they break time ties in case
    order.  ``carry`` names further envelope columns to keep.
    """
    doc = F.col(document)
    cols: list[Column] = [
        F.col("_rel.qualifier").alias("object_view"),
        F.col("_rel.objectId").alias("case_id"),
        doc["id"].alias("event_id"),
        doc["type"].alias("activity"),
        doc["time"].alias("event_time"),
    ]
    if with_attributes:
        cols.append(doc["attributes"].alias("attributes"))
    cols += [F.col("device")] + [F.col(c) for c in position] + [F.col("rel_pos").cast("int")]
    cols += [F.col(c) for c in carry]
    return (envelopes
            .where(doc["type"].isNotNull() & doc["time"].isNotNull())
            .select(doc, "device", *position, *carry,
                    F.posexplode(doc["relationships"]).alias("rel_pos", "_rel"))
            .where(F.col("_rel.objectId").isNotNull() & F.col("_rel.qualifier").isNotNull())
            .select(*cols))


def envelope_rejections(envelopes: DataFrame,
                        position: Sequence[str] = ENVELOPE_POSITION,
                        document: str = "document") -> DataFrame:
    """Input that yields no log rows, with the reason, for a quarantine table.

    A whole envelope is rejected when its document, type, time or
    relationships is missing or the list is empty (``rel_pos`` is null); a
    single relationship entry is rejected when its objectId or qualifier is
    null.  Reasons: missing_document, missing_type, missing_time,
    no_relationships, bad_relationship.
    """
    doc = F.col(document)
    reason = (F.when(doc.isNull(), "missing_document")
              .when(doc["type"].isNull(), "missing_type")
              .when(doc["time"].isNull(), "missing_time")
              .when(F.coalesce(F.size(doc["relationships"]), F.lit(-1)) <= 0, "no_relationships"))
    whole = (envelopes.select(*position, doc["id"].alias("event_id"), "device",
                              reason.alias("reason"))
             .where(F.col("reason").isNotNull())
             .withColumn("rel_pos", F.lit(None).cast("int")))
    entries = (envelopes
               .where(doc["type"].isNotNull() & doc["time"].isNotNull())
               .select(*position, doc["id"].alias("event_id"), "device",
                       F.posexplode(doc["relationships"]).alias("rel_pos", "_rel"))
               .where(F.col("_rel.objectId").isNull() | F.col("_rel.qualifier").isNull())
               .select(*position, "event_id", "device",
                       F.lit("bad_relationship").alias("reason"),
                       F.col("rel_pos").cast("int")))
    return whole.unionByName(entries)


def filter_events(envelopes: DataFrame, device: str, until) -> DataFrame:
    """Envelopes of one device (exact match) whose eventTime is at most ``until``.

    Rows with a null device or eventTime are dropped; the rest pass
    unchanged.  Both predicates reach the Parquet scan as pushed filters.
    """
    return envelopes.where((F.col("device") == F.lit(device))
                           & (F.col("eventTime") <= F.lit(until).cast("timestamp")))
