"""One envelope per event, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_redeliveries(envelopes: DataFrame) -> DataFrame:
    """Of the envelopes with one event id, the one ingested first; ties by position in the source.

    Envelopes without an event id can't be matched: of these one per position is kept.  Rows are
    returned whole.  Each task keeps one row per event before rows are exchanged, so an event
    that was delivered without end doesn't gather in one task.
    """
    event = F.col("document.id")
    place = F.when(event.isNull(), F.struct("source_partition", "source_offset"))
    first = F.struct(F.col("ingestionTime").isNull(), "ingestionTime", "source_partition", "source_offset")
    row = F.struct(*[F.col(c) for c in envelopes.columns])
    return envelopes.groupBy(event.alias("event"), place.alias("place")).agg(F.min_by(row, first).alias("kept")).select("kept.*")
