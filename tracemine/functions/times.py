"""Instants sent either as ISO-8601 text or as decimal epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(v: Column) -> Column:
    """UTC timestamp (truncated to microseconds) from a variant JSON value.

    A string is read as ISO-8601 text (digits below the microsecond are
    dropped); a number as seconds since the epoch, taken exactly as a
    ``decimal(21,9)`` and floored to the microsecond.  Anything else is
    null.
    """
    kind = F.schema_of_variant(v)
    seconds = F.try_variant_get(v, "$", "decimal(21,9)")
    from_number = F.timestamp_micros(F.floor(seconds * F.lit(1000000)).cast("long"))
    from_text = F.try_variant_get(v, "$", "timestamp")
    return (F.when(kind == F.lit("STRING"), from_text)
            .when(kind.rlike("^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"), from_number))


def epoch_seconds(ts: Column) -> Column:
    """Decimal seconds since the epoch, microseconds kept exactly."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(21,6)")
