"""Models as JSON documents.

``full`` documents carry every field of the net, with ISO-8601 UTC times
(microseconds, ``Z``); ``compact`` documents are what the model topic
carries: nodes without AND measures and loops, times as decimal epoch
seconds.  Null fields are written, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemine.functions.times import epoch_seconds

ISO_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
               "ignoreNullFields": "false"}
PLAIN_OPTIONS = {"ignoreNullFields": "false"}


def json_documents(df: DataFrame, key: str = "objectView") -> DataFrame:
    """(key, json) with each row written as one JSON object, ISO times, nulls kept."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), ISO_OPTIONS).alias("json"))


def compact_net(net: DataFrame) -> DataFrame:
    """A heuristic net in the compact form: lean nodes, epoch-second times."""
    nodes = F.transform("nodes", lambda n: F.struct(
        n["activity"].alias("activity"), n["occurences"].alias("occurences"),
        n["inputBindings"].alias("inputBindings"), n["outputBindings"].alias("outputBindings")))
    return net.select(epoch_seconds(F.col("startTime")).alias("startTime"),
                      epoch_seconds(F.col("endTime")).alias("endTime"),
                      "processedEvents", "objectView", "device", "sourceNodes", "sinkNodes",
                      "edges", nodes.alias("nodes"))


def compact_json(net: DataFrame, key: str = "objectView") -> DataFrame:
    """(key, json) of each net in the compact form."""
    c = compact_net(net)
    return c.select(F.col(key), F.to_json(F.struct(*c.columns), PLAIN_OPTIONS).alias("json"))


def model_record_value() -> Column:
    """JSON text of a stored model row: header fields, then the model document's own fields.

    The header (start and end time as epoch seconds, processedEvents,
    objectView, device) is written by Spark; the model's fields are
    appended as the exact text they were stored with.
    """
    header = F.to_json(F.struct(epoch_seconds(F.col("startTime")).alias("startTime"),
                                epoch_seconds(F.col("endTime")).alias("endTime"),
                                F.col("processedEvents"), F.col("objectView"), F.col("device")),
                       PLAIN_OPTIONS)
    body = F.regexp_replace(F.regexp_replace(F.col("model"), r"^\s*\{\s*", ""), r"\s*\}\s*$", "")
    open_header = F.regexp_replace(header, r"\}$", "")
    return (F.when(F.trim(F.coalesce(body, F.lit(""))) == "", header)
            .otherwise(F.concat(open_header, F.lit(","), body, F.lit("}"))))
