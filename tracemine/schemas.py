"""Schemas of events, envelopes, change messages, alarms and exported models.

Times are UTC ``timestamp`` values with microsecond precision.  Attribute
values are kept as compact JSON text (``1.5``, ``"EUR"``, ``true``,
``null``), so a number stays apart from the same digits sent as a string.
"""

from pyspark.sql import types as T

ATTRIBUTE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

RELATIONSHIP = T.StructType([
    T.StructField("objectId", T.StringType()),
    T.StructField("qualifier", T.StringType()),
])

EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
    T.StructField("relationships", T.ArrayType(RELATIONSHIP)),
])

# The eight stage times an envelope carries, in pipeline order.
STAGE_TIMES = ["eventTime", "sendTime", "ingestionTime", "scopeTime",
               "abstractionTime", "enrichmentTime", "correlationTime", "sinkTime"]

ENVELOPE = T.StructType(
    [T.StructField("document", EVENT), T.StructField("device", T.StringType())]
    + [T.StructField(name, T.TimestampType()) for name in STAGE_TIMES])

ALARM = T.StructType([
    T.StructField("alarm", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("alarmTime", T.TimestampType()),
])

CHANGE_MESSAGE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("operationType", T.StringType()),
    T.StructField("fullDocument", T.StringType()),
    T.StructField("ns", T.StructType([T.StructField("db", T.StringType()),
                                      T.StructField("coll", T.StringType())])),
    T.StructField("clusterTime", T.TimestampType()),
])

# Records as a message topic delivers them (the columns of Spark's Kafka source).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The flat log: one row per (event, related object).
LOG_COLUMNS = ["object_view", "case_id", "event_id", "activity", "event_time",
               "attributes", "device", "source_partition", "source_offset", "rel_pos"]

# Case order: time first, then the position of the row in its source.
CASE_ORDER = ["event_time", "source_partition", "source_offset", "rel_pos"]

# Model documents as stored and published.
DFG_PAIR = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("frequency", T.LongType()),
])
