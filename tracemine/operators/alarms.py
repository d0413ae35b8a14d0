"""Device alarms related to the cases that the device was busy with at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How long before and after an alarm events count.
AROUND_US = 20 * 60 * 1_000_000


def alarm_correlation(alarms: DataFrame, log: DataFrame, around_us: int = AROUND_US) -> DataFrame:
    """One row per alarm and case with log rows of the alarm's device at most ``around_us`` away.

    Time is cut into spans as long as the interval around an alarm, which therefore lies in two
    spans at most.  Alarms and log rows meet by device and span, so a busy device is dealt out
    over time and no row is compared with all others.  Alarms without device or time, or without
    events near them, give no row.
    """
    length = 2 * around_us
    time, own = F.unix_micros("event_time"), F.unix_micros("alarmTime")
    spans = F.sequence(F.floor((own - around_us) / length), F.floor((own + around_us) / length))
    near = (log.select("object_view", "case_id", "event_time", "device", F.floor(time / length).alias("span"))
            .join(alarms.withColumn("span", F.explode(spans)), ["device", "span"])
            .where(time.between(own - around_us, own + around_us)))
    return (near.groupBy("partition", "offset", "device", "alarm", "message", "alarmTime", "object_view", "case_id")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))
