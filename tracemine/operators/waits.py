"""Where time goes between two steps of a case: slow steps' factors, waiting cases, machine handovers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators.counts import CASE
from tracemine.operators.redelivery import drop_redeliveries
from tracemine.operators.sequence import sequence_steps
from tracemine.schemas import CASE_ORDER
from tracemine.session import new_work_dir

HOUR_US = 3_600_000_000


def _mean_s(total_us, n):
    """Mean in seconds of an exact sum of microseconds; null if there is nothing to average."""
    return F.when(n > 0, total_us.cast("double") / n / 1e6)


def delay_factors(log: DataFrame) -> DataFrame:
    """For each step of the process and attribute value, the step's mean time with and without it.

    ``log`` has attributes.  A step's factors are the distinct attributes of its own row and of
    the row before it in the case.  Counts with and without a factor add up to all steps of the
    pair.  All are summed in one pass over the steps, where a null name stands for all of them.
    """
    steps = sequence_steps(log, CASE, CASE_ORDER, step_col=None, lags=[
        ("source", "activity", 1), ("_time", "event_time", 1), ("_attributes", "attributes", 1)]).where("source is not null")
    none = F.array().cast(log.schema["attributes"].dataType)
    both = F.concat(F.coalesce("attributes", none), F.coalesce("_attributes", none))
    known = F.filter(F.transform(both, lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value"))),
                     lambda a: a["name"].isNotNull() & a["value"].isNotNull())
    every = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")))
    pair = ["object_view", "source", "target"]
    folder = new_work_dir(log.sparkSession, "delay_factors")
    (steps.select("object_view", "source", F.col("activity").alias("target"),
                  (F.unix_micros("event_time") - F.unix_micros("_time")).cast("decimal(38,0)").alias("us"),
                  F.explode(F.concat(every, F.array_distinct(known))).alias("factor"))
     .groupBy(*pair, "factor.name", "factor.value").agg(F.count(F.lit(1)).alias("n"), F.sum("us").alias("us"))
     .write.parquet(folder))
    sums = log.sparkSession.read.parquet(folder)
    totals = sums.where("name is null").select(*pair, F.col("n").alias("all_n"), F.col("us").alias("all_us"))
    others = F.col("all_n") - F.col("n")
    return sums.where("name is not null").join(totals, pair).select(
        *pair, "name", "value", F.col("n").alias("n_steps"), _mean_s(F.col("us"), F.col("n")).alias("mean_s"),
        others.alias("n_other"), _mean_s(F.col("all_us") - F.col("us"), others).alias("other_mean_s"))


def waiting_by_hour(steps: DataFrame, first: str, last: str) -> DataFrame:
    """Cases waiting between two activities at every full hour from ``first`` to ``last``, themselves full hours.

    A case waits from the time of one event, included, to that of its next one, excluded.  Each
    wait is dealt out to the full hours within it, and tasks add these up before rows are exchanged.
    """
    until = F.unix_micros("event_time")
    since = until - F.col("gap_us")
    start = F.date_trunc("hour", F.greatest(F.timestamp_micros(since + HOUR_US - 1), F.lit(first).cast("timestamp")))
    end = F.date_trunc("hour", F.least(F.timestamp_micros(until - 1), F.lit(last).cast("timestamp")))
    full_hours = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 hour")))
    waits = steps.where("gap_us > 0").select("object_view", F.col("prev_activity").alias("source"), F.col("activity").alias("target"),
                                              since.alias("since"), F.explode(full_hours).alias("as_of"))
    waited = F.unix_micros("as_of") - F.col("since")
    return (waits
            .groupBy("as_of", "object_view", "source", "target")
            .agg(F.count(F.lit(1)).alias("n_waiting"), F.sum(waited.cast("decimal(38,0)")).alias("us"), F.max(waited).alias("most"))
            .select("as_of", "object_view", "source", "target", "n_waiting", _mean_s(F.col("us"), F.col("n_waiting")).alias("mean_wait_s"),
                    (F.col("most") / 1e6).alias("max_wait_s")))


def machine_handovers(envelopes: DataFrame) -> DataFrame:
    """Moves of orders from one machine to the next, with the mean time between both stops.

    Redelivered envelopes are dropped first.  Every envelope that relates an order to machines is
    a stop of that order there; its other events don't matter.
    """
    doc = F.col("document")

    def related(view: str):
        chosen = F.filter(doc["relationships"], lambda r: (F.lower(r["qualifier"]) == view) & r["objectId"].isNotNull())
        return F.array_distinct(F.transform(chosen, lambda r: r["objectId"]))

    stops = (drop_redeliveries(envelopes).where(doc["type"].isNotNull() & doc["time"].isNotNull())
             .select(doc["time"].alias("event_time"), "source_partition", "source_offset", related("machine").alias("machines"),
                     F.explode(related("order")).alias("order_id"))
             .where(F.size("machines") > 0))
    moves = (sequence_steps(stops, ["order_id"], ["event_time", "source_partition", "source_offset"], step_col=None,
                            lags=[("before", "machines", 1), ("left_at", "event_time", 1)])
             .select("order_id", "machines", (F.unix_micros("event_time") - F.unix_micros("left_at")).cast("decimal(38,0)").alias("us"),
                     F.explode("before").alias("from_machine"))
             .withColumn("to_machine", F.explode("machines")))
    # summed up by order first, so that orders are counted without gathering them
    by_order = moves.groupBy("from_machine", "to_machine", "order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("us").alias("us"))
    return (by_order.groupBy("from_machine", "to_machine")
            .agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_orders"), F.sum("us").alias("us"))
            .select("from_machine", "to_machine", "n_moves", "n_orders", _mean_s(F.col("us"), F.col("n_moves")).alias("mean_transfer_s")))
