"""Event-time reordering of a live envelope stream, with late rows dropped or diverted.

The watermark before an envelope is the largest document time among all
envelopes that arrived earlier, minus a delay (5 s by default).  Spark's
built-in watermark advances once per micro-batch; here it is exact per row:
each micro-batch reads the running maximum carried from earlier batches (a
one-row state version), adds the prefix maximum within the batch (computed
in parallel with time buckets, see ``tracemine.operators.ordered``), and
commits the new maximum.

Two release policies buffer the kept log rows:

* ``window``: 40-minute tumbling event-time windows per view; a row is late
  when its window has already closed (window end at or before the
  watermark); a window is released, sorted, once the watermark passes its
  end.
* ``timer``: a row is late when its event time is before the watermark;
  the others are published for ``timed_release``, whose event-time timers
  release them in order.

Every output of micro-batch N is a version of a table committed once, so a
replayed batch or a restart from the checkpoint writes nothing twice.  The
buffer is carried as a compacted version (rows not yet released), so each
micro-batch reads only the rows still waiting, not the whole history.
``finish`` releases what is still buffered when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemine.operators.log import flatten_events
from tracemine.operators.ordered import previous_max
from tracemine.sinks.tables import VersionedTable, publish_once

ARRIVAL = ["ingestionTime", "source_partition", "source_offset"]
ORDER = ["event_time", "source_partition", "source_offset", "rel_pos"]
DELAY_US = 5 * 1_000_000
WINDOW_US = 40 * 60 * 1_000_000
KEPT_DDL = ("object_view string, case_id string, event_id string, activity string, event_time timestamp, "
            "device string, source_partition int, source_offset long, rel_pos int, "
            "window_start timestamp, window_end timestamp")
KEPT_COLUMNS = [field.split()[0] for field in KEPT_DDL.split(", ")]
#: Rows released from a window, with their rank in it.
RELEASED_DDL = f"{KEPT_DDL}, pos long"


def _tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    names = ["state", "marked", "kept", "buffer", "late", "released"]
    return {n: VersionedTable(spark, f"{root}/{n}") for n in names}


def _max_state(spark: SparkSession, t: dict[str, VersionedTable], before: int):
    prev = t["state"].latest_before(before)
    if prev is None:
        return None, None
    row = t["state"].version(prev).read().first()
    return row["max_time"], prev


def _wm(max_time, delay_us: int):
    return None if max_time is None else F.timestamp_micros(
        F.unix_micros(F.lit(max_time).cast("timestamp")) - F.lit(delay_us))


def reorder_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                  policy: str = "window", delay_us: int = DELAY_US,
                  window_us: int = WINDOW_US, on_release=None) -> None:
    """Process one micro-batch of envelopes (a ``foreachBatch`` body).

    The micro-batch is read several times: store it first if its rows are costly to make.
    ``on_release(rows, version)`` receives the rows released by this batch,
    in release order, e.g. to continue cases and update models.
    """
    t = _tables(spark, root)
    if t["state"].version(batch_id).committed():
        return
    # streams run without adaptive execution: each of the many small shuffles below would have all its partitions
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    prev_max, _ = _max_state(spark, t, batch_id)
    rows = (batch.where(F.col("ingestionTime").isNotNull())
            .withColumn("event_time", F.col("document.time")))
    marked = previous_max(rows, ARRIVAL, "event_time", name="_before")
    if prev_max is not None:
        marked = marked.withColumn("_before", F.greatest(
            F.col("_before"), F.lit(prev_max).cast("timestamp")))
    marked = marked.withColumn("watermark", F.timestamp_micros(
        F.unix_micros("_before") - F.lit(delay_us))).drop("_before")
    # stored, not cached: a cached table keeps all shuffle partitions, and each output below would have as many files
    t["marked"].version(batch_id).write(marked)
    marked = t["marked"].version(batch_id).read()

    late_env = marked.where(F.col("event_time") < F.col("watermark"))
    t["late"].version(batch_id).write(late_env.select(
        "source_partition", "source_offset", F.col("document.id").alias("event_id"), "device",
        "event_time", "watermark",
        (F.unix_micros("watermark") - F.unix_micros("event_time")).alias("lateness_us")))

    log = flatten_events(marked.drop("event_time"), with_attributes=False, carry=["watermark"])
    start_us = F.floor(F.unix_micros("event_time") / F.lit(window_us)) * F.lit(window_us)
    log = (log.withColumn("window_start", F.timestamp_micros(start_us))
           .withColumn("window_end", F.timestamp_micros(start_us + F.lit(window_us))))
    if policy == "window":
        is_late = F.col("window_end") <= F.col("watermark")
    else:
        is_late = F.col("event_time") < F.col("watermark")
    kept = log.where(~F.coalesce(is_late, F.lit(False))).select(*KEPT_COLUMNS)
    t["kept"].version(batch_id).write(kept)
    if policy == "timer":
        publish_once(spark, t["kept"].version(batch_id).read(), f"{root}/waiting", batch_id)

    batch_max = marked.agg(F.max("event_time").alias("m")).first()["m"]
    new_max = max([m for m in (prev_max, batch_max) if m is not None], default=None)
    if policy == "window":
        _release(spark, t, batch_id, prev_max, new_max, delay_us)
    if on_release is not None and t["released"].version(batch_id).committed():
        on_release(t["released"].version(batch_id).read(), batch_id)
    t["state"].version(batch_id).write(
        spark.range(0, 1, 1, 1).select(F.lit(new_max).cast("timestamp").alias("max_time")))


def _buffer(t: dict[str, VersionedTable], version: int) -> DataFrame | None:
    """Rows not yet released: the last buffer before ``version`` plus the rows kept by it."""
    parts = []
    if t["kept"].version(version).committed():
        parts.append(t["kept"].version(version).read())
    prev = t["buffer"].latest_before(version)
    if prev is not None:
        parts.append(t["buffer"].version(prev).read())
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _release(spark: SparkSession, t: dict[str, VersionedTable], version: int, prev_max, new_max,
             delay_us: int, final: bool = False) -> None:
    buf = _buffer(t, version)
    if buf is None or (t["released"].version(version).committed()
                       and t["buffer"].version(version).committed()):
        return
    lo = _wm(prev_max, delay_us)
    hi = _wm(new_max, delay_us)
    cond = F.lit(True) if final else (F.col("window_end") <= hi if hi is not None else F.lit(False))
    if lo is not None:
        cond = cond & (F.col("window_end") > lo)
    out = buf.where(cond).withColumn("pos", F.row_number().over(
        Window.partitionBy("object_view", "window_start").orderBy(*ORDER)).cast("long"))
    t["released"].version(version).write(out)
    t["buffer"].version(version).write(buf.where(~cond))


def finish(spark: SparkSession, root: str, delay_us: int = DELAY_US, on_release=None) -> None:
    """Release every row still in a window once the input has ended."""
    t = _tables(spark, root)
    last = t["state"].latest()
    if last is None:
        return
    max_time = t["state"].version(last).read().first()["max_time"]
    _release(spark, t, last + 1, max_time, None, delay_us, final=True)
    if on_release is not None and t["released"].version(last + 1).committed():
        on_release(t["released"].version(last + 1).read(), last + 1)


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All committed versions of one output (``released``, ``late``, ``on_time``, ``kept``).

    ``on_time`` has the envelopes that are not late, as they came.  They are stored once, with
    their watermark.
    """
    if name == "on_time":
        marked = read_output(spark, root, "marked")
        late = F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
        return None if marked is None else marked.where(~late).drop("event_time", "watermark")
    t = VersionedTable(spark, f"{root}/{name}")
    parts = [t.version(v).read() for v in t.versions()]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start(stream: DataFrame, root: str, checkpoint: str, policy: str = "window",
          available_now: bool = True, on_release=None, decoded: bool = False):
    """Start the reordering query over a stream of envelope rows.

    ``decoded`` tells that the rows are decoded from records as they are read: each micro-batch
    is then stored before it is looked at more than once, so that no record is decoded twice.
    """
    spark = stream.sparkSession

    def body(batch: DataFrame, batch_id: int) -> None:
        if decoded:
            # not cached: jobs that start together would each decode the rows that no executor has yet
            copy = VersionedTable(spark, f"{root}/decoded").version(batch_id)
            copy.write(batch)
            batch = copy.read()
        reorder_batch(spark, root, batch, batch_id, policy, on_release=on_release)

    writer = (stream.writeStream.foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
