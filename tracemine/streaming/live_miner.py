"""A user's own miner on the live stream.

A ``LiveMiner`` is shown every row of a case in case order and may remember anything about the
case.  What it finds is added up per view and kept up to date while rows come in.  Memories are
a table with a version per micro-batch, so a restart goes on with each case where it was.

A miner is any sequential code, so the rows that one case has in a micro-batch are seen by one
task, a few at a time.  Cases are dealt out to all tasks, and a task sees many in a row: a case
costs no more than its rows.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tracemine.operators.counts import CASE
from tracemine.sinks.tables import VersionedTable, published
from tracemine.streaming.case_fold import KnownCases
from tracemine.streaming.reorder import ORDER, RELEASED_DDL

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: One row about the rows of a case that a micro-batch held.
SEEN_DDL = ("object_view string, case_id string, rows long, first_us long, last_us long, "
            "source_partition int, source_offset long, rel_pos int, device string, memory binary")
SEEN = [field.split()[0] for field in SEEN_DDL.split(", ")]


class LiveMiner:
    """Subclass this to mine cases as they happen."""

    #: What is found, as DDL: text columns say what, numbers are added up per view and text.
    findings: str

    def see(self, event, memory: dict) -> Iterable[tuple]:
        """Look at the next event of a case; returns findings.

        ``event`` has the columns of the log as attributes.  ``memory`` is the case's own: it
        holds what earlier calls left there, under text keys.
        """
        raise NotImplementedError


class ReworkMiner(LiveMiner):
    """Finds rework: activities that a case has had before, however long ago."""

    findings = "activity string, n_rework long, n_cases long"

    def see(self, event, memory):
        times = memory.get(event.activity, 0)
        memory[event.activity] = min(times + 1, 2)
        return [(event.activity, 1, int(times == 1))] if times else []


def _shown_to(miner: LiveMiner, found: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Shows rows, sorted by case, to the miner; gives its findings and one row about each case.

    A case that was seen before begins with a row that has nothing but its ``memory``.
    """
    def show(parts):
        case, stored, memory, first, last, n = None, None, {}, None, None, 0

        def seen() -> tuple:
            changed = pickle.dumps(memory)
            return (*case, n, first, last.time_us, last.source_partition, last.source_offset, last.rel_pos, last.device,
                    None if changed == stored else changed)

        for rows in parts:
            cases, news = [], []
            for event in rows.itertuples(index=False):
                if case != (event.object_view, event.case_id):
                    if n:
                        cases.append(seen())
                    case, stored, memory, n = (event.object_view, event.case_id), None, {}, 0
                if event.memory is not None:
                    stored = bytes(event.memory)
                    memory = pickle.loads(stored)
                    continue
                first, last, n = first if n else event.time_us, event, n + 1
                news += [(case[0], *finding) for finding in miner.see(event, memory)]
            yield table(cases, SEEN)
            yield table(news, ["object_view", *found])
        if n:
            yield table([seen()], SEEN)

    def table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
        some = pd.DataFrame(rows, columns=columns)
        return some.assign(**dict.fromkeys(c for c in SEEN + found if c not in columns))[SEEN + found]

    return show


def _add_up(rows: DataFrame, found: StructType) -> DataFrame:
    """Findings per view and text; nulls are values of their own."""
    text = [f.name for f in found if isinstance(f.dataType, StringType)]
    return rows.groupBy("object_view", *text).agg(*[
        F.sum(f.name).cast(f.dataType).alias(f.name) for f in found if f.name not in text])


def _headers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("object_view").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("processed_events").alias("processed_events"), F.max("last").alias("last"))


def start(spark: SparkSession, released: str, miner: LiveMiner, root: str, checkpoint: str, available_now: bool = True):
    """Start ``miner`` on a feed of released log rows (see ``reorder``); ``results`` has what it finds."""
    cloudpickle.register_pickle_by_value(sys.modules[type(miner).__module__])  # workers needn't have it installed
    found = StructType.fromDDL(miner.findings)
    rows = spark.readStream.schema(RELEASED_DDL).parquet(published(released)).drop("window_start", "window_end", "pos")
    shown, results, headers = (VersionedTable(spark, f"{root}/{name}") for name in ("shown", "results", "headers"))
    memories = KnownCases(spark, root)

    def body(batch: DataFrame, version: int) -> None:
        # streams run without adaptive execution: each small shuffle below would have all its partitions
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        if not shown.version(version).committed():
            events, before = batch.withColumn("time_us", F.unix_micros("event_time")), memories.before(version)
            if before is None:
                events = events.withColumn("memory", F.lit(None).cast("binary"))
            else:
                events = events.unionByName(before.join(batch.select(*CASE).distinct(), CASE, "left_semi").drop("version"),
                                            allowMissingColumns=True)
            in_turn = events.repartition(*CASE).sortWithinPartitions(*CASE, F.col("memory").isNull(), *ORDER)
            shown.version(version).write(in_turn.mapInPandas(_shown_to(miner, found.names), f"{SEEN_DDL}, {miner.findings}"))
        new = shown.version(version).read()
        seen, news = new.where("rows IS NOT NULL"), new.where("rows IS NULL").select("object_view", *found.names)
        memories.note(seen.where("memory IS NOT NULL").select(*CASE, F.lit(version).alias("version"), "memory"), version)
        last = F.struct(F.timestamp_micros("last_us").alias("last_time"), "source_partition", "source_offset", "rel_pos", "device")
        seen = seen.select("object_view", F.timestamp_micros("first_us").alias("start_time"), F.timestamp_micros("last_us").alias("end_time"),
                           F.col("rows").alias("processed_events"), last.alias("last"))
        for table, some, merge in ((headers, seen, _headers), (results, news, lambda both: _add_up(both, found))):
            earlier = table.latest_before(version)
            both = some if earlier is None else some.unionByName(table.version(earlier).read())
            table.version(version).write(merge(both))

    writer = rows.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def results(spark: SparkSession, root: str) -> DataFrame:
    """What the miner has found so far, with the header of each view: first and last event time,
    rows seen and the last row's device.  Views without findings have no row."""
    found, headers = VersionedTable(spark, f"{root}/results"), VersionedTable(spark, f"{root}/headers")
    return (found.version(found.latest()).read()
            .join(headers.version(headers.latest()).read(), "object_view")
            .withColumn("device", F.col("last.device")).drop("last"))
