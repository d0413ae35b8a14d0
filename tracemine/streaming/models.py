"""Models kept up to date from micro-batches of log rows.

Cases are continued from micro-batch to micro-batch (``case_fold``); each
micro-batch of steps is merged into the stored step counts and replaces the
whole model of every view it touched: edges and end activities can disappear as data arrives, so
a view's model is never patched edge by edge.  All writes are versions
committed once per batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracemine.operators import dfg as D
from tracemine.operators import heuristics as H
from tracemine.sinks.tables import VersionedTable, published
from tracemine.streaming.case_fold import ORDER, follow_cases
from tracemine.streaming.stored_counts import merge_step_counts

ModelFn = Callable[[DataFrame], DataFrame]


def dfg_model(counts: DataFrame) -> DataFrame:
    return D.directly_follows_graph(counts)


def net_model(counts: DataFrame) -> DataFrame:
    return H.heuristic_net(counts)


def update_models(spark: SparkSession, root: str, log: DataFrame, version: int, order: Sequence[str] = ORDER,
                  model: ModelFn = dfg_model, on_update: Callable[[DataFrame, int], None] | None = None,
                  stored: bool = False) -> None:
    """Continue the cases of one batch of log rows and replace touched views' models.

    ``stored`` tells that the rows come from files of log rows.
    """
    models_t = VersionedTable(spark, f"{root}/models")
    if models_t.version(version).committed():
        return
    steps = follow_cases(spark, root, log, version, order, stored=stored)
    counts = merge_step_counts(spark, root, steps, version, order)
    _replace_models(spark, root, models_t, steps, counts, version, model, on_update)


def _replace_models(spark, root, models_t, steps, counts, version, model, on_update) -> None:
    def stored(name: str, rows: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}").version(version)
        table.write(rows)
        return table.read(rows.schema)

    # both are small, and read many times: a net is made of some thirty joins of its counts
    counts = stored("touched", counts.join(steps.select("object_view").distinct(), "object_view", "left_semi"))
    new = stored("changed", model(counts))
    prev = models_t.latest_before(version)
    if prev is not None:
        kept = models_t.version(prev).read().join(new.select("objectView"), "objectView",
                                                  "left_anti")
        new_all = kept.unionByName(new)
    else:
        new_all = new
    if on_update is not None:
        on_update(new, version)
    models_t.version(version).write(new_all)


def start_from_released(spark: SparkSession, feed: str, schema, root: str, checkpoint: str,
                        model: ModelFn = dfg_model, on_update=None,
                        available_now: bool = True):
    """Continue cases with a feed of released log rows and keep models up to date."""
    released = spark.readStream.schema(schema).parquet(published(feed))
    return start_on_log(released, None, root, checkpoint, ORDER, model, on_update, available_now)


def start_on_log(stream: DataFrame, to_log: Callable[[DataFrame], DataFrame] | None, root: str,
                 checkpoint: str, order: Sequence[str], model: ModelFn = dfg_model,
                 on_update=None, available_now: bool = True):
    """Keep per-view models of a stream up to date.

    ``to_log`` turns the stream's rows into log rows (stateless); without it
    the stream reads files of log rows.  Cases are taken in ``order`` with no
    reordering.
    """
    spark = stream.sparkSession

    def body(batch: DataFrame, batch_id: int) -> None:
        update_models(spark, root, batch, batch_id, order, model, on_update, stored=to_log is None)

    writer = ((to_log(stream) if to_log else stream).writeStream.outputMode("append").foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_case_steps(spark: SparkSession, feed: str, schema, root: str, checkpoint: str,
                     available_now: bool = True):
    """Continue cases with a feed of released log rows; ``case_steps`` has the steps."""
    released = spark.readStream.schema(schema).parquet(published(feed))

    def body(batch: DataFrame, batch_id: int) -> None:
        follow_cases(spark, root, batch, batch_id, stored=True)

    writer = released.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def case_steps(spark: SparkSession, root: str) -> DataFrame:
    """All steps that ``start_case_steps`` has stored below ``root``."""
    return VersionedTable(spark, f"{root}/steps").read()


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    models_t = VersionedTable(spark, f"{root}/models")
    return models_t.version(models_t.latest()).read()
