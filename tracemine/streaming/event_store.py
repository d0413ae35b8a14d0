"""Mining an event store that is already in use: its stored documents first, then its changes.

The stored documents are read once, as a batch: their cases are mined like any log, and the stream
that follows the changes continues them.  What was taken from the store is written before the
stream starts, so a restart doesn't read it again, and the stream's checkpoint tells which changes
are done.  Changes are turned into log rows by a stream of their own, which may take few at a time.

Cases are in order of arrival: stored documents by event time, then changes as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemine.operators.log import flatten_events
from tracemine.sinks.tables import VersionedTable
from tracemine.sources import changes as CH
from tracemine.streaming.changes import read_log, start_log
from tracemine.streaming.models import ModelFn, dfg_model, update_models

#: Order of arrival: stored documents (0) by time, collection and id, changes (1) by time and token.
ARRIVAL = ["part", "at", "place", "entry", "rel_pos"]


def log_of_documents(documents: DataFrame) -> DataFrame:
    """Log rows of stored documents (``coll``, ``fullDocument``), in order of arrival."""
    position = ["part", "at", "place", "entry"]
    messages = documents.select("coll", "fullDocument", F.lit(None).cast("string").alias("_id"),
                                F.lit(None).cast("timestamp").alias("clusterTime"))
    events = (CH.events_from_changes(messages, exact_attributes=False).withColumn("part", F.lit(0))
              .withColumn("at", F.col("time")).withColumn("place", F.col("device")).withColumn("entry", F.col("id")))
    return flatten_events(CH.as_envelopes(events, position), position, with_attributes=False)


def start(documents: DataFrame, changes: DataFrame, root: str, checkpoint: str, model: ModelFn = dfg_model,
          on_update=None, available_now: bool = True):
    """Start mining ``documents``, then the stream ``changes`` of change messages.

    ``documents`` (``coll``, ``fullDocument``) is what the store held when the changes set in;
    it is only read if it hasn't been before.  ``models.latest_models(spark, root)`` has the models.
    """
    spark = changes.sparkSession
    if not VersionedTable(spark, f"{root}/models").version(0).committed():
        update_models(spark, root, log_of_documents(documents), 0, ARRIVAL, model, on_update)
    log = start_log(changes, f"{root}/log", f"{checkpoint}/log", available_now)
    if available_now:
        log.awaitTermination()
    rows = (read_log(spark, f"{root}/log").withColumnsRenamed({"clusterTime": "at", "_id": "place"})
            .withColumns({"part": F.lit(1), "entry": F.lit("")}))

    def body(batch: DataFrame, batch_id: int) -> None:
        update_models(spark, root, batch, batch_id + 1, ARRIVAL, model, on_update, stored=True)

    writer = rows.writeStream.outputMode("append").foreachBatch(body).option("checkpointLocation", f"{checkpoint}/models")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
