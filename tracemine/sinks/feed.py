"""Folders as message feeds, for places without a broker.

A streaming query reads a feed's files in the order of their modification times.  Messages are
therefore written in order, at most so many to a file, and the files are given rising times as
they are moved into the feed.  A query that takes one file per micro-batch then gets at most so
many messages at a time, all in order.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.sinks.tables import file_names, file_system

#: Rows that one task puts in order.
TASK_ROWS = 200_000


def write_in_order(messages: DataFrame, folder: str, order: Sequence[str], most: int) -> list[str]:
    """Write messages to files of at most ``most`` rows; returns the files, earliest messages first."""
    tasks = 1 + messages.count() // TASK_ROWS
    (messages.repartitionByRange(tasks, *[F.asc(c) for c in order]).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", most).parquet(folder))
    return [f"{folder}/{name}" for name in file_names(messages.sparkSession, folder) if name.endswith(".parquet")]


def add_files(spark: SparkSession, files: Sequence[str], feed: str) -> None:
    """Move files into a feed, to be read in this order after all files that it already has."""
    fs, target = file_system(spark, feed)
    fs.mkdirs(target)
    times = [status.getModificationTime() for status in fs.listStatus(target)]
    start = max([int(time.time() * 1000), *times]) + 1
    for i, file in enumerate(files):
        _, source = file_system(spark, file)
        fs.setTimes(source, start + i, -1)
        if not fs.rename(source, file_system(spark, f"{feed}/{start + i}-{uuid.uuid4().hex}.parquet")[1]):
            raise OSError(f"could not move {file} to {feed}")
