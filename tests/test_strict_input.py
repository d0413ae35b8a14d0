"""Loosely written but valid input is kept, broken input isn't; all values are made up."""

import datetime as dt

import pytest
from tracemine.sinks.store import STORE_COLUMNS, upsert_latest_models
from tracemine.session import new_work_dir
from tracemine.streaming.sources import folder_stream, start_setting_aside

EVENT = '{"id":"e1","type":"pack","time":"2026-03-02T00:00:00.000000Z","attributes":[],"relationships":[]}'


def test_devices_stay_text(spark):
    devices = ["007", "7", "23005663", "gw-1", ""]
    root, at = new_work_dir(spark, "store_test"), dt.datetime(2026, 3, 2)
    for batch, own in enumerate([devices[:3], devices[3:], devices[:1]]):
        rows = [(d, "order", batch, 1, at, at, "{}", at + dt.timedelta(hours=batch)) for d in own]
        writes = spark.createDataFrame(rows, "device string, objectView string, write_id long, processedEvents long, "
                                             "startTime timestamp, endTime timestamp, model string, written_at timestamp")
        stored = upsert_latest_models(spark, root, writes, batch)
    assert stored.columns == STORE_COLUMNS
    assert sorted((r.device, r.write_id) for r in stored.collect()) == sorted(zip(devices, [2, 0, 0, 1, 1]))
