"""Monitoring jobs over a folder of envelope tables: stage latencies and disorder audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracemine.operators import audit as A
from tracemine.operators import latency as L
from tracemine.sources.tables import read_envelopes

# Device and inclusive event-time cutoff of the per-device latency report.
REPORT_DEVICE = "gw-hall2-03"
REPORT_UNTIL = "2026-03-16T00:00:00Z"


def stage_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milliseconds spent in each stage of the upstream chain, per envelope."""
    return L.stage_latencies(read_envelopes(spark, tables_dir))


def running_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative stage latency means after each envelope in arrival order."""
    lat = L.stage_latencies(read_envelopes(spark, tables_dir), keep=("ingestionTime",))
    return L.running_latency(lat)


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall stage latency means across all envelopes."""
    return L.latency_summary(L.stage_latencies(read_envelopes(spark, tables_dir)))


def device_latency_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage latency means for one device up to a cutoff on the envelope event time."""
    return L.device_latency_until(read_envelopes(spark, tables_dir), REPORT_DEVICE, REPORT_UNTIL)


def order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps whose event time runs backwards in arrival order within a case."""
    return A.order_violations(read_envelopes(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that arrived behind the 5-second watermark, and by how much."""
    return A.late_events(read_envelopes(spark, tables_dir))
