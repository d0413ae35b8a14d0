"""The hot-group split of ordered steps gives the same result as one window per group."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import _norm
from tracemine.operators import counts as C
from tracemine.operators.sequence import cut_by_order, sequence_steps
from tracemine.plans import mining


def _rows(df):
    return Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())


def test_split_equals_plain_on_built_rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # One very long case, a few short ones, equal timestamps and exact repeats.
    for i in range(400):
        t = base + dt.timedelta(seconds=rnd.randint(0, 3000))
        rows.append(("machine", "m1", f"e{i}", rnd.choice("abcd"), t, 0, i, 0))
    rows += [rows[5], rows[5], rows[17]]
    for c in range(5):
        for i in range(rnd.randint(1, 4)):
            rows.append(("order", f"o{c}", f"x{c}{i}", rnd.choice("ab"), base, 1, c * 10 + i, 0))
    df = spark.createDataFrame(rows, "object_view string, case_id string, event_id string, "
                                     "activity string, event_time timestamp, "
                                     "source_partition int, source_offset long, rel_pos int")
    order = ["event_time", "source_partition", "source_offset", "rel_pos"]
    lags = [("p1", "activity", 1), ("p2", "activity", 2), ("pt", "event_time", 1)]
    plain = sequence_steps(df, ["object_view", "case_id"], order, lags, split_rows=None)
    for split in [7, 50, 150]:
        split_df = sequence_steps(df, ["object_view", "case_id"], order, lags,
                                  split_rows=split)
        assert _rows(split_df) == _rows(plain)


def test_split_equals_plain_on_sample_log(spark, sf001):
    log = mining.event_log(spark, sf001)
    plain = C.case_steps(log, split_rows=None)
    split = C.case_steps(log, split_rows=100)
    assert _rows(split) == _rows(plain)
    hot = (split.groupBy("object_view", "case_id").count()
           .where(F.col("count") > 100).count())
    assert hot >= 1


def test_pieces_hold_alike_many_rows(spark):
    """One stray time, and all rows at one instant, leave no piece far above the others."""
    order = ["event_time", "source_offset"]
    for time in ["timestamp_seconds(if(id = 7, 0, 1700000000 + id))", "timestamp'2026-03-02'"]:
        df = spark.range(20000).selectExpr("'m1' AS case_id", "id AS source_offset", f"{time} AS event_time")
        cut = cut_by_order(df, ["case_id"], order, 10)
        assert cut.groupBy("_piece").count().agg(F.max("count")).first()[0] <= 4000
        lags = [("before", "source_offset", 1)]
        split = sequence_steps(df, ["case_id"], order, lags, split_rows=4000)
        assert _rows(split) == _rows(sequence_steps(df, ["case_id"], order, lags, split_rows=None))


def test_sliced_buckets_equal_plain(spark, sf001):
    from tracemine.operators import latency as L
    from tracemine.operators.ordered import previous_max, running_sums
    from tracemine.sources.tables import read_envelopes
    lat = L.stage_latencies(read_envelopes(spark, sf001), keep=("ingestionTime",))
    order = ["ingestionTime", "source_partition", "source_offset"]
    base = running_sums(lat, order, L.LATENCY_COLUMNS)
    sliced = running_sums(lat, order, L.LATENCY_COLUMNS, width_us=86_400_000_000, max_rows=7)
    assert _rows(base) == _rows(sliced)
    env = read_envelopes(spark, sf001).where("ingestionTime IS NOT NULL").select(
        "source_partition", "source_offset", "ingestionTime",
        F.col("document.time").alias("t"))
    assert _rows(previous_max(env, order, "t")) == _rows(
        previous_max(env, order, "t", width_us=86_400_000_000, max_rows=5))
