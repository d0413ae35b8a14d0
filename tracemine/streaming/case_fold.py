"""Cases continued from micro-batch to micro-batch.

``continue_cases`` gives the log rows of a micro-batch their step numbers, predecessors and gaps,
as ``operators.counts.case_steps`` does, going on from what earlier micro-batches left of each
case: its number of rows, last two activities and last time.  Cases never expire.  All of it is
joins and windows, so a micro-batch costs what its rows cost, however many cases they belong to,
and a very long case is split.

What is known of the cases is a table with a version per micro-batch, so a micro-batch that is run
again starts from the same knowledge.  A version holds the cases that changed; now and then one
with all cases is written, and earlier versions are no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemine.operators import counts as C
from tracemine.operators.sequence import SPLIT_ROWS
from tracemine.sinks.tables import VersionedTable

ORDER = ["event_time", "source_partition", "source_offset", "rel_pos"]
LOG_COLUMNS = ["object_view", "case_id", "event_id", "activity", "event_time", "device"]
KNOWN_DDL = ("object_view string, case_id string, k_n long, k_last string, k_prev string, "
             "k_time_us long, k_batch long")
KNOWN = [field.split()[0] for field in KNOWN_DDL.split(", ")]
#: So many versions with changed cases are read at most.
CHANGES = 16


def _newest(cases: DataFrame) -> DataFrame:
    """The newest entry of each case: the one with the largest number in its first column."""
    entry = F.struct(*[c for c in cases.columns if c not in C.CASE])
    return cases.groupBy(*C.CASE).agg(F.max(entry).alias("k")).select(*C.CASE, "k.*")


class KnownCases:
    """What is known of all cases, below ``root``: after the case, a number that grows comes first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.all, self.changed = VersionedTable(spark, f"{root}/cases/all"), VersionedTable(spark, f"{root}/cases/changed")

    def before(self, version: int) -> DataFrame | None:
        """One row per case, as it stood before micro-batch ``version``; none before the first."""
        whole = self.all.latest_before(version)
        parts = [] if whole is None else [self.all.version(whole).read()]
        parts += [self.changed.version(v).read() for v in self.changed.versions(-1 if whole is None else whole, version)]
        if not parts:
            return None
        known = parts[0]
        for part in parts[1:]:
            known = known.unionByName(part)
        return _newest(known) if len(parts) > 1 else known

    def add(self, steps: DataFrame, version: int, batch_col: str | None = None) -> None:
        """Note the cases of the continued ``steps`` of micro-batch ``version``."""
        last = F.struct("step_no", "activity", "prev_activity", F.unix_micros("event_time"),
                        (F.col(batch_col) if batch_col else F.lit(None)).cast("long"))
        changed = steps.groupBy(*C.CASE).agg(F.max(last).alias("k")).select(*C.CASE, "k.*").toDF(*KNOWN)
        self.note(changed, version)

    def note(self, changed: DataFrame, version: int) -> None:
        """Note what micro-batch ``version`` has changed, one row per case."""
        self.changed.version(version).write(changed)
        whole = self.all.latest_before(version)
        if len(self.changed.versions(-1 if whole is None else whole, version + 1)) >= CHANGES:
            self.all.version(version).write(self.before(version + 1))


def continue_cases(log: DataFrame, known: DataFrame | None, order: Sequence[str] = ORDER,
                   batch_col: str | None = None, split_rows: int | None = SPLIT_ROWS) -> DataFrame:
    """The log rows with ``step_no``, ``prev_activity``, ``prev2_activity`` and ``gap_us``.

    ``batch_col`` names a source batch number: a case takes its rows by source batch first, and
    rows of a source batch that it has already applied are skipped.  ``split_rows`` is as in
    ``operators.sequence``.
    """
    if known is not None:
        known = known.join(log.select(*C.CASE).distinct(), C.CASE, "left_semi")
        if batch_col:
            log = (log.join(known.select(*C.CASE, "k_batch"), C.CASE, "left")
                   .where(F.col("k_batch").isNull() | (F.col(batch_col) > F.col("k_batch"))).drop("k_batch"))
    steps = C.case_steps(log, order=[*([batch_col] if batch_col else []), *order], split_rows=split_rows)
    if known is None:
        return steps
    first, second = F.col("step_no") == 1, F.col("step_no") == 2
    return steps.join(known.drop("k_batch"), C.CASE, "left").select(
        *log.columns,
        (F.col("step_no") + F.coalesce("k_n", F.lit(0))).alias("step_no"),
        F.when(first, F.col("k_last")).otherwise(F.col("prev_activity")).alias("prev_activity"),
        F.when(first, F.col("k_prev")).when(second, F.col("k_last")).otherwise(F.col("prev2_activity")).alias("prev2_activity"),
        F.when(first, F.unix_micros("event_time") - F.col("k_time_us")).otherwise(F.col("gap_us")).alias("gap_us"))


def follow_cases(spark: SparkSession, root: str, log: DataFrame, version: int, order: Sequence[str] = ORDER,
                 batch_col: str | None = None, stored: bool = False) -> DataFrame:
    """The continued steps of micro-batch ``version``, stored below ``root``; its cases are noted.

    The rows are stored before they are looked at more than once: a micro-batch would be read and
    decoded anew each time.  ``stored`` tells that they come from files of log rows as it is.
    """
    steps = VersionedTable(spark, f"{root}/steps").version(version)
    cases = KnownCases(spark, root)
    if not steps.committed():
        columns = list(dict.fromkeys([*LOG_COLUMNS, *order, *([batch_col] if batch_col else [])]))
        rows = log.select(*columns)
        if stored:
            # streams run without adaptive execution: each small shuffle would have all its partitions
            log.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        else:
            copy = VersionedTable(spark, f"{root}/rows").version(version)
            copy.write(rows)
            rows = copy.read()
        # no case is longer than all rows together, and files know their number of rows
        split_rows = SPLIT_ROWS if rows.count() > SPLIT_ROWS else None
        steps.write(continue_cases(rows, cases.before(version), order, batch_col, split_rows))
    cases.add(steps.read(), version, batch_col)
    return steps.read()
