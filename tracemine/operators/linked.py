"""Objects that belong together because events relate to both, directly or along a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemine.session import checkpoint_root

#: Machines and customers are shared by unrelated orders and would link everything.
LINKING_VIEWS = ("order", "item", "parcel")


def _links(a: Column, b: Column, rows: DataFrame) -> DataFrame:
    return rows.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a > b) rewired so that groups draw together around their smallest objects.

    First the larger neighbours of each object are linked to its smallest neighbour, then it and
    its smaller neighbours are.  Neighbours are joined, never listed, so an object with many of
    them can be split over tasks.
    """
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    links = _links(F.col("b"), F.col("m"), both.where("b > a").join(least, "a"))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return _links(F.col("b"), F.col("m"), links.join(least, "a")).union(_links(F.col("a"), F.col("m"), least)).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def linked_objects(log: DataFrame, views: tuple[str, ...] = LINKING_VIEWS) -> DataFrame:
    """One row per object with the first object of its group (``lead_view``, ``lead_case``) and the group's size.

    Two objects are linked if one envelope relates to both; a group is all that a chain of links
    joins, however long.  The number of steps grows with the logarithm of the number of objects.
    """
    checkpoint_root(log.sparkSession)
    rows = log.where(F.col("object_view").isin(*views)).select(
        F.struct("object_view", "case_id").alias("object"), "source_partition", "source_offset")
    first = F.min("object").over(Window.partitionBy("source_partition", "source_offset"))
    links = _links(F.col("object"), F.col("first"), rows.withColumn("first", first)).checkpoint()
    before, now = None, _digest(links)
    while now != before:
        links = _to_smallest(links).checkpoint()
        before, now = now, _digest(links)
    found = (rows.select("object").distinct().join(links.withColumnRenamed("a", "object"), "object", "left")
             .select("object", F.coalesce("b", "object").alias("lead")))
    sizes = found.groupBy("lead").agg(F.count(F.lit(1)).alias("n_objects"))
    return found.join(sizes, "lead").select("object.*", F.col("lead.object_view").alias("lead_view"),
                                            F.col("lead.case_id").alias("lead_case"), "n_objects")
