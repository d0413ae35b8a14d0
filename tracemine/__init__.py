"""tracemine: process discovery over object-centric event logs on Apache Spark.

Events related to many objects are flattened into one log row per related
object, ordered within each case, folded once into a small table of step
counts, and every model (directly-follows graph, heuristic net, latency
statistics) is derived from that table with joins.  The same operators run
in batch and, through Structured Streaming, on live sources.
"""

__version__ = "0.1.0"
