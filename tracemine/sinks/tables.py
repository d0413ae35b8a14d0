"""Tables written once per input or per version, so reruns and replays are idempotent.

A table lives in a folder.  Each write goes to a fresh attempt folder and is
then committed by an empty marker file; readers use the first committed
attempt.  A rerun over the same input (or a replayed micro-batch with the
same version) finds the commit and writes nothing, and an attempt that
crashed half-way is never read.  Nothing is ever deleted, so the protocol
is safe on any Hadoop-compatible file system.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARK = "_commit-"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


#: Part of every stored table's name; raise it when a change alters what jobs store.
FORMAT_VERSION = 2


def input_fingerprint(spark: SparkSession, df: DataFrame, *parameters: str) -> str:
    """A digest of what a stored table is made from.

    It covers the paths, sizes and modification times of the files that ``df`` reads, the
    job's ``parameters`` and ``FORMAT_VERSION``, so that a changed job finds no old rows.
    One listing per folder, not one status call per file, so a table of many
    files is fingerprinted with few calls to the file system.
    """
    files = sorted(df.inputFiles())
    folders: dict[str, list[str]] = {}
    for f in files:
        folders.setdefault(f.rsplit("/", 1)[0], []).append(f)
    parts = [str(FORMAT_VERSION), *parameters]
    for folder, members in sorted(folders.items()):
        fs, p = file_system(spark, folder)
        status = {st.getPath().toString(): (st.getLen(), st.getModificationTime())
                  for st in fs.listStatus(p)}
        for f in members:
            size, mtime = status[fs.makeQualified(file_system(spark, f)[1]).toString()]
            parts.append(f"{f}|{size}|{mtime}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


class CommittedTable:
    """A Parquet table committed at most once; later writes are no-ops."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> str | None:
        marks = [n for n in file_names(self.spark, self.root) if n.startswith(_MARK)]
        return f"{self.root}/{marks[0][len(_MARK):]}" if marks else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        done = self.committed()
        if done:
            return done
        attempt = f"attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{attempt}")
        fs, p = file_system(self.spark, f"{self.root}/{_MARK}{attempt}")
        fs.create(p, False).close()
        return self.committed()

    def read(self, schema: StructType | None = None) -> DataFrame:
        path = self.committed()
        if path is None:
            raise FileNotFoundError(f"no committed table at {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)


class VersionedTable:
    """Numbered versions of a table; version N is written at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self, n: int) -> CommittedTable:
        return CommittedTable(self.spark, f"{self.root}/v={n:012d}")

    def _written(self) -> list[int]:
        return [int(name[2:]) for name in file_names(self.spark, self.root) if name.startswith("v=")]

    def versions(self, after: int = -1, before: int | None = None) -> list[int]:
        """The committed versions, or those between two."""
        return [n for n in self._written() if after < n and (before is None or n < before) and self.version(n).committed()]

    def read(self) -> DataFrame:
        """The rows of all committed versions."""
        return self.spark.read.parquet(*[self.version(v).committed() for v in self.versions()])

    def latest_before(self, n: int | None) -> int | None:
        """The last committed version before ``n``; as the latest are tried first, few are looked at."""
        earlier = (v for v in reversed(self._written()) if n is None or v < n)
        return next((v for v in earlier if self.version(v).committed()), None)

    def latest(self) -> int | None:
        return self.latest_before(None)


def published(feed: str) -> str:
    """The path under which a streaming query finds what ``publish_once`` puts into ``feed``."""
    return f"{feed.rstrip('/')}/batch-*"


def publish_once(spark: SparkSession, df: DataFrame, feed: str, version: int) -> None:
    """Add the rows of ``version`` to a feed, all at once and exactly once.

    The rows are written to a folder of their own, which is then renamed to its place in the
    feed.  Readers of ``published(feed)`` see all its files or none; a version that is there
    already is left alone.
    """
    feed = feed.rstrip("/")
    fs, place = file_system(spark, f"{feed}/batch-{version:012d}")
    if fs.exists(place):
        return
    attempt = f"{feed}/_attempts/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not fs.rename(file_system(spark, attempt)[1], place):
        raise OSError(f"could not publish version {version} in {feed}")
