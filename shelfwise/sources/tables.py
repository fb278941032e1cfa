"""Reading source tables and keeping versioned, atomically replaced Parquet tables.

Plain Parquet cannot be updated in place, and overwriting a path that the plan also
reads destroys the input. Every write therefore goes to a new version folder next to the
previous ones::

    <root>/<layer>/<table>/v000000000007-<tag>/part-*.parquet, _SUCCESS

A version counts only once Spark's job commit has written its ``_SUCCESS`` marker, so a
reader sees either the whole old table or the whole new one, and a run stopped half way
leaves an uncommitted folder that readers ignore. Old versions are kept (they are also the
table's history); pruning them is left to the operator's retention policy.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TAIL = re.compile(r"^tail(-?\d+)-")
_VERSION = re.compile(r"^v(\d{12})-(.*)-[0-9a-f]{6}$")
_BUCKET = re.compile(r"^bucket=(-?\d+)$")
# Lists a bucketed table's live buckets as of a version; Spark's readers skip names with an underscore.
_LIVE = "_live-buckets"
_BATCH = re.compile(r"^b(\d{12})-(.*)-[0-9a-f]{6}$")


# Days per bucket of a bucketed table: about a month, so a nightly refresh rewrites one or
# two buckets and a table spanning years has a few dozen bucket folders.
BUCKET_DAYS = 28


def day_bucket(key: str):
    """Bucket number of a day-key column."""
    return F.floor(F.col(key) / BUCKET_DAYS).cast("bigint")


def read_source(spark: SparkSession, folder: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """Read one source table ``<folder>/<name>.parquet``, optionally pruned to columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows of ``schema``, without the Python workers that an empty list of rows would start."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class _Fs:
    """Thin access to the Hadoop file system of a path, so HDFS and object stores work."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls, self._io = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils
        self.fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path_cls(path)))

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory()]

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._path_cls(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._path_cls(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()


def safe_tag(tag: str) -> str:
    """A version tag as stored in a folder name; different tags stay different."""
    safe = re.sub(r"[^A-Za-z0-9_.=-]", "_", tag) or "w"
    return safe if safe == tag else f"{safe}-{hashlib.sha256(tag.encode()).hexdigest()[:12]}"


class TableStore:
    """Layered tables (raw, intermediate, analytics) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _version_dirs(self, layer: str, name: str) -> list[tuple[int, str, str]]:
        """(sequence, tag, path) of every version folder, oldest first, committed or not.
        One listing; commit markers are checked only where a reader needs them."""
        base = self.table_path(layer, name)
        found = []
        for child in self._fs.children(base):
            m = _VERSION.match(child)
            if m:
                found.append((int(m.group(1)), m.group(2), f"{base}/{child}"))
        return sorted(found)

    def _committed(self, path: str) -> bool:
        return self._fs.exists(f"{path}/_SUCCESS")

    def current(self, layer: str, name: str) -> tuple[int, str, str] | None:
        """(sequence, tag, path) of the newest committed version, or None."""
        for version in reversed(self._version_dirs(layer, name)):
            if self._committed(version[2]):
                return version
        return None

    def tags(self, layer: str, name: str) -> list[str]:
        """Tags of all committed versions, oldest first."""
        return [tag for _, tag, path in self._version_dirs(layer, name) if self._committed(path)]

    def has_tag(self, layer: str, name: str, *tags: str) -> bool:
        """Whether a committed version carries one of ``tags``."""
        return any(tag in tags and self._committed(path) for _, tag, path in self._version_dirs(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The newest committed version; None when the table has none.

        With ``schema`` an absent table reads as an empty DataFrame of that schema.
        """
        cur = self.current(layer, name)
        if cur is None:
            return None if schema is None else empty_table(self.spark, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur[2])

    def write(self, layer: str, name: str, df: DataFrame, tag: str = "w",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next version and return the committed rows.

        The new version is a new folder, so ``df`` may read the current version of the same
        table. Readers keep seeing the previous version until the commit marker appears.
        """
        versions = self._version_dirs(layer, name)
        seq = versions[-1][0] + 1 if versions else 1
        path = f"{self.table_path(layer, name)}/v{seq:012d}-{safe_tag(tag)}-{uuid.uuid4().hex[:6]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_sorted(self, layer: str, name: str, df: DataFrame, keys: list[str], tag: str = "sorted") -> DataFrame:
        """Write ``df`` as the next version in ascending order of ``keys``, nulls last, within and across files.

        Filters on the keys can then skip files and row groups by their statistics. The rows are shuffled once, by
        ranges of the keys, and rows with equal keys share a file. Returned rows carry ``part``, which numbers the
        files in order; it follows the names Spark gives to the files of one write.
        """
        ordered = df.orderBy(*[F.asc_nulls_last(k) for k in keys])
        written = self.write(layer, name, ordered, tag=tag)
        number = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
        return written.select("*", number.alias("part"))

    # Bucketed tables ------------------------------------------------------------------
    # A bucketed table's versions hold ``bucket=<n>`` folders, and a version may hold only
    # the buckets it rewrote. Readers take each bucket from the newest committed version
    # that has it, back to the newest version tagged ``full``; a version tagged ``tail<n>``
    # hides what older versions hold of bucket n and later ones. A refresh that recomputes
    # the last few buckets therefore writes only those, and its commit marker still makes
    # the whole change visible at once.

    def buckets(self, layer: str, name: str) -> dict[int, str]:
        """Bucket number -> folder holding its current rows.

        Every version lists the live buckets once it is committed, so readers look at one version; they look
        further back only where a run stopped between the two.
        """
        found: dict[int, str] = {}
        replaced_from = math.inf
        for _, tag, path in reversed(self._version_dirs(layer, name)):
            if not self._committed(path):
                continue
            if self._fs.exists(f"{path}/{_LIVE}"):
                for line in self._fs.read_text(f"{path}/{_LIVE}").splitlines():
                    bucket, folder = line.split(" ", 1)
                    if int(bucket) not in found and int(bucket) < replaced_from:
                        found[int(bucket)] = f"{self.table_path(layer, name)}/{folder}"
                break
            for child in self._fs.children(path):
                m = _BUCKET.match(child)
                if m and int(m.group(1)) not in found and int(m.group(1)) < replaced_from:
                    found[int(m.group(1))] = f"{path}/{child}"
            if tag.startswith("full"):
                break
            if tail := _TAIL.match(tag):
                replaced_from = min(replaced_from, int(tail.group(1)))
        return found

    def read_bucketed(self, layer: str, name: str, schema: StructType,
                      from_bucket: int | None = None, only: set[int] | None = None) -> DataFrame | None:
        """The current rows of a bucketed table (without the bucket column), or None when
        the table has no version. ``from_bucket`` reads only that bucket and later ones,
        ``only`` just the listed buckets."""
        if self.current(layer, name) is None:
            return None
        paths = [p for b, p in sorted(self.buckets(layer, name).items())
                 if (from_bucket is None or b >= from_bucket) and (only is None or b in only)]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_bucketed(self, layer: str, name: str, df: DataFrame, tag: str,
                       full: bool = False, replaces_from: int | None = None) -> DataFrame:
        """Commit the buckets present in ``df``'s ``bucket`` column as one version; with
        ``full`` the version replaces every bucket, with ``replaces_from`` that bucket and
        all later ones, also those that ``df`` has no rows for.

        The rebalance hint shuffles rows by bucket and lets adaptive execution size the
        write tasks: small buckets are coalesced and a large bucket is split, so each
        bucket gets a few files of the advisory size instead of one file per task.
        """
        schema = df.drop("bucket").schema
        df = df.hint("rebalance", "bucket")
        kind = "full-" if full else "part-" if replaces_from is None else f"tail{replaces_from}-"
        self.write(layer, name, df, tag=kind + tag, partition_by=["bucket"])
        base, live = self.table_path(layer, name), self.buckets(layer, name)
        self._fs.write_text(f"{self.current(layer, name)[2]}/{_LIVE}",
                            "".join(f"{bucket} {folder.removeprefix(base + '/')}\n" for bucket, folder in sorted(live.items())))
        return self.read_bucketed(layer, name, schema)

    # Append-only tables -------------------------------------------------------------
    # An append-only table is a folder of batch folders ``b<seq>-<tag>-<id>``, each
    # committed by its own ``_SUCCESS`` marker. Appending never rewrites earlier rows, and
    # a stopped append leaves an uncommitted batch that readers ignore.

    def _batches(self, layer: str, name: str) -> list[tuple[int, str, str]]:
        base = self.table_path(layer, name)
        found = []
        for child in self._fs.children(base):
            m = _BATCH.match(child)
            if m and self._fs.exists(f"{base}/{child}/_SUCCESS"):
                found.append((int(m.group(1)), m.group(2), f"{base}/{child}"))
        return sorted(found)

    def batch_tags(self, layer: str, name: str) -> list[str]:
        return [b[1] for b in self._batches(layer, name)]

    def append(self, layer: str, name: str, df: DataFrame, tag: str = "a") -> DataFrame:
        """Commit ``df`` as the next batch of an append-only table; returns that batch."""
        base = self.table_path(layer, name)
        seqs = [int(m.group(1)) for m in (_BATCH.match(c) for c in self._fs.children(base)) if m]
        seq = max(seqs) + 1 if seqs else 1
        path = f"{base}/b{seq:012d}-{safe_tag(tag)}-{uuid.uuid4().hex[:6]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_appended(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """All committed batches of an append-only table (empty with ``schema`` if none)."""
        paths = [b[2] for b in self._batches(layer, name)]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)
