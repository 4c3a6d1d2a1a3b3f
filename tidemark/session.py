"""Session-level helpers: the shared scratch area and Hadoop file-system calls.

Everything the library writes on its own behalf (staging tables, landing zones
built for a job, stream checkpoints) goes under the folder the session names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so every
executor and a restarted driver see the same files. When a session has no
checkpoint folder, a local one derives it from the warehouse location; on a
cluster that may be a folder of one machine, so the setting is required.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
import shutil
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Apply session settings for the duration of a block, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def few_listing_tasks(spark: SparkSession):
    """Within this block, folders are listed by a few tasks a core.

    By default each of up to 10,000 folders has a task of its own, which takes far longer than to list it.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tidemark_scratch"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the scratch root, unique to this call."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch area once and return a reader over it.

    Later steps may read it several times, its lineage is cut, and the planner knows its size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(label: str) -> str:
    """A new catalog identifier (database or table name) unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a database whose files live under the scratch root.

    Giving each database its own location keeps a leftover table folder from an
    earlier session from blocking a table of the same name.
    """
    name = fresh_name(label)
    location = fresh_dir(spark, label)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


class HadoopFS:
    """Thin access to the file system of a path, for the few metadata operations
    the DataFrame API does not expose: existence tests, listings, renames and
    setting modification times. They run on the driver and cost one file-system
    call each, independent of data size.

    Paths on a distributed file system go through the Hadoop FileSystem of the
    session's JVM. Paths on the local file system (a single machine, or a test)
    use the operating system directly, which saves a JVM round trip per call.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        conf = spark._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)
        # A path without a scheme belongs to the cluster's default file system;
        # only the "file" scheme is the local disk.
        self._local = self._fs.getScheme() == "file"

    @staticmethod
    def _os(path: str) -> str:
        if path.startswith("file://"):
            path = path[len("file://"):]
        elif path.startswith("file:"):
            path = path[len("file:"):]
        return unquote(path)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def on_disk(self, path: str) -> str | None:
        """The path as the operating system knows it; None on a distributed file system."""
        return self._os(path) if self._local else None

    def exists(self, path: str) -> bool:
        if self._local:
            return os.path.exists(self._os(path))
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        if self._local:
            os.makedirs(self._os(path), exist_ok=True)
        else:
            self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        if self._local:
            s, d = self._os(src), self._os(dst)
            if os.path.exists(d):
                return False
            os.rename(s, d)
            return True
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str) -> bool:
        if self._local:
            p = self._os(path)
            if os.path.isdir(p):
                shutil.rmtree(p)
            elif os.path.exists(p):
                os.remove(p)
            else:
                return False
            return True
        return bool(self._fs.delete(self._p(path), True))

    def list(self, path: str) -> list[tuple[str, bool]]:
        """(full path, is_directory) of the children of a folder."""
        if self._local:
            base = self._os(path).rstrip("/")
            return [(f"{base}/{e.name}", e.is_dir()) for e in os.scandir(base)]
        out = []
        for status in self._fs.listStatus(self._p(path)):
            out.append((status.getPath().toString(), bool(status.isDirectory())))
        return out

    def data_files(self, path: str) -> list[str]:
        """Every visible file under a path (recursively), skipping _ and . entries."""
        if self._local:
            base = self._os(path).rstrip("/")
            found = []
            for d, dirs, files in os.walk(base):
                dirs[:] = [x for x in dirs if not x.startswith(("_", "."))]
                found += [f"{d}/{f}" for f in files if not f.startswith(("_", "."))]
            return sorted(found)
        found = []
        it = self._fs.listFiles(self._p(path), True)
        while it.hasNext():
            p = it.next().getPath().toString()
            rel = p[len(path.rstrip("/")):].strip("/").split("/")
            if not any(part.startswith(("_", ".")) for part in rel):
                found.append(p)
        return found

    def set_mtime(self, path: str, mtime_ms: int) -> None:
        if self._local:
            ns = int(mtime_ms) * 1_000_000
            os.utime(self._os(path), ns=(ns, ns))
        else:
            self._fs.setTimes(self._p(path), int(mtime_ms), -1)
