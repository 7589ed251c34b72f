"""Versioned folders on the cluster file system.

Nothing is ever overwritten or deleted: every run writes into a new version
folder, and a version counts only once its commit marker (the `_SUCCESS` file
Spark writes when a job commits) exists.  Listing uses the Hadoop file system
of the session, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its `_SUCCESS` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path`, sorted; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version() -> str:
    """A fresh version name that sorts after earlier ones from the same writer."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_committed(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under `path`, or None."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith("v") and committed(spark, f"{path}/{name}"):
            return name
    return None


def put_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless `path` exists; of several writers only one gets True.

    The text is written under another name first and then takes its place in
    one step, so nobody reads half a file.  That step must refuse an existing
    target, as it does on HDFS and on local disks.
    """
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, path)
    fs.mkdirs(p.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() == "file":
            local = [jvm.java.io.File(x.toUri().getPath()).toPath() for x in (p, draft)]
            jvm.java.nio.file.Files.createLink(*local)
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), fs.getConf())
            context.rename(draft, p, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
            return True
    except Py4JJavaError as e:
        if "AlreadyExists" not in e.java_exception.getClass().getName():
            raise
        fs.delete(draft, False)
        return False
    fs.delete(draft, False)
    return True


def log_entries(spark: SparkSession, path: str) -> list[str]:
    """The texts of a log of numbered files, in order: one for each commit."""
    if not exists(spark, path):
        return []
    rows = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("name")).collect()
    return [r["value"] for r in sorted(rows, key=lambda r: r["name"])]


def commit_next(spark: SparkSession, log: str, build: Callable[[list[str], str], None]) -> str:
    """Build a version on top of those in the log and enter it as the next one.

    `build(earlier, version)` writes the new version.  Only one writer can take
    the next place in the log.  One that comes too late builds again on top of
    the version that came before it; what it wrote for the first attempt stays
    outside the log and is never read.
    """
    while True:
        earlier = log_entries(spark, log)
        version = new_version()
        build(earlier, version)
        if put_if_absent(spark, f"{log}/{len(earlier) + 1:012d}", version):
            return version
