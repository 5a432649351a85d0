"""Where jobs keep their written tables, and file-system helpers.

Written tables live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
Only when a session has none configured (local runs, tests) is a fresh
local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``).

    The configured value itself is used, not the per-application folder
    Spark creates under it, so published tables keep their place across
    runs.  Without a setting, a local session gets a fresh local folder;
    any other session must configure one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a folder on a shared file system; "
                "stage tables and published versions must outlive any one executor"
            )
        configured = tempfile.mkdtemp(prefix="stockwise-")
        spark.conf.set(_CONF, configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return "/".join([shared_dir(spark), "stockwise", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system of the shared folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself created."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder (0 if it does not exist)."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


#: Bytes of source files for each shuffle partition, and of shuffled data that one task takes.
_SOURCE_SHARE, _TASK_SHARE = 4 << 20, 16 << 20


@contextmanager
def small_tasks(spark: SparkSession, source_bytes: int) -> Iterator[None]:
    """Shuffles of jobs run inside are dealt to so many tasks that each sorts and groups its share in memory.

    Shuffled rows take many times their compressed size there, and what does
    not fit is written to disk again.  The session's settings stay as they were.
    """
    partitions, share = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name, None) for name in (partitions, share)}
    spark.conf.set(partitions, max(int(spark.conf.get(partitions)), source_bytes // _SOURCE_SHARE))
    if before[share] is None:
        spark.conf.set(share, _TASK_SHARE)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files under a folder; it changes when any of them does."""
    fs, p = _fs(spark, path)
    digest = hashlib.sha1(usedforsecurity=False)
    files = fs.listFiles(p, True)
    states = []
    while files.hasNext():
        status = files.next()
        states.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    for state in sorted(states):
        digest.update(state.encode())
    return digest.hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, reports)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all, and never replaces another."""
    draft = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    write_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    if exists(spark, path) or not fs.rename(source, _fs(spark, path)[1]):
        fs.delete(source, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    if not exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())
