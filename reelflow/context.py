"""Work folders and file-system helpers shared by the jobs.

Jobs that need scratch space (staging copies, checkpoints, report folders)
take it from the folder the session names in ``spark.checkpoint.dir``. On a
cluster that setting must point at storage every executor can reach; the
library falls back to a temporary folder only for a session on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session. Only a single-machine session (a ``local`` master)
    without the setting gets a fresh temporary folder; on a cluster a missing
    setting is an error.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and spark.sparkContext.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="reelflow-")
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly below ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all files and folders directly below ``path``."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def make_dir(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it, where they are missing."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to a free name in the same file system."""
    fs, hpath = _fs(spark, path)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {path} to {target}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly below ``path``."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(hpath) if s.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one of that name."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file; None when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, for comparing locations."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")
