"""Filesystem helpers on the Hadoop FileSystem of a path.

Paths may be any Hadoop URI (HDFS, object stores, local files). These helpers
only create, rename and remove what the library itself made in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; raise if the filesystem refuses."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"rename failed: {src} -> {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.mkdirs(hpath):
        raise OSError(f"mkdirs failed: {path}")


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively remove a staging path that this library created."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Iterative jobs cut lineage there and jobs without an explicit output folder
    write below it. It must be a filesystem every executor can reach, so it is
    read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory) and never invented here.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return str(ctx_dir.get()).rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path below the scratch root."""
    return f"{scratch_root(spark)}/revlens-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the scratch root if it is unset."""
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not ctx_dir.isDefined():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
