"""File-system metadata calls (existence checks and listings).

They go through the Hadoop FileSystem of the running Spark session, so the
same code works on local disks, HDFS and object stores. Only paths travel
through the driver, never data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists: outputs are never overwritten."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_directory)`` for each direct child of ``path``; empty if it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """The folders in ``folder`` that Spark has finished writing (``_SUCCESS``), in order of their names."""
    found = (f"{folder}/{name}" for name, is_dir in sorted(list_children(spark, folder)) if is_dir)
    return [path for path in found if path_exists(spark, f"{path}/_SUCCESS")]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job scratch data.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When none is set and Spark runs in local mode, a fresh local
    folder is made and registered as the checkpoint directory; on a cluster
    an unset directory is an error, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cinetally-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"
