"""Session helpers: where jobs write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder is shared by every executor, so checkpoints and
    run outputs written under it survive the loss of an executor.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="keybridge-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: The locations that this process has given out.
_GIVEN: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job; earlier runs are never touched."""
    path = f"{work_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    _GIVEN.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote, inside a location from :func:`new_run_dir`; refuse any other path."""
    if ".." in path or not any(path.startswith(f"{given}/") for given in _GIVEN):
        raise ValueError(f"{path} was not made in this run")
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the (possibly shared) file system Spark uses."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern."""
    p, fs = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]
