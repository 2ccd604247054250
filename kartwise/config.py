"""Session-level settings the jobs rely on: where to write, and how Python workers find the package."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where jobs write their
    outputs). In local mode, when it is unset, a fresh local folder is created and registered,
    which is what tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="kartwise-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory, and return the root."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not (hasattr(sc, "getCheckpointDir") and sc.getCheckpointDir()):
        sc.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ensure_on_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, for steps that run Python in tasks.

    On a cluster the package is shipped with ``--py-files`` (or installed on the executors). In
    local mode it is zipped once per Spark context and added with ``addPyFile``, so workers find
    it whatever their working directory.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="kartwise-pyfiles-"), "kartwise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job`` under the shared root."""
    root = ensure_checkpoint_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/kartwise-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
