"""Looking at files through Hadoop's file systems, so that every path Spark can read works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    sc = spark.sparkContext
    located = sc._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(sc._jsc.hadoopConfiguration()), located


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Modification time and length of a file; None for a folder, whose files may change unseen, or for nothing."""
    fs, located = _located(spark, path)
    if not fs.exists(located):
        return None
    status = fs.getFileStatus(located)
    return None if status.isDirectory() else (status.getModificationTime(), status.getLen())


def latest_numbered(spark: SparkSession, root: str, name: str, below: int | None = None) -> int | None:
    """The highest N (under ``below``, if given) of the completely written folders ``name=N`` in ``root``; None if there is none."""
    fs, located = _located(spark, root)
    if not fs.exists(located):
        return None
    children = [s.getPath().getName() for s in fs.listStatus(located)]
    numbers = sorted((int(c.split("=", 1)[1]) for c in children if c.startswith(f"{name}=")), reverse=True)
    if below is not None:
        numbers = [n for n in numbers if n < below]
    return next((n for n in numbers if file_version(spark, f"{root}/{name}={n}/_SUCCESS")), None)
