"""Small file-system helpers over Hadoop's FileSystem, so they work on any
storage Spark can reach (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    p, fs = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def arrive_in_order(spark: SparkSession, folder: str, first_ms: int) -> None:
    """Give the files of each sub-folder a modification time of their own, one
    second apart in order of the sub-folders' names."""
    for i, name in enumerate(list_dirs(spark, folder)):
        p, fs = _path(spark, f"{folder}/{name}")
        for status in fs.listStatus(p):
            fs.setTimes(status.getPath(), first_ms + 1000 * i, -1)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
