"""Small file-system helpers for stored tables, through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store connector.  A
table folder counts as complete when Spark's commit wrote its ``_SUCCESS``
marker; publishing renames a finished staging folder to its final name, so
readers see a whole table or nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write was committed."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Move a committed staging folder to its final name (one rename)."""
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def version(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files under ``path``: changes whenever its data does."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ""
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return "|".join(sorted(found))
