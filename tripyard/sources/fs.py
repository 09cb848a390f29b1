"""Small file-system operations through Hadoop's FileSystem API.

Spark reads and writes data itself; these helpers cover what a job needs
besides: checking for a folder or a ``_SUCCESS`` marker and writing one.
They work on any Hadoop file system URI (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def has_marker(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def write_marker(spark: SparkSession, folder: str) -> None:
    """Create (or replace) an empty ``_SUCCESS`` marker in ``folder``."""
    p, fs = _path(spark, f"{folder.rstrip('/')}/{SUCCESS}")
    fs.create(p, True).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create an empty folder, with those above it."""
    p, fs = _path(spark, folder)
    fs.mkdirs(p)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path matches a pattern with ``*``; none if nothing does."""
    p, fs = _path(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(p) or []]


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds a file not starting with ``_`` or ``.``."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            return True
    return False


def data_files(spark: SparkSession, folder: str) -> list[int]:
    """Sizes in bytes of the files in ``folder`` that do not start with ``_`` or ``.``; none if it is missing."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    found = [st for st in fs.listStatus(p) if st.isFile()]
    return [st.getLen() for st in found if not st.getPath().getName().startswith(("_", "."))]
