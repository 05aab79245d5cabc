"""Folder operations through Hadoop's FileSystem API, so paths work on any cluster store
(HDFS, object stores, local files) that the session is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def list_partition_values(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map of partition value -> folder path for ``<path>/<column>=<value>`` folders."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return {}
    prefix = column + "="
    found = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            found[name[len(prefix):]] = status.getPath().toString()
    return found


def delete_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.delete(jpath, True))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible file at any depth."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file: write a sibling temporary file, then rename it into place."""
    fs, jpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)
