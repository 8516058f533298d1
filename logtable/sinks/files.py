"""Small files next to the data, through the file system that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, in order; none if it does not exist. Names beginning with a dot or underscore are left out."""
    fs, target = _at(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(n for n in (status.getPath().getName() for status in fs.listStatus(target)) if n[0] not in "._")


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _at(spark, path)
    stream = fs.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Make the new file ``path``. Readers see all of it or nothing."""
    fs, target = _at(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, draft = _at(spark, f"{path.rpartition('/')[0]}/.{path.rpartition('/')[2]}.draft")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)
