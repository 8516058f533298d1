"""Tables on shared storage, readable by name.

A job writes its result to a new folder and then registers a view over it,
so readers of an earlier version keep reading files that are never
overwritten underneath them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, name: str | None = None,
               partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder by default) and, with
    ``name``, register it as a view; returns the written table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out


def merge_new_positions(incoming: DataFrame, clean_path: str,
                        position: Sequence[str] = ("topic", "partition", "offset")) -> int:
    """Append to the clean table at ``clean_path`` only records whose position
    it does not hold yet, each once. Rerunning with the same or overlapping
    input appends nothing. Returns the number of rows appended."""
    spark = incoming.sparkSession
    fresh = incoming.dropDuplicates(list(position))
    try:
        existing = spark.read.parquet(clean_path).select(*position)
        fresh = fresh.join(existing, list(position), "left_anti")
    except Exception as exc:  # first load: nothing to compare with
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    fresh = fresh.cache()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(clean_path)
        return n
    finally:
        fresh.unpersist()


def keyed_messages(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value)`` as UTF-8 bytes, the wire form of a keyed topic."""
    return df.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))
