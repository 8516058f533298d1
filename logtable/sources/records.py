"""Keyed records as a broker hands them over.

A topic capture has the columns of Spark's Kafka source: topic, partition,
offset, timestamp, timestamp_type, key and value, with key and value as bytes.
A record is named by (topic, partition, offset); a capture may hold the same
record more than once, and such copies are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])



def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_capture(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic capture with the declared record schema.

    ``fmt`` is ``parquet`` or ``json`` for files, or ``kafka`` for a live
    cluster (then ``options`` carry ``kafka.bootstrap.servers`` and
    ``subscribe``). Nothing is filtered or deduplicated.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})}
        reader = spark.read.format("kafka")
        for k, v in opts.items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())
    reader = spark.read.schema(RECORD_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Spark's Kafka source columns in the record schema's names and order."""
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def record_text(col: Column | str) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_records(df: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Replace key and value bytes by their text (``key``, ``value``).

    With ``keep_bytes`` the raw bytes stay as ``key_bytes`` and ``value_bytes``.
    """
    cols = [c for c in df.columns if c not in ("key", "value")]
    out = [F.col(c) for c in cols] + [record_text("key").alias("key"), record_text("value").alias("value")]
    if keep_bytes:
        out += [F.col("key").alias("key_bytes"), F.col("value").alias("value_bytes")]
    return df.select(*out)
