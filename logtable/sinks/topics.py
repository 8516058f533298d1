"""Publishing records to topics: a Kafka cluster or a folder per topic.

Kafka needs Spark's Kafka connector on the classpath; the folder transport
writes Parquet partitioned by topic and serves wherever no broker is at hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.operators.changelog import latest_by
from logtable.sinks import files

PER_FOLDER = 200  # markers of published batches


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None,
            mode: str = "append") -> None:
    """Write ``(topic, key, value)`` rows to the topic each names.

    ``fmt="kafka"`` sends to a cluster (``options`` carry
    ``kafka.bootstrap.servers``); otherwise rows land under ``target`` as
    ``topic=<name>/`` folders.
    """
    if fmt == "kafka":
        w = df.select("topic", F.col("key").cast("binary").alias("key"),
                      F.col("value").cast("binary").alias("value")).write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    df.write.mode(mode).partitionBy("topic").format(fmt).save(target)


def publish_batch(rows: DataFrame, topic: str, batch_id: int, order: Sequence[str] = ("offset", "partition")) -> bool:
    """Add one micro-batch of keyed rows to a topic folder, each key's rows by
    ``order``; without order columns, rows of any form as they come.

    A marker written last makes the batch part of the topic, so consumers never
    see half of one, and a batch that is replayed after a failure is skipped (the
    answer is then False). Batches of a topic come from one writer and count up.
    """
    spark, root = rows.sparkSession, topic.rstrip("/")
    markers = f"{root}/published/{batch_id // PER_FOLDER:09d}"
    if any(name.startswith(f"{batch_id:012d}-") for name in files.names(spark, markers)):
        return False
    name = f"{batch_id:012d}-{uuid.uuid4().hex}"
    placed = (rows.repartition("key").sortWithinPartitions(*order) if order else rows).select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.monotonically_increasing_id().alias("position"), *[c for c in rows.columns if c not in order])
    placed.write.parquet(f"{root}/batches/{name}")
    files.write_text(spark, f"{markers}/{name}", "")
    return True


def read_published(spark: SparkSession, topic: str, after: int = -1) -> DataFrame:
    """The records of all published batches beyond ``after``. A key's records
    stand in the order of (batch_id, position)."""
    root, batches = topic.rstrip("/"), {}
    for folder in files.names(spark, f"{root}/published"):
        if int(folder) >= after // PER_FOLDER:
            for name in files.names(spark, f"{root}/published/{folder}"):
                if int(name.split("-")[0]) > after:
                    batches.setdefault(name.split("-")[0], name)
    if not batches:
        raise FileNotFoundError(f"nothing published beyond batch {after} at {topic}")
    return spark.read.parquet(*[f"{root}/batches/{name}" for name in batches.values()])


def last_published(records: DataFrame) -> DataFrame:
    """What a consumer holds after reading a topic to its end: the last value of every key, null if that was a delete."""
    return latest_by(records, ["key"], ("batch_id", "position"), ["value"]).select("key", "value")


def publish_with_receipts(df: DataFrame, target: str, id_col: str = "msg_id") -> DataFrame:
    """Publish ``(id, topic, key, value)`` rows to topic folders under ``target``
    and return one receipt per record as read back from the sink: id, topic,
    ``status`` ``delivered`` and the file that holds it. A record missing from
    the sink has no receipt, so comparing ids finds undelivered records."""
    spark = df.sparkSession
    publish(df.select(id_col, "topic", "key", "value"), target)
    back = spark.read.parquet(target)
    return back.select(id_col, "topic", F.lit("delivered").alias("status"),
                       F.input_file_name().alias("location"))
