"""Jobs that publish caller-supplied map records and report on delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions.text import sorted_map_json
from logtable.session import configure, fresh_dir
from logtable.sinks.audit import publish_with_audit
from logtable.sinks.topics import publish, publish_with_receipts
from logtable.sources.records import read_table

MAP_MESSAGES = "map_messages"


def map_payloads(messages: DataFrame) -> DataFrame:
    """Each map record with its map encoded as sorted, compact JSON text."""
    return messages.select("msg_id", "topic", "key", sorted_map_json(F.col("value")).alias("payload"))


def map_message_publish(spark: SparkSession, base: str) -> DataFrame:
    """Map records with their JSON payloads, ready for the topic each names."""
    configure(spark)
    return map_payloads(read_table(spark, base, MAP_MESSAGES))


def run_map_publish(spark: SparkSession, base: str, target: str, audit_path: str,
                    fmt: str = "parquet", options: dict[str, str] | None = None,
                    batch_id: int = 0) -> DataFrame:
    """Publish every map record to its topic and append the delivery audit."""
    payloads = map_message_publish(spark, base)
    out = payloads.select("topic", "key", F.col("payload").alias("value"), "msg_id")
    return publish_with_audit(spark, out, lambda d: publish(d, target, fmt, options), audit_path, batch_id)


def publish_audit(spark: SparkSession, base: str) -> DataFrame:
    """Publish all map records to topic folders under the work root and report per topic."""
    run = fresh_dir(spark, "map-publish")
    audit = run_map_publish(spark, base, f"{run}/topics", f"{run}/audit")
    return audit.select("topic", "records", "status")


def broker_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every map record to its topic and return a receipt per record.

    Receipts are read back from what the sink holds; here the sink is a
    folder per topic under the work root (Kafka needs its connector).
    """
    run = fresh_dir(spark, "broker-publish")
    out = map_message_publish(spark, base).select("msg_id", "topic", "key", F.col("payload").alias("value"))
    return publish_with_receipts(out, f"{run}/topics")
