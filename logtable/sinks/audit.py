"""Delivery reports for publishing runs, one row per batch and topic."""

from __future__ import annotations

import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "batch_id bigint, topic string, records bigint, status string, error string"


def publish_with_audit(spark: SparkSession, df: DataFrame, send: Callable[[DataFrame], None],
                       audit_path: str, batch_id: int = 0) -> DataFrame:
    """Run ``send(df)`` and append one audit row per topic to ``audit_path``.

    On success every topic is ``ok`` with its record count; on failure every
    topic of the batch is recorded as ``failed`` with the error text, and the
    error is raised again after recording.
    """
    counts = df.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    try:
        send(df)
    except Exception as exc:
        err = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        failed = counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "records",
                               F.lit("failed").alias("status"), F.lit(err).alias("error"))
        failed.write.mode("append").parquet(audit_path)
        raise
    ok = counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "records",
                       F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"))
    ok.write.mode("append").parquet(audit_path)
    return spark.read.parquet(audit_path).where(F.col("batch_id") == batch_id)
