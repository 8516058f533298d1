"""Runnable jobs: compute a named result and write it where the job says.

Each ``run_*`` takes the input folder and explicit output paths. Outputs go
to new folders (tables are registered under a name as well); topics are
folders of ``(key, value)`` bytes, or Kafka through
:func:`logtable.sinks.topics.publish`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.plans import (alert_jobs, audit_jobs, changelog_jobs, message_jobs, price_jobs,
                            state_jobs, watch_jobs)
from logtable.sinks.tables import keyed_messages, merge_new_positions, save_table
from logtable.sources.records import read_table, record_text


def run_tolerant_listener(spark: SparkSession, base: str, accepted: str, rejected: str) -> None:
    """Accepted rows to one table; rejected records, with raw bytes and an
    error text, to a quarantine table. Bad records never stop the job."""
    rows = changelog_jobs.tolerant_json_listener(spark, base)
    save_table(rows.where(F.col("status") == "ok").drop("status"), accepted)
    save_table(changelog_jobs.listener_rejects(spark, base), rejected)


def run_handler_dispatch(spark: SparkSession, base: str, handler: Callable[[int, int, str], None],
                         receipts: str, max_concurrency: int = 4) -> DataFrame:
    """Hand every message to ``handler`` on the executors; receipts to a table."""
    r = message_jobs.message_handler_dispatch(spark, base, handler, max_concurrency)
    return save_table(r, receipts)


def run_enrichment(spark: SparkSession, base: str, enriched: str, quarantine: str | None = None) -> None:
    """Route messages to the first matching enricher. Without ``quarantine``
    an unmatched message fails the job; with it, unmatched messages go there."""
    if quarantine is None:
        save_table(message_jobs.first_match_enrichment(spark, base, on_unmatched="fail"), enriched)
        return
    save_table(message_jobs.first_match_enrichment(spark, base), enriched)
    save_table(message_jobs.unmatched_messages(spark, base), quarantine)


def run_envelope_split(spark: SparkSession, base: str, alerts: str, orders: str) -> None:
    """Alert and order members of the envelope feed, each to its own table."""
    save_table(alert_jobs.alert_envelope_load(spark, base), alerts, name="alerts")
    save_table(alert_jobs.envelope_orders(spark, base), orders, name="orders")


def run_notifications(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Notifications written to one folder per destination type."""
    return save_table(alert_jobs.alert_notifications(spark, base), out, partition_by=["destination_type"])


def run_person_state(spark: SparkSession, base: str, table: str, name: str = "person_attributes") -> DataFrame:
    """Two-level person state kept as a named table."""
    return save_table(state_jobs.person_attribute_store(spark, base), table, name=name)


def run_nested_export(spark: SparkSession, base: str, topic: str) -> None:
    """One message per group, keyed by outer key, payload as bytes."""
    save_table(keyed_messages(state_jobs.nested_map_export(spark, base), "outer_key", "payload"), topic)


def run_latest_price_table(spark: SparkSession, base: str, table: str, name: str = "latest_prices") -> DataFrame:
    """The latest-price table under a name."""
    return save_table(price_jobs.latest_price_table(spark, base), table, name=name)


def run_price_messages(spark: SparkSession, base: str, topic: str) -> None:
    """Outbound tick messages keyed by symbol."""
    save_table(keyed_messages(price_jobs.price_tick_messages(spark, base), "symbol", "message"), topic)


def run_price_changelog(spark: SparkSession, base: str, topic: str) -> None:
    """The price change stream keyed by symbol, deletes as null values."""
    save_table(keyed_messages(price_jobs.price_changelog(spark, base), "symbol", "value"), topic)


def run_table_to_changelog(spark: SparkSession, base: str, topic: str) -> None:
    """The entity change stream keyed by key, deletes as null values."""
    save_table(keyed_messages(changelog_jobs.table_to_changelog(spark, base), "key", "value"), topic)


def run_compaction(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The compacted topic as a new data set."""
    return save_table(changelog_jobs.changelog_compaction(spark, base), out)


def run_record_dedup(spark: SparkSession, records: DataFrame, clean: str) -> int:
    """Merge captured records into the clean table by position; reruns add nothing."""
    return merge_new_positions(records, clean)


def run_peek_relay(spark: SparkSession, base: str, relay: str, trace: str) -> None:
    """Relay every record's bytes unchanged and log one trace line per record."""
    r = read_table(spark, base, "change_records")
    save_table(r.select("partition", "offset", "key", "value"), relay)
    save_table(changelog_jobs.peek_relay(spark, base), trace)


def run_quarantine(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Bad payloads of the JSON topics with their raw bytes."""
    q = audit_jobs.bad_payload_quarantine(spark, base)
    raw = audit_jobs.all_records(spark, base, audit_jobs.JSON_TOPICS).select(
        "topic", "partition", "offset", F.col("value").alias("raw_value")).distinct()
    return save_table(q.join(raw, ["topic", "partition", "offset"]), out)


def run_market_enrichment(spark: SparkSession, base: str, table: str, topic: str,
                          name: str = "subscriber_market_data") -> DataFrame:
    """Latest enriched row per subscriber under a name, and published keyed by subscriber."""
    t = save_table(watch_jobs.market_data_enrichment(spark, base), table, name=name)
    msgs = t.select("subscriber", F.to_json(F.struct("symbol", "payload", "provider_hit")).alias("value"))
    save_table(keyed_messages(msgs, "subscriber", "value"), topic)
    return t


def run_topic_ingest(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The change topic as text records, nothing dropped."""
    r = read_table(spark, base, "change_records")
    return save_table(r.select("partition", "offset", "timestamp", record_text("key").alias("key"),
                               record_text("value").alias("value")), table)
