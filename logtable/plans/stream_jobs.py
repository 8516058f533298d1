"""Captured tables replayed through the streaming jobs, with a stop and a restart.

A rehearsal of a streaming job on real records: the table is cut into ranges of
offsets (or seq, or id), which land in an inbox one after the other. The first
half is processed in several micro-batches, the query stops, the rest lands, and
the query goes on from its checkpoint. The result is what the sink holds then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.plans.watch_jobs import recorded_answers
from logtable.session import configure, fresh_dir
from logtable.sinks.topics import last_published, read_published
from logtable.sources.records import read_table
from logtable.streaming import jobs
from logtable.streaming.sources import read_topic_stream

CHUNKS = 6
FIRST_WAVE = 3
# Fewer rows than this are not worth a file, and a task, of their own.
FILE_ROWS = 10_000


def _chunks(df: DataFrame, order_col: str) -> tuple[list[DataFrame], int]:
    """Ranges of ``order_col``, and as many files for each as keep all task slots busy in its micro-batch."""
    low, high, rows = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    width = ((high or 0) - (low or 0)) // CHUNKS + 1
    bounds = [(low or 0) + k * width for k in range(CHUNKS + 1)]
    order = F.col(order_col)  # plain ranges, so that the scan skips row groups outside
    files = max(1, df.rdd.getNumPartitions() // CHUNKS, min(_slots(df.sparkSession), rows // (CHUNKS * FILE_ROWS)))
    return [df.where((order >= a) & (order < b)) for a, b in zip(bounds, bounds[1:])], files


def _slots(spark: SparkSession) -> int:
    """State partitions for these runs: one per task slot."""
    return spark.sparkContext.defaultParallelism


def _two_waves(spark: SparkSession, tables: Sequence[str], base: str, order_col: str, name: str, start: Callable) -> str:
    """Land the first wave, run, stop, land the rest, restart; returns the run folder.

    ``start`` gets a stream for each of ``tables``, the run folder and the checkpoint.
    """
    configure(spark)
    run = fresh_dir(spark, name)
    captured = [read_table(spark, base, table) for table in tables]
    chunks, spread = zip(*[_chunks(df, order_col) for df in captured])  # a micro-batch takes one chunk
    for wave in (slice(FIRST_WAVE), slice(FIRST_WAVE, None)):
        for table, parts, files in zip(tables, chunks, spread):
            for part in parts[wave]:
                part.repartition(files).write.mode("append").parquet(f"{run}/inbox/{table}")
        streams = [read_topic_stream(spark, f"{run}/inbox/{table}", schema=df.schema, max_files_per_trigger=files)
                   for table, df, files in zip(tables, captured, spread)]
        query = start(*streams, run, f"{run}/checkpoint")
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return run


def changelog_table_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _two_waves(spark, ["change_records"], base, "offset", "changelog-table",
                     lambda s, r, c: jobs.start_upsert_table(s, f"{r}/table", c, state_partitions=_slots(spark)))
    return jobs.read_upsert_table(spark, f"{run}/table")


def materialized_latest_table(spark: SparkSession, base: str) -> DataFrame:
    """The change table under the name ``entity_latest``, which shows each batch as soon as it is stored."""
    _two_waves(spark, ["change_records"], base, "offset", "materialized",
               lambda s, r, c: jobs.start_upsert_table(s, f"{r}/table", c, name="entity_latest", state_partitions=_slots(spark)))
    return spark.table("entity_latest").select("key", "value", "partition", "offset")


def latest_price_table_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _two_waves(spark, ["price_ticks"], base, "offset", "latest-price",
                     lambda s, r, c: jobs.start_upsert_table(s, f"{r}/table", c, key="symbol",
                                                             state_partitions=_slots(spark)))
    return jobs.read_upsert_table(spark, f"{run}/table", key="symbol")


def rekey_lookup_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    d = read_table(spark, base, "lookup_entries")
    run = _two_waves(spark, ["change_records"], base, "offset", "rekey-lookup",
                     lambda s, r, c: jobs.start_rekey_lookup(s, d, "fieldName", f"{r}/table", c,
                                                             state_partitions=_slots(spark)))
    return jobs.read_rekey_table(spark, f"{run}/table")


def peek_relay_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _two_waves(spark, ["change_records"], base, "offset", "relay",
                     lambda s, r, c: jobs.start_relay(s, f"{r}/topic", c))
    return spark.read.parquet(f"{run}/topic").select("partition", "offset", "record_key", "record_value")


def keyed_sink_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Key and value bytes of every record as read back from the topic they were written to."""
    run = _two_waves(spark, ["change_records"], base, "offset", "keyed-sink", lambda s, r, c: jobs.start_keyed_sink(s, f"{r}/topic", c))
    return read_published(spark, f"{run}/topic").select(F.col("key").alias("record_key"), F.col("value").alias("record_value"))


def table_publish_stream(spark: SparkSession, base: str) -> DataFrame:
    """What a consumer holds after reading the change table's topic to its end."""
    run = _two_waves(spark, ["change_records"], base, "offset", "table-publish",
                     lambda s, r, c: jobs.start_table_publishing(s, f"{r}/table", f"{r}/topic", c, state_partitions=_slots(spark)))
    return last_published(read_published(spark, f"{run}/topic"))


def watchlist_prices_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's watched symbol with its current price message, fed by both topics."""
    run = _two_waves(spark, ["watch_updates", "price_ticks"], base, "offset", "watchlist-prices",
                     lambda w, p, r, c: jobs.start_watchlist_prices(w, p, f"{r}/table", c, state_partitions=_slots(spark)))
    return jobs.read_watchlist_prices(spark, f"{run}/table")


def external_market_lookup_stream(spark: SparkSession, base: str) -> DataFrame:
    """The external lookup as a stream, with recorded answers in place of the service."""
    service = recorded_answers(spark, base)
    run = _two_waves(spark, ["watch_updates"], base, "offset", "external-lookup",
                     lambda s, r, c: jobs.start_external_enrichment(s, service, f"{r}/table", f"{r}/topic", c, state_partitions=_slots(spark)))
    return jobs.read_market_table(spark, f"{run}/table").select("subscriber", "symbol", "payload")


def person_attribute_store_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _two_waves(spark, ["person_updates"], base, "seq", "person-state",
                     lambda s, r, c: jobs.start_person_state(s, f"{r}/table", c, state_partitions=_slots(spark)))
    return jobs.read_person_state(spark, f"{run}/table")


def alert_rule_match_stream(spark: SparkSession, base: str) -> DataFrame:
    conditions = read_table(spark, base, "alert_conditions")
    run = _two_waves(spark, ["tag_messages"], base, "message_id", "rule-matches",
                     lambda s, r, c: jobs.start_rule_matches(s, conditions, f"{r}/matches", c))
    return read_published(spark, f"{run}/matches").select("message_id", "pref_id")


def market_data_enrichment_stream(spark: SparkSession, base: str) -> DataFrame:
    m = read_table(spark, base, "market_data")
    run = _two_waves(spark, ["watch_updates"], base, "offset", "market-enrichment",
                     lambda s, r, c: jobs.start_market_enrichment(s, m, f"{r}/table", f"{r}/topic", c,
                                                                   state_partitions=_slots(spark)))
    return jobs.read_market_table(spark, f"{run}/table")


def price_bars_watermark_stream(spark: SparkSession, base: str) -> DataFrame:
    run = _two_waves(spark, ["price_ticks"], base, "offset", "price-bars",
                     lambda s, r, c: jobs.start_price_bars(s, f"{r}/bars", c, state_partitions=_slots(spark)))
    return spark.read.parquet(f"{run}/bars")
