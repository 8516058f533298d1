"""Jobs over the watch table: subscriber to symbol, enriched with market data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.operators import changelog as cl
from logtable.operators.lookup import provider_lookup
from logtable.session import configure, fresh_dir
from logtable.sinks.handlers import call_provider
from logtable.sinks.tables import save_table
from logtable.sources.records import read_table, record_text

WATCH_TOPIC = "watch_updates"
MARKET_DATA = "market_data"


def watch_records(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    r = read_table(spark, base, WATCH_TOPIC)
    return r.select("partition", "offset", record_text("key").alias("subscriber"),
                    record_text("value").alias("symbol"))


def watch_table(records: DataFrame) -> DataFrame:
    """Latest watched symbol per subscriber; a tombstone removes the subscriber.

    ``symbol`` may still be bytes (decoded after the aggregate) or text.
    """
    t = cl.upsert_table(records, key="subscriber", value="symbol")
    if dict(t.dtypes)["symbol"] == "binary":
        t = t.withColumn("symbol", record_text("symbol"))
    return t


def enrich_latest(watch: DataFrame, market: DataFrame) -> DataFrame:
    """Per subscriber, the latest symbol with the provider's answer for it."""
    t = watch_table(watch)
    out = provider_lookup(t, market, "symbol")
    return out.select("subscriber", "symbol", "payload", "provider_hit")


def _watch_keyed(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    r = read_table(spark, base, WATCH_TOPIC)
    return r.select("partition", "offset", record_text("key").alias("subscriber"), F.col("value").alias("symbol"))


def market_data_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Per subscriber: latest watched symbol, provider payload and whether the provider knows it."""
    return enrich_latest(_watch_keyed(spark, base), read_table(spark, base, MARKET_DATA))


def async_lookup_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every watch update with a value, asked of the provider by its symbol; tombstones make no call."""
    w = watch_records(spark, base).where(F.col("subscriber").isNotNull() & F.col("symbol").isNotNull()).distinct()
    out = provider_lookup(w, read_table(spark, base, MARKET_DATA), "symbol")
    return out.select("partition", "offset", "subscriber", "symbol", "payload", "provider_hit")


def watch_subscribers_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Current subscribers per watched symbol, and whether the provider knows the symbol."""
    t = watch_table(_watch_keyed(spark, base))
    counts = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("subscribers"))
    known = read_table(spark, base, MARKET_DATA).select(F.col("symbol").alias("_s")).distinct() \
        .withColumn("_k", F.lit(True))
    j = counts.join(known, counts["symbol"] == F.col("_s"), "left")
    return j.select("symbol", "subscribers", F.coalesce(F.col("_k"), F.lit(False)).alias("known"))


class RecordedAnswers:
    """A client that answers from recorded payloads, as the service did when they were taken."""

    def __init__(self, payloads: dict[str, str | None]):
        self.payloads = payloads

    def __call__(self, symbol: str) -> tuple[str | None, bool]:
        return self.payloads.get(symbol), symbol in self.payloads


def recorded_answers(spark: SparkSession, base: str, most: int = 100_000) -> Callable[[], RecordedAnswers]:
    """Opens clients that answer from the provider table, to rehearse a job without its service.

    The table travels to every task, so one of more than ``most`` symbols is refused.
    """
    rows = read_table(spark, base, MARKET_DATA).select("symbol", "payload").limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"{MARKET_DATA} has more than {most} symbols")
    payloads = {r["symbol"]: r["payload"] for r in rows}
    return lambda: RecordedAnswers(payloads)


def external_market_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The watch table enriched by an external service, answers stored as a table;
    recorded answers stand in for the service."""
    found = external_lookup(watch_records(spark, base), recorded_answers(spark, base), timeout_s=10.0)
    return save_table(found, fresh_dir(spark, "external-lookup"))


def external_lookup(watch: DataFrame, provider_factory: Callable[[], Callable[[str], object]],
                    max_concurrency: int = 8, timeout_s: float = 30.0) -> DataFrame:
    """Enrich the current watch table by calling an external market-data service.

    The service is asked once for each symbol that anyone watches now; calls run
    concurrently inside each task with a timeout, and every subscriber gets the
    answer for its symbol as ``payload`` and ``provider_hit``.
    """
    t = watch_table(watch).select("subscriber", "symbol")
    answers = call_provider(t.select("symbol").distinct(), provider_factory, "symbol",
                            "symbol string, payload string, provider_hit boolean",
                            max_concurrency=max_concurrency, timeout_s=timeout_s)
    return t.join(answers, "symbol").select("subscriber", "symbol", "payload", "provider_hit")
