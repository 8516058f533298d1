"""Jobs over operational text messages: filters, rule enrichment and handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.operators import enrich
from logtable.session import configure
from logtable.sinks.handlers import dispatch_to_handler
from logtable.sources.records import read_table, record_text

MESSAGE_TOPIC = "text_messages"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    r = read_table(spark, base, MESSAGE_TOPIC)
    return r.select("partition", "offset", record_text("value").alias("message"))


def contains_filter(spark: SparkSession, base: str, token: str = "ORDER") -> DataFrame:
    """Messages containing ``token`` (case-sensitive, no word boundaries)."""
    return enrich.contains_filter(_messages(spark, base), token).distinct()


def keyword_filter(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose lower-cased text contains order, purchase or transaction."""
    return enrich.keyword_filter(_messages(spark, base)).distinct()


def first_match_enrichment(spark: SparkSession, base: str, on_unmatched: str = "drop") -> DataFrame:
    """Messages routed to the first enricher that accepts them, replaced by its output.

    ``on_unmatched="fail"`` fails the job on the first message no enricher
    accepts; the default leaves those to :func:`unmatched_messages`.
    """
    m = _messages(spark, base)
    out = enrich.first_match(m, enrich.default_enrichers(), on_unmatched=on_unmatched)
    return out.select("partition", "offset", "enricher", "enriched").distinct()


def unmatched_messages(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: messages no enricher accepts, null messages included."""
    out = enrich.unmatched(_messages(spark, base), enrich.default_enrichers())
    return out.select("partition", "offset", "message", "error").distinct()


def _record_receipt(partition: int, offset: int, message: str) -> None:
    """Default handler: accepts every message (a real handler acts on it)."""
    return None


def message_handler_dispatch(spark: SparkSession, base: str,
                             handler: Callable[[int, int, str], None] = _record_receipt,
                             max_concurrency: int = 4) -> DataFrame:
    """Hand every distinct message with a value to ``handler`` on the executors;
    one receipt (partition, offset, message) per handled message."""
    m = _messages(spark, base).where(F.col("message").isNotNull()).distinct()
    return dispatch_to_handler(m, handler, max_concurrency=max_concurrency)
