"""Ordered rule enrichment and text filters.

An enricher is a name, a predicate column and a result column. Only the first
enricher whose predicate holds applies; the whole list becomes one CASE
expression, so matching stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.functions.text import contains_any_lower, contains_token

NO_ENRICHER = "No enricher found for the message"


@dataclass(frozen=True)
class Enricher:
    name: str
    test: Column
    result: Column


def default_enrichers(message: str = "message") -> list[Enricher]:
    """Order first, then payment: each holds when the text contains its upper-case token."""
    m = F.col(message)
    return [
        Enricher("order", contains_token(m, "ORDER"), F.lit("Enriched Order Message")),
        Enricher("payment", contains_token(m, "PAYMENT"), F.lit("Enriched Payment Message")),
    ]


# Keywords of the order-acknowledgement test, matched in lower case.
ORDER_KEYWORDS = ("order", "purchase", "transaction")


def _chain(enrichers: Sequence[Enricher], pick) -> Column:
    out = None
    for e in enrichers:
        test = F.coalesce(e.test, F.lit(False))
        out = F.when(test, pick(e)) if out is None else out.when(test, pick(e))
    return out


def first_match(df: DataFrame, enrichers: Sequence[Enricher], on_unmatched: str = "fail") -> DataFrame:
    """Apply the first enricher whose test holds: adds ``enricher`` and ``enriched``.

    ``on_unmatched``: ``fail`` raises ``No enricher found for the message`` when
    a row matches none (the error fires when ``enriched`` is computed);
    ``drop`` leaves such rows out (route them with :func:`unmatched`);
    ``keep`` keeps them with null columns.
    """
    name = _chain(enrichers, lambda e: F.lit(e.name))
    result = _chain(enrichers, lambda e: e.result)
    if on_unmatched == "fail":
        result = result.otherwise(F.raise_error(F.lit(NO_ENRICHER)))
    out = df.withColumn("enricher", name).withColumn("enriched", result)
    if on_unmatched == "drop":
        out = out.where(F.col("enricher").isNotNull())
    return out


def unmatched(df: DataFrame, enrichers: Sequence[Enricher]) -> DataFrame:
    """The rows no enricher accepts, with the error text, for a quarantine table."""
    any_test = F.lit(False)
    for e in enrichers:
        any_test = any_test | F.coalesce(e.test, F.lit(False))
    return df.where(~any_test).withColumn("error", F.lit(NO_ENRICHER))


def keyword_filter(df: DataFrame, message: str = "message",
                   keywords: Sequence[str] = ORDER_KEYWORDS) -> DataFrame:
    """Rows whose lower-cased text contains any keyword."""
    return df.where(F.coalesce(contains_any_lower(message, keywords), F.lit(False)))


def contains_filter(df: DataFrame, token: str, message: str = "message") -> DataFrame:
    """Rows whose text contains ``token`` case-sensitively."""
    return df.where(F.coalesce(contains_token(message, token), F.lit(False)))
