"""Price ticks: parsing, outbound messages, bars and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.functions.json import decimal_value, string_member, with_members

# Rank accuracy of the approximate percentiles: the rank error is at most
# 1 / accuracy of a symbol's tick count.
QUANTILE_ACCURACY = 10_000


def hour_of(ts: Column | str) -> Column:
    """The timestamp truncated to its hour in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(t) / F.lit(3_600_000_000)) * F.lit(3600))


def with_tick_price(ticks: DataFrame, value: str = "value", out: str = "price",
                    symbol_out: str | None = None) -> DataFrame:
    """Add ``out``: member ``price`` of a strict JSON object value, when it is a
    JSON number or a string holding a decimal number, as a finite double.

    With ``symbol_out``, also add the payload's ``symbol`` member when it is a
    JSON string.
    """
    members = ["price"] + (["symbol"] if symbol_out else [])
    j = with_members(ticks, value, members, prefix="_px_")
    j = j.withColumn(out, decimal_value(F.col("_px_price"), F.col("_px_price_kind")))
    if symbol_out:
        j = j.withColumn(symbol_out, string_member(F.col("_px_symbol"), F.col("_px_symbol_kind")))
    drop = ["_px_ok"] + [f"_px_{m}" for m in members] + [f"_px_{m}_kind" for m in members]
    return j.drop(*drop)


def hourly_bars(ticks: DataFrame, symbol: str = "symbol", price: str = "price",
                ts: str = "timestamp") -> DataFrame:
    """Open, high, low, close and tick count per symbol and UTC hour.

    Open and close are the first and last ticks by (timestamp, partition,
    offset); late ticks count in their own hour. ``ticks`` holds each tick once.
    """
    t = ticks.withColumn("hour", hour_of(ts))
    order = F.struct(F.col(ts), F.col("partition"), F.col("offset"), F.col(price).alias("p"))
    bars = t.groupBy(symbol, "hour").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"),
        F.max(price).alias("high"), F.min(price).alias("low"), F.count(F.lit(1)).alias("ticks"))
    return bars.select(symbol, "hour", F.col("_first.p").alias("open"), "high", "low",
                       F.col("_last.p").alias("close"), "ticks")


def price_quantiles(ticks: DataFrame, symbol: str = "symbol", price: str = "price",
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol: exact tick count and approximate median and 99th percentile.

    ``percentile_approx`` keeps a bounded sketch per symbol and merges the
    sketches of all tasks, so a hot symbol costs no more memory than any other.
    """
    q = ticks.groupBy(symbol).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx(price, [0.5, 0.99], accuracy).alias("_q"))
    return q.select(symbol, "ticks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
