"""Jobs over the price and quote topics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions.json import string_member, number_member, with_members
from logtable.functions.text import price_message
from logtable.operators import changelog as cl
from logtable.operators.as_of import in_force
from logtable.operators.prices import hourly_bars, price_quantiles, with_tick_price
from logtable.plans.alert_jobs import order_rows
from logtable.session import configure, fresh_dir
from logtable.sinks.tables import save_table
from logtable.sources.records import read_table, record_text

PRICE_TOPIC = "price_ticks"
QUOTE_TOPIC = "quote_feed"
DEFAULT_MD_SYMBOL = "DefaultMDSymbol"
# The audit cut used by the snapshot jobs.
AUDIT_CUT = datetime(2026, 11, 5, 0, 0, 0, tzinfo=timezone.utc)


def _ticks(spark: SparkSession, base: str, table: str = PRICE_TOPIC) -> DataFrame:
    """The topic's records."""
    configure(spark)
    return read_table(spark, base, table)


def _price_texts(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "timestamp", record_text("key").alias("symbol"),
                     record_text("value").alias("value"))


def _price_keyed(df: DataFrame) -> DataFrame:
    """Symbol as text, value as bytes until one record per symbol is left."""
    return df.select("partition", "offset", "timestamp", record_text("key").alias("symbol"), "value")


def _price_table(records: DataFrame) -> DataFrame:
    t = cl.upsert_table(records, key="symbol")
    return t.select("symbol", record_text("value").alias("value"), "partition", "offset")


def latest_price_table(spark: SparkSession, base: str) -> DataFrame:
    """Latest price message per symbol; tombstones delete the symbol."""
    return _price_table(_price_keyed(_ticks(spark, base)))


def price_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The price table's updates record by record, deletes as null values."""
    t = _price_keyed(_ticks(spark, base)).drop("timestamp")
    out = cl.table_to_changelog(t, key="symbol")
    return out.select("symbol", record_text("value").alias("value"), "partition", "offset")


def price_tick_messages(spark: SparkSession, base: str) -> DataFrame:
    """Outbound ``{"symbol": ..., "price": ...}`` messages with prices rounded to cents."""
    t = _price_texts(_ticks(spark, base)).where(F.col("symbol").isNotNull() & F.col("value").isNotNull())
    p = with_tick_price(t.drop("timestamp")).where(F.col("price").isNotNull())
    return p.select("partition", "offset", "symbol",
                    price_message(F.col("symbol"), F.col("price")).alias("message")).distinct()


def price_table_as_of(spark: SparkSession, base: str, cut: datetime = AUDIT_CUT) -> DataFrame:
    """The latest-price table as it stood at create time ``cut``."""
    return _price_table(cl.as_of(_price_keyed(_ticks(spark, base)), F.lit(cut)))


def price_snapshot_diff(spark: SparkSession, base: str, cut: datetime = AUDIT_CUT) -> DataFrame:
    """Symbols inserted, updated or deleted between the table at ``cut`` and the final table.

    Both tables come from one aggregate per symbol: the latest record overall
    and the latest record created at or before ``cut``. One scan, one shuffle,
    no join between the two snapshots.
    """
    t = _price_keyed(_ticks(spark, base)).where(F.col("symbol").isNotNull())
    rec = F.struct("offset", "partition", "value")
    both = t.groupBy("symbol").agg(F.max(rec).alias("_after"),
                                   F.max(F.when(F.col("timestamp") <= F.lit(cut), rec)).alias("_before"))
    old = record_text(F.col("_before.value"))
    new = record_text(F.col("_after.value"))
    d = both.select("symbol", old.alias("old_value"), new.alias("new_value"))
    change = (F.when(F.col("old_value").isNull(), "insert")
              .when(F.col("new_value").isNull(), "delete")
              .when(F.col("old_value") != F.col("new_value"), "update"))
    out = d.where(F.col("old_value").isNotNull() | F.col("new_value").isNotNull())
    return out.select("symbol", change.alias("change"), "old_value", "new_value").where(F.col("change").isNotNull())


def _priced_ticks(spark: SparkSession, base: str) -> DataFrame:
    t = _price_texts(_ticks(spark, base)).where(F.col("symbol").isNotNull() & F.col("value").isNotNull())
    p = with_tick_price(t).where(F.col("price").isNotNull())
    return p.select("partition", "offset", "timestamp", "symbol", "price").distinct()


def price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: exact priced-tick count, approximate median and 99th percentile."""
    return price_quantiles(_priced_ticks(spark, base))


def price_bars_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly OHLC bars and tick counts per symbol by create time."""
    return hourly_bars(_priced_ticks(spark, base))


def price_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Ticks whose payload symbol differs from the record key."""
    t = _price_texts(_ticks(spark, base)).where(F.col("symbol").isNotNull() & F.col("value").isNotNull())
    j = with_members(t.drop("timestamp"), "value", ["symbol"], prefix="m_")
    vs = string_member(F.col("m_symbol"), F.col("m_symbol_kind"))
    out = j.select("partition", "offset", F.col("symbol").alias("key_symbol"), vs.alias("value_symbol"))
    return out.where(F.col("value_symbol").isNotNull() & (F.col("value_symbol") != F.col("key_symbol"))).distinct()


def quote_symbol_tagging(spark: SparkSession, base: str, default: str = DEFAULT_MD_SYMBOL) -> DataFrame:
    """Every quote labelled with its ``mdsymbol`` string member, or the default."""
    q = _ticks(spark, base, QUOTE_TOPIC).select("partition", "offset", record_text("value").alias("value"))
    j = with_members(q, "value", ["mdsymbol"], prefix="q_")
    tag = F.coalesce(string_member(F.col("q_mdsymbol"), F.col("q_mdsymbol_kind")), F.lit(default))
    return j.select("partition", "offset", tag.alias("mdsymbol")).distinct()


def latest_quote_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Newest quoted price per payload symbol tag, by (timestamp, partition, offset)."""
    q = _ticks(spark, base, QUOTE_TOPIC).where(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", record_text("value").alias("value"))
    j = with_members(q, "value", ["mdsymbol", "price"], prefix="q_")
    j = j.select("partition", "offset", "timestamp",
                 string_member(F.col("q_mdsymbol"), F.col("q_mdsymbol_kind")).alias("mdsymbol"),
                 number_member(F.col("q_price"), F.col("q_price_kind")).alias("price"))
    j = j.where(F.col("mdsymbol").isNotNull() & F.col("price").isNotNull())
    latest = cl.latest_by(j, ["mdsymbol"], ("timestamp", "partition", "offset"), ["price"])
    return latest.select("mdsymbol", "price", "partition", "offset")


def order_market_price(spark: SparkSession, base: str) -> DataFrame:
    """Every order of the envelope feed with the price in force when it was created.

    The price is that of the newest tick of exactly the order's symbol whose
    create time is not after the order's; both are null if there is none.
    """
    folder = fresh_dir(spark, "order-market-price")
    ticks = with_tick_price(_price_texts(_ticks(spark, base)).where("symbol is not null and value is not null"))
    ticks = ticks.where("price is not null").select("symbol", "timestamp", "partition", "offset", "price", F.col("timestamp").alias("priced_at"))
    found = in_force(save_table(order_rows(spark, base), f"{folder}/orders"), save_table(ticks, f"{folder}/ticks"), "symbol", ["price", "priced_at"])
    return found.select("partition", "offset", "order_id", "symbol", "qty", "price", "priced_at")
