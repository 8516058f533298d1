"""Health checks over topic captures: positions, copies, gaps, lateness,
volume, hot keys and payload validity."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtable.functions.json import is_complete, json_kind
from logtable.operators import sequences
from logtable.operators.prices import hour_of
from logtable.session import configure
from logtable.sources.records import read_table, record_text

RECORD_TOPICS = ("change_records", "price_ticks", "quote_feed", "watch_updates", "envelopes", "text_messages")
JSON_TOPICS = ("change_records", "price_ticks", "quote_feed", "envelopes")
TOP_KEYS = 20
HOT_SHARE = 0.01
# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% relative
# error, at most 16 KB per group; small groups are counted exactly.
DISTINCT_LG_K = 14
# Keys that the heavy-hitter sketch of a topic holds; its error is a few records in so many.
TRACKED_KEYS = 16_384


_CAPTURES_SQL = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", "timestamp", key, value FROM {t}' for t in RECORD_TOPICS)

# Reference SQL (DuckDB) over the captured topics registered as views.
TOPIC_PARTITION_SUMMARY_SQL = f"""
WITH r AS ({_CAPTURES_SQL}),
p AS (SELECT topic, "partition", "offset", count(*) AS n,
             bool_or(key IS NULL) AS nk, bool_or(value IS NULL) AS tomb
      FROM r GROUP BY topic, "partition", "offset")
SELECT topic, "partition", count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE tomb) AS tombstones, count(*) FILTER (WHERE nk) AS null_keys
FROM p GROUP BY topic, "partition"
"""

REDELIVERED_RECORDS_SQL = f"""
WITH r AS ({_CAPTURES_SQL})
SELECT topic, "partition", "offset", count(*) AS copies
FROM r GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = f"""
WITH r AS ({_CAPTURES_SQL}),
p AS (SELECT DISTINCT topic, "partition", "offset" FROM r),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

LATE_RECORDS_SQL = f"""
WITH r AS ({_CAPTURES_SQL}),
p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM r),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM p)
SELECT topic, "partition", "offset", "timestamp", epoch_us(m) - epoch_us("timestamp") AS lateness_us
FROM m WHERE "timestamp" < m
"""


def all_records(spark: SparkSession, base: str, tables=RECORD_TOPICS) -> DataFrame:
    """The union of the captured topics (each capture carries its topic name)."""
    configure(spark)
    frames = [read_table(spark, base, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def topic_partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per (topic, partition): records, copies, offset range, missing offsets,
    tombstones and unkeyed records."""
    r = all_records(spark, base).select("topic", "partition", "offset",
                                        F.col("key").isNull().alias("nk"), F.col("value").isNull().alias("tomb"))
    per_pos = r.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.max("nk").alias("nk"), F.max("tomb").alias("tomb"))
    s = per_pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.sum(F.col("tomb").cast("bigint")).alias("tombstones"),
        F.sum(F.col("nk").cast("bigint")).alias("null_keys"))
    return s.select("topic", "partition", "records", (F.col("_rows") - F.col("records")).alias("copies"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    "tombstones", "null_keys")


def _positions(spark: SparkSession, base: str) -> DataFrame:
    return all_records(spark, base).select("topic", "partition", "offset").distinct()


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of offsets missing inside each captured topic partition."""
    return sequences.offset_gaps(_positions(spark, base))


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Positions captured more than once, with how many rows each has."""
    r = all_records(spark, base).groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return r.where(F.col("copies") > 1)


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records created before a record that arrived earlier in the same partition."""
    r = all_records(spark, base).select("topic", "partition", "offset", "timestamp").distinct()
    return sequences.late_records(r)


def _keyed_counts(spark: SparkSession, base: str) -> DataFrame:
    r = all_records(spark, base).where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", record_text("key").alias("key")).distinct()
    return r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def key_activity_top(spark: SparkSession, base: str, k: int = TOP_KEYS) -> DataFrame:
    """The ``k`` busiest keys of each topic by distinct records; ties by key.

    ``row_number() <= k`` lets Spark keep only each task's top ``k`` per topic
    before the shuffle.
    """
    c = _keyed_counts(spark, base)
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("topic", "rank", "key", "records")


def hot_keys_approx(spark: SparkSession, base: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's records, which may report some down to 0.95 of it.

    One pass keeps two mergeable sketches per topic, whose size is fixed: the most
    frequent keys, and the number of distinct positions (within one percent).
    Only records of keys that the first sketch proposes are then counted, each
    position once, so the counts returned are exact. A key is proposed from half
    the share on, since the sketch also counts redelivered copies.
    """
    r = all_records(spark, base).where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", record_text("key").alias("key"))
    sketches = r.groupBy("topic").agg(
        F.expr(f"approx_top_k(key, {int(10 / share)}, {TRACKED_KEYS})").alias("_top"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("partition", "offset"), 16)).alias("_n"))
    proposed = sketches.select("topic", "_n", F.inline("_top")).where(F.col("count") >= F.lit(share / 2) * F.col("_n"))
    # A topic has few keys with half the share, so every task can hold them all, and no task gets all records of a hot key.
    proposed = F.broadcast(proposed.select("topic", F.col("item").alias("key"), "_n"))
    counted = sequences.count_positions(r.join(proposed, ["topic", "key"]), ["topic", "key", "_n"], "est_records")
    return counted.where(F.col("est_records") >= F.lit(0.95 * share) * F.col("_n")).select("topic", "key", "est_records")


def distinct_keys_approx(spark: SparkSession, base: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct key texts per topic and UTC hour.

    One mergeable HyperLogLog sketch per group, combined map-side, so the
    exchange carries sketches rather than keys.
    """
    r = all_records(spark, base).where(F.col("key").isNotNull())
    r = r.select("topic", hour_of("timestamp").alias("hour"), record_text("key").alias("key"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k))
    return r.groupBy("topic", "hour").agg(est.alias("approx_keys"))


def message_volume_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Records, deletes and distinct keys per topic and UTC hour of create time."""
    r = all_records(spark, base).select(
        "topic", "partition", "offset", hour_of("timestamp").alias("hour"),
        record_text("key").alias("key"), F.col("value").isNull().alias("tomb")).distinct()
    per_key = r.groupBy("topic", "hour", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("tomb").cast("bigint")).alias("t"))
    return per_key.groupBy("topic", "hour").agg(
        F.sum("n").alias("records"), F.sum("t").alias("tombstones"), F.count("key").alias("keys"))


def payload_validity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: records, tombstones, unkeyed, and key or value bytes that are not UTF-8."""
    r = all_records(spark, base).select(
        "topic", "partition", "offset",
        F.col("value").isNull().alias("tomb"), F.col("key").isNull().alias("nk"),
        (F.col("key").isNotNull() & ~F.is_valid_utf8(F.col("key").cast("string"))).alias("bk"),
        (F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string"))).alias("bv")).distinct()

    def n(c):
        return F.sum(F.col(c).cast("bigint"))
    return r.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), n("tomb").alias("tombstones"),
                                  n("nk").alias("null_keys"), n("bk").alias("invalid_utf8_keys"),
                                  n("bv").alias("invalid_utf8_values"))


def _json_views(spark: SparkSession, base: str) -> DataFrame:
    r = all_records(spark, base, JSON_TOPICS).where(F.col("value").isNotNull())
    r = r.select("topic", "partition", "offset", F.col("value").alias("raw"),
                 record_text("value").alias("value"))
    # Strict JSON; nothing may follow the top-level value but white space.
    # Parsed in a one-row generator so filters on the result never repeat the parse.
    v = F.when(is_complete(F.col("value")), F.try_parse_json(F.col("value")))
    return r.select("*", F.inline(F.array(F.struct(v.alias("_v")))))


def payload_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, top-level member name and JSON type: the records having it."""
    j = _json_views(spark, base)
    obj = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    m = j.select("topic", "partition", "offset", F.explode(obj).alias("field", "_fv"))
    m = m.select("topic", "partition", "offset", "field", json_kind(F.col("_fv")).alias("json_type"))
    return sequences.count_positions(m, ["topic", "field", "json_type"])


def bad_payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records whose payload is not UTF-8, not strict JSON, or not a JSON object."""
    j = _json_views(spark, base)
    is_object = F.regexp_extract(F.schema_of_variant(F.col("_v")), r"^[A-Z]+", 0) == "OBJECT"
    reason = (F.when(~F.is_valid_utf8(F.col("raw").cast("string")), "invalid_utf8")
              .when(F.col("_v").isNull(), "not_json")
              .when(~is_object, "not_object"))
    out = j.select("topic", "partition", "offset", reason.alias("reason"), "value")
    return out.where(F.col("reason").isNotNull()).distinct()


def _normalize_keys(keys: pd.Series) -> pd.Series:
    """Trimmed, lower-cased (Unicode mapping, no locale) and NFC-normalised text."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k.strip().lower()))


def normalized_key(col):
    """Column of :func:`_normalize_keys`, evaluated in Arrow batches."""
    return F.pandas_udf(_normalize_keys, T.StringType())(col)


def lookup_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary keys that differ only in case, end spaces or Unicode form."""
    configure(spark)
    d = read_table(spark, base, "lookup_entries").select("lookup_key")
    n = d.select("lookup_key", normalized_key(F.col("lookup_key")).alias("norm_key"))
    g = n.groupBy("norm_key").agg(F.count(F.lit(1)).alias("entries"),
                                  F.sort_array(F.collect_list("lookup_key")).alias("keys"))
    return g.where(F.col("entries") >= 2)
