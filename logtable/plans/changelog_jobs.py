"""Jobs over the entity change log: tables, change streams, re-keying and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions.text import escape_quotes
from logtable.operators import changelog as cl
from logtable.operators import listener
from logtable.operators.lookup import lookup_with_default, with_derived_key
from logtable.session import configure
from logtable.sources.records import read_table, record_text

CHANGE_TOPIC = "change_records"
LOOKUP_TABLE = "lookup_entries"
KEY_FIELD = "fieldName"
# Offsets per merged batch, standing in for one commit interval.
MERGE_BATCH_OFFSETS = 10_000


# Reference SQL (DuckDB) with the tables registered as views.
CHANGELOG_COMPACTION_SQL = """
SELECT key AS record_key, value AS record_value, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM change_records WHERE key IS NOT NULL)
WHERE rn = 1
"""

RECORD_DEDUP_SQL = "SELECT DISTINCT * FROM change_records"


def _records(spark: SparkSession, base: str, table: str = CHANGE_TOPIC) -> DataFrame:
    configure(spark)
    return read_table(spark, base, table)


def _parsed_records(spark: SparkSession, base: str, table: str = CHANGE_TOPIC) -> DataFrame:
    """Records for jobs that parse every payload."""
    return _records(spark, base, table)


def rekey_lookup(records: DataFrame, dictionary: DataFrame, field: str = KEY_FIELD) -> DataFrame:
    """Re-key each keyed, non-deleted record by JSON member ``field`` and look
    the derived key up in the dictionary, one row per derived key ever seen.

    The value of a derived key depends only on the key, so the latest row per
    derived key is its lookup; a source key that moves leaves its earlier
    derived key in place, as the per-record change stream does.
    """
    keyed = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    derived = with_derived_key(keyed.select(record_text("value").alias("value")), "value", field)
    derived = derived.select("derived_key").distinct()
    return lookup_with_default(derived, dictionary, "derived_key", "lookup_value")


def rekey_lookup_latest(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: change log re-keyed by ``fieldName``, looked up with a default."""
    return rekey_lookup(_parsed_records(spark, base), read_table(spark, base, LOOKUP_TABLE))


def _keyed(df: DataFrame) -> DataFrame:
    """Key as text (keys compare as text), value still as bytes: jobs that keep
    one record per key decode only the winners' values."""
    return df.select("partition", "offset", record_text("key").alias("key"), "value")


def _decoded(df: DataFrame) -> DataFrame:
    return df.select("key", record_text("value").alias("value"), "partition", "offset")


def rekey_by_json_field(spark: SparkSession, base: str, field: str = KEY_FIELD) -> DataFrame:
    """Per record with a value: its source key text and derived key."""
    r = _parsed_records(spark, base).where(F.col("value").isNotNull())
    t = r.select("partition", "offset", record_text("key").alias("source_key"),
                 record_text("value").alias("value"))
    return with_derived_key(t, "value", field).drop("value").distinct()


def lookup_with_default_job(spark: SparkSession, base: str, field: str = KEY_FIELD) -> DataFrame:
    """Per keyed record with a value: derived key and its dictionary value or the default."""
    r = _parsed_records(spark, base).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    t = r.select("partition", "offset", record_text("value").alias("value"))
    d = with_derived_key(t, "value", field).drop("value").distinct()
    return lookup_with_default(d, read_table(spark, base, LOOKUP_TABLE), "derived_key", "lookup_value")


def reduce_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest non-null value per key; tombstones delete nothing."""
    return _decoded(cl.reduce_latest(_keyed(_records(spark, base))))


def changelog_table(spark: SparkSession, base: str) -> DataFrame:
    """The change log as an upsert table; tombstones delete."""
    return _decoded(cl.upsert_table(_keyed(_records(spark, base))))


def table_to_changelog(spark: SparkSession, base: str) -> DataFrame:
    """One update per keyed record, deletes as null values."""
    return _decoded(cl.table_to_changelog(_keyed(_records(spark, base))))


def changelog_merged_updates(spark: SparkSession, base: str,
                             batch_size: int = MERGE_BATCH_OFFSETS) -> DataFrame:
    """Updates merged per key within each offset batch."""
    out = cl.merged_updates(_keyed(_records(spark, base)), batch_size)
    return out.select("key", "batch", record_text("value").alias("value"), "partition", "offset")


def changelog_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Latest record per key bytes, tombstones kept, bytes unchanged."""
    r = _records(spark, base).select("partition", "offset", "key", "value")
    out = cl.compact(r)
    return out.select(F.col("key").alias("record_key"), F.col("value").alias("record_value"),
                      "partition", "offset")


def topic_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every captured row as text, copies, null keys and tombstones kept."""
    r = _records(spark, base)
    return r.select("partition", "offset", "timestamp", record_text("key").alias("key"),
                    record_text("value").alias("value"))


def record_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each record position once, all seven columns unchanged."""
    return _records(spark, base).distinct()


def peek_relay(spark: SparkSession, base: str) -> DataFrame:
    """One trace line per captured row: ``Processing key: K, value: V``."""
    r = _records(spark, base)
    k = F.coalesce(record_text("key"), F.lit("null"))
    v = F.coalesce(record_text("value"), F.lit("null"))
    return r.select("partition", "offset",
                    F.concat(F.lit("Processing key: "), k, F.lit(", value: "), v).alias("trace"))


def escape_payload_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Payload text with apostrophes and double quotes escaped for embedding."""
    r = _records(spark, base).where(F.col("value").isNotNull())
    return r.select("partition", "offset", escape_quotes(record_text("value")).alias("escaped")).distinct()


def derived_key_usage(spark: SparkSession, base: str, field: str = KEY_FIELD) -> DataFrame:
    """Per derived key: records and distinct source keys giving it, and whether
    the dictionary knows it."""
    r = _parsed_records(spark, base).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    t = r.select("partition", "offset", record_text("key").alias("source_key"),
                 record_text("value").alias("value"))
    per_record = with_derived_key(t, "value", field).drop("value").distinct()
    # Two aggregates: first per (derived key, source key), so a hot derived key
    # is combined map-side before the second, per-derived-key aggregate.
    pairs = per_record.groupBy("derived_key", "source_key").agg(F.count(F.lit(1)).alias("n"))
    usage = pairs.groupBy("derived_key").agg(F.sum("n").alias("records"),
                                             F.count(F.lit(1)).alias("source_keys"))
    known = read_table(spark, base, LOOKUP_TABLE).select(F.col("lookup_key").alias("_k")).distinct()
    k = known.withColumn("_m", F.lit(True))
    j = usage.join(k, usage["derived_key"] == k["_k"], "left")
    return j.select("derived_key", "records", "source_keys",
                    F.coalesce(F.col("_m"), F.lit(False)).alias("matched"))


def source_key_moves(spark: SparkSession, base: str, field: str = KEY_FIELD) -> DataFrame:
    """Source keys whose derived key changed over their history."""
    r = _parsed_records(spark, base).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    t = r.select("partition", "offset", record_text("key").alias("source_key"),
                 record_text("value").alias("value"))
    per_record = with_derived_key(t, "value", field).drop("value")
    pairs = cl.latest_by(per_record, ["source_key", "derived_key"], cl.ARRIVAL, [])
    per_key = pairs.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("derived_keys"),
        F.max(F.struct("offset", "partition", "derived_key")).alias("_last"))
    return (per_key.where(F.col("derived_keys") >= 2)
            .select("source_key", "derived_keys", F.col("_last.derived_key").alias("last_derived_key")))


def tolerant_json_listener(spark: SparkSession, base: str) -> DataFrame:
    """Change records decoded against a declared schema.

    ``ok`` rows carry the fields; ``rejected`` rows are empty or non-JSON
    text, truncated, single-quoted, top-level arrays, or have an object or
    array in a declared member (or a non-number amount); ``tombstone`` rows
    have no value. Non-string scalars keep their JSON text.
    """
    rows = listener.listener_rows(_parsed_records(spark, base))
    return rows.select("partition", "offset", "status", "field_name", "op", "amount", "updated_by",
                       "note").distinct()


def listener_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records with their raw key and value bytes and the reason."""
    return listener.rejected(listener.listener_rows(_parsed_records(spark, base))).distinct()


def key_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Per key text of the change log: distinct records, deletes, the first and
    last record (by offset, then partition), and whether the key is live (its
    last record holds a value). Aggregates only, so a hot key is combined
    map-side like any other."""
    r = _records(spark, base).where(F.col("key").isNotNull()).select(
        "partition", "offset", record_text("key").alias("key"), F.col("value").isNull().alias("tomb")).distinct()
    g = r.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("tomb").cast("bigint")).alias("deletes"),
        F.min(F.struct("offset", "partition")).alias("_first"),
        F.max(F.struct("offset", "partition", "tomb")).alias("_last"))
    return g.select("key", "records", "deletes",
                    F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
                    F.col("_last.partition").alias("last_partition"), F.col("_last.offset").alias("last_offset"),
                    (~F.col("_last.tomb")).alias("live"))


def key_recreations(spark: SparkSession, base: str, block: int | None = None) -> DataFrame:
    """Keys set again after being deleted: per key text, how many records with
    a value directly follow a tombstone of the same key in arrival order."""
    from logtable.operators import sequences

    r = _records(spark, base).where(F.col("key").isNotNull()).select(
        "partition", "offset", record_text("key").alias("key"), F.col("value").isNull().alias("tomb")).distinct()
    p = sequences.previous_in_key(r, "key", "tomb", block or sequences.DEFAULT_BLOCK)
    again = p.where(~F.col("tomb") & F.col("has_prev") & F.col("prev_tomb"))
    return again.groupBy("key").agg(F.count(F.lit(1)).alias("recreations"))


def tombstone_only_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose every record is a delete: producers deleting keys they never
    wrote. Per key text: the number of deletes and the last one's position."""
    life = key_lifecycle(spark, base)
    return life.where(F.col("records") == F.col("deletes")).select(
        "key", "deletes", "last_partition", "last_offset")
