"""Change logs as tables, and tables back as change logs.

Records carry their text ``key`` and ``value`` (see
``logtable.sources.decode_records``) with ``partition`` and ``offset``. The latest
record of a key is the one with the highest offset, ties broken by the higher
partition. Copies of a record are identical, so taking a maximum needs no
deduplication first; counts and per-record outputs do deduplicate.

All "latest" operators are one aggregate per key: Spark combines map-side
before the shuffle, so a key holding a third of the log costs one row per map
task in the exchange, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ("offset", "partition")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL,
              carry: Sequence[str] = ("value",)) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` tuple, keeping ``carry`` columns.

    Null values in ``carry`` are kept (a tombstone can win). Output columns:
    keys, then order and carry columns not already among the keys.
    """
    fields = [c for c in list(order) + list(carry) if c not in keys]
    fields = list(dict.fromkeys(fields))
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry if c not in order])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    cols = [F.col(k) for k in keys]
    for c in fields:
        src = c if c in order else f"_c_{c}"
        cols.append(F.col("_latest")[src].alias(c))
    return out.select(*cols)


def upsert_table(records: DataFrame, key: str = "key", value: str = "value",
                 order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Read a change log as an upsert table.

    Null keys are dropped; per key the latest record wins; a key whose latest
    record is a tombstone (null value) is absent. Tombstones are dropped only
    after the aggregate, so a delete is never undone by an older value.
    """
    latest = latest_by(records.where(F.col(key).isNotNull()), [key], order, [value])
    return latest.where(F.col(value).isNotNull())


def reduce_latest(records: DataFrame, key: str = "key", value: str = "value",
                  order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Group by key and keep the latest non-null value; null values never delete."""
    kept = records.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return latest_by(kept, [key], order, [value])


def table_to_changelog(records: DataFrame, key: str = "key") -> DataFrame:
    """One update per distinct source record with a key, deletes included as null values."""
    return records.where(F.col(key).isNotNull()).distinct()


def merged_updates(records: DataFrame, batch_size: int, key: str = "key",
                   value: str = "value") -> DataFrame:
    """Updates merged per key within each batch of ``batch_size`` offsets.

    ``batch = floor(offset / batch_size)`` stands in for one commit interval;
    the latest record of a key in a batch is kept, deletes included.
    """
    b = records.where(F.col(key).isNotNull()).withColumn(
        "batch", F.floor(F.col("offset") / F.lit(batch_size)).cast("bigint"))
    return latest_by(b, [key, "batch"], ARRIVAL, [value])


def compact(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Log compaction as a broker does it: the latest record per key bytes,
    tombstones kept."""
    return latest_by(records.where(F.col(key).isNotNull()), [key], ARRIVAL, [value])


def as_of(records: DataFrame, cut: Column, time_col: str = "timestamp") -> DataFrame:
    """Only the records created at or before ``cut``."""
    return records.where(F.col(time_col) <= cut)


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Rows that differ between two tables of ``key`` to ``value`` text.

    ``change`` is insert (only after), delete (only before) or update (different
    value text); equal texts are no change.
    """
    b = before.select(F.col(key), F.col(value).alias("old_value"), F.lit(True).alias("_b"))
    a = after.select(F.col(key), F.col(value).alias("new_value"), F.lit(True).alias("_a"))
    j = b.join(a, key, "full_outer")
    change = (F.when(j["_b"].isNull(), "insert")
              .when(j["_a"].isNull(), "delete")
              .when(~j["old_value"].eqNullSafe(j["new_value"]), "update"))
    return (j.select(F.col(key), change.alias("change"), "old_value", "new_value")
            .where(F.col("change").isNotNull()))
