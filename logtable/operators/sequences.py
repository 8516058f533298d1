"""Ordered scans over each topic partition's offsets that stay parallel.

A Kafka partition can hold far more records than one task should sort. The
offsets of each partition are cut into blocks of ``block`` offsets; windows
run per block, and a small table of per-block summaries carries what earlier
blocks contribute (their maximum, or their last offset) into the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: about a million records per window task at full density.
DEFAULT_BLOCK = 1 << 20
STREAM = ["topic", "partition"]


def count_positions(rows: DataFrame, keys: Sequence[str], out: str = "records") -> DataFrame:
    """Per ``keys`` (topic among them), the number of distinct positions, so that copies of a record count once.

    Each row that is grouped and shuffled stands for 64 neighbouring offsets, one
    bit for each, which takes a fraction of the memory of distinct positions.
    """
    bit = F.expr("shiftleft(1L, cast(coalesce(`offset`, 0) & 63 AS int))")
    others = [c for c in STREAM if c not in keys]
    blocks = rows.groupBy(*keys, *others, F.shiftright("offset", 6).alias("_blk")).agg(F.bit_or(bit).alias("_bits"))
    return blocks.groupBy(*keys).agg(F.sum(F.bit_count("_bits").cast("bigint")).alias(out))


def offset_gaps(positions: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing between the smallest and largest present
    offset of each (topic, partition): ``gap_start``, ``gap_end``, ``missing``.

    ``positions`` holds distinct (topic, partition, offset) rows.
    """
    p = positions.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    inner_w = Window.partitionBy(*STREAM, "_blk").orderBy("offset")
    inner = p.withColumn("_prev", F.lag("offset").over(inner_w))
    summary = p.groupBy(*STREAM, "_blk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    sw = Window.partitionBy(*STREAM).orderBy("_blk")
    carried = summary.withColumn("_prev_hi", F.lag("_hi").over(sw)).select(*STREAM, "_blk", "_lo", "_prev_hi")
    first = inner.where(F.col("_prev").isNull()).join(carried, [*STREAM, "_blk"]) \
        .select(*STREAM, "offset", F.col("_prev_hi").alias("_prev"))
    pairs = inner.where(F.col("_prev").isNotNull()).select(*STREAM, "offset", "_prev").unionByName(first)
    gaps = pairs.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1))
    return gaps.select(*STREAM, (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("_prev") - 1).alias("missing"))


def late_records(records: DataFrame, ts: str = "timestamp", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records created before some record that arrived earlier in the same partition.

    ``records`` holds distinct (topic, partition, offset, timestamp) rows. For
    each, ``m`` is the greatest timestamp at lower offsets; a record is late
    when its timestamp is below ``m``. Adds ``lateness_us = m - timestamp``.
    """
    r = records.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    before_w = Window.partitionBy(*STREAM, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_m_in", F.max(ts).over(before_w))
    summary = r.groupBy(*STREAM, "_blk").agg(F.max(ts).alias("_bmax"))
    sw = Window.partitionBy(*STREAM).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_m_before", F.max("_bmax").over(sw)).select(*STREAM, "_blk", "_m_before")
    j = r.join(carried, [*STREAM, "_blk"])
    m = F.greatest(F.col("_m_in"), F.col("_m_before"))
    late = j.withColumn("_m", m).where(F.col("_m").isNotNull() & (F.col(ts) < F.col("_m")))
    return late.select(*STREAM, "offset", ts,
                       (F.unix_micros(F.col("_m")) - F.unix_micros(F.col(ts))).alias("lateness_us"))


def previous_in_key(records: DataFrame, key: str, carry: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prev_<carry>``: ``carry`` of the record that arrived just before,
    within the same ``key`` (arrival is (offset, partition)).

    Each key's records are windowed per block of offsets; the first record
    of a block takes the last record of the key's nearest earlier block from
    a small per-(key, block) summary. A key holding a large share of the log
    is thus spread over as many tasks as it has blocks.
    """
    r = records.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    w = Window.partitionBy(key, "_blk").orderBy("offset", "partition")
    r = r.withColumn("_prev", F.lag(carry).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = r.groupBy(key, "_blk").agg(F.max(F.struct("offset", "partition", carry)).alias("_last"))
    sw = Window.partitionBy(key).orderBy("_blk")
    carried = last.select(key, "_blk", F.lag(F.col("_last")[carry]).over(sw).alias("_carried"),
                          F.lag(F.col("_last")).over(sw).isNotNull().alias("_has_prev"))
    j = r.join(carried, [key, "_blk"])
    prev = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    has_prev = F.when(F.col("_first"), F.col("_has_prev")).otherwise(F.lit(True))
    return j.withColumn(f"prev_{carry}", prev).withColumn("has_prev", has_prev) \
        .drop("_blk", "_prev", "_first", "_carried", "_has_prev")
