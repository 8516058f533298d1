"""As-of joins: what was in force for a key when something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of both sides that one task sorts, if they are spread evenly over time.
DEFAULT_BLOCK_ROWS = 1_000_000


def in_force(events: DataFrame, states: DataFrame, key: str, carry: Sequence[str], time: str = "timestamp",
             order: Sequence[str] = ("partition", "offset"), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add to each event the columns ``carry`` of the newest state of its ``key``
    whose ``time`` is not after the event's; states of equal time are ordered by
    ``order``. The columns are null if there is no such state or no key.

    Both sides are laid on one time line per key, on which each event takes the
    last state before it. The line is cut into blocks of time; each block starts
    with the last state of the blocks before it, so a key with a large share of
    all rows is spread over many tasks. Both inputs are read three times: pass
    written tables if they are costly to compute.
    """
    times = events.select(time).union(states.select(time)).agg(
        F.unix_micros(F.min(time)), F.unix_micros(F.max(time)), F.count(F.lit(1))).first()
    low, high, rows = times[0] or 0, times[1] or 0, times[2]
    width = (high - low) // (rows // block_rows + 1) + 1

    def block(moment: str) -> Column:
        return F.floor((F.unix_micros(moment) - F.lit(low)) / F.lit(width)).alias("_block")

    state = F.struct(F.col(time), *[F.col(c) for c in order], *[F.col(c).alias(f"_{c}") for c in carry]).alias("_state")
    known = states.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), block(time), state)
    asked = events.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), block(time), F.struct("*").alias("_event"))
    none = F.lit(None).cast(known.schema["_state"].dataType)
    no_event = F.lit(None).cast(asked.schema["_event"].dataType)

    last = (known.unionByName(asked.select("_key", "_block", none.alias("_state")).distinct())
            .groupBy("_key", "_block").agg(F.max("_state").alias("_state")))
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_key", "_block", F.last("_state", ignorenulls=True).over(earlier).alias("_state")) \
        .where(F.col("_state").isNotNull())

    line = (known.unionByName(carried).withColumn("_event", no_event)
            .unionByName(asked.withColumn("_state", none)))
    moment = F.coalesce(F.col("_state")[time], F.col("_event")[time])
    so_far = Window.partitionBy("_key", "_block").orderBy(moment, F.col("_event").isNotNull(), "_state") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_found", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_event").isNotNull())
    types = dict(zip(carry, (states.schema[c].dataType for c in carry)))
    return found.select("_event.*", *[F.col("_found")[f"_{c}"].alias(c) for c in carry]).unionByName(
        events.where(F.col(key).isNull()).select("*", *[F.lit(None).cast(t).alias(c) for c, t in types.items()]))
