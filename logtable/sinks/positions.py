"""Which records a streaming job has already taken, kept as ranges of offsets.

A redelivered record comes back with the position it had. Offsets are nearly
gapless, so a few ranges for each block of offsets say which were seen, and a
batch is compared with the ranges of its own blocks instead of all past output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtable.streaming import upsert

BLOCK = 1 << 16  # offsets for each row of the index
INDEX = "partition int, block long, batch_id long, ranges array<struct<low:long,high:long>>, deleted boolean"


class SeenPositions:
    """The index at ``path``: (partition, offset) pairs of one topic."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        upsert.create_table(spark, path, T.StructType.fromDDL(INDEX), ["partition", "block"], ["batch_id"])

    def ranges(self) -> DataFrame:
        return upsert.read_table(self.spark, self.path).select("partition", "block", "ranges")

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Records of ``batch`` that were not taken before, each once."""
        once = batch.dropDuplicates(["partition", "offset"]).withColumn("block", F.floor(F.col("offset") / BLOCK))
        seen = F.exists("ranges", lambda r: (r["low"] <= F.col("offset")) & (F.col("offset") <= r["high"]))
        return once.join(self.ranges(), ["partition", "block"], "left").where(~F.coalesce(seen, F.lit(False))).select(batch.columns)

    def add(self, taken: DataFrame, batch_id: int, writer: str) -> None:
        """Remember the positions of ``taken``; a replayed batch adds nothing."""
        new = taken.select("partition", F.floor(F.col("offset") / BLOCK).alias("block"), F.col("offset").alias("low"), F.col("offset").alias("high"))
        old = self.ranges().join(new.select("partition", "block").distinct(), ["partition", "block"], "left_semi")
        block = Window.partitionBy("partition", "block").orderBy("low")
        every = new.union(old.select("partition", "block", F.inline("ranges")))
        begins = every.withColumn("begins", F.coalesce(F.col("low") > F.lag("high").over(block) + 1, F.lit(True)).cast("int"))
        joined = (begins.withColumn("run", F.sum("begins").over(block)).groupBy("partition", "block", "run")
                  .agg(F.min("low").alias("low"), F.max("high").alias("high"))
                  .groupBy("partition", "block").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
        upsert.write_batch(joined.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("deleted", F.lit(False)), self.path, batch_id, writer)
