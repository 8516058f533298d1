"""Removing lines that many documents share, with sorted runs of line hashes.

Runs hold one row per line key: in how many documents it stands and the largest
doc_id among them. A new batch of documents adds one sorted run to level 0;
when a level has ``fanout`` runs they are merged into one run of the next level,
so that n batches leave about log n runs to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.tables import stored
from logtable.llm.text import lower_ascii, strip_spaces, text_or_empty


def line_key(line: Column, min_length: int) -> Column:
    """The 64-bit hash by which lines are compared; null for short lines."""
    bare = strip_spaces(line)
    return F.when(F.char_length(bare) >= min_length, F.xxhash64(lower_ascii(bare)))


class LineRuns:
    """Levelled runs of (key, docs, last_doc), each sorted by key in its partitions."""

    def __init__(self, fanout: int = 4):
        self.fanout, self.levels = fanout, []

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (doc_id, key) per document and line key.

        A document must come in one batch only.
        """
        run = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        level = 0
        while True:
            run = stored(run.sortWithinPartitions("key"), f"lines-{level}")
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level], level = self.merged(self.levels[level]), [], level + 1

    def shared(self, min_docs: int) -> DataFrame:
        """Keys that stand in at least ``min_docs`` documents of all batches."""
        return self.merged([run for level in self.levels for run in level]).filter(F.col("docs") >= min_docs)


def drop_shared_lines(documents: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest doc_id with it.

    Lines are compared without white space at the ends and without regard to
    the case of A to Z; those under ``min_length`` characters always stay, as do
    empty ones. ``documents`` has unique doc_id and a text (null counts as
    empty). Returns its columns with the new text, and n_lines and n_dropped,
    which replace columns of these names. Distinct keys with equal 64-bit hashes
    would count as one line.
    """
    lines = stored(
        documents.select("doc_id", F.explode(F.array_compact(F.array_distinct(F.transform(
            F.split(text_or_empty(), "\n"), lambda line: line_key(line, min_length))))).alias("key")), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    # What a key's last document holds doesn't match here, and so stays.
    drops = (lines.join(runs.shared(min_docs), "key").filter(F.col("doc_id") != F.col("last_doc"))
             .groupBy("doc_id").agg(F.collect_list("key").alias("_drops")))
    split = F.split(text_or_empty(), "\n")
    kept = F.filter(split, lambda line: ~F.coalesce(
        F.array_contains("_drops", line_key(line, min_length)), F.lit(False)))
    return (documents.drop("n_lines", "n_dropped").join(drops, "doc_id", "left")
            .withColumn("_kept", F.when(F.col("_drops").isNotNull(), kept))
            .withColumn("n_lines", F.size(split).cast("long"))
            .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
            .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
            .drop("_drops", "_kept"))
