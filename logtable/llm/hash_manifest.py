"""A manifest of a dataset: hash trees over its rows, and a proof for each row.

Rows are leaves of one tree per group, and the roots of the groups are leaves of
a top tree. Up to ``WIDTH`` neighbours share a parent, whose digest is that of
their digests joined. Whoever holds the root can check a row with the digests of
its siblings on the way up, and notices any change to it.

A manifest keeps only every few levels of a tree. What lies between is made
again when proofs are drawn: each aligned subtree is rebuilt from the kept nodes
at its foot, gives the siblings of these, and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtable.llm.tables import stored

WIDTH = 8
KEPT_EVERY = 3  # levels; a rebuilt subtree has at most WIDTH ** KEPT_EVERY nodes at its foot
POWERS = [WIDTH ** n for n in range(21)]  # up to 2 ** 60 leaves


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row. Each field is its length in bytes, a colon and its text, or a hyphen if it is null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` by ``order``, from 0.

    Rows are sorted over all partitions, so a large tree takes many tasks.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_row", 33).alias("_part")
    counts = placed.groupBy("tree", part).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return (placed.withColumn("_part", part).join(starts, ["tree", "_part"])
            .withColumn("at", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start"))


def parents(nodes: Column) -> Column:
    """The level above the array ``nodes``."""
    return F.transform(F.sequence(F.lit(0), ((F.size(nodes) - 1) / WIDTH).cast("int")),
                       lambda i: digest(F.array_join(F.slice(nodes, i * WIDTH + 1, WIDTH), "")))


def siblings(levels: Column, place: Column) -> Column:
    """For the node at ``place`` of the lowest level: the digests before and after it in its run, for every level but the last."""
    def beside(nodes: Column, level: Column) -> Column:
        at = (place / F.element_at(F.array(*map(F.lit, POWERS[:KEPT_EVERY + 1])), level + 1)).cast("int")
        first = at - at % WIDTH
        return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
                        F.array_join(F.slice(nodes, at + 2, first + WIDTH - 1 - at), "").alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, run: digest(F.concat(run["before"], node, run["after"])))


class Trees:
    """Trees over nodes (tree, at, node), kept in a folder, and read from it again at any time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        grown = F.size(F.filter(F.array(*map(F.lit, POWERS)), lambda power: power < F.col("n")))
        self.heights = self.kept(0).groupBy("tree").agg(F.count("*").alias("n")).select("tree", grown.alias("height"))
        self.levels = range(0, self.heights.agg(F.max("height")).first()[0] or 0, KEPT_EVERY)

    @classmethod
    def write(cls, nodes: DataFrame, folder: str) -> Trees:
        """Keep ``nodes``, which may have more columns, and every few levels above them."""
        nodes.write.parquet(f"{folder}/level-0")
        trees = cls(nodes.sparkSession, folder)
        for level in trees.levels:
            top = F.element_at(F.element_at("levels", -1), 1)
            trees.subtrees(level).select("tree", "at", top.alias("node")).write.parquet(f"{folder}/level-{level + KEPT_EVERY}")
        return trees

    def kept(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/level-{level}")

    def roots(self) -> DataFrame:
        """One row (tree, node) for each tree."""
        return self.kept(self.levels[-1] + KEPT_EVERY if self.levels else 0).select("tree", "node")

    def subtrees(self, level: int) -> DataFrame:
        """All subtrees whose foot is ``level``, rebuilt up to the next level that is kept.

        One row each: its place among them, the nodes at its foot, and the digests of its levels.
        """
        kept = self.kept(level)
        feet = (kept.groupBy("tree", F.floor(F.col("at") / POWERS[KEPT_EVERY]).alias("above"))
                .agg(F.array_sort(F.collect_list(F.struct("at", *[c for c in kept.columns if c not in ("tree", "at")]))).alias("foot")))
        steps = F.slice(F.sequence(F.lit(1), F.lit(KEPT_EVERY)), 1, F.greatest(F.lit(0), F.col("height") - level))
        levels = F.aggregate(steps, F.array(F.transform("foot", lambda x: x["node"])),
                             lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
        return feet.join(self.heights, "tree").select("tree", F.col("above").alias("at"), "foot", levels.alias("levels"))

    def proofs(self, above: DataFrame) -> DataFrame:
        """The lowest nodes with all their columns, and ``path``: their siblings up to the root, lowest first.

        ``above`` has a row for each tree: its path from the root on, and more columns to hand down.
        """
        down = above.withColumn("at", F.lit(0).cast("long"))
        more = [c for c in above.columns if c not in ("tree", "path")]
        for level in reversed(self.levels):
            every = self.subtrees(level).join(down, ["tree", "at"]).select("tree", *more, F.inline(F.transform("foot", lambda x, i: F.struct(
                x.alias("_node"), F.concat(siblings(F.col("levels"), i), F.col("path")).alias("path")))))
            down = every.select("tree", *more, "path", "_node.*")
            if level:
                down = down.drop("node")
        return down if self.levels else self.kept(0).join(down, ["tree", "at"])


def write_manifest(leaves: DataFrame, group: str, order: str, folder: str) -> None:
    """Write a manifest of ``leaves`` to the new ``folder``.

    ``leaves`` has the column ``node``, the digest of a row, and may have more,
    which proofs return. Leaves of a ``group`` (null is one, too) stand by
    ascending ``order``; repeated rows are leaves of their own, and those that
    tie stand by digest. Groups stand by name, null first. A table without rows
    gives a manifest without a root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(leaves.drop("tree", "at").withColumn("tree", tree), "manifest-leaves")  # finding the ranges of a sort reads its input twice
    groups = Trees.write(numbered(leaves, [order, "node"]), f"{folder}/groups")
    tops = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    Trees.write(numbered(tops, ["group"]), f"{folder}/top")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """All leaves of a manifest, with ``path``, the root of their group as ``subroot``, and ``root``."""
    top = Trees(spark, f"{folder}/top")
    above = top.proofs(top.roots().select("tree", F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path")))
    return Trees(spark, f"{folder}/groups").proofs(
        above.select(F.col("group").alias("tree"), "path", F.col("node").alias("subroot"), "root")).drop("tree", "at")
