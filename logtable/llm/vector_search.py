"""Nearest neighbours by inner product with multi-probe p-stable hashing.

Vectors get one more coordinate that gives all the same length, so that the
largest inner product is the smallest distance. Tables cut the space into cells
by random projections. A query visits cells in the order of its estimated chance
to find a neighbour there. The vectors of a cell are compared exactly with the
queries that visit it, and the best of all cells are merged. Queries that find
too few vectors this way are compared with all.

The width of cells, the number of projections and tables, and how many cells a
query visits follow from the data: the true neighbours of a few vectors show
which settings find enough of them, and the cheapest of these is taken. Where
neighbours are much closer than other vectors, cells become finer as a table
grows, and a query meets an ever smaller share of it. This works best for vectors
of one length. Those without such structure leave no choice but to compare most.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.tables import stored

PROJECTIONS, WIDTHS, TABLES = (1, 2, 4, 8, 12, 16, 24), (1, 2, 4), 4  # settings to choose from; widths in distances of neighbours
MOST_VISITS = 64  # cells of a table
VISIT_COST = 200  # what a visit costs, in comparisons of two vectors
SAMPLE, PROBES = 4000, 100  # vectors that settings are judged on, and those of them whose neighbours are known
BLOCK, EXACT_BLOCK = 20_000, 4000


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite numbers and isn't zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


class Table:
    """One way to cut the space into cells, by projections on random lines."""

    def __init__(self, rng: np.random.Generator, size: int, projections: int, width: float, spread: float, longest: float):
        self.lines = rng.normal(size=(size + 1, projections))
        self.shift = rng.uniform(0, 1, projections)
        self.factors = rng.integers(1, 1 << 62, projections) * 2 + 1
        self.width, self.spread, self.longest = width, spread, longest

    def label(self, cells: np.ndarray) -> np.ndarray:
        """One number for each cell. Cells that share one by chance only cost comparisons."""
        return (cells.astype(np.int64) * self.factors).sum(-1)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        last = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return self.label(np.floor(np.c_[vectors, last] @ self.lines / self.width + self.shift))

    def visited(self, queries: np.ndarray, visits: int) -> np.ndarray:
        """The cells of each query, the likeliest to hold a neighbour first."""
        same_length = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        at = same_length @ self.lines[:-1] / self.width + self.shift
        home = np.floor(at)
        edges = (home[:, :, None] + np.array([-1, 0, 1, 2]) - at[:, :, None]) * self.width / self.spread
        below = 0.5 * (1 + np.tanh(0.7978846 * (edges + 0.044715 * edges ** 3)))  # the normal distribution's integral
        chance = np.log(np.maximum(np.diff(below, axis=2), 1e-12))  # for a move by -1, 0 or 1
        # Chances of projections multiply, so the best of all moves begin with the best of the first projections.
        total, cells = np.zeros((len(at), 1)), np.empty((len(at), 1, 0))
        for i in range(at.shape[1]):
            longer = (total[:, :, None] + chance[:, i, None, :]).reshape(len(at), -1)
            order = np.argsort(-longer, axis=1, kind="stable")[:, :visits]
            total = np.take_along_axis(longer, order, 1)
            moved = home[:, i, None] + order % 3 - 1
            cells = np.concatenate([np.take_along_axis(cells, order[:, :, None] // 3, 1), moved[:, :, None]], 2)
        return self.label(cells)


class Cells:
    """The tables of an index, and how many cells of each a query visits.

    ``probes`` are queries, ``near`` their true neighbours and ``of_probe`` whose
    each one is; ``sample`` stands for the ``total`` vectors of the index.
    """

    def __init__(self, sample: np.ndarray, total: int, longest: float, probes: np.ndarray, near: np.ndarray, of_probe: np.ndarray, recall: float):
        rng = np.random.default_rng(7)
        scaled = probes * (longest / np.linalg.norm(probes, axis=1, keepdims=True))
        gaps = 2 * longest ** 2 - 2 * (scaled[of_probe] * near).sum(1)
        spread = max(float(np.sqrt(np.maximum(gaps, 0).mean())), 1e-3 * longest) if len(near) else longest
        best = None
        for projections, width in itertools.product(PROJECTIONS, WIDTHS):
            tables = [Table(rng, sample.shape[1], projections, width * spread, spread, longest) for _ in range(TABLES)]
            found, met = np.full(len(near), MOST_VISITS), 0.0
            for used, table in enumerate(tables, 1):
                visited = table.visited(probes, MOST_VISITS)
                hits = table.of(near)[:, None] == visited[of_probe]
                found = np.minimum(found, np.where(hits.any(1), hits.argmax(1), MOST_VISITS))
                labels, counts = np.unique(table.of(sample), return_counts=True)
                place = np.minimum(np.searchsorted(labels, visited), len(labels) - 1)
                met = met + np.cumsum(np.where(labels[place] == visited, counts[place], 0).mean(0)) / len(sample)
                visits = min(int(np.quantile(found, recall, method="higher")) + 1 if len(near) else 1, visited.shape[1])
                missed = max(0.0, recall - float((found < visits).mean())) if len(near) else 0.0
                cost = met[visits - 1] * total + VISIT_COST * visits * used
                if best is None or (missed, cost) < best:
                    best = missed, cost
                    self.tables, self.visits = tables[:used], visits


def neighbours(vectors: DataFrame, ids: np.ndarray, probes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k true neighbours of each of a few vectors, and whose each one is."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leading = pd.DataFrame({"probe": [], "score": [], "vec_id": [], "v": []})
        for rows in batches:
            scores = probes @ np.stack(rows["v"]).T
            scores[ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
            first = np.argsort(-scores, axis=1)[:, :k]
            new = pd.DataFrame({"probe": np.repeat(np.arange(len(probes)), first.shape[1]), "score": np.take_along_axis(scores, first, 1).ravel(),
                                "vec_id": rows["vec_id"].to_numpy()[first.ravel()], "v": rows["v"].to_numpy()[first.ravel()]})
            both = pd.concat([leading, new[new["score"] > -np.inf]]) if len(leading) else new[new["score"] > -np.inf]
            leading = both.sort_values("score", ascending=False).groupby("probe").head(k)
        if len(leading):
            yield leading

    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    found = (vectors.select("vec_id", "v").mapInPandas(run, "probe int, score double, vec_id long, v array<double>")
             .withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k).select("probe", "v").collect())  # k for each probe
    return np.array([r["v"] for r in found]).reshape(-1, probes.shape[1]), np.array([r["probe"] for r in found], int)


def fitted(vectors: DataFrame, k: int, recall: float) -> Cells | None:
    """Cells for usable ``vectors`` (vec_id, v); None without any."""
    total, longest = vectors.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not total:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vec_id", "v").collect()
    ids, sample = np.array([r["vec_id"] for r in rows]), np.array([r["v"] for r in rows])
    near, of_probe = neighbours(vectors, ids[:PROBES], sample[:PROBES], k)
    others = sample[PROBES:] if len(sample) > 2 * PROBES else sample
    return Cells(others, total, float(np.sqrt(longest)), sample[:PROBES], near, of_probe, recall)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself left out.

    Takes unique vec_id and embedding (arrays of equal length). Vectors that are
    null, zero or not finite take no part. Returns query_id, rank from 1, vec_id
    and score, ties to the smaller vec_id; fewer than k rows where there are
    fewer other vectors. ``recall`` is aimed at for PROBES vectors, whose
    neighbours are found by comparing them with all.
    """
    good = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("q"))
                  .filter(usable(F.col("v"))), "vectors")
    queries = good.filter("q").select(F.col("vec_id").alias("query_id"), "v")
    cells = fitted(good, k, recall)
    if cells is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    # Of equal vectors only the k + 1 smallest ids can be in an answer, and equal queries have one answer.
    rank = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    kept = stored(good.select("vec_id", "v").withColumn("r", rank).filter(F.col("r") <= k + 1).drop("r"), "distinct-vectors")
    asked = stored(queries.groupBy("v").agg(F.min("query_id").alias("asked")), "queries")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.stack(rows["v"])
            for table in cells.tables:
                yield pd.DataFrame({"cell": table.of(found), "vec_id": rows["vec_id"], "v": rows["v"]})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at:at + 1000]
                for table in cells.tables:
                    seen = table.visited(np.stack(part["v"]), cells.visits)
                    yield pd.DataFrame({"cell": seen.ravel(), "asked": np.repeat(part["asked"].to_numpy(), seen.shape[1])})

    index = stored(kept.mapInPandas(place, "cell long, vec_id long, v array<double>"), "cells")
    visits = stored(asked.select("asked", "v").mapInPandas(visit, "cell long, asked long"), "visits")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"asked": [], "vec_id": [], "score": []})
        right = right.sort_values("vec_id")
        found, ids, out = np.stack(right["v"]), right["vec_id"].to_numpy(), []
        for at in range(0, len(left), 500):
            part = left.iloc[at:at + 500]
            scores = np.stack(part["v"]) @ found.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            out.append(pd.DataFrame({"asked": np.repeat(part["asked"].to_numpy(), best.shape[1]), "vec_id": ids[best.ravel()],
                                     "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pd.concat(out)

    def compared(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
        """The best of each cell for each query, from blocks of about ``size`` vectors and BLOCK queries."""
        def blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
            return rows.groupBy("cell").agg((1 + F.floor(F.count("*") / most)).cast("int").alias(name))

        sizes = blocks(left, BLOCK, "groups").join(blocks(right, size, "parts"), "cell")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
        left = (left.join(sizes, "cell").join(asked, "asked").withColumn("group", dealt("asked", "groups"))
                .select("cell", "asked", "v", "group", every("parts").alias("part")))
        right = (right.join(sizes, "cell").withColumn("part", dealt("vec_id", "parts"))
                 .select("cell", "vec_id", "v", "part", every("groups").alias("group")))
        keys = ("cell", "part", "group")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "asked long, vec_id long, score double")

    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")

    def leading(found: DataFrame) -> DataFrame:
        return (found.groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k + 1).drop("r"))

    found = stored(leading(compared(visits, index, BLOCK)), "found")
    # The query itself is among its k + 1.
    enough = found.groupBy("asked").count().filter(F.col("count") >= min(k + 1, kept.count()))
    few = stored(asked.join(enough, "asked", "left_anti").select(F.lit(0).cast("long").alias("cell"), "asked"), "few")
    if not few.isEmpty():
        whole = kept.select(F.lit(0).cast("long").alias("cell"), "vec_id", "v")
        found = found.join(few.select("asked"), "asked", "left_anti").unionByName(leading(compared(few, whole, EXACT_BLOCK)))
    answers = (queries.join(asked, "v").select("query_id", "asked").join(found, "asked").filter("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
