"""Documents whose sets of word shingles overlap, and the groups that they form.

Equal sets count once, under a hash of the set. Two sets that are similar enough
share one of their rarest shingles, so only sets within such a block are
compared. In a block, shingles are hashed into groups and each set becomes the
point of its counts by group; the sum of coordinate minima bounds the overlap of
two sets, and in an R-tree over the points it bounds that of a set with a whole
subtree. The tree has few, coarse groups; what it finds is bounded once more by
finer ones. The pairs that remain are verified on the sets themselves.

This takes two passes. The first verifies for each set only its most promising
partner of all and the one among sets with smaller numbers. This joins large
groups of near copies at a cost in proportion to their size, whether all of them
are alike or each is like one original only. The second takes all pairs that are
still in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.components import components
from logtable.llm.tables import stored, stored_for_now
from logtable.llm.workers import release

SHINGLE = 5
PERCENT = 75
HASH_BITS = 40  # of each shingle, for comparing two sets
GROUPS = 64
FINE_GROUPS = (128, 512)  # in the first and the second pass; multiples of GROUPS
LOAD_BITS = 18
BLOCK = 2000
LEAF = 16
NODE_BUCKETS = 1 << 20
TILE = 40_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of a text."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def pack(values: np.ndarray) -> bytes:
    """A set of hashes as bytes. They are sorted, so a large set says how often each first byte occurs and leaves it out."""
    short = np.unique(values >> np.uint64(64 - HASH_BITS))
    if len(short) <= 256:
        return b"\0" + short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BITS // 8].tobytes() if len(short) else b""
    counts = np.bincount((short >> np.uint64(HASH_BITS - 8)).astype(np.int64), minlength=256)
    wide = counts.max() > 255
    return (b"\2" if wide else b"\1") + counts.astype("<u4" if wide else "<u1").tobytes() + short.astype("<u4").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.int64)
    if packed[0]:
        counts = np.frombuffer(packed, "<u4" if packed[0] == 2 else "<u1", 256, 1)
        rest = np.frombuffer(packed, "<u4", offset=1 + counts.nbytes)
        return np.repeat(np.arange(256) << HASH_BITS - 8, counts) | rest
    wide = np.zeros((len(packed) * 8 // HASH_BITS, 8), np.uint8)
    wide[:, :HASH_BITS // 8] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, HASH_BITS // 8)
    return wide.view("<u8").ravel().astype(np.int64)


def group_counts(values: np.ndarray, groups: int) -> bytes:
    """How many values fall into each fine group, in one byte a group where that is enough."""
    counts = np.bincount(values % groups, minlength=groups)
    return counts.astype("<u1" if counts.max() < 256 else "<u4").tobytes()


def points_of(counts: list[bytes], groups: int) -> np.ndarray:
    """The rows that ``group_counts`` made."""
    wide = any(len(c) > groups for c in counts)
    return np.array([np.frombuffer(c, "<u4" if len(c) > groups else "<u1") for c in counts], "<u4" if wide else "<u1")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per document its number of shingles, the hash of its set (null if empty) and the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(text or "") for text in part.column(1).to_pylist()]
                packed = [pack(s) for s in sets]
                nodes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) if s else None for s in packed]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_shingles", "node", "packed"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, packed binary")


def loads(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of 2 ** LOAD_BITS buckets: a fixed-size measure of rarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LOAD_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                values = np.concatenate([unpack(packed) for packed in batch.column(0).slice(at, 1000).to_pylist()])
                total += np.bincount(values >> HASH_BITS - LOAD_BITS, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "load"])

    rows = sets.select("packed").mapInArrow(run, "bucket long, load long").groupBy("bucket").agg(F.sum("load").alias("load")).toPandas()
    total = np.zeros(1 << LOAD_BITS, np.int64)
    total[rows["bucket"]] = rows["load"]
    return total


def rare_shingles(sets: DataFrame, load: np.ndarray) -> DataFrame:
    """(key, part, node) for the shingles of which two similar sets must share one.

    These are the rarest quarter. A key that far more sets have than others is
    dealt over several parts, by node.
    """
    usual = load.mean() + 6 * np.sqrt(load.mean()) + 1
    parts = np.minimum(1 + np.maximum(load - usual, 0) // BLOCK, 4095).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task count once, so that copies don't flood their keys
        for batch in batches:
            keys, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for node, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node is None or node in seen:
                    continue
                seen.add(node)
                values = unpack(packed)
                first = len(values) - -(-PERCENT * len(values) // 100) + 1
                keys.append(values[np.lexsort((values, load[values >> HASH_BITS - LOAD_BITS]))[:first]])
                nodes.append(np.full(first, node))
            key, node = np.concatenate(keys), np.concatenate(nodes)
            several = parts[key >> HASH_BITS - LOAD_BITS]
            part = np.where(several > 1, 1 + node % several, 0)  # 0: the key has only this part
            yield pa.RecordBatch.from_arrays([pa.array(key * 4096 + part), pa.array(node)], ["key", "node"])

    return sets.select("node", "packed").mapInArrow(run, "key long, node long")


def shared_keys(keys: DataFrame, parted: np.ndarray | None = None) -> DataFrame:
    """Blocks (key, members) of at least two sets, each combination of members once per task, and of parts of a divided key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest_node, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()

        def blocks(key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(key)]
            several = (ends - starts > 1) | (key[starts] % 4096 > 0)
            found_keys, found = [], []
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                members = np.unique(node[start:end])
                divided = int(key[start]) % 4096 > 0  # sets in other parts are still to be compared
                same = (int(key[start]) if divided else 0, members.tobytes())
                if (len(members) > 1 or divided) and same not in seen:
                    seen.add(same)
                    found_keys.append(int(key[start]))
                    found.append(members)
            return pa.RecordBatch.from_arrays([pa.array(found_keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["key", "members"])

        for batch in batches:
            key = np.r_[rest_key, batch.column(0).to_numpy()]
            node = np.r_[rest_node, batch.column(1).to_numpy()]
            cut = np.searchsorted(key, key[-1]) if len(key) else 0  # the last key may go on in the next batch
            rest_key, rest_node = key[cut:], node[cut:]
            yield blocks(key[:cut], node[:cut])
        yield blocks(rest_key, rest_node)

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(run, "key long, members array<long>")


class CountTree:
    """An R-tree over count vectors for the sum of coordinate minima."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.fine = points
        coarse = points.reshape(len(points), -1, GROUPS).sum(1, dtype=np.int64)
        self.order = np.lexsort((*coarse.T[:2], sizes))
        self.levels = [(coarse[self.order], sizes[self.order], sizes[self.order])]  # of each box: upper corner, least and largest size
        while len(self.levels[-1][0]) > LEAF:
            top, least, most = self.levels[-1]
            cuts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)))

    def near(self, i: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The points that may be similar enough to point ``i``, and the bounds of their overlap."""
        point = self.fine[i].reshape(-1, GROUPS).sum(0, dtype=np.int64)
        boxes = np.arange(len(self.levels[-1][0]))
        for depth, (top, least, most) in enumerate(reversed(self.levels)):
            bound = np.minimum(top[boxes], point).sum(1)
            # overlap / (size + other - overlap) >= PERCENT / 100 for the smallest other size of the box
            fits = ((100 + PERCENT) * bound >= PERCENT * (size + least[boxes])) & (100 * most[boxes] >= PERCENT * size) & (PERCENT * least[boxes] <= 100 * size)
            boxes, bound = boxes[fits], bound[fits]
            if depth < len(self.levels) - 1:
                below = len(self.levels[-2 - depth][0])
                boxes = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
                boxes = boxes[boxes < below]
        found, sizes = self.order[boxes], self.levels[0][1][boxes]
        bound = np.minimum(self.fine[found], self.fine[i]).sum(1, dtype=np.int64)
        fits = (100 + PERCENT) * bound >= PERCENT * (size + sizes)
        return found[fits], bound[fits]


def trees(batch: pa.RecordBatch, groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, CountTree]]:
    """Of each block its nodes, their components and sizes, and the tree of their points."""
    for members in batch.column(0).to_pylist():
        node, component, size = (np.array([m[name] for m in members]) for name in ("node", "component", "n_shingles"))
        yield node, component, size, CountTree(points_of([m["counts"] for m in members], groups), size)


def likeliest(blocks: DataFrame) -> DataFrame:
    """Pairs (a, b) to verify first: for each set its partner with the largest bound, and that among smaller nodes.

    Blocks hold (node, component, n_shingles, counts).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, _, size, tree in (block for batch in batches for block in trees(batch, FINE_GROUPS[0])):
            found = []
            for i, a in enumerate(node.tolist()):
                near, bound = tree.near(i, size[i])
                likeness = bound / (size[near] + size[i])
                for fits in (node[near] != a, node[near] < a):
                    if fits.any():
                        at = np.lexsort((node[near[fits]], -likeness[fits]))[0]
                        found.append((a, int(node[near[fits]][at]), float(likeness[fits][at])))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["a", "b", "likeness"])

    order = F.struct("likeness", "b")
    best = blocks.select("members").mapInArrow(run, "a long, b long, likeness double").groupBy("a").agg(
        F.max(order).alias("any"), F.max(F.when(F.col("b") < F.col("a"), order)).alias("smaller"))
    return (best.select("a", F.explode(F.array("any.b", "smaller.b")).alias("b")).filter("b IS NOT NULL")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def candidates(blocks: DataFrame) -> DataFrame:
    """All partners to verify for sets of a block: (a, partners), with the components of each pair differing.

    Blocks hold (node, component, n_shingles, counts).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, set[int]] = {}
            for node, component, size, tree in trees(batch, FINE_GROUPS[1]):
                groups, sizes = np.unique(component, return_counts=True)
                main = component == groups[sizes.argmax()]  # has no pairs within, so the others ask for all
                for i in np.flatnonzero(~main):
                    near, _ = tree.near(i, size[i])
                    other = (component[near] != component[i]) & ((node[near] < node[i]) | main[near])  # each pair once
                    if other.any():
                        found.setdefault(int(node[i]), set()).update(node[near[other]].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(map(list, found.values()), pa.list_(pa.int64()))], ["a", "partners"])

    return blocks.select("members").mapInArrow(run, "a long, partners array<long>")


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


def narrowed(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``sets`` without most of those that aren't among ``nodes``, so that a join moves less.

    Only buckets of nodes are broadcast, at most NODE_BUCKETS numbers however
    many nodes there are; the join that follows decides.
    """
    wanted = nodes.select(F.pmod("node", F.lit(NODE_BUCKETS)).alias("bucket")).distinct()
    return sets.join(F.broadcast(wanted), F.pmod("node", F.lit(NODE_BUCKETS)) == F.col("bucket"), "left_semi")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets really are similar enough; for few pairs per set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(unpack(x), unpack(y)) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = lambda x, y: sets.select(F.col("node").alias(x), F.col("packed").alias(y))
    return (pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def verified_tiles(found: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar pairs among ``found`` (a, partners); for many partners per set.

    Sets meet in tiles of about TILE of them, so that each travels once per
    tile and not once per pair. What a tile has linked already isn't compared.
    """
    nodes = stored(nodes.distinct(), "nodes")
    sides = 1 + nodes.count() // TILE
    home, side = F.pmod("node", F.lit(sides)), F.sequence(F.lit(0), F.lit(sides - 1))
    tiles = F.array_union(F.transform(side, lambda i: home * sides + i), F.transform(side, lambda i: i * sides + home))
    held = narrowed(sets, nodes).join(nodes, "node").select(F.explode(tiles).alias("tile"), "node", "packed")
    asked = (found.select("a", "partners", F.explode(side).alias("i"))
             .select((F.pmod("a", F.lit(sides)) * sides + F.col("i")).alias("tile"), "a",
                     F.filter("partners", lambda b: F.pmod(b, F.lit(sides)) == F.col("i")).alias("partners")).filter(F.size("partners") > 0))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        packed, linked, links = dict(zip(right["node"], right["packed"])), {}, []

        def root(x: int) -> int:
            while (up := linked.get(x, x)) != x:
                linked[x] = linked.get(up, up)
                x = up
            return x

        for a, partners in left.groupby("a")["partners"]:
            own = unpack(packed[a])
            for b in set(np.concatenate(partners.to_list()).tolist()):
                if (x := root(a)) != (y := root(b)) and similar(own, unpack(packed[b])):
                    linked[x] = y
                    links.append((a, b))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return asked.groupBy("tile").cogroup(held.groupBy("tile")).applyInPandas(compare, "a long, b long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest doc_id that links lead to.

    Takes unique doc_id and text. Words are what ASCII white space separates,
    without regard to the case of A to Z; a text of one to four words is one
    shingle, and one without words (or null) is linked with nothing.
    """
    with ExitStack() as until_grouped:
        with stored_for_now(shingle_sets(documents), "every_set") as every:
            found = stored(every.select("doc_id", "n_shingles", "node"), "documents")
            filled = every.filter(F.col("node").isNotNull())
            blocks = shared_keys(rare_shingles(filled, loads(filled)))
            # Similar sets share many keys, whose blocks are then the same; the parts of a divided key stay together.
            blocks = stored(blocks.withColumn("of", F.when(F.pmod("key", F.lit(4096)) > 0, F.col("key")))
                            .groupBy("of", "members").agg(F.min("key").alias("key")).drop("of"), "blocks")
            members = blocks.select(F.floor(F.col("key") / 4096).alias("key"), F.pmod("key", F.lit(4096)).alias("part"), F.explode("members").alias("node"))
            # Only sets that share a rare shingle with another are needed from here on, each once.
            compared = (narrowed(filled, members).join(members.select("node").distinct(), "node", "left_semi")
                        .select("node", "n_shingles", "packed").dropDuplicates(["node"]))
            sets = until_grouped.enter_context(stored_for_now(compared, "compared_sets", "node"))
        return grouped(found, members, sets)


def points(sets: DataFrame, groups: int) -> DataFrame:
    """The counts by group of each set: node, n_shingles and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [group_counts(unpack(packed), groups) for packed in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.binary())], ["node", "n_shingles", "counts"])

    return sets.select("node", "n_shingles", "packed").mapInArrow(run, "node long, n_shingles long, counts binary")


def grouped(found: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of documents (doc_id, n_shingles, node) from the blocks of sets to compare (key, part, node) and the sets.

    The result doesn't read ``sets`` any more.
    """
    collect = F.collect_list(F.struct("node", "component", "n_shingles", "counts")).alias("members")

    once = members.join(points(sets, FINE_GROUPS[0]), "node").withColumn("component", F.col("node")).groupBy("key", "part").agg(collect)
    pairs = stored(likeliest(once), "pairs")
    links = stored(verified(pairs, sets), "links")
    groups = components(links)

    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_key = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    mixed = (by_key.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"),
                                       F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts")).filter("groups > 1"))
    # The largest group of a key stays where it is, and all others come to each of its parts.
    again = (placed.join(mixed, "key").withColumn("part", F.explode(F.when(
        F.col("component") == F.col("main"), F.array("part")).otherwise(F.col("parts"))))
        .join(points(sets, FINE_GROUPS[1]), "node").groupBy("key", "part").agg(collect))
    rest = stored(candidates(again), "partners")
    nodes = rest.select(F.col("a").alias("node")).union(rest.select(F.explode("partners")))
    more = stored(verified_tiles(rest, nodes, sets), "links")
    groups = components(links.union(more))

    placed = found.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("low"))
    return placed.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))
