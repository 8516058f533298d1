"""Packing pieces of documents into sequences by minimum bin slack.

Which lengths share a sequence depends only on how many pieces have each
length, a table of at most ``capacity`` rows. The plan is made from it: for the
longest piece left, a bitset of reachable sums finds the fullest sequence that
the remaining lengths allow, and that combination is taken as often as they
last. Each row of the plan says which pieces of a length, by their rank among
pieces of that length, go where. Ranks come from counts for each task, so that
a length shared by most pieces is never ranked in one place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.tables import stored
from logtable.llm.workers import kept

CACHED_PARTS = 500_000  # about 100 MB
# Letters, digits and white space of Latin-1 in lower case, and how the vocabulary cuts a text into parts.
LETTERS, DIGITS, SPACE = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
PARTS = re.compile(f"[{LETTERS}]+|[{DIGITS}]|'(?:s|t|re|ve|m|ll|d)|[^{LETTERS}{DIGITS}{SPACE}]+").findall
LATIN = re.compile("[\0-\xff]*").fullmatch
PLAN = "length long, from_rank long, to_rank long, copies long, first_sequence long, first_offset long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    ``counts`` says how many pieces of each length are left. Long pieces are
    preferred among equally full combinations, which keeps short ones for later.
    """
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, several = min(counts[length], room // length), 1
        while left:
            several = min(several, left)
            steps.append((reach, length, several))
            reach |= reach << several * length & (2 << room) - 1
            left -= several
            several *= 2
        if reach >> room:
            break
    total, found = reach.bit_length() - 1, {}
    for before, length, several in reversed(steps):
        if not before >> total & 1:
            total -= several * length
            found[length] = found.get(length, 0) + several
    return found


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of PLAN that place every piece; at most ``capacity`` combinations are needed."""
    counts, ranks, sequence, rows = {n: c for n, c in counts.items() if c}, {}, 0, []
    while counts:
        longest = max(counts)
        rest = {n: c - (n == longest) for n, c in counts.items() if c > (n == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[n] // c for n, c in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rank = ranks.get(length, 0)
            rows.append((length, rank, rank + times * copies, copies, sequence, offset))
            ranks[length] = rank + times * copies
            offset += copies * length
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a long column length.

    Lengths must lie between 1 and ``capacity``. Sequences are filled without
    gaps from offset 0. Ties between pieces of one length are broken freely.
    An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    placed = stored(pieces.withColumn("_task", F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    by_task = placed.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    ranked = (placed.withColumn("_place", F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")))
              .join(starts, ["length", "_task"]).withColumn("_rank", F.col("_start") + F.col("_place") - 1))
    # At most one row for each combination and length in it: bounded by the capacity, not by the data.
    where = F.broadcast(spark.createDataFrame(plan(counts, capacity), PLAN).withColumnRenamed("length", "_length"))
    nth = F.col("_rank") - F.col("from_rank")
    return (ranked.join(where, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("from_rank"))
                        & (F.col("_rank") < F.col("to_rank")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset")))


class PartCache:
    """Token ids by a ``tokenizers`` vocabulary that ignores case and white space and marks the ends of words.

    Such a vocabulary first cuts a text into words, digits and signs, and encodes
    each by itself. In texts of Latin-1 characters the cuts are found here, and
    each distinct part is encoded once: new ones together, as one text, from whose
    end marks each part gets its own ids. Other texts, and those that may hold
    special tokens, go to the library whole.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.ids) > CACHED_PARTS:
            self.ids.clear()
        cut = [PARTS(text.lower()) if "<|" not in text and LATIN(text) else None for text in texts]
        self.learn(list(set().union(*filter(None, cut)).difference(self.ids)))
        return [self.library([text])[0].tobytes() if parts is None else b"".join(map(self.ids.__getitem__, parts))
                for text, parts in zip(texts, cut)]

    def library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: list[str]) -> None:
        for at in range(0, len(parts), 1000):
            some = parts[at:at + 1000]
            ids = self.library([" ".join(some)])[0]
            data, stops = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.ids.update((part, data[start:stop]) for part, start, stop in zip(some, [0, *stops], stops, strict=False))


def document_pieces(documents: DataFrame, definition: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than ``capacity``.

    Takes doc_id and text (null: empty, which still has the end token). Returns
    per piece doc_id, piece, start, length and the CRC-32 of its ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size, end = kept(PartCache, definition), 4 * capacity, end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    ids += end
                    rows += [(doc_id, i, start // 4, len(ids[start:start + size]) // 4, zlib.crc32(ids[start:start + size]))
                             for i, start in enumerate(range(0, len(ids), size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")
