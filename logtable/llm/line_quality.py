"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is measured on the line and on
its neighbours, and neighbouring lines tend to agree. The field learns from
documents of known quality, whose lines all take the document's label; a
document's score is the chance of good lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.workers import release

SYMBOLS = b"#*$%&|<>!{}=~^\\_"
N_FEATURES = 9
CUT = 0.3  # documents that score less are taken as bad
PADDED = 500_000  # lines handled at once, which bounds memory


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with its neighbours', and the lines' lengths."""
    lines = text.encode("utf-8", "replace").split(b"\n")
    rows, seen = np.zeros((len(lines) + 2, N_FEATURES)), set()
    for i, line in enumerate(lines, 1):
        words = line.split()
        if not words:
            continue
        size, n = len(line), len(words)
        letters = line.translate(None, SYMBOLS)
        upper = len(line) - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        distinct = len(set(words))
        ends = line.count(b".") + line.count(b",")
        rows[i] = (1, min(1, 5 * (size - len(letters)) / size), upper / size, distinct / n if n > 9 else 1,
                   min(1, size / n / 20), np.log1p(n) / 8, line in seen, min(1, 5 * ends / n),
                   distinct < 0.5 * n if n > 9 else 0)
        seen.add(line)
    return np.c_[rows[1:-1], rows[:-2], rows[2:]], np.array([len(line) + 1 for line in lines], float)


class LineField:
    """Weights of the features for "good", and of each pair of neighbouring labels."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray, shift: float = 0.0):
        self.weights, self.pairs, self.shift = weights, pairs, shift

    def quality(self, lines: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
        """A score from 0 to 1 for each document: its chance of good lines, weighted by their length."""
        good, _ = self.marginals([f @ self.weights for f in lines])
        mean = np.clip([np.average(g, weights=size) for g, size in zip(good, sizes)], 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-(np.log(mean / (1 - mean)) + self.shift)))

    def marginals(self, emissions: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """The chance of "good" for each line of each document, and expected label pairs over all.

        Documents of similar length go together, as many as fit into PADDED
        lines once all are as long as the longest of them.
        """
        order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
        found, expected, at = [None] * len(order), np.zeros((2, 2)), 0
        while at < len(order):
            some = order[at:at + max(1, PADDED // max(1, len(emissions[order[at]])))]
            good, pairs = self.side_by_side([emissions[i] for i in some])
            for i, chances in zip(some, good):
                found[i] = chances
            expected += pairs
            at += len(some)
        return found, expected

    def side_by_side(self, emissions: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """``marginals`` of documents sorted by length, longest first.

        Runs forward and backward over all of them at once; those still going
        are the first rows at every step.
        """
        sizes = np.array([len(e) for e in emissions])
        steps = sizes[0]
        going = [int(np.searchsorted(-sizes, -t, "left")) for t in range(steps)]
        local = np.ones((len(sizes), steps, 2))
        for row, e in enumerate(emissions):
            e = np.clip(e, -30, 30)
            local[row, :len(e)] = np.c_[1 / (1 + np.exp(e)), 1 / (1 + np.exp(-e))]
        pair = np.exp(self.pairs)
        ahead, behind = np.ones_like(local), np.ones_like(local)
        for t in range(steps):
            n = going[t]
            value = local[:n, t] * (ahead[:n, t - 1] @ pair if t else 1)
            ahead[:n, t] = value / value.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(steps - 2, -1, -1):
            n = going[t + 1]
            after = local[:n, t + 1] * behind[:n, t + 1]
            joint = ahead[:n, t, :, None] * pair * after[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            value = after @ pair.T
            behind[:n, t] = value / value.sum(1, keepdims=True)
        both = ahead * behind
        good = both[..., 1] / np.maximum(both.sum(2), 1e-300)
        return [row[:size] for row, size in zip(good, sizes)], expected

    @classmethod
    def fit(cls, documents: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, cut: float = CUT,
            steps: int = 100) -> LineField:
        """Gradient ascent (Adam) on the likelihood of the label sequences.

        Scores are then shifted so that ``cut`` separates the documents best.
        """
        lengths = sizes
        every, sizes = np.concatenate(documents), np.array([len(d) for d in documents])
        cuts, truth = np.cumsum(sizes)[:-1], np.repeat(labels, sizes).astype(float)
        known = np.diag([float(((sizes - 1) * (labels == k)).sum()) for k in (0, 1)])
        values, mean, square = np.zeros(every.shape[1] + 4), 0.0, 0.0
        for step in range(1, steps + 1):
            field = cls(values[:-4], values[-4:].reshape(2, 2))
            good, expected = field.marginals(np.split(every @ field.weights, cuts))
            slope = np.r_[every.T @ (truth - np.concatenate(good)), (known - expected).ravel()] / len(documents) - 1e-3 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            values = values + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        field = cls(values[:-4], values[-4:].reshape(2, 2))
        found = field.quality(documents, lengths)
        order = np.argsort(found)
        # Of documents in the order of their scores: wrong ones if all before each place are taken as bad.
        wrong = np.r_[0, np.cumsum(2 * labels[order] - 1)]
        place = int(np.flatnonzero(wrong == wrong.min()).mean())
        edges = np.log(np.r_[1e-9, found[order], 1 - 1e-9] / (1 - np.r_[1e-9, found[order], 1 - 1e-9]))
        field.shift = float(np.log(cut / (1 - cut)) - edges[place:place + 2].mean())
        return field


def learn(documents: DataFrame, labels: DataFrame, sample_size: int = 4000, max_lines: int = 100) -> LineField:
    """Fit on at most ``sample_size`` documents of ``labels`` (doc_id, quality), chosen by a hash of their ids.

    Documents of more than ``max_lines`` lines are left out of the fit, which
    bounds its memory. Without labelled documents every score is a half.
    """
    known = labels.filter("quality IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(sample_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(text or "") for text in batch.column(0).to_pylist()]
            rows = pa.RecordBatch.from_arrays([batch.column(1), pa.array([np.c_[f, size].astype("<f8").tobytes() for f, size in found], pa.binary())], ["quality", "lines"])
            yield rows.filter(pa.array([len(size) <= max_lines for _, size in found], pa.bool_()))

    # At most ``sample_size`` rows of two numbers.
    rows = (documents.select("doc_id", "text").join(F.broadcast(known.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
            .select("text", "quality").mapInArrow(run, "quality int, lines binary").collect())
    if not rows:
        return LineField(np.zeros(3 * N_FEATURES), np.zeros((2, 2)))
    lines = [np.frombuffer(r["lines"], "<f8").reshape(-1, 3 * N_FEATURES + 1) for r in rows]
    return LineField.fit([x[:, :-1] for x in lines], [x[:, -1] for x in lines], np.array([r["quality"] for r in rows]))


def score(documents: DataFrame, field: LineField) -> DataFrame:
    """doc_id and score, 0 to 1: the chance of good lines weighted by their length.

    Takes doc_id and text (null: empty, one line without features). Repeated
    rows stay repeated, and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            scores, lines, sizes = [], [], []
            for i in range(batch.num_rows):
                features, size = line_features(batch.column(1)[i].as_py() or "")
                lines.append(features)
                sizes.append(size)
                if len(lines) == 200 or i == batch.num_rows - 1 or sum(map(len, sizes)) > PADDED // 10:
                    scores += field.quality(lines, sizes).tolist()
                    lines, sizes = [], []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
