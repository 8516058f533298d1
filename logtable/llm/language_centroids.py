"""Language identification by the nearest centroid.

A text is the vector of its byte trigrams, weighted by TF-IDF and of length one.
Each language has a few centroids, since its texts fall into kinds (prose,
licences, listings). A text gets the language of the centroid with the largest
cosine; one that is further from it than nearly all texts of that language is
marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13  # trigrams are hashed into so many
BLOCK = 1 << 20  # bytes of a text that are counted at once
UNKNOWN = "und"
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))  # other ASCII turns into a space


@dataclass
class Languages:
    """What was learnt: the weight of each bucket, and one entry per centroid."""

    weights: np.ndarray
    names: list[str]
    centroids: np.ndarray
    limits: np.ndarray  # the cosine below which a text isn't accepted


def trigrams(text: str) -> np.ndarray:
    """How often each bucket occurs in ``text``, in lower case and with one space for each run of other ASCII than letters."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(LETTERS), np.uint8)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, BLOCK):
        part = data[at:at + BLOCK + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


def vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    found = np.empty((len(texts), BUCKETS), np.float32)
    for row, text in zip(found, texts):
        row[:] = trigrams(text)
    np.log1p(found, out=found)
    found *= weights
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def document_counts(labelled: DataFrame) -> DataFrame:
    """In how many texts each bucket occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += trigrams(text.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "texts"])

    return labelled.select("text").mapInArrow(run, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))


def clustered(points: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one, begun with points far from each other."""
    centres = points.mean(0, keepdims=True)
    while len(centres) < min(clusters, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.array([points[nearest == i].sum(0) for i in range(len(centres)) if (nearest == i).any()])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def learn(documents: DataFrame, sample: int = 500, clusters: int = 3, rejected: float = 0.005) -> Languages:
    """Learn the languages of ``documents`` (doc_id, text, lang).

    Rows without a language, or whose text is null or has no letter, teach
    nothing. Weights come from all texts. Centroids come from about ``sample``
    texts of each language, chosen by a hash of doc_id; ``rejected`` is the share
    of these that falls below a language's limit.
    """
    labelled = documents.select("doc_id", "text", "lang").filter("text rlike '\\\\p{L}' and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    total = sum(counts.values())
    texts = np.zeros(BUCKETS)
    for row in document_counts(labelled).collect():  # one row for each bucket
        texts[row["bucket"]] = row["texts"]
    weights = (np.log((1 + total) / (1 + texts)) + 1).astype(np.float32)
    if not counts:
        return Languages(weights, [], np.empty((0, BUCKETS), np.float32), np.empty(0))

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        points = vectors(group["text"].tolist(), weights)
        centres = clustered(points, clusters)
        limit = float(np.quantile((points @ centres.T).max(1), rejected))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centres), "limit": limit})

    sizes = labelled.sparkSession.createDataFrame(list(counts.items()), "lang string, n long")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("n") < sample
    found = (labelled.join(F.broadcast(sizes), "lang").filter(chosen).select("lang", "text")
             .groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, limit double").collect())
    found.sort(key=lambda row: row["lang"])
    return Languages(weights, [row["lang"] for row in found], np.array([row["centroid"] for row in found], np.float32),
                     np.array([row["limit"] for row in found]))


def identify(documents: DataFrame, languages: Languages) -> DataFrame:
    """The language of each text: doc_id, lang, score (the cosine, 0 to 1) and accepted.

    Other columns are ignored and repeated rows stay repeated. A text that is
    null or has no letter gives ``und`` and 0, as do all if no language was learnt.
    Of languages that are equally near the first by name is taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = batch.column(1).to_pylist()
                names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                known = [i for i, text in enumerate(texts) if languages.names and has_letter(text)]
                if known:
                    near = vectors([texts[i] for i in known], languages.weights) @ languages.centroids.T
                    for i, best, score in zip(known, near.argmax(1), near.max(1)):
                        names[i], scores[i], accepted[i] = languages.names[best], min(1.0, max(0.0, score)), score >= languages.limits[best]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores), pa.array(accepted)],
                                                 ["doc_id", "lang", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang string, score double, accepted boolean")
