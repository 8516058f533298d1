"""Ranking all documents for a set of queries, term by term.

Terms are dealt to a few owners, rare ones to the first. For every query and
block of documents a bundle travels from owner to owner, carrying the scores that
documents have so far; each owner adds what its terms contribute. After every
owner a query knows a score that its k-th best document reaches. A document that
can't reach it even with the most that later terms give leaves the bundle, so
that common terms, found last, open few new ones. No result is lost by this.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.tables import stored

BLOCK = 1000  # documents
OWNERS = (0.002, 0.05, 1.0)  # the largest share of documents that an owner's terms are found in
FILTER_SIZE = 1 << 20  # hashes by which documents' terms are told from words that no query has
# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
LETTERS = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """One row (key, term) for each term of a query; rows that share a key are one query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[term.decode() for term in set(terms_of(text))] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["key", "terms"])

    return queries.select(F.col(key).alias("key"), "text").mapInArrow(run, "key long, terms array<string>").select(
        "key", F.explode("terms").alias("term")).distinct()


def counted_terms(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """For each document with a term: its count of terms ``n``, and those whose hash is wanted with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = wanted.tobytes()
        for batch in batches:
            ids, lengths, terms = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    ids.append(doc_id)
                    lengths.append(len(words))
                    terms.append([{"term": term.decode(), "tf": tf} for term, tf in Counter(words).items() if flags[zlib.crc32(term) % FILTER_SIZE]])
            kind = pa.list_(pa.struct([("term", pa.string()), ("tf", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, kind)], ["doc_id", "n", "terms"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<struct<term:string,tf:long>>")


def add_terms(k: int):
    """What an owner does to the bundles of a block, given its postings there."""
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        by_term = postings.sort_by("term_id")
        terms, starts = np.unique(by_term["term_id"].to_numpy(), return_index=True)
        ends = [*starts[1:], len(by_term)]
        place = {term: slice(start, end) for term, start, end in zip(terms.tolist(), starts, ends)}
        carried = [np.asarray(x or [], np.int64) for x in bundles["docs"].to_pylist()]
        docs, at = np.unique(np.concatenate([by_term["doc_id"].to_numpy(), *carried]), return_inverse=True)
        gains, done = by_term["gain"].to_numpy(), len(by_term)
        kept, scores, best = [], [], []
        for own, before, asked, rest, least in zip(carried, *(bundles[c].to_pylist() for c in ("scores", "term_ids", "rest", "least"))):
            total = np.zeros(len(docs), np.int64)
            total[at[done:done + len(own)]] = before or []
            done += len(own)
            for term in asked:
                if term in place:
                    np.add.at(total, at[place[term]], gains[place[term]])
            top = np.sort(total[total > 0])[::-1][:k]
            stay = (total > 0) & (total + rest >= max(least, top[-1] if len(top) == k else 0))
            kept.append(docs[stay])
            scores.append(total[stay])
            best.append(top)
        numbers = pa.list_(pa.int64())
        return pa.table({"query": bundles["query"], "block": bundles["block"], "docs": pa.array(kept, numbers),
                         "scores": pa.array(scores, numbers), "best": pa.array(best, numbers)})

    return run


def highest(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each query, numbered from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query: (key, rank, doc_id, score).

    A term adds its weight floor(1000 ln((2N+2)/(2df+1))) times how often a
    document has it, with less for each further time and for long documents.
    All but the weight is integer arithmetic, so any order of adding gives the
    same score. Equal scores stand by ascending doc_id; a score of 0 is no result.

    ``documents`` has doc_id and text, ``queries`` a key of type long and text;
    other columns are ignored. Null texts have no terms. Rows that share a doc_id
    add up, and those without one are counted but not ranked.
    """
    asked = stored(query_terms(queries, key), "query-terms")
    wanted = np.zeros(FILTER_SIZE, bool)
    wanted[[row[0] for row in asked.select(F.crc32(F.col("term").cast("binary")) % FILTER_SIZE).distinct().collect()]] = True  # at most FILTER_SIZE numbers
    counted = stored(counted_terms(documents, wanted), "document-terms")
    with_terms, length = counted.agg(F.count("*"), F.sum("n")).first()
    blocks = -(-with_terms // BLOCK) or 1
    shorter = 10 + F.expr(f"(90 * n * {with_terms}) div {length or 1}")
    postings = (counted.filter("doc_id is not null").withColumn("m", shorter)
                .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "m", F.inline("terms"))
                .select("doc_id", "block", "term", F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)").alias("gain")))

    share = F.col("df") / with_terms if with_terms else F.lit(0.0)
    owner = F.size(F.filter(F.array(*map(F.lit, OWNERS[:-1])), lambda most: most < share))
    found = counted.select(F.explode("terms.term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    most = postings.groupBy("term").agg(F.max("gain").alias("most"))
    terms = stored(asked.select("term").distinct().join(found, "term").join(most, "term").select(
        "term", F.monotonically_increasing_id().alias("term_id"), owner.alias("owner"), "most",
        F.floor(1000 * F.log((2 * F.lit(with_terms) + 2) / (2 * F.col("df") + 1))).alias("weight")), "term-owners")
    plans = stored(asked.join(terms, "term").groupBy("key").agg(
        F.collect_list(F.struct("owner", "term_id", (F.col("weight") * F.col("most")).alias("most"))).alias("terms"))
        .withColumn("query", F.monotonically_increasing_id()), "queries")

    numbers = F.array().cast("array<long>")
    bundles = plans.select("query", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), numbers.alias("docs"), numbers.alias("scores"))
    reached = plans.select("query", F.lit(0).cast("long").alias("least"))
    for stage in range(len(OWNERS)):
        own = F.transform(F.filter("terms", lambda x: x["owner"] == stage), lambda x: x["term_id"])
        rest = F.aggregate(F.filter("terms", lambda x: x["owner"] > stage), F.lit(0).cast("long"), lambda total, x: total + x["most"])
        visiting = bundles.join(plans.select("query", own.alias("term_ids"), rest.alias("rest")).join(reached, "query"), "query")
        served = postings.join(terms.filter(F.col("owner") == stage).select("term", "term_id", "weight"), "term").select(
            "block", "doc_id", "term_id", (F.col("weight") * F.col("gain")).alias("gain"))
        bundles = stored(visiting.groupBy("block").cogroup(served.groupBy("block")).applyInArrow(
            add_terms(k), "query long, block int, docs array<long>, scores array<long>, best array<long>"), f"bundles-{stage}")
        scores = highest(bundles.select("query", F.explode("best").alias("score")), k, F.desc("score"))
        reached = plans.select("query").join(scores.filter(F.col("rank") == k), "query", "left").select("query", F.coalesce("score", F.lit(0)).alias("least"))
        bundles = bundles.drop("best")
    results = bundles.select("query", F.inline(F.arrays_zip(F.col("docs").alias("doc_id"), F.col("scores").alias("score"))))
    return highest(results, k, F.desc("score"), F.asc("doc_id")).join(plans, "query").select(F.col("key").alias(key), "rank", "doc_id", "score")
