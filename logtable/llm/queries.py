"""The operators applied to whole tables, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.llm import (divergence_rules, hash_manifest, language_centroids, line_quality, line_runs, page_templates, personal_data, prefix_bpe, sequence_packing,
                          shingle_join, term_pipeline, token_counts, vector_search)
from logtable.llm.tables import new_folder, read, ship_package, tokenizer_file
from logtable.llm.text import lower_ascii

ship_package()


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of at most 2048, one row per piece with its place."""
    pieces = sequence_packing.document_pieces(read(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)
    return sequence_packing.pack(pieces, 2048)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.similar_documents(read(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for each document, learnt from four fifths of the labelled ones."""
    documents, labels = read(spark, base, "documents"), read(spark, base, "labels")
    field = line_quality.learn(documents, labels.filter(~line_quality.held_out()))
    return line_quality.score(documents, field).select(
        "doc_id", line_quality.held_out().alias("held_out"), "score", (F.col("score") >= line_quality.CUT).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("base", (lambda kind: lambda x: x["kind"] == kind)(kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.FORMATS]
    return personal_data.find(read(spark, base, "documents")).select(
        "doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def shared_lines_dropped(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return line_runs.drop_shared_lines(read(spark, base, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    found = prefix_bpe.round_trip(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts for each document and whether quality rules keep it."""
    return divergence_rules.judge(read(spark, base, "documents"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return page_templates.main_text(read(spark, base, "pages"))


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """The place of each document in a manifest of all, and a drill that notices changed texts.

    Every third document, by checksum of its id, is checked with its text in
    lower case, as if someone had changed it after the manifest was written.
    """
    def leaf(text: Column) -> Column:
        return hash_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = read(spark, base, "documents").select(
        "doc_id", "lang", leaf(F.col("text")).alias("node"), F.when(changed, leaf(lower_ascii(F.col("text")))).alias("changed"))
    folder = new_folder(spark, "manifest")
    hash_manifest.write_manifest(leaves, "lang", "doc_id", folder)
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return hash_manifest.read_proofs(spark, folder).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", hash_manifest.digest(siblings).alias("proof_sha256"),
        hash_manifest.folded(F.coalesce("changed", "node"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    documents = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_centroids.identify(documents, language_centroids.learn(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test data."""
    return term_pipeline.rank_documents(read(spark, base, "documents"), read(spark, base, "benchmark"), "item_id", 10)
