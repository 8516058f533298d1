"""From raw documents to training sequences.

Stages run in order; each takes what the one before kept and, but for the last,
returns the columns of ``documents``. ``run`` writes every stage's result to the
folder that ``spark.checkpoint.dir`` names, and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.llm import line_quality, line_runs, personal_data, sequence_packing, shingle_join
from logtable.llm.tables import read, ship_package, stored, tokenizer_file

ship_package()


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier takes as good; it learns from the labelled ones."""
    field = line_quality.learn(docs, read(spark, sf_dir, "labels"))
    scores = line_quality.score(docs, field).filter(F.col("score") >= line_quality.CUT)
    return docs.join(scores.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share."""
    return with_length(line_runs.drop_shared_lines(docs), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest doc_id."""
    first = shingle_join.similar_documents(docs).filter("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return with_length(personal_data.redact(docs), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return sequence_packing.pack(sequence_packing.document_pieces(docs, tokenizer_file("word_bpe_49k.json"), 2048), 2048)


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with n_chars as of the new text."""
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
