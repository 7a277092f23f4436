"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the ``documents`` schema and any extra columns, keeping ``n_chars`` in sync with the text. The first stage
drops null, empty and blank texts, and the third drops duplicate rows. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.llm.line_rules import clean_lines
from wedgework.llm.near_duplicates import drop_near_duplicates
from wedgework.llm.pii import redact_pii
from wedgework.llm.quality import fit_quality_model, filter_by_quality
from wedgework.llm.queries import document_pieces, read_corpus_table
from wedgework.plans.checkpoints import CheckpointSeries


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the weakly supervised quality classifier and filter out low-quality documents."""
    return filter_by_quality(docs, fit_quality_model(docs))


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or lose too much text."""
    return clean_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate class."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece with its token IDs and sequence position."""
    return document_pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_line_rules),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = CheckpointSeries()
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir)).rows
    return docs
