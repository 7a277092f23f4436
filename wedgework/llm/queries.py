"""Predefined corpus jobs over a directory of tables, each a function of ``(spark, data_dir)``.

The jobs read the full ``documents`` ``(doc_id, text)``, ``embeddings`` ``(vec_id, embedding)`` and
``conversations`` ``(conv_id, turn, role, text)`` tables, and load tokenizer files from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from wedgework.functions.arithmetic import integer_divide
from wedgework.llm.arrays import ID_BYTES
from wedgework.llm.line_rules import build_line_report
from wedgework.llm.near_duplicates import find_near_duplicate_classes
from wedgework.llm.neighbors import build_index, nearest_neighbors
from wedgework.llm.packing import SequenceLimits, pack_conversations, pack_documents
from wedgework.llm.pii import BASE_KINDS, find_pii
from wedgework.llm.quality import fit_quality_model, score_documents
from wedgework.llm.token_counts import count_tokens
from wedgework.llm.token_store import read_token_store, write_token_store
from wedgework.llm.tokenizer import tokenizer_path
from wedgework.llm.viterbi import encode_documents
from wedgework.plans.checkpoints import new_output_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
QUERY_ID_STRIDE = 100
# Capping loss tokens bounds the logits that a training step must hold in memory.
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1792)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors, excluding itself, of each vector whose id is a multiple of ``QUERY_ID_STRIDE``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), k=10
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their binary ``ids`` and checksums."""
    pieces = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    summary_exprs = ("crc32(ids) AS ids_crc32", "example_tokens AS doc_tokens")
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        *summary_exprs,
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    return document_pieces(_read_documents(spark, data_dir)).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation piece's position in packed sequences that also cap assistant tokens."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    pieces = pack_conversations(
        turns, tokenizer_path(WORD_TOKENIZER), END_ID, INSTRUCTION_LIMITS
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids", "loss_mask")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count, and whether the ids decode back to its text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "round_trips", "ids"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store to ``output_dir``, then read back each document's offset, token count and checksum."""
    store = output_dir or new_output_path(spark, "token-store")
    write_token_store(
        _read_documents(spark, data_dir), store, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    n_tokens = integer_divide(length("ids"), ID_BYTES).alias("n_tokens")
    return read_token_store(spark, store).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, the lines removed by cleaning, and whether it is kept."""
    return build_line_report(_read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pre-token count, SentencePiece token count and segmentation score."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the unlabelled documents and return each one's score and ``kept`` flag."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_quality_model(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, and whether it is kept as the class representative."""
    return find_near_duplicate_classes(_read_documents(spark, data_dir))
