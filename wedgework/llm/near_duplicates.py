"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Two texts match if the similarity of their shingle bags meets the threshold. A duplicate class is a connected
component of these matches.

1. Compute a BagMinHash signature for each text and collapse exact duplicates into one node.
2. Split signatures into LSH bands. Nodes that share a band, and whose full signatures agree closely enough to
   plausibly meet the threshold, form candidate clusters (*families*). This shuffles signatures but no text.
3. Verify each cluster with the exact similarity. Each text is shuffled once, rather than once per band or pair.

Buckets and clusters of any size are searched exhaustively in bounded blocks (see ``linking``).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from wedgework.llm.arrays import from_binary, splitmix64, to_binary
from wedgework.llm.bag_minhash import ShingleBags, WeightedJaccardMatcher
from wedgework.llm.batches import apply_text_udf, temp_column_name, sanitized_text
from wedgework.llm.linking import find_similarity_components
from wedgework.plans.checkpoints import materialize, materialize_counted
from wedgework.plans.sizes import SizedTable, with_join_hint, materialize_sized
from wedgework.plans.skew import count_keys, compact_for_write

# False-negative probability of the signature agreement filter for a pair at the threshold.
_PRUNE_PROBABILITY = 1e-7
# A signature is stored as 16 bits per component.
_SIGNATURE_DTYPE = np.dtype("<u2")
# Estimated size of a row with a text digest and a few numeric columns.
_KEY_ROW_BYTES = 96
# Signature computation is fastest when its arrays fit in the CPU cache.
_SIGNATURE_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares no LSH band with probability 5e-8. Each task compares blocks
    limited to roughly ``block_rows`` signatures or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    @property
    def components(self) -> int:
        """Number of components in a signature."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the number of equal signature components below which two texts almost certainly do not match."""
        n, p = self.components, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= _PRUNE_PROBABILITY for probability in binomial_cdf)

    def sign(self, texts: pa.Array) -> dict:
        """Compute the binary-encoded BagMinHash signature of each text."""
        raw_signatures = ShingleBags.of(texts, self.shingle_words).signatures(
            self.components
        )
        hashes = (
            splitmix64(raw_signatures.view(np.uint64)).astype(_SIGNATURE_DTYPE).ravel()
        )
        return {
            "signature": to_binary(hashes, np.arange(len(texts) + 1) * self.components)
        }


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _row_key(digest: Column) -> Column:
    """Build a row key from the document id and text digest. Keys sort by id (nulls last), then by digest."""
    doc_id = col("doc_id").cast("long")
    sortable_id = unhex(lpad(F.hex(doc_id.bitwiseXOR(-(1 << 63))), 18, "0"))
    return concat(coalesce(sortable_id, lit(b"\x01")), digest)


class _DuplicateSearch:
    """Materialized intermediate tables for a near-duplicate search.

    ``rows`` has one row per document. ``texts`` has one row per distinct text, with its smallest row key and that
    row's id. ``moves`` maps each text that has a near duplicate to the canonical row of its class.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._docs, self._similarity = docs, config
        signature = apply_text_udf(
            config.sign, "signature binary", _SIGNATURE_SLICE_BYTES
        )["signature"]
        doc_signatures = docs.select(
            "doc_id", _text_digest().alias("digest"), signature.alias("signature")
        )
        self.rows, self.count = materialize_counted(doc_signatures)
        canonical_row = F.min(
            struct(_row_key(col("digest")).alias("key"), "doc_id", "signature")
        ).alias("first")
        distinct_texts = compact_for_write(
            self.rows.groupBy("digest").agg(canonical_row).select("digest", "first.*"),
            self.count,
        )
        self.texts = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        self.moves = self._first_rows(self._verified_classes(self._families()))

    def _store(self, df: DataFrame) -> SizedTable:
        return materialize_sized(compact_for_write(df, self.count))

    def _families(self) -> DataFrame:
        config = self._similarity
        min_agreement = self._similarity.least_agreement()

        def build_signature_matcher(
            signatures: pa.Array,
        ) -> Callable[[int, np.ndarray], np.ndarray]:
            hashes = from_binary(signatures, _SIGNATURE_DTYPE)[0].reshape(
                len(signatures), -1
            )
            return lambda row, candidates: candidates[
                (hashes[candidates] == hashes[row]).sum(axis=1) >= min_agreement
            ]

        band_bytes = config.band_rows * _SIGNATURE_DTYPE.itemsize
        band = col("band")
        banded = self.texts.withColumn(
            "band", explode(sequence(lit(0), lit(config.bands - 1)))
        )
        bucket = xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        )
        members = banded.select(bucket.alias("group"), "node", lit(1).alias("weight"))
        size_bytes = self.count * (
            config.components * _SIGNATURE_DTYPE.itemsize + _KEY_ROW_BYTES
        )
        signatures = SizedTable(
            self.texts.selectExpr("node", "signature AS payload"), size_bytes
        )
        return find_similarity_components(
            members,
            self.count * config.bands,
            build_signature_matcher,
            config.block_rows,
            signatures,
        )

    def _verified_classes(self, candidate_clusters: DataFrame) -> DataFrame:
        config = self._similarity

        def build_jaccard_matcher(texts: pa.Array) -> WeightedJaccardMatcher:
            return WeightedJaccardMatcher(
                ShingleBags.of(texts, config.shingle_words), config.threshold
            )

        candidates = self._store(
            candidate_clusters.join(self.texts.select("node", "key"), "node")
        )
        keyed_docs = self._docs.select(
            _row_key(_text_digest()).alias("key"), sanitized_text().alias("payload")
        )
        texts = self._store(
            keyed_docs.join(with_join_hint(*candidates), "key")
            .dropDuplicates(["key"])
            .drop("key")
        ).rows
        weight = octet_length("payload") + config.block_bytes // config.block_rows
        members = texts.withColumnRenamed("component", "group").withColumn(
            "weight", weight
        )
        return find_similarity_components(
            members, self.count, build_jaccard_matcher, config.block_bytes
        )

    def _first_rows(self, classes: DataFrame) -> SizedTable:
        members, size_bytes = self._store(
            classes.join(self.texts.select("node", "key", "doc_id"), "node")
        )
        canonical_row = F.min(struct("key", "doc_id")).alias("first")
        canonical_rows, class_profile = count_keys(
            members, ["component"], "size", canonical_row, count=self.count
        )
        canonical_mapping = class_profile.lookup(
            members, canonical_rows, ["component"], spread=["node"], size=size_bytes
        )
        return self._store(canonical_mapping.select("node", "first"))

    def classes(self) -> DataFrame:
        """Return each distinct text's ``digest`` and ``key``, with its class's canonical key and id in ``first``."""
        canonical_row = coalesce("first", struct("key", "doc_id")).alias("first")
        return self.texts.join(with_join_hint(*self.moves), "node", "left").select(
            "digest", "key", canonical_row
        )


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its duplicate class) and ``kept`` flag.

    The threshold is inclusive. A text shorter than one shingle matches only texts with the same words, and all
    null, empty and blank texts form one class. Each class keeps the row with the smallest id (nulls last), breaking
    ties by the smallest SHA-256 of the text. Exact duplicates of that row are also marked as kept.
    """
    search = _DuplicateSearch(docs, config)
    doc_digests = search.rows.select("doc_id", "digest")
    classes = search.classes().drop("key")
    _, digest_profile = count_keys(
        doc_digests, ["digest"], "copies", at_least=2, count=search.count
    )
    doc_classes = digest_profile.lookup(
        doc_digests,
        classes,
        ["digest"],
        spread=["doc_id"],
        size=search.count * 2 * _KEY_ROW_BYTES,
    )
    is_canonical = _row_key(col("digest")) == col("first.key")
    return doc_classes.select(
        "doc_id", col("first.doc_id").alias("class_id"), is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one canonical row per class, unchanged. Ties on both id and text are broken arbitrarily."""
    search = _DuplicateSearch(docs, config)
    key_col = temp_column_name()
    canonical_keys = (
        search.classes().filter("key = first.key").select(col("key").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, _row_key(_text_digest())).dropDuplicates(
        [key_col]
    )
    return keyed_docs.join(
        with_join_hint(canonical_keys, search.count * _KEY_ROW_BYTES),
        key_col,
        "left_semi",
    ).drop(key_col)
