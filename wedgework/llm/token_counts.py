"""Count tokens without materializing them, using dynamic programming over a trie of pre-tokens.

The best path to a boundary depends only on the preceding characters, so pre-tokens with a common prefix share
its forward scores. Each task inserts the distinct pre-tokens from a few megabytes of text into a trie, scores each
node once, and stores the best path's token count at every terminal node. A document's count is then a sum of
terminal counts. This requires no backtracking, no token ids and no shuffle.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wedgework.functions.arithmetic import total
from wedgework.llm.arrays import lengths_to_offsets
from wedgework.llm.batches import (
    apply_text_udf,
    cache_per_worker,
    report,
    temp_column_name,
)
from wedgework.llm.lattice import START_NODE, Lattice

# Bytes of text processed per trie.
TRIE_TEXT_BYTES = 8 << 20


class PrefixTrie:
    """A trie of distinct strings, stored in preorder.

    Strings are inserted in sorted order. For each string, ``forks`` holds the length of the prefix shared with the
    previous string, and ``branches`` holds the remaining suffix, whose last node is the string's terminal.
    """

    def __init__(self, strings: pa.Array):
        self._order = pc.sort_indices(strings).to_numpy()
        sorted_strings = strings.take(self._order)
        lengths = pc.utf8_length(sorted_strings).to_numpy().astype(np.int64)
        words = sorted_strings.to_numpy(zero_copy_only=False)
        self.forks: list[int] = _shared_prefix_lengths("".join(words), lengths).tolist()
        self.branches: list[str] = [
            word[prefix_length:]
            for word, prefix_length in zip(words, self.forks, strict=True)
        ]

    def terminals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of each string's best path, using one forward step per trie node."""
        path, scores, counts = [START_NODE], [], []
        for prefix_length, suffix in zip(self.forks, self.branches, strict=True):
            del path[prefix_length + 1 :]
            lattice.extend(path, suffix)
            score, _, count, _ = path[-1]
            scores.append(score)
            counts.append(count)
        inverse_order = np.argsort(self._order)
        return np.array(scores)[inverse_order], np.array(counts)[inverse_order]


def _shared_prefix_lengths(concatenated: str, lengths: np.ndarray) -> np.ndarray:
    """Return the length of each string's longest common prefix with the previous string."""
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(lengths)[:-1]
    previous_lengths = np.concatenate([[0], lengths[:-1]])
    is_mismatch = (
        code_points
        != code_points[
            np.arange(len(code_points)) - np.repeat(previous_lengths, lengths)
        ]
    )
    mismatch_indices = np.append(np.flatnonzero(is_mismatch), len(code_points))
    return np.minimum(
        mismatch_indices[mismatch_indices.searchsorted(starts)] - starts,
        np.minimum(lengths, previous_lengths),
    )


def _token_count_struct(docs: DataFrame, model_path: str) -> Column:
    lattice = cache_per_worker(
        docs.sparkSession, Lattice, Path(model_path).read_bytes()
    )

    def count_batch_tokens(texts: pa.Array) -> dict:
        pre_tokens = lattice().pre_tokens(texts)
        scores, counts = PrefixTrie(pre_tokens.vocabulary).terminals(lattice())
        return {
            "n_pre_tokens": pre_tokens.counts,
            "n_tokens": pre_tokens.total(counts),
            "log_prob": pre_tokens.total(scores),
        }

    return apply_text_udf(
        count_batch_tokens,
        "n_pre_tokens long, n_tokens long, log_prob double",
        TRIE_TEXT_BYTES,
    )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Compute each row's ``n_pre_tokens``, ``n_tokens`` and unigram ``log_prob`` with a SentencePiece model.

    ``n_tokens`` matches the length of the model's own encoding. All three values are 0 for a null or empty text.
    When two paths have the same score, the one with the longer last piece is counted.
    """
    return report(docs, _token_count_struct(docs, model_path))


def token_totals(docs: DataFrame, model_path: str, *group_cols: str) -> DataFrame:
    """Count ``documents`` and ``tokens`` grouped by ``group_cols``, including groups with null keys."""
    counts_col = temp_column_name()
    doc_token_counts = docs.select(
        *group_cols, _token_count_struct(docs, model_path).alias(counts_col)
    )
    return doc_token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("documents"),
        total(col(counts_col)["n_tokens"]).alias("tokens"),
    )
