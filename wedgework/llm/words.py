"""Dictionary-encode the words in a batch of texts so that string operations run once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wedgework.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_sums,
    to_binary,
)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def factorize(values: np.ndarray) -> np.ndarray:
    """Map integers to dense zero-based codes, with one code per distinct value."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


class Words:
    """The words of a batch of texts in order: ``ids`` index into ``vocabulary``, ``offsets`` mark text boundaries."""

    def __init__(self, word_lists: pa.ListArray):
        encoded = pc.dictionary_encode(word_lists.flatten())
        ids = encoded.indices.to_numpy()
        is_nonempty = ids != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = ids[is_nonempty].astype(np.int64)
        self.counts = segment_sums(
            is_nonempty, lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )
        self.offsets = lengths_to_offsets(self.counts)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        return cls(pc.ascii_split_whitespace(texts))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spread(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up the value for each word occurrence, given one value per vocabulary entry."""
        return np.asarray(values)[self.ids]

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return segment_sums(self.spread(values), self.offsets)

    def concatenate(self, values: pa.Array) -> pa.Array:
        """Concatenate the binary values of each text's words, given one value per vocabulary entry."""
        content, offsets = from_binary(values.take(self.ids), np.uint8)
        return to_binary(content, offsets[self.offsets])


def in_repeated_trigram(ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text. Matching is exact, not hash-based."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    base = ids.max(initial=0) + 1
    bigrams = factorize(
        (text_indices[starts] * base + ids[starts]) * base + ids[starts + 1]
    )
    trigrams = factorize(bigrams * base + ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
