"""A cache of token ids per word, with vectorized batch lookups and no per-entry Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wedgework.llm.arrays import from_binary
from wedgework.llm.words import Words, hash_strings

# Enough for nearly two million words per Python worker.
CACHE_BYTES = 80 << 20
_NUM_SLOTS = 1 << 23


class _ResizableBinaryColumn:
    """A binary column that can be resized in place, initialized with one empty value."""

    def __init__(self) -> None:
        self._content = bytearray()
        self._offsets = bytearray(16)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    def size(self) -> int:
        return len(self._content) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        content, offsets = from_binary(values, np.uint8)
        self._offsets += (len(self._content) + offsets[1:]).data
        self._content += content.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )

    def halve(self) -> None:
        del self._offsets[8 * ((len(self) + 1) // 2 + 1) :]
        del self._content[np.frombuffer(self._offsets[-8:], np.int64)[0] :]


class WordCache:
    """Cache of the packed token ids that ``encode`` returns for each word.

    Each word hashes to a slot holding a row index. The word in that row is checked for equality, so a hash
    collision only causes a cache miss. A full cache evicts its newer half: frequent words tend to be inserted
    early and stay cached, while the remaining space adapts to the data.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._words = _ResizableBinaryColumn()
        self._ids = _ResizableBinaryColumn()
        self._slots = np.zeros(_NUM_SLOTS, np.int32)

    def ids(self, words: Words) -> pa.Array:
        """Return the packed token ids of each text, encoding and caching any uncached words."""
        slots = hash_strings(words.vocabulary) % len(self._slots)
        row_indices = np.minimum(self._slots[slots], len(self._words) - 1)
        misses = np.flatnonzero(
            pc.not_equal(
                self._words.take(row_indices), words.vocabulary.cast(pa.large_binary())
            )
        )
        # Sort the misses for memory locality: similar words access the same entries in the encoder's tables.
        misses = misses[pc.sort_indices(words.vocabulary.take(misses)).to_numpy()]
        new_words = words.vocabulary.take(misses)
        new_ids = pa.array(
            list(self._encode(new_words.to_numpy(zero_copy_only=False).tolist())),
            pa.large_binary(),
        )
        row_indices[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._words.extend(new_words)
        self._ids.extend(new_ids)
        token_ids = self._ids.take(row_indices)
        while (
            self._words.size() + self._ids.size() > self._capacity
            and len(self._words) > 1
        ):
            self._words.halve()
            self._ids.halve()
        return words.concatenate(token_ids)
