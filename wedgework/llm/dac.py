"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013): compressed token ids with random access.

Ids are first replaced by their frequency rank. Level 0 stores the lowest bits of every rank, plus a continuation
bitmap marking the ranks that need more bits. Level 1 stores the next bits of only those ranks, and so on. The number
of set bits before a position is that token's position in the next level, and a directory of cumulative counts gives
it in constant time. A token lookup therefore costs a few word reads per level and decodes no adjacent tokens.

On disk, a *record* consists of the 8-byte magic ``DACIDS01``, the array count, each array's byte length, and the
arrays, each padded to a multiple of 8 bytes. All integers are little-endian, and header integers are 64-bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wedgework.llm.arrays import ID_TYPE, lengths_to_offsets

MAGIC = b"DACIDS01"
# Number of rank bits stored at each level.
CHUNK_BITS = (8, 4, 4, 8, 8)
# Number of 64-bit bitmap words per rank directory entry.
WORDS_PER_BLOCK = 8
_WORD = np.dtype("<u8")
_COUNT = np.dtype("<u4")


@dataclass(frozen=True)
class DacLevel:
    """One DAC level: ``size`` chunks of ``bits`` bits, a continuation ``bitmap`` and its rank ``directory``."""

    bits: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, bits: int, has_next: np.ndarray) -> DacLevel:
        """Bit-pack one level. The last level has an empty bitmap."""
        per_byte = 8 // bits
        packed = np.zeros(-(-len(chunks) // per_byte), np.uint8)
        for slot in range(per_byte):
            packed[: len(chunks[slot::per_byte])] |= (
                chunks[slot::per_byte] << slot * bits
            )
        flags = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        bitmap = np.pad(flags, (0, -len(flags) % (8 * WORDS_PER_BLOCK))).view(_WORD)
        block_popcounts = (
            np.bitwise_count(bitmap).reshape(-1, WORDS_PER_BLOCK).sum(axis=1)
        )
        return cls(
            bits,
            len(chunks),
            packed,
            bitmap,
            lengths_to_offsets(block_popcounts)[:-1].astype(_COUNT),
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        bit_offsets = positions * self.bits
        return self.chunks[bit_offsets // 8] >> bit_offsets % 8 & (1 << self.bits) - 1

    def all_chunks(self) -> np.ndarray:
        """Unpack all chunks in order."""
        slots = [
            self.chunks >> shift & (1 << self.bits) - 1
            for shift in range(0, 8, self.bits)
        ]
        return np.stack(slots, axis=1).ravel()[: self.size]

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each of the given positions has a chunk in the next level."""
        return self.bitmap.view(np.uint8)[positions // 8] >> positions % 8 & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, 64 * WORDS_PER_BLOCK)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, WORDS_PER_BLOCK)[block] << (64 - prefix_bits)
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


@dataclass(frozen=True)
class DacSequence:
    """An encoded id sequence: ``symbols`` sorted by descending frequency, and ``levels`` storing each id's rank."""

    symbols: np.ndarray
    levels: Sequence[DacLevel]

    @classmethod
    def encode(
        cls, ids: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS
    ) -> DacSequence:
        """Encode fewer than 2**32 ids. Chunks must be 1, 2, 4 or 8 bits wide so they never cross a byte boundary."""
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        if any(8 % bits for bits in chunk_bits) or len(symbols) > 1 << sum(chunk_bits):
            raise ValueError(
                f"Chunks of {chunk_bits} bits cannot code {len(symbols)} distinct ids"
            )
        ranks = np.zeros(len(counts), np.uint32)
        ranks[symbols] = np.arange(len(symbols))
        remaining, levels = ranks[ids], []
        for bits in chunk_bits:
            has_next = remaining >= 1 << bits
            levels.append(
                DacLevel.of(
                    remaining.astype(np.uint8) & (1 << bits) - 1, bits, has_next
                )
            )
            remaining = remaining.compress(has_next) >> bits
            if not len(remaining):
                break
        return cls(symbols.astype(ID_TYPE), levels)

    def __len__(self) -> int:
        return self.levels[0].size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions, reading only the bytes required."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}")
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            ranks[pending] |= level.chunks_at(positions) << shift
            if len(level.bitmap):
                has_next = level.continues_at(positions)
                positions = level.rank(positions[has_next])
                pending = pending[has_next]
                shift += level.bits
        return self.symbols[ranks]

    def decode(self) -> np.ndarray:
        """Decode all ids in one pass per level."""
        ranks = self.levels[-1].all_chunks().astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            high_bits = ranks << level.bits
            ranks = level.all_chunks().astype(np.uint32)
            ranks[
                np.flatnonzero(
                    np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(
                        bool
                    )
                )
            ] |= high_bits
        return self.symbols[ranks]

    def arrays(self) -> list[np.ndarray]:
        """Return the symbols, the ``(bits, size)`` of each level, then each level's chunks, bitmap and directory."""
        shapes = np.array([(level.bits, level.size) for level in self.levels], _WORD)
        buffers = (
            buffer
            for level in self.levels
            for buffer in (level.chunks, level.bitmap, level.directory)
        )
        return [self.symbols, shapes, *buffers]

    @classmethod
    def from_arrays(
        cls, symbols: np.ndarray, shapes: np.ndarray, *buffers: np.ndarray
    ) -> DacSequence:
        """Rebuild a sequence as a zero-copy view over the bytes of the ``arrays()`` output."""
        levels = [
            DacLevel(
                bits,
                size,
                buffers[3 * i],
                buffers[3 * i + 1].view(_WORD),
                buffers[3 * i + 2].view(_COUNT),
            )
            for i, (bits, size) in enumerate(shapes.view(_WORD).reshape(-1, 2).tolist())
        ]
        return cls(symbols.view(ID_TYPE), levels)


def pack_record(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays into a binary record."""
    header = np.array([len(arrays), *(array.nbytes for array in arrays)], _WORD)
    return b"".join(
        [
            MAGIC,
            *(
                array.tobytes() + bytes(-array.nbytes % 8)
                for array in (header, *arrays)
            ),
        ]
    )


def unpack_record(record: bytes | memoryview) -> list[np.ndarray]:
    """Parse a binary record and return its arrays as zero-copy byte views."""
    data = np.frombuffer(record, np.uint8)
    if data[:8].tobytes() != MAGIC:
        raise ValueError("Not a record of directly addressable codes")
    num_arrays = int(data[8:16].view(_WORD)[0])
    sizes = data[16 : 16 + 8 * num_arrays].view(_WORD).astype(np.int64)
    starts = 16 + 8 * num_arrays + lengths_to_offsets(sizes + -sizes % 8)
    if starts[-1] > len(data):
        raise ValueError("The record is cut short")
    return [
        data[start : start + size]
        for start, size in zip(starts[:-1], sizes, strict=True)
    ]
