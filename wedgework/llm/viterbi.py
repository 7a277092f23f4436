"""SentencePiece encoding (using streaming Viterbi) and decoding.

An incomplete piece starts at most one maximum piece length before the current position, so only boundaries in
that window can be extended. Once the best paths to all of them share a boundary, later input cannot change the
segmentation before it. Those ids are committed and their nodes discarded, so a text without spaces needs no more
memory than a single word. Texts are processed independently, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from wedgework.llm.arrays import from_binary, lengths_to_offsets, to_binary
from wedgework.llm.batches import (
    SLICE_BYTES,
    chunks,
    apply_text_udf,
    cache_per_worker,
    report,
)
from wedgework.llm.lattice import CONTEXT, PIECE, SPACE, START_NODE, Lattice
from wedgework.llm.word_cache import WordCache


class ViterbiStream:
    """Incremental Viterbi search over normalized text that emits pieces as soon as they are final.

    ``window`` holds the lattice nodes starting at the last committed boundary.
    """

    def __init__(self, lattice: Lattice):
        self._lattice = lattice
        self.window = [START_NODE]

    def push(self, text: str) -> list[str]:
        """Consume the next chunk of text and return the newly committed pieces."""
        self._lattice.extend(self.window, text)
        end = len(self.window) - 1
        active_boundaries = set(range(end - len(self.window[end][CONTEXT]), end + 1))
        while len(active_boundaries) > 1:
            active_boundaries.remove(latest := max(active_boundaries))
            active_boundaries.add(latest - len(self.window[latest][PIECE]))
        return self._commit(active_boundaries.pop())

    def finish(self, text: str = "") -> list[str]:
        """Consume the final chunk of text and return all remaining pieces."""
        self._lattice.extend(self.window, text)
        return self._commit(len(self.window) - 1)

    def _commit(self, boundary: int) -> list[str]:
        window = self.window
        pieces = []
        position = boundary
        while position:
            pieces.append(piece := window[position][PIECE])
            position -= len(piece)
        del window[:boundary]
        return pieces[::-1]


def stream_pieces(lattice: Lattice, text: str) -> list[str]:
    """Return the highest-scoring segmentation of normalized text."""
    stream = ViterbiStream(lattice)
    pieces = []
    start = 0
    stop = lattice.longest_piece
    # Paths can be slow to converge, e.g. on a repeated letter. Growing chunks with the window keeps runtime linear.
    while stop < len(text):
        pieces += stream.push(text[start:stop])
        start = stop
        stop = stop + max(lattice.longest_piece, len(stream.window))
    return pieces + stream.finish(text[start:])


class PieceCodec:
    """Batch SentencePiece encoder and decoder. All paths converge at word starts, so ids are cached per word."""

    def __init__(self, model: bytes):
        self._lattice = lattice = Lattice(model)
        self._cache = WordCache(
            lambda words: (
                lattice.packed(stream_pieces(lattice, word)) for word in words
            )
        )
        self._surfaces = pa.array(
            map(self._surface, range(len(lattice.processor))), pa.large_binary()
        )
        self._added_space = (
            b" " if lattice.processor.normalize("a").startswith(SPACE) else b""
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = from_binary(
            self._cache.ids(self._lattice.pre_tokens(texts)), np.dtype("<i4")
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._lattice.processor.unk_id(),
        )
        content, offsets = from_binary(self._surfaces.take(valid_ids), np.uint8)
        texts = to_binary(
            content, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        ).to_pylist()
        return pa.array(
            [
                text.removeprefix(self._added_space).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _surface(self, piece_id: int) -> bytes:
        processor = self._lattice.processor
        if processor.is_byte(piece_id):
            return bytes.fromhex(processor.id_to_piece(piece_id)[3:-1])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return processor.id_to_piece(piece_id).replace(SPACE, " ").encode()


def _get_worker_codec(df: DataFrame, model: str) -> Callable[[], PieceCodec]:
    return cache_per_worker(df.sparkSession, PieceCodec, Path(model).read_bytes())


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode each document to ``ids`` with the model file, and flag whether decoding is lossless (``round_trips``).

    The round trip fails if the model's normalization changes the text, or if the text contains the model's
    whitespace marker. Null or empty text produces no ids. Score ties go to the path with the longer last piece.
    """
    get_codec = _get_worker_codec(docs, model)

    def encode(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts)
        return {"ids": ids, "round_trips": pc.equal(get_codec().decode(ids), texts)}

    return report(docs, apply_text_udf(encode, "ids array<int>, round_trips boolean"))


def decode_documents(encoded_docs: DataFrame, model: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    Null or empty ``ids`` decode to an empty string. Null or out-of-vocabulary ids decode to the unknown piece,
    control ids are dropped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _get_worker_codec(encoded_docs, model)

    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        return batch["ids"].value_lengths().to_numpy()

    def decode(ids: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"ids": ids})], count_tokens, SLICE_BYTES)
        return pa.concat_arrays([get_codec().decode(batch["ids"]) for batch in batches])

    ids = coalesce("ids", array().cast("array<int>"))
    return encoded_docs.select("doc_id", arrow_udf(decode, "string")(ids).alias("text"))
