"""SentencePiece lattice and the Viterbi forward pass shared by encoding and token counting.

A *boundary* is a position between two characters, and an *edge* is a piece that spans two boundaries. A path's
score is the sum of its pieces' log probabilities, and the forward pass keeps the best path to each boundary.

A unigram model stores those log probabilities, while a BPE model stores only its merge order. BPE pieces are
scored by Zipf's law, and two may be adjacent only if BPE encodes their concatenation as exactly that pair. The
only path that satisfies this constraint is the model's own encoding (Berglund and van der Merwe 2023), so both
model types produce the token ids they were trained to produce.

User-defined symbols get no special handling. Without byte fallback, each unknown character maps to one unknown id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wedgework.llm.arrays import ID_BYTES, ID_TYPE
from wedgework.llm.words import Words

SPACE = "▁"
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# Per-worker cache capacity for transitions and piece pairs (about 50 MB).
REMEMBERED = 1 << 20
_NEG_INF = -math.inf

# Best path to a boundary: (score, last piece, token count, context). The *context* is the longest suffix of
# the text before the boundary that is a prefix of some piece.
Node = tuple[float, str, int, str]
SCORE, PIECE, TOKENS, CONTEXT = range(4)
START_NODE: Node = (0.0, "", 0, "")
# (piece, piece length as a negative path index, score, token count, lookup of allowed predecessors).
Edge = tuple[str, int, float, int, dict[str, bool]]


class _LazyDict(dict):
    """Dictionary that computes and caches missing values on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """Tokenization lattice built from a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(n): n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        }
        self.longest_piece = max(map(len, ids))
        self._packed = {piece: _pack_ids([n]) for piece, n in ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._prefixes = {
            piece[:end]: piece[:end] for piece in ids for end in range(len(piece) + 1)
        }
        self._splits_words = " " not in processor.normalize("a b") and not any(
            SPACE in p.lstrip(SPACE) for p in ids
        )
        model_scores = {piece: processor.get_score(n) for piece, n in ids.items()}
        self._merge_order = (
            model_scores
            if all(score.is_integer() for score in model_scores.values())
            else None
        )
        self._scores = _zipf_scores(model_scores) if self._merge_order else model_scores
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._forget()

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Apply the model's normalisation, then split before each run of spaces unless pieces can span words."""
        normalized = map(self.processor.normalize, texts.to_numpy(zero_copy_only=False))
        if not self._splits_words:
            return Words(pa.array([[text] for text in normalized]))
        delimited = [
            text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
            for text in normalized
        ]
        return Words(pc.split_pattern(pa.array(delimited, pa.large_string()), " "))

    def extend(self, path: list[Node], characters: str) -> None:
        """Append one node per character to ``path``. Lookback is bounded by the length of the longest piece."""
        transitions = self._steps
        is_bpe = bool(self._merge_order)
        context = path[-1][CONTEXT]
        for character in characters:
            context, edges = transitions[context][character]
            best_score = _NEG_INF
            for piece, offset, score, n_tokens, may_follow in edges:
                prev_score, prev_piece, prev_n_tokens, _ = path[offset]
                if prev_score + score > best_score and may_follow[prev_piece]:
                    best_score = prev_score + score
                    node = (best_score, piece, prev_n_tokens + n_tokens, context)
                    if is_bpe:
                        break
            path.append(node)

    def packed(self, pieces: list[str]) -> bytes:
        """Encode pieces and unknown characters as packed token ids."""
        get_packed = self._packed.get
        return b"".join(
            [get_packed(piece) or self._unknown_ids(piece) for piece in pieces]
        )

    def _unknown_ids(self, character: str) -> bytes:
        if self.processor.is_byte(self._byte_ids[0]):
            return _pack_ids([self._byte_ids[byte] for byte in character.encode()])
        return _pack_ids([self.processor.unk_id()])

    def _forget(self) -> None:
        self._steps = _LazyDict(lambda context: _LazyDict(partial(self._step, context)))
        self._edges, self._room = _LazyDict(self._edge), REMEMBERED

    def _use_room(self, n_entries: int) -> None:
        self._room -= n_entries
        if self._room < 0:
            self._forget()

    def _step(self, context: str, character: str) -> tuple[str, tuple[Edge, ...]]:
        """Return the next context and the edges ending at this character, longest first."""
        self._use_room(4)
        suffixes = [(context + character)[start:] for start in range(len(context) + 2)]
        edges = tuple(
            self._edges[suffix]
            for suffix in suffixes
            if suffix in self._scores or suffix == character
        )
        return (
            next(
                self._prefixes[suffix]
                for suffix in suffixes
                if suffix in self._prefixes
            ),
            edges,
        )

    def _edge(self, piece: str) -> Edge:
        self._use_room(16)
        score = self._scores.get(piece, self._unknown_score)
        n_tokens = len(self.packed([piece])) // ID_BYTES
        return (
            piece,
            -len(piece),
            score,
            n_tokens,
            _LazyDict(partial(self._may_follow, piece)),
        )

    def _may_follow(self, right: str, left: str) -> bool:
        """Check whether BPE encodes ``left + right`` as exactly these two pieces. Always true for unigram models."""
        self._use_room(1)
        if not self._merge_order:
            return True
        get_priority = self._merge_order.get
        symbols = list(left + right)
        priorities = [
            get_priority(first + second, _NEG_INF)
            for first, second in pairwise(symbols)
        ]
        while priorities and (max_priority := max(priorities)) > _NEG_INF:
            idx = priorities.index(max_priority)
            symbols[idx] += symbols.pop(idx + 1)
            del priorities[idx]
            if idx:
                priorities[idx - 1] = get_priority(
                    symbols[idx - 1] + symbols[idx], _NEG_INF
                )
            if idx < len(priorities):
                priorities[idx] = get_priority(
                    symbols[idx] + symbols[idx + 1], _NEG_INF
                )
        return symbols == ([left, right] if left else [right])


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _zipf_scores(merge_order: dict[str, float]) -> dict[str, float]:
    ranked = sorted(merge_order, key=merge_order.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }
