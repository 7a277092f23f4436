"""Encode texts with a ``tokenizers`` file, caching token ids so that each distinct word is tokenized only once."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wedgework.llm.arrays import ID_BYTES, ID_TYPE
from wedgework.llm.batches import cache_per_worker, iter_text_slices
from wedgework.llm.word_cache import WordCache
from wedgework.llm.words import Words

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes these with an adjacent letter.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_WORDS = (
    "The",
    "it's",
    "(naïve)",
    "́x",
    "12,5",
    "...",
    "東京",
    "'s",
    "McCoy,",
    "ΟΔΟΣ",
    "Straße!?",
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Tokenizers that discard whitespace encode each word independently, so their output is cached per word. All
    other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): normalized
            for letter in _LETTERS
            if (normalized := self._spell(letter))
        }
        letters = "".join(map(chr, self._spelling))
        self._plain_word = re.compile(
            f"([a{letters}]++)([{re.escape(string.punctuation)}]*+)"
        )
        self._marks = lru_cache(4096)(self._ids)
        self._cache = (
            WordCache(self._encode_words) if self._encodes_words_alone() else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Return the packed token ids of each text, with ``end_id`` appended."""
        suffix = np.array(end_id, ID_TYPE).tobytes()
        batches = map(self._encode_texts, iter_text_slices(texts))
        return pa.concat_arrays(
            pc.binary_join_element_wise(ids, suffix, b"") for ids in batches
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return (
            self._cache.ids(Words.of(texts))
            if self._cache
            else pa.array(map(self._ids, texts.to_pylist()))
        )

    def _ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        ).tobytes()

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
        )

    def _spell(self, letter: str) -> str | None:
        """Return the normalized, pre-tokenized letter, or ``None`` if it splits a word or changes inside one."""
        normalized = "".join(self._pre_tokens(letter))
        return (
            normalized
            if self._pre_tokens(f"a{letter}a") == [f"a{normalized}a"]
            else None
        )

    def _encode_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        A run of letters is a single pre-token, so it is passed directly to the model, which is several times faster.
        """
        tokenize = self._tokenizer.model.tokenize
        match_word = self._plain_word.fullmatch
        char_map = self._spelling
        for word in words:
            if match := match_word(word):
                letters, punctuation = match.groups()
                ids = [
                    token.id.to_bytes(ID_BYTES, "little")
                    for token in tokenize(letters.translate(char_map))
                ]
                yield b"".join(ids) + self._marks(punctuation)
            else:
                yield self._ids(word)

    def _encodes_words_alone(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        words = [*_PROBE_WORDS, *(f"a{content}" for content in added_tokens)]
        per_word_ids = b"".join(self._encode_words(" ".join(words).split(" ")))
        return all(
            self._ids(sep + sep.join(words) + sep) == per_word_ids
            for sep in [*" \t\n\v\f\r", " \n  "]
        )


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for an ``Encoder`` cached per worker. The tokenizer file only needs to exist on the driver."""
    return cache_per_worker(spark, Encoder, Path(path).read_bytes())
