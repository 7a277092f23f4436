"""Tests for batch chunking, word indexing and the cached tokenizer."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpus import unpacked, words
from tests.support.compare import assert_rows_equal
from wedgework.llm.batches import chunks
from wedgework.llm.line_rules import build_line_report
from wedgework.llm.tokenizer import Encoder, tokenizer_path
from wedgework.llm.word_cache import WordCache
from wedgework.llm.words import Words

TEXT_FRAGMENTS = [
    *"aAbéJİẞЖ東🙂~'s1.,!<Σ́\xa0\x85\x1c \t\n\r\v\f",
    "<|endoftext|>",
    "the",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    parsed = Words.of(pa.array(["sliced off", *texts])[1:])
    tokens = parsed.vocabulary.take(parsed.ids).to_pylist()
    assert [
        tokens[start:stop] for start, stop in zip(parsed.offsets, parsed.offsets[1:])
    ] == list(map(words, texts))


@given(
    strategies.lists(strategies.integers(0, 30), max_size=30), strategies.integers(1, 8)
)
def test_chunks_are_bounded_and_independent_of_batch_size(weights, batch_size):
    def split_into_chunks(batches):
        return [
            chunk["weight"].to_pylist()
            for chunk in chunks(batches, lambda batch: batch["weight"].to_numpy(), 20)
        ]

    table = pa.table({"weight": pa.array(weights, pa.int64())})
    actual = split_into_chunks(table.to_batches(batch_size))
    assert actual == split_into_chunks(table.to_batches())
    assert [weight for chunk in actual for weight in chunk] == weights
    assert all(chunk and sum(chunk[:-1]) < 20 for chunk in actual)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@settings(max_examples=500)
@given(TEXTS)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert (
        list(map(unpacked, encoder.encode(pa.array(texts), 7).to_pylist())) == expected
    )


def test_full_cache_retains_oldest_entries():
    cache_misses = []

    def encode(uncached_words):
        cache_misses.extend(uncached_words)
        return [np.uint32(word).tobytes() for word in uncached_words]

    # This capacity fits five of the test words.
    cache = WordCache(encode, capacity=140)
    for text in ("1 2 1", "3 4", "5 6", "1 2 3 4 6"):
        assert unpacked(cache.ids(Words.of(pa.array([text])))[0].as_py()) == list(
            map(int, text.split())
        )
    assert "".join(cache_misses) == "12345646"


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The corrupted text is synthetic.
    corrupted_df = spark.sql("SELECT 1L AS doc_id, string(X'6120FF62') AS text")
    assert_rows_equal(
        build_line_report(corrupted_df).select("n_words", "word_chars"), [(2, 3)]
    )
