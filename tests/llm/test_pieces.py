"""Tests for streaming Viterbi and trie-based token counts against SentencePiece and exhaustive segmentation."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpus import generate_text
from tests.support import tables
from tests.support.compare import assert_rows_equal
from wedgework.llm import lattice, queries
from wedgework.llm.lattice import Lattice
from wedgework.llm.token_counts import PrefixTrie, count_tokens, token_totals
from wedgework.llm.viterbi import (
    PieceCodec,
    ViterbiStream,
    decode_documents,
    encode_documents,
    stream_pieces,
)

TEXT_FRAGMENTS = [
    *"aaeinrst  \n\t.=é東🙂\U000e0041\x00",
    "the",
    "tion",
    "international",
    "        ",
    "<s>",
    "<0x41>",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def merge_model(piece_model):
    return Path(piece_model).read_bytes()


@pytest.fixture(scope="module")
def unigram_model(merge_model):
    """Return a unigram model with the same vocabulary and random scores that sum exactly in float32."""
    model = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(merge_model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(5)
    for piece in model.pieces:
        piece.score = -rng.randrange(4096, 16384) / 1024
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["merge_model", "unigram_model"])
def tools(request):
    model = request.getfixturevalue(request.param)
    return Lattice(model), PieceCodec(model)


@settings(max_examples=300)
@given(TEXTS)
def test_token_ids_and_counts_match_sentencepiece(tools, texts):
    piece_lattice, codec = tools
    expected = piece_lattice.processor.encode(texts, num_threads=1)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == texts
    words = piece_lattice.pre_tokens(pa.array(texts))
    assert list(
        words.total(PrefixTrie(words.vocabulary).terminals(piece_lattice)[1])
    ) == list(map(len, expected))


def test_forward_scores_match_exhaustive_search(unigram_model):
    piece_lattice = Lattice(unigram_model)
    scores = {
        piece_lattice.processor.id_to_piece(i): piece_lattice.processor.get_score(i)
        for i in range(len(piece_lattice.processor))
    }

    @cache
    def compute_best_score(word: str) -> float:
        prefixes = (
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        )
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    words = [
        "inter",
        "international",
        "internet",
        "in",
        "",
        "nation",
        "interinterinter",
    ]
    assert list(PrefixTrie(pa.array(words)).terminals(piece_lattice)[0]) == list(
        map(compute_best_score, words)
    )


def test_trie_shares_nodes_for_common_prefixes():
    trie = PrefixTrie(pa.array(["téa", "té", "téam", "ten", "🙂a", "🙂b"]))
    assert list(zip(trie.forks, trie.branches)) == [
        (0, "ten"),
        (1, "é"),
        (2, "a"),
        (3, "m"),
        (0, "🙂a"),
        (1, "b"),
    ]


def test_window_stays_bounded_on_text_without_spaces(tools):
    piece_lattice = tools[0]
    text = lattice.SPACE + "".join(generate_text(1, 2000).split())
    stream = ViterbiStream(piece_lattice)
    committed = []
    for character in text:
        committed += stream.push(character)
        assert len(stream.window) <= 3 * piece_lattice.longest_piece
    assert committed + stream.finish() == ViterbiStream(piece_lattice).finish(text)


def test_finds_best_path_when_paths_never_converge(tools):
    piece_lattice, text = tools[0], "a" * 20_001
    assert list(stream_pieces(piece_lattice, text)) == ViterbiStream(
        piece_lattice
    ).finish(text)


def test_cache_eviction_does_not_change_token_ids(merge_model, processor, monkeypatch):
    monkeypatch.setattr(lattice, "REMEMBERED", 200)
    assert PieceCodec(merge_model).encode(
        pa.array([generate_text(2, 300)])
    ).to_pylist() == [processor.encode(generate_text(2, 300))]


def test_encodes_and_decodes_all_rows(docs, records, piece_model, processor):
    encoded_df = encode_documents(docs, piece_model)
    assert_rows_equal(
        encoded_df,
        [(doc_id, processor.encode(text or ""), True) for doc_id, text in records],
    )
    assert_rows_equal(
        decode_documents(encoded_df, piece_model),
        [(doc_id, text or "") for doc_id, text in records],
    )


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, processor):
    letter_id = processor.piece_to_id("a")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, letter_id, 2],
        [letter_id, None, -1, 10**6],
        [lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert_rows_equal(
        decode_documents(encoded_df, piece_model),
        enumerate(["", "", "a", "a" + " ⁇ " * 3, "�"]),
    )


def test_counts_tokens_for_all_rows(docs, records, piece_model, processor):
    counts = [(doc_id, len(processor.encode(text or ""))) for doc_id, text in records]
    assert_rows_equal(
        count_tokens(docs, piece_model).select("doc_id", "n_tokens"), counts
    )
    totals = [(None, len(counts), sum(count for _, count in counts))] if counts else []
    assert_rows_equal(token_totals(docs, piece_model, "n_tokens"), totals)


def test_queries_match_sentencepiece(spark, small_dir, processor):
    token_ids = {
        doc_id: processor.encode(text)
        for doc_id, text in tables.read(small_dir, "documents", "doc_id", "text")
    }
    assert_rows_equal(
        queries.piece_encodings(spark, small_dir),
        [
            (doc_id, len(token_ids[doc_id]), True, token_ids[doc_id])
            for doc_id in token_ids
        ],
    )
    counts_df = queries.document_token_counts(spark, small_dir)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(token_ids[doc_id])) for doc_id in token_ids],
    )
