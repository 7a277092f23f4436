"""Round-trip tests for directly addressable codes (DACs) and the token store."""

import zlib

import numpy as np
import pytest
from hypothesis import given, strategies

from tests.llm.corpus import create_docs_df, unpacked
from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries, token_store
from wedgework.llm.dac import DacSequence, pack_record, unpack_record
from wedgework.llm.queries import END_ID
from wedgework.llm.token_store import (
    open_segment,
    read_index,
    read_token_store,
    lookup_tokens,
    write_token_store,
)


def round_trip_codes(codes: DacSequence) -> DacSequence:
    return DacSequence.from_arrays(*unpack_record(pack_record(codes.arrays())))


@given(
    strategies.lists(strategies.integers(0, 70_000)),
    strategies.permutations([1, 1, 2, 4, 8]),
)
def test_ids_round_trip_via_bulk_decode_and_random_access(ids, chunk_bits):
    codes = round_trip_codes(DacSequence.encode(np.array(ids, np.uint32), chunk_bits))
    assert codes.decode().tolist() == ids
    assert codes.at(np.arange(len(ids))[::-1]).tolist() == ids[::-1]


def test_skewed_ids_compress_well_and_support_random_access():
    rng = np.random.default_rng(2)
    ids = rng.permutation(200_000)[rng.zipf(1.15, 1_000_000) % 200_000].astype(
        np.uint32
    )
    codes = round_trip_codes(DacSequence.encode(ids))
    assert len(codes.levels) == 4
    assert 8 * sum(array.nbytes for array in codes.arrays()[1:]) / len(ids) < 13
    positions = np.concatenate(
        [[0, 63, 64, 511, 512, len(ids) - 1], rng.integers(len(ids), size=20_000)]
    )
    assert np.array_equal(codes.at(positions), ids[positions])


def test_rejects_invalid_positions_bit_widths_and_records():
    codes = DacSequence.encode(np.arange(300))
    with pytest.raises(IndexError):
        codes.at([300])
    with pytest.raises(ValueError, match="cannot code"):
        DacSequence.encode(np.arange(300), [8])
    with pytest.raises(ValueError, match="cut short"):
        unpack_record(pack_record(codes.arrays())[:-8])
    with pytest.raises(ValueError, match="Not a record"):
        unpack_record(bytes(64))


def test_stores_all_rows_in_doc_id_order(
    spark, docs, records, word_tokenizer, ids_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "SEGMENT_TEXT_BYTES", 1500)
    store_path = str(tmp_path / "a store [1]")
    write_token_store(docs, store_path, word_tokenizer, END_ID)
    stored_rows = sorted(
        rows(read_token_store(spark, store_path)), key=lambda row: row[1]
    )
    assert [row[0] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in records),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )
    expected = [(doc_id, ids_of(text)) for doc_id, text in records]
    assert sorted(
        ((doc_id, unpacked(ids)) for doc_id, _, ids in stored_rows), key=repr
    ) == sorted(expected, key=repr)

    tokens = [
        (start + offset, doc_id, token)
        for doc_id, start, ids in stored_rows
        for offset, token in enumerate(unpacked(ids))
    ]
    assert [position for position, *_ in tokens] == list(range(len(tokens)))
    positions_df = spark.range(-7, len(tokens) + 9, 7).selectExpr(
        "explode(array(id, id, NULL)) AS position"
    )
    assert_rows_equal(lookup_tokens(positions_df, store_path), tokens[::7])


def test_store_rejects_overwrite_and_ignores_orphaned_shards(
    spark, word_tokenizer, ids_of, tmp_path
):
    store_path = str(tmp_path / "store")
    docs_df = create_docs_df(spark, [(1, "some words")])
    write_token_store(docs_df, store_path, word_tokenizer, END_ID)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_path, word_tokenizer, END_ID)
    (tmp_path / "store" / "shards" / "000000-lost.dac").write_bytes(b"DACIDS01")
    assert [
        unpacked(row.ids) for row in read_token_store(spark, store_path).collect()
    ] == [ids_of("some words")]
    [index_entry] = read_index(spark, store_path).collect()
    assert open_segment(
        store_path, index_entry.shard, index_entry.byte_offset, index_entry.bytes
    ).codes.at([2]) == [END_ID]


def test_query_offsets_are_contiguous_across_shards(spark, small_dir, ids_of, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id, text in sorted(tables.read(small_dir, "documents", "doc_id", "text")):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(
        queries.stored_token_ids(session, small_dir, str(tmp_path / "store")), expected
    )
    assert len(list(tmp_path.glob("store/shards/*.dac"))) > 4
