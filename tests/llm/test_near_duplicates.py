"""Tests for BagMinHash and near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from tests.llm.corpus import create_docs_df, replace_words, generate_text, words
from tests.support import brute, tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries
from wedgework.llm.bag_minhash import ShingleBags, WeightedJaccardMatcher
from wedgework.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)


def count_shingles(text: str | None, size: int = 5) -> Counter:
    tokens = words(text)
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(1, len(tokens) - size + 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_duplicate_classes(records: list[tuple]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in records}
    edges = [
        pair for pair in combinations(bags, 2) if jaccard(*map(bags.get, pair)) >= 0.8
    ]
    class_ids = {
        member: min(component)
        for component in brute.components(brute.build_adjacency(edges))
        for member in component
    }
    return [
        (doc_id, class_ids.get(doc_id, doc_id), class_ids.get(doc_id, doc_id) == doc_id)
        for doc_id in bags
    ]


@pytest.mark.parametrize(
    "weights",
    [
        ([1], [2]),
        ([3], [4]),
        ([5, 1, 0], [7, 0, 2]),
        ([1000, 30], [700, 45]),
        ([1] * 300, [0] * 50 + [1] * 300),
    ],
    ids=["1:2", "3:4", "mixed", "heavy", "sets"],
)
def test_signature_match_rate_estimates_weighted_jaccard(weights):
    texts = [
        " ".join(f"w{i} " * weight for i, weight in enumerate(doc_weights))
        for doc_weights in weights
    ]
    num_hashes = 1 << 14
    similarity = jaccard(*(count_shingles(text, 1) for text in texts))
    left, right = ShingleBags.of(pa.array(texts), 1).signatures(num_hashes)
    assert (
        abs((left == right).mean() - similarity)
        < 4 * (similarity * (1 - similarity) / num_hashes) ** 0.5
    )


def test_union_signature_is_elementwise_min_regardless_of_batching():
    texts = ["x " * 9 + "y " * 2, "y " * 70 + generate_text(1, 2000), "x x z"]
    union = " ".join(
        word
        for (word,) in (
            count_shingles(texts[0], 1)
            | count_shingles(texts[1], 1)
            | count_shingles(texts[2], 1)
        ).elements()
    )
    signatures = [
        ShingleBags.of(pa.array([text]), 1).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(
        ShingleBags.of(pa.array([*texts, union]), 1).signatures(64),
        [*signatures, np.min(signatures, axis=0)],
    )


@given(
    strategies.lists(strategies.text("ab  \n", max_size=30), min_size=2, max_size=6),
    strategies.floats(0.1, 1),
)
def test_matcher_uses_exact_weighted_jaccard(texts, threshold):
    matcher = WeightedJaccardMatcher(ShingleBags.of(pa.array(texts), 2), threshold)
    bags = [count_shingles(text, 2) for text in texts]
    for i, bag in enumerate(bags):
        candidates = np.delete(np.arange(len(bags)), i)
        assert list(matcher(i, candidates)) == [
            j for j in candidates if jaccard(bag, bags[j]) >= threshold
        ]


def generate_skewed_records() -> list[tuple]:
    """Generate multi-block groups: exact duplicates, near-threshold variants, chained edits and a shared prefix."""
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    chain_text = generate_text(2, 100)
    prefix = generate_text(3, 90)
    texts = [generate_text(0, 40)] * 80 + [
        replace_words(base_text, rng.sample(range(140), rng.randint(1, 4)))
        for _ in range(70)
    ]
    texts += [replace_words(chain_text, range(0, end, 3)) for end in range(0, 90, 3)]
    texts += [f"{prefix} {generate_text(seed, 20)}" for seed in range(10, 50)]
    # Sharing 40 of 50 shingles is exactly at the threshold. Repeated passages are weighted by frequency.
    boundary_words = words(generate_text(4, 60))
    texts += [
        " ".join(boundary_words[:54]),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:54]),
        f"{base_text} " * 3,
        f"{base_text} " * 5,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_finds_all_near_duplicates_regardless_of_block_size(strained, block_rows):
    records = generate_skewed_records()
    classes_df = find_near_duplicate_classes(
        create_docs_df(strained, records), SimilarityConfig(block_rows=block_rows)
    )
    assert_rows_equal(classes_df, brute_force_duplicate_classes(records))


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_duplicate_classes(
        tables.read(small_dir, "documents", "doc_id", "text")
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows_equal(queries.near_duplicates(spark, small_dir), expected)


def test_blank_texts_form_one_class(docs, records):
    expected = [
        (doc_id, doc_id, True) if words(text) else (doc_id, 1, doc_id == 1)
        for doc_id, text in records
    ]
    assert_rows_equal(find_near_duplicate_classes(docs), expected)


def test_deduplication_keeps_one_unchanged_row_per_class(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, {row for row in rows(docs) if words(row[1]) or row[0] == 1}
    )
