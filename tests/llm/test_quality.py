"""Tests for the label model (votes of known accuracy) and classifier (held-out labels). Spam texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, generate_text, words
from tests.support import tables
from tests.support.compare import assert_rows_equal, rows
from wedgework.llm import queries
from wedgework.llm.quality import fit_quality_model, filter_by_quality, score_documents
from wedgework.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.9, 0.6, 0.6, 0.95])
    accuracy_on_bad = np.array([0.9, 0.8, 0.6, 0.55, 0.4])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    majority_vote_accuracy = ((votes.sum(axis=1) >= 0) == is_good[:, 0]).mean()
    assert (
        (model.posterior(votes) > 0.5) == is_good[:, 0]
    ).mean() > majority_vote_accuracy + 0.03


def test_query_matches_held_out_labels(spark, medium_dir):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, medium_dir).collect()
    }
    labels = tables.read(medium_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id, quality in labels if quality]) >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, quality in labels if not quality])
        <= 0.05
    )


def test_duplicated_spam_does_not_bias_bounded_sample(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(150)]
    spam_texts = ["!! ".join(words(text)).upper() for text in clean_texts[:15]] + [
        " | ".join(words(text)) for text in clean_texts[:15]
    ]
    docs_df = create_docs_df(
        spark, enumerate(clean_texts + spam_texts + spam_texts[:1] * 400)
    )
    scores_df = score_documents(docs_df, fit_quality_model(docs_df, sample_texts=120))
    assert_rows_equal(
        scores_df.filter("kept").select("doc_id"),
        [(doc_id,) for doc_id in range(len(clean_texts))],
    )


def test_drops_only_blank_rows_from_clean_corpus(docs):
    model = fit_quality_model(docs)
    blank_flags = [(row[0], not words(row[1])) for row in rows(docs)]
    assert_rows_equal(
        score_documents(docs, model).selectExpr("doc_id", "score = 0"), blank_flags
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, [row for row in rows(docs) if words(row[1])])
