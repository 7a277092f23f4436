"""Integration tests for the corpus pipeline stages. The low-quality texts and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_docs_df,
    replace_words,
    generate_text,
    unpacked,
    with_conflicting_columns,
    words,
)
from wedgework.plans.checkpoints import materialize

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)} | {
    None: generate_text(20, 90),
    21: generate_text(21, 30_000),
}
REJECTED_ROWS_BY_STAGE = {
    "quality_classifier": [
        (30, None),
        (31, " "),
        (32, "!! ".join(words(CLEAN_TEXTS[0])).upper()),
    ],
    "quality_rules": [(33, generate_text(33, 20))],
    "near_duplicates": [
        (34, CLEAN_TEXTS[1]),
        (35, replace_words(CLEAN_TEXTS[2], [70])),
        (36, f"Home | News | Shop\n{CLEAN_TEXTS[3]}"),
    ],
    "pii": [],
}
ROW_TO_REWRITE = (
    40,
    f"{generate_text(40, 80)}\nAll rights reserved.\nAsk ann@example.org.",
)


def create_corpus_df(spark, records):
    return with_conflicting_columns(
        create_docs_df(spark, records).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )


def test_each_stage_removes_expected_content(spark, ids_of):
    rejected_records = [
        record for records in REJECTED_ROWS_BY_STAGE.values() for record in records
    ]
    docs_df = create_corpus_df(
        spark,
        [*CLEAN_TEXTS.items(), (5, CLEAN_TEXTS[5]), *rejected_records, ROW_TO_REWRITE],
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
        assert removed_ids == dict(REJECTED_ROWS_BY_STAGE[name]).keys()

    expected_texts = CLEAN_TEXTS | {40: f"{generate_text(40, 80)}\nAsk [EMAIL]."}
    assert sorted((row.text, row.n_chars) for row in docs_df.collect()) == sorted(
        (t, len(t)) for t in expected_texts.values()
    )
    token_ids_by_doc = {}
    for piece in sorted(
        pack(spark, docs_df, "").collect(), key=lambda piece: piece.start
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(unpacked(piece.ids))
    assert token_ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "records",
    [[(2, CLEAN_TEXTS[1]), (1, CLEAN_TEXTS[1]), (3, None)], []],
    ids=["copies", "empty"],
)
def test_run_processes_documents_from_input_directory(spark, tmp_path, records):
    create_corpus_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(piece.doc_id, piece.offset) for piece in pieces] == [(1, 0)] * bool(
        records
    )
