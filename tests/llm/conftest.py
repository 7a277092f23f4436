"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, with_conflicting_columns
from wedgework.llm.queries import END_ID, PIECE_MODEL, WORD_TOKENIZER
from wedgework.llm.tokenizer import tokenizer_path


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def records(request):
    return request.param


@pytest.fixture
def docs(spark, records):
    """Return the records as a DataFrame, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_docs_df(spark, records))


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(word_tokenizer):
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def processor(piece_model):
    return SentencePieceProcessor(model_file=piece_model)
