"""Small test corpora covering edge cases. All texts, addresses and numbers are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ran tes vo pul en dra si ost ume".split()
_FUNCTION_WORDS = "the of and to a in is that".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "spans",
    "ids",
    "findings",
    "key",
    "digest",
    "signature",
    "node",
    "first",
    "class_id",
    "ticket",
    "votes",
    "start",
    "length",
    "loss_mask",
    "_pool",
    "part",
    "n_words",
    "n_tokens",
    "row",
    "_shard",
    "dotted.name",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def generate_text(seed: int, num_words: int) -> str:
    """Generate about ``num_words`` words of random text, split into sentences and lines."""
    rng, parts = random.Random(seed), []

    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    for _ in range(-(-num_words // 10)):
        parts += [
            " ".join(generate_word() for _ in range(10)).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
    return "".join(parts).strip()


def replace_words(text: str, positions) -> str:
    """Return the text with the words at the given positions replaced."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"new{position}{len(tokens[position])}word"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, generate_text(5, 120)),
    (5, generate_text(5, 120)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 90)),
    (None, generate_text(8, 70)),
    (None, None),
    (
        -(2**63),
        "Ünïcödé 東京 🙂\xa0x y é ́a ΟΔΟΣ İ it's <|endoftext|> ~ a~b \x00 \x1c",
    ),
    (2**63 - 1, "  Two  spaces,\ttabs\r\nand lines.\n\n\n"),
    (9, generate_text(9, 60_000)),
    (10, "ab" * 20_000),
    (
        11,
        f"{generate_text(11, 60)} Mail ann.lee@mail.example.org or call +1 (555) 010-2030 now.",
    ),
]


def create_docs_df(spark, records) -> DataFrame:
    return spark.createDataFrame(list(records), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None if i % 2 else name).cast("string")
            for i, name in enumerate(CONFLICTING_COLUMNS)
        }
    )
