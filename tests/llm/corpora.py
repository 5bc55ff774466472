"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "\n\nblank lines\r\naround\n\n",
    "no break and em\x1cspaces \x00 stay inside words",
    "Ünï çödé ß İ 漢字 😀 \U0001d49c",
    "x" * 5000,
    "ha " * 300,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``num_words`` random words, with eight words per sentence and three sentences per line."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]
    separators = (
        ".\n" if i % 24 == 0 else ". " if i % 8 == 0 else " "
        for i in range(1, num_words)
    )
    return "".join(
        token + separator for token, separator in zip(tokens, [*separators, "."])
    )


def make_near_duplicate(text: str, num_edits: int, rng: Random) -> str:
    """Return a near-duplicate with words replaced or inserted. Different copies often share an edit."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = rng.choice(
            [["the"], ["of"], [f"z{rng.random()}"], [tokens[0]]]
        )
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    entries = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in entries],
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
