from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    min_substring_edit_distance,
    with_long_lines,
)
from tapetalk.llm.queries import benchmark_contamination, read_table
from tests.builders import frame
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def plain(text: str | None) -> str:
    return " ".join((text or "").casefold().split())


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(text: str, num_edits: int, rng: Random) -> str:
    """Corrupt ``text`` with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, max_examples=300)
@given(st.text("abé", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("percent", "block_chars"), [(0, 10**6), (5, 10**6), (10, 300), (25, 10**6)]
)
def test_leaks_match_brute_force(spark, percent, block_chars):
    rng = Random(percent)
    items = [generate_text(seed, 6 + seed, "abcd") for seed in range(10)]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 25:
        leak = add_typos(
            item, max(len(item) * percent // 100 + rng.randint(-1, 2), 0), rng
        )
        texts.append(
            rng.choice(["", "abcd "])
            + leak.upper().replace(" ", " \n")
            + rng.choice(["", item[:20]])
        )
    pairs = product(enumerate(map(plain, texts)), enumerate(map(plain, items)))
    distances = [
        (doc_id, item_id, reference_edit_distance(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= len(items[item_id]) * percent // 100
    ]
    benchmark = frame(
        spark,
        ITEMS_SCHEMA,
        [*enumerate(items), (0, items[0]), (90, None), (91, ""), (92, "one")],
    )
    assert 50 < len(expected) < 250
    expected += [(texts.index(text), 92, 0) for text in ("one", "ONE")]
    assert_rows(
        find_leaks(
            documents(spark, texts), benchmark, percent / 100, block_chars=block_chars
        ),
        expected,
    )


def test_flags_contaminated_documents_in_sample_corpus(
    spark, sample_folder, sample_texts
):
    items = [
        plain(text)
        for (text,) in collect_rows(
            read_table(spark, sample_folder, "benchmark"), "text"
        )
    ]
    expected = {
        doc_id: any(map(plain(text).__contains__, items))
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert_rows(
        benchmark_contamination(spark, sample_folder).select("doc_id", "contaminated"),
        list(expected.items()),
    )


def test_line_matching_detects_question_without_answer(sharded_spark):
    question = generate_text(1, 20)
    answer = generate_text(2, 20)
    items = frame(
        sharded_spark, ITEMS_SCHEMA, [(None, f"{question}\n{answer}"), (2, None)]
    )
    rows = [(1, question), (2, "clean"), (None, f"{question} {answer}")]
    docs = frame(sharded_spark, "doc_id bigint, text string", rows)
    assert_rows(drop_contaminated(docs, items), [(1, question), (2, "clean")])
    assert_rows(drop_contaminated(docs, with_long_lines(items)), [(2, "clean")])


def test_short_items_require_exact_match_on_word_boundaries(spark):
    # The items and texts are synthetic, and one text is intentionally misspelt.
    items = frame(
        spark,
        ITEMS_SCHEMA,
        [(1, "Name the red planet"), (2, "2+2?"), (3, "首都"), (4, " ")],
    )
    leaks = [
        "name the red planet",
        'Quiz: "NAME the\nred  planet".',
        "12+2? No, 2+2?Four",
        "法国的首都是哪里",
    ]
    clean = [
        "rename the red planet",
        "name the red planets",
        "name the rad planet",
        "12+2?",
        "",
    ]
    assert_rows(
        find_leaks(documents(spark, leaks + clean), items),
        [(0, 1, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0)],
    )


def test_contamination_report_counts_question_without_answer(spark, tmp_path):
    question = generate_text(1, 20)
    answer = generate_text(2, 20)
    documents(spark, [question, f"{question} {answer}", "clean"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, ITEMS_SCHEMA, [(7, f"{question}\n{answer}")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = [(0, True, 1, 7, 0), (1, True, 1, 7, 0), (2, False, 0, None, None)]
    assert_rows(benchmark_contamination(spark, str(tmp_path)), expected)
