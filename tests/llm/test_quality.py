from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tapetalk.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from tapetalk.llm.quality_classifier import train_quality_model, with_quality_score
from tapetalk.llm.quality_rules import RULES, clean_lines
from tapetalk.llm.queries import quality_scores, quality_verdicts
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(doc_words) < 50 or 100 * n_repeat_words > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    rng = Random(3)
    fragments = ["a", "é", "#", "<|>", " ", " ", "\n", "\t", "\r", " "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(1200)
    ]
    result_df = clean_lines(documents(spark, texts).coalesce(1)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_rows(
        result_df,
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_removes_matching_lines(spark):
    cases = {
        "Home | News | Sport | Weather": "navigation",
        "Shop > Garden > Tools.": "navigation",
        "Read more...": "navigation",
        "© 2021 Nobody. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        generate_text(1, 24): "boilerplate",
        "a caption without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
        "She said, “It costs $5 & is worth it!”": None,
        "Yes!": None,
        "这是一个句子。": None,
        "One sentence ends. So does another. [3]": None,
        generate_text(2, 20)
        + " The court read the privacy policy. "
        + generate_text(3, 20): None,
        "  ": None,
    }
    body = generate_text(1, 144)
    rows_by_id = collect_by_id(
        clean_lines(documents(spark, [f"{body}\n{line}" for line in cases]))
    )
    for doc_id, (line, rule) in enumerate(cases.items()):
        row = rows_by_id[doc_id]
        assert [name for name in RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        ), line
        assert row["kept"] and row["clean_text"] == (body if rule else row["text"])


def test_rejects_document_when_too_much_text_is_removed(spark):
    menus = [" | ".join(words(generate_text(5, length))) for length in (10, 80)]
    result_df = clean_lines(
        documents(
            spark,
            [f"{generate_text(4, 100)}\n{menu}" for menu in menus]
            + [generate_text(6, 49), generate_text(6, 50)],
        )
    )
    expected = [(0, False, True), (1, False, False), (2, True, False), (3, False, True)]
    assert_rows(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_rules_keep_clean_and_reject_low_quality_samples(
    spark, sample_folder, sample_texts, sample_labels
):
    rows_by_id = collect_by_id(quality_verdicts(spark, sample_folder))
    assert all(
        tuple(map(rows_by_id[doc_id].get, BASE_COLUMNS)) == reference_base_metrics(text)
        for doc_id, text in sample_texts.items()
    )
    labelled_results = [
        (sample_labels.get(doc_id), row["kept"])
        for doc_id, row in rows_by_id.items()
        if row["n_words"] >= 50
    ]
    assert np.mean([passed for label, passed in labelled_results if label == 1]) >= 0.97
    assert np.mean([passed for label, passed in labelled_results if label == 0]) <= 0.1


def dense_rows(values: np.ndarray) -> SparseRows:
    n_rows, n_features = values.shape
    return SparseRows(
        np.arange(n_rows + 1) * n_features,
        np.tile(np.arange(n_features), n_rows),
        values.ravel(),
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    values = rng.normal(size=(5, 6))
    interactions = sum(
        factors[:, i] @ factors[:, j] * values[:, i] * values[:, j]
        for i, j in combinations(range(6), 2)
    )
    actual = FactorisationMachine(weights, factors).probabilities(dense_rows(values))
    assert actual == pytest.approx(1 / (1 + np.exp(-(values @ weights + interactions))))


def test_factorisation_machine_learns_xor():
    values = np.array(list(product([-1.0, 1.0], repeat=2)))
    labels = (values[:, 0] != values[:, 1]).astype(float)
    model = FactorisationMachine.fit(dense_rows(values), labels, 2, TrainingConfig())
    assert np.abs(model.probabilities(dense_rows(values)) - labels).max() < 0.25


def test_model_learns_word_and_metadata_features(spark):
    def get_label(doc_id: int) -> int:
        return int(doc_id % 2 == 0 and doc_id % 3 > 0)

    docs = documents(
        spark,
        [
            generate_text(doc_id, 8) + (" spam" if doc_id % 2 else " fine")
            for doc_id in range(360)
        ],
    )
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [*enumerate(map(get_label, range(300))), (None, 1), (301, None), (-1, 0)],
    )
    model = train_quality_model(
        docs, labels_df, metadata=["doc_id % 3"], sample_rows=250
    )
    scores = collect_by_id(with_quality_score(docs, model))
    assert [round(scores[doc_id]["score"]) for doc_id in range(300, 360)] == list(
        map(get_label, range(300, 360))
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = with_quality_score(
        docs, train_quality_model(docs, frame(spark, LABELS_SCHEMA, []))
    )
    assert_rows(scored_df.select("score"), [(0.5,)] * len(EDGE_CASE_TEXTS))


def test_held_out_accuracy(spark, sample_folder, sample_labels):
    predictions = collect_by_id(quality_scores(spark, sample_folder))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [doc_id for doc_id in sample_labels if predictions[doc_id]["held_out"]]
    assert (
        np.mean(
            [
                predictions[doc_id]["predicted"] == sample_labels[doc_id]
                for doc_id in held_out
            ]
        )
        >= 0.96
    )
