"""Test every operator and stage on nulls, duplicate rows, very long texts, column name conflicts and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES
from tapetalk.llm.chat_format import render_speaker_perspectives
from tapetalk.llm.decontamination import drop_contaminated
from tapetalk.llm.jaccard_join import drop_near_duplicates
from tapetalk.llm.language_id import learn_profiles, with_language
from tapetalk.llm.line_dedup import drop_recurring_lines
from tapetalk.llm.packing import pack
from tapetalk.llm.quality_classifier import train_quality_model, with_quality_score
from tapetalk.llm.quality_rules import clean_lines
from tapetalk.llm.secret_scan import with_secrets
from tapetalk.llm.substring_dedup import remove_repeats
from tests.builders import frame
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

ROWS = [
    (1, generate_text(1, 150_000), "en", "web", 1),
    (2, generate_text(2, 60), None, None, None),
    (2, generate_text(2, 60), None, None, None),
    (3, None, "en", "web", -1),
    (4, "", "en", "web", 0),
    (None, generate_text(3, 60), "en", "web", 5),
    (None, None, None, None, None),
]

CONFLICTING_COLUMNS = (
    "fields fields_ Lines row_key numbers place key row rank lane count shard score margin secrets kept n_words "
    "clean_text lang_pred n_dropped n_lines tokens leaf size digest component_id offset sequence_id filled part "
    "speaker reach _slice target input item_id text_hash quality rest found n_documents"
).split()


def as_turns(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed(
        {"doc_id": "conv_id", "n_chars": "turn", "source": "role"}
    )


def packed(docs: DataFrame) -> DataFrame:
    return pack(docs.withColumns({"piece": lit(0), "length": lit(3)}), 8).select(
        "doc_id", "offset"
    )


def scored(docs: DataFrame) -> DataFrame:
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("quality")).filter(
        "doc_id > 1"
    )
    return with_quality_score(
        docs, train_quality_model(docs, labels_df, ["source", "floor(log2(n_chars))"])
    )


# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "jaccard_join": (drop_near_duplicates, 4),
    "language_id": (lambda docs: with_language(docs, learn_profiles(docs)), 7),
    "secret_scan": (with_secrets, 7),
    "clean_lines": (clean_lines, 7),
    "substring_dedup": (remove_repeats, 4),
    "pack": (packed, 7),
    "recurring_lines": (drop_recurring_lines, 7),
    "chat_format": (lambda docs: render_speaker_perspectives(as_turns(docs)), 6),
    "quality_classifier": (scored, 7),
    "leaks": (
        lambda docs: drop_contaminated(
            docs, docs.filter("doc_id = 2").withColumn("item_id", lit(1))
        ),
        5,
    ),
}
STAGE_ROWS = {
    "quality_rules": 4,
    "line_dedup": 7,
    "near_duplicates": 4,
    "decontamination": 7,
    "packing": 7,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_folder):
    """Run all selected cases concurrently, since a single small job leaves most cores idle."""

    def apply_transform(name: str, docs: DataFrame) -> DataFrame:
        if name in OPERATORS:
            return OPERATORS[name][0](docs)
        result_df = dict(STAGES)[name](spark, docs, sample_folder)
        return result_df.filter("piece = 0") if name == "packing" else result_df

    def run_case(name: str) -> tuple[list, list, list]:
        docs = frame(spark, DOCUMENTS_SCHEMA, ROWS)
        baseline_df = apply_transform(name, docs)
        conflict_df = apply_transform(
            name, docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
        )
        empty_df = apply_transform(name, frame(spark, DOCUMENTS_SCHEMA, []))
        return (
            collect_rows(baseline_df),
            collect_rows(conflict_df, *baseline_df.columns),
            collect_rows(empty_df, *baseline_df.columns),
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_case, name) for name in selected}


@pytest.mark.parametrize("name", [*OPERATORS, *STAGE_ROWS])
def test_handles_edge_case_inputs(outcomes, name):
    baseline_result, conflict_result, empty_result = outcomes[name].result()
    assert len(baseline_result) == (
        OPERATORS[name][1] if name in OPERATORS else STAGE_ROWS[name]
    )
    assert_same_rows(conflict_result, baseline_result)
    assert empty_result == []
