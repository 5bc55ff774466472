from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, line_dedup, near_duplicates, run
from tapetalk.llm.queries import TOKENIZER, read_table
from tapetalk.llm.tokens import get_tokenizer_path
from tapetalk.stores import scratch
from tapetalk.stores.scratch import (
    stored,
    materialize_and_clean_up,
    materialize_coalesced,
)
from tests.builders import frame
from tests.compare import collect_rows
from tests.llm.corpora import collect_by_id, documents, generate_text, words
from tests.sessions import LARGE_INPUT_SETTINGS, session_with

# Synthetic pages: six near-duplicates and eight distinct pages, all with the same footer.
BODIES = [
    f"{generate_text(0, 120)}\n{generate_text(seed, 4)}" for seed in range(1, 7)
] + [generate_text(seed, 80) for seed in range(7, 15)]
PAGES = [f"{body}\nfoot of the page" for body in BODIES]


def test_pipeline_applies_each_stage_and_packs_clean_text(spark, tmp_path):
    benchmark_text = generate_text(99, 20)
    clean_texts = {doc_id: generate_text(doc_id, 400) for doc_id in range(10)}
    texts = {
        doc_id: f"{text}\nThis page was seen {doc_id} times."
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        10: None,
        11: " | ".join(words(generate_text(11, 90))),
        12: texts[1],
        13: texts[2].replace(" ", " new ", 2),
    }
    texts[14] = f"{generate_text(14, 90)} {benchmark_text.replace(' ', '-', 3)}"
    near_duplicate_texts = {
        doc_id: texts[3].replace(" ", f" {'x' * doc_id} ", 1)
        for doc_id in range(20, 28)
    }
    documents(spark, texts | near_duplicate_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = raw_df = read_table(spark, str(tmp_path))
    for (_, stage), expected_extra_ids in zip(
        STAGES, [{12, 13, 14, *near_duplicate_texts}] * 2 + [{14}, set()]
    ):
        docs = stored(stage(spark, docs, str(tmp_path)))
        rows = collect_by_id(docs)
        assert docs.dtypes == raw_df.dtypes
        assert rows.keys() == clean_texts.keys() | expected_extra_ids
        assert all(row["n_chars"] == len(row["text"]) for row in rows.values())

    tokens_by_doc = {doc_id: [] for doc_id in clean_texts}
    for doc_id, _, piece in sorted(
        collect_rows(run(spark, str(tmp_path)), "doc_id", "piece", "ids")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean_texts


def test_only_true_near_duplicates_retain_recurring_passage(spark):
    # All pages are synthetic. The first group is distinct despite sharing 60% of its text.
    passage = generate_text(100, 120)
    expected = {doc_id: generate_text(doc_id, 80) for doc_id in range(12)}
    texts = {
        doc_id: f"{unique_text}\n{passage}" for doc_id, unique_text in expected.items()
    }
    texts |= {12: texts[0], 13: texts[1].replace(" ", " new ", 1)}

    # These pages reach 80% similarity only while they contain the passage.
    for doc_id in range(20, 26):
        expected[doc_id] = generate_text(doc_id, 16)
        texts[doc_id] = f"{passage}\n{generate_text(101, 72)}\n{expected[doc_id]}"

    # The shared body is preserved in near-duplicates but removed from distinct pages that quote it.
    body = generate_text(102, 120)
    texts |= {doc_id: f"{body}\n{generate_text(doc_id, 4)}" for doc_id in range(30, 38)}
    expected[30] = texts[30]
    for doc_id in range(40, 45):
        expected[doc_id] = generate_text(doc_id, 80)
        texts[doc_id] = f"{expected[doc_id]}\n{body}"

    line_deduped_df = stored(line_dedup(spark, documents(spark, texts), ""))
    assert (
        dict(
            collect_rows(near_duplicates(spark, line_deduped_df, ""), "doc_id", "text")
        )
        == expected
    )


def test_small_intermediate_table_is_coalesced(spark):
    cores = spark.sparkContext.defaultParallelism
    session = session_with(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": str(10 * cores)}
    )
    counts_df = materialize_coalesced(stored(session.range(1000)).groupBy("id").count())
    assert len(counts_df.inputFiles()) <= cores
    assert sorted(collect_rows(counts_df)) == [(i, 1) for i in range(1000)]


def test_line_dedup_uses_no_python_udfs(spark, monkeypatch, capsys):
    docs = stored(documents(spark, PAGES))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert sorted(
        collect_rows(stored(line_dedup(spark, docs, "")), "doc_id", "text")
    ) == list(enumerate(BODIES))
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans
    assert [
        keyword for keyword in ("Arrow", "Pandas", "Python") if keyword in plans
    ] == []


@pytest.fixture
def scratch_folder(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return tmp_path / "tapetalk"


@pytest.mark.parametrize(("stage", "rows"), [(line_dedup, 14), (near_duplicates, 9)])
def test_stage_cleans_up_all_but_its_output_table(spark, scratch_folder, stage, rows):
    result_df = stage(spark, documents(spark, PAGES), "")
    assert len(list(scratch_folder.iterdir())) == 1
    assert len(result_df.collect()) == rows


def test_step_cleans_up_only_its_own_intermediate_tables(spark, scratch_folder):
    existing_df = stored(spark.range(4))
    result_df = materialize_and_clean_up(
        lambda: materialize_and_clean_up(
            lambda: stored(existing_df.where("id > 0"))
        ).where("id < 3")
    )
    assert len(list(scratch_folder.iterdir())) == 2
    assert sorted(collect_rows(result_df)) == [(1,), (2,)]
    assert len(existing_df.collect()) == 4
