"""End-to-end tests for each CLI command. The password and chat turns are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tapetalk.llm.cli import main
from tapetalk.llm.queries import TOKENIZER
from tapetalk.llm.tokens import get_tokenizer_path
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text

STORY = generate_text(1, 72)
OTHER = generate_text(2, 72)
LOGIN = "password=opens-nothing"
TEXTS = [f"{STORY}\nHome", f"{STORY}\nHome", f"{OTHER}\nHome", LOGIN]

# Each case is (command with options, SQL expression over the output, expected values).
CASES = [
    ("clean {docs}", "text", [STORY, STORY, OTHER]),
    ("dedup-lines --min-documents 2 {docs}", "text", [STORY, STORY, OTHER, LOGIN]),
    ("dedup-documents {docs}", "doc_id", [0, 2, 3]),
    ("dedup-passages {docs}", "text", ["", *TEXTS[1:]]),
    ("decontaminate --benchmark {items} {docs}", "doc_id", [0, 1, 3]),
    ("redact-secrets --mark ? {docs}", "text", [*TEXTS[:3], "password=?"]),
    ("tag-language --examples {docs} {docs}", "lang_pred", ["en"] * 4),
    (
        "score-quality --labels {labels} {docs}",
        "(score > 0.5) = (doc_id < 3)",
        [True] * 4,
    ),
    (
        "pack-tokens --tokenizer {tokenizer} --end-id 2 --capacity 4096 {docs}",
        "sort_array(doc_ids)",
        [[0, 1, 2, 3]],
    ),
    ("render-chats {turns}", "speaker", ["ann", "bo"]),
]


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory) -> dict[str, str]:
    turns = [(1, 0, "ann", "Hi"), (1, 1, "bo", "Hello")]
    tables = {
        "docs": documents(spark, TEXTS),
        "items": frame(spark, "item_id bigint, text string", [(1, OTHER)]),
        "labels": frame(spark, "doc_id bigint, quality int", [(0, 1), (2, 1), (3, 0)]),
        "turns": frame(
            spark, "conv_id bigint, turn int, role string, text string", turns
        ),
    }
    folder = tmp_path_factory.mktemp("tables")
    for name, table in tables.items():
        table.write.parquet(str(folder / name))
    return {name: str(folder / name) for name in tables} | {
        "tokenizer": get_tokenizer_path(TOKENIZER)
    }


@pytest.mark.parametrize(
    ("command", "expression", "values"),
    CASES,
    ids=[case[0].split()[0] for case in CASES],
)
def test_command_writes_expected_output(
    spark, paths, tmp_path, command, expression, values
):
    output_path = str(tmp_path / "result")
    main([*(arg.format(**paths) for arg in command.split()), output_path], spark)
    assert_rows(
        spark.read.parquet(output_path).selectExpr(expression),
        [(value,) for value in values],
    )


def test_does_not_overwrite_existing_table(spark, paths):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["clean", paths["docs"], paths["items"]], spark)
