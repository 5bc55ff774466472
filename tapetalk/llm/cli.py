"""Run a corpus operator on a Parquet table and write the result to a new table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapetalk.llm.chat_format import render_speaker_perspectives
from tapetalk.llm.decontamination import drop_contaminated, with_long_lines
from tapetalk.llm.jaccard_join import drop_near_duplicates
from tapetalk.llm.language_id import learn_profiles, with_language
from tapetalk.llm.line_dedup import drop_recurring_lines
from tapetalk.llm.packing import pack, assemble_sequences
from tapetalk.llm.quality_classifier import train_quality_model, with_quality_score
from tapetalk.llm.quality_rules import QualityRules, clean_lines
from tapetalk.llm.secret_scan import redact_spans, with_secrets
from tapetalk.llm.substring_dedup import remove_repeats
from tapetalk.llm.tokens import tokenize_into_pieces
from tapetalk.session import build_session


def clean(
    docs: DataFrame, min_words: int = 50, max_lost_share: float = 0.3
) -> DataFrame:
    """Remove menus, notices and fragments, and drop documents that are short, repetitive or lose too much text."""
    valid_docs = clean_lines(
        docs, QualityRules(min_words=min_words, max_lost_share=max_lost_share)
    ).filter("kept")
    return valid_docs.withColumn("text", col("clean_text")).select(*docs.columns)


def dedup_lines(
    docs: DataFrame, min_documents: int = 5, max_lost_share: float = 1.0
) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    return drop_recurring_lines(docs, min_documents, max_lost_share=max_lost_share)


def dedup_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words, threshold)


def dedup_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Returns ids, texts and what was removed."""
    return remove_repeats(docs, min_words)


def decontaminate(
    docs: DataFrame, benchmark: str, error_rate: float = 0.1
) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines."""
    return drop_contaminated(
        docs, with_long_lines(docs.sparkSession.read.parquet(benchmark)), error_rate
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace each credential with a placeholder and record its original span."""
    return with_secrets(docs).withColumn(
        "text", redact_spans(col("text"), col("secrets"), mark)
    )


def tag_language(docs: DataFrame, examples: str) -> DataFrame:
    """Add each document's language, using profiles trained on an examples table with text and lang columns."""
    return with_language(docs, learn_profiles(docs.sparkSession.read.parquet(examples)))


def score_quality(docs: DataFrame, labels: str, sample_rows: int = 20_000) -> DataFrame:
    """Add each document's quality score, using a model trained on a labels table with doc_id and quality columns."""
    model = train_quality_model(
        docs, docs.sparkSession.read.parquet(labels), sample_rows=sample_rows
    )
    return with_quality_score(docs, model)


def pack_tokens(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Encode the documents with a tokenizer file, and pack them into training sequences."""
    return assemble_sequences(
        pack(tokenize_into_pieces(docs, tokenizer, end_id, capacity), capacity)
    )


def render_chats(turns: DataFrame) -> DataFrame:
    """Render each conversation, with its loss mask, from every participant's perspective."""
    return render_speaker_perspectives(turns)


# Each command's CLI options are derived from the function parameters that follow the input DataFrame.
COMMANDS = (
    clean,
    dedup_lines,
    dedup_documents,
    dedup_passages,
    decontaminate,
    redact_secrets,
    tag_language,
    score_quality,
    pack_tokens,
    render_chats,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tapetalk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("source", help="the Parquet table to read")
        subparser.add_argument(
            "destination", help="the folder to write, which must not exist yet"
        )
        _, *options = inspect.signature(function).parameters.values()
        for option in options:
            required = option.default is option.empty
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=get_type_hints(function)[option.name],
                required=required,
                default=option.default,
                help="required" if required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    function, source, destination = map(
        options.pop, ("function", "source", "destination")
    )
    spark = spark or build_session(f"tapetalk {function.__name__}")
    function(spark.read.parquet(source), **options).write.parquet(destination)
