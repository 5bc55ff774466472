"""Queries that run each corpus operator with production settings on a folder of ``<name>.parquet`` tables.

Where an operator's output is large, such as full text or token ids, the query returns a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    sha2,
    size,
    struct,
    transform,
)

from tapetalk.llm.chat_format import render_speaker_perspectives
from tapetalk.llm.columns import split_words
from tapetalk.llm.decontamination import find_leaks, with_long_lines
from tapetalk.llm.jaccard_join import jaccard_components
from tapetalk.llm.language_id import learn_profiles, with_language
from tapetalk.llm.line_dedup import drop_recurring_lines
from tapetalk.llm.packing import pack
from tapetalk.llm.quality_classifier import train_quality_model, with_quality_score
from tapetalk.llm.quality_rules import RULES, clean_lines
from tapetalk.llm.secret_scan import BASE_KINDS, with_secrets
from tapetalk.llm.substring_dedup import remove_repeats
from tapetalk.llm.tokens import get_tokenizer_path, tokenize_into_pieces
from tapetalk.sources.tables import Tables

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024

_GOOD_ENOUGH = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(Tables(spark, folder).path(name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(read_table(spark, folder), shingle_words=3, threshold=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents to evaluate accuracy."""
    docs = read_table(spark, folder)
    is_held_out = _in_fold(2, 4)
    predictions = with_language(
        docs.select("doc_id", "text"), learn_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans as ``kind:start:end``, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with the underlying metrics."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rule_cols = (f"n_{rule}_lines" for rule in RULES)
    return clean_lines(read_table(spark, folder)).select(
        "doc_id", *base_cols, "kept", "lost_share", *rule_cols
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of passages of at least 20 words and hash the remaining text."""
    text_digest = sha2(array_join(split_words(col("text")), " "), 256)
    deduplicated_df = remove_repeats(read_table(spark, folder), min_words=20)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize documents and assign them to training sequences using best-fit bin packing."""
    pieces = tokenize_into_pieces(
        read_table(spark, folder),
        get_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def texts_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template occurs in at least five distinct texts."""
    return drop_recurring_lines(read_table(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation and its loss mask from each participant's perspective."""
    return render_speaker_perspectives(read_table(spark, folder, "conversations"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of documents for evaluation."""
    docs = read_table(spark, folder)
    is_held_out = _in_fold(0, 5)
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    model = train_quality_model(docs, labels, metadata=["floor(log2(n_chars))"])
    predicted_label = (col("score") >= _GOOD_ENOUGH).cast("int")
    return with_quality_score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items or long lines from them, and report the closest match."""
    docs = read_table(spark, folder)
    leaks = find_leaks(docs, with_long_lines(read_table(spark, folder, "benchmark")))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .fillna({"n_items": 0})
        .selectExpr(
            "doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "closest.item_id",
            "closest.distance",
        )
    )
