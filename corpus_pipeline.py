"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return documents, and recompute ``n_chars`` if they modify the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tapetalk.llm.boilerplate import drop_boilerplate
from tapetalk.llm.decontamination import drop_contaminated, with_long_lines
from tapetalk.llm.jaccard_join import drop_near_duplicates
from tapetalk.llm.packing import pack
from tapetalk.llm.quality_rules import clean_lines
from tapetalk.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER, read_table
from tapetalk.llm.tokens import get_tokenizer_path, tokenize_into_pieces
from tapetalk.stores.scratch import stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 5, "threshold": 0.8}


def _to_documents(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumns(
        {"text": col(text_col), "n_chars": length(text_col).cast("bigint")}
    ).select(*DOCUMENT_COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _to_documents(clean_lines(docs).filter("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated boilerplate lines. No rows are dropped, and null or empty text is unchanged.

    Only near-duplicates that the next stage will match keep their shared body. Every other document
    loses all its repeated lines, regardless of how much of the text they make up.
    """
    return _to_documents(drop_boilerplate(docs, **NEAR_DUPLICATE_OPTIONS), "text")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows are also deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), **NEAR_DUPLICATE_OPTIONS
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Earlier stages may have removed lines from a leaked item, so its long lines are also matched individually.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS),
        with_long_lines(read_table(spark, sf_dir, "benchmark")),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into chunks of token ``ids`` and assign each chunk a position in a sequence."""
    chunks = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Columns outside the document schema are dropped. An empty input table produces an empty result.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
