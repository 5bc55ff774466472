"""Rule-based quality filtering: remove failing lines, then flag documents by how much text was removed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapetalk.llm.columns import with_struct_fields
from tapetalk.llm.memory import limit_arrow_batch_size
from tapetalk.llm.text_statistics import SYMBOLS, Lines, count_repeated_words
from tapetalk.llm.texts import Words, lengths_to_offsets, map_texts

RULES = ("navigation", "boilerplate", "punctuation")

# Punctuation that ends a sentence or introduces a list, in several scripts, plus any closing quotes or brackets.
_SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""

# Menu and breadcrumb separators, and lines that consist of a single menu entry.
_SEPARATOR = r"\||[•·▸►]| [>»›/] "
_MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|log ?in|sign (in|up)|register|next|previous|back to top|read more|share"
    r"|skip to (main )?content|contact us|about us|page \d+ of \d+)[\s.!:>»]*$"
)

# Website boilerplate, such as legal notices and cookie or subscription prompts.
_NOTICE = (
    r"(?i)all rights reserved|(©|copyright|\(c\)) ?\d{4}|(licensed|released) under (the|a|cc)\b|privacy policy"
    r"|terms of (use|service)|cookie (policy|settings)|(uses?|accept|of) cookies|enable javascript"
    r"|javascript is (disabled|required)|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Ratios are per word unless stated otherwise."""

    max_separator_share: float = 0.2
    max_notice_words: int = 30
    max_symbol_share: float = 0.5
    max_exclamation_share: float = 0.5
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each row.

    Each non-blank line is removed by the first rule it fails and counted in ``n_<rule>_lines``.
    Blank lines are preserved.

    * ``navigation``: the line is a menu entry or has a high density of separators such as ``|``.
    * ``boilerplate``: it is a short legal or site notice, or duplicates an earlier line in the same text.
    * ``punctuation``: it lacks terminal punctuation or has a high density of symbols or exclamation
      marks. A paragraph of complete sentences passes even if it ends with a trailing fragment.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in a
    repeated trigram) are computed on the full input text. ``base_failed`` flags texts with too few
    words or too many repeated words. Other texts are kept unless ``lost_share``, the fraction of
    word characters removed, exceeds its threshold.

    Null text is treated as empty and rejected. Duplicate rows are preserved, and empty input
    returns no rows.
    """
    count_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *(f"n_{r}_lines" for r in RULES),
    ]
    schema = "clean_text string, lost_share double, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    metrics_df = with_struct_fields(
        limit_arrow_batch_size(docs),
        map_texts(lambda texts: _clean_texts(texts, rules), schema),
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        col("n_repeat_words") > word_count * rules.max_repeat_share
    )
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _find_rule_failures(lines: Lines, rules: QualityRules) -> dict[str, np.ndarray]:
    """Return a boolean mask of failing lines for each rule."""

    def exceeds_density(counts: np.ndarray, max_ratio: float) -> np.ndarray:
        return (counts > 1) & (counts > max_ratio * lines.word_counts)

    is_short = lines.word_counts <= rules.max_notice_words
    is_fragment = ~lines.matching(_SENTENCE_END)
    is_fragment &= ~lines.matching(r"\pL[.!?] +\pL.*\pL[.!?] ", among=is_fragment)
    return {
        "navigation": exceeds_density(
            lines.count_matches(_SEPARATOR), rules.max_separator_share
        )
        | lines.matching(_MENU_ENTRY, among=is_short),
        "boilerplate": lines.is_repeat | lines.matching(_NOTICE, among=is_short),
        "punctuation": is_fragment
        | exceeds_density(lines.count_characters(SYMBOLS), rules.max_symbol_share)
        | exceeds_density(lines.count_characters("!"), rules.max_exclamation_share),
    }


def _clean_texts(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words = Words(texts)
    lines = Lines(texts, words)
    failures = _find_rule_failures(lines, rules)
    keep_mask = np.ones(len(lines.values), bool)
    removed_counts = {}
    for rule in RULES:
        drop_mask = failures[rule] & keep_mask & (lines.word_counts > 0)
        removed_counts[f"n_{rule}_lines"] = lines.sum_by_text(drop_mask)
        keep_mask &= ~drop_mask

    kept_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(lines.sum_by_text(keep_mask)).astype(np.int32),
        lines.values.filter(keep_mask),
    )
    word_chars = lines.sum_by_text(lines.word_chars)
    fields = {
        "clean_text": pc.binary_join(kept_lines, "\n"),
        "lost_share": lines.sum_by_text(lines.word_chars * ~keep_mask)
        / np.maximum(word_chars, 1),
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": lines.sum_by_text(lines.count_characters(SYMBOLS)),
        "n_dup_lines": lines.sum_by_text(lines.is_repeat),
        "n_repeat_words": count_repeated_words(words, words.hashes()),
    } | removed_counts
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
