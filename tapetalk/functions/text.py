"""Tokenization, whole-word patterns and case folding for comment text."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all, upper

# Java regexes match an explicit list of ASCII characters much faster than a range or a Unicode
# property, so the patterns below try this common case first.
_ASCII_ALNUM = f"[{ascii_letters}{digits}]"
_LETTER = rf"[[{ascii_letters}]\p{{L}}]"

# Java's \b differs from a Unicode word boundary next to combining marks and superscripts, so the
# boundary is defined explicitly. The {1,2} quantifier lets the lookbehind span a surrogate pair.
WORD_CHARACTER = rf"[{_ASCII_ALNUM}\p{{L}}\p{{N}}_]"
NO_WORD_BEFORE = rf"(?<!{WORD_CHARACTER}{{1,2}})"
NO_WORD_AFTER = rf"(?!{WORD_CHARACTER})"

TOKEN_EDGE = rf"[{_ASCII_ALNUM}[^\p{{IsWhite_Space}}\p{{Punct}}]]"
NON_WHITESPACE = rf"[{_ASCII_ALNUM}\P{{IsWhite_Space}}]"

_TOKEN = rf"{TOKEN_EDGE}(?:{NON_WHITESPACE}*{TOKEN_EDGE})?"
_CASHTAG = rf"(?=\$){NO_WORD_BEFORE}\$([A-Z]{{1,10}}){NO_WORD_AFTER}"


def tokens(text: Column | str) -> Column:
    """Split on Unicode whitespace, strip leading and trailing ASCII punctuation, and drop empty tokens."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def lower_tokens(text: Column | str) -> Column:
    return tokens(lower(text))


def words(text: Column | str, min_length: int = 3) -> Column:
    """Extract the distinct lowercased sequences of at least ``min_length`` letters."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"{_LETTER}{{{min_length},}}"), 0)
    )


def cashtags(text: Column | str) -> Column:
    """Extract cashtag symbols (``$`` followed by 1-10 uppercase letters), without the ``$``."""
    return regexp_extract_all(text, lit(_CASHTAG), 1)


def is_all_caps(token: Column) -> Column:
    return (token != lower(token)) & (token == upper(token))


def fold_case(text: str) -> str:
    """Return SQL for length-preserving lowercasing, with no special forms for dotted capital I or final sigma."""
    return f"replace(lower(replace({text}, 'İ', 'I')), 'ς', 'σ')"


def pieces(text: str) -> str:
    """Return SQL that splits text into whole words and individual non-word characters."""
    return f"regexp_extract_all({text}, r'(?s) |{WORD_CHARACTER}++|.', 0)"
