"""Parsing of potentially malformed JSON. Both public functions take and return SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN = rf"{_STRING}|[\w.+-]++|[^ \t\n\r]"
_NUMBER = r"^-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
_VALID_STRINGS = rf'^(?:[^"\x27]++|{_STRING})*+\z'
_FLAT_WITHOUT_ESCAPES = r"^\{[^\\\x00-\x1f{\[]*+\z"

# Spark parses these as numbers, although they are invalid even in JSON that allows NaN and Infinity.
_NONSTANDARD_INFINITIES = "('+INF', '-INF', '+Infinity')"

# Spark rejects the entire document if it contains a number longer than this.
_MAX_NUMBER_LENGTH = 1000


def _bind_variable(name: str, value_expr: str, body_expr: str) -> str:
    """Return SQL that evaluates ``value_expr`` once and binds it to ``name`` within ``body_expr``."""
    return f"transform(array({value_expr}), {name} -> {body_expr})[0]"


def parse_object(json_expr: str, data_type: str) -> str:
    """Parse a single JSON object into a struct or map type, returning null for any other input.

    A field with a type mismatch becomes null without affecting the other fields.

    ``from_json`` ignores trailing content after the object. To detect it, the input is parsed as the
    first element of a two-element array whose second element is a sentinel holding the input's hash.
    The input cannot contain its own hash, so it cannot forge the sentinel and close the array early.
    Struct types must include a string field ``_seal`` for the sentinel.
    Spark also treats a syntax error inside a string or nested value as a type mismatch, so the
    few inputs that could contain one get an extra validation pass.
    """
    wrapped_json = r"""concat('[', _text, '\n,{"_seal":"', xxhash64(_text), '"}]')"""
    items = f"from_json({wrapped_json}, 'array<{data_type}>', map('allowSingleQuotes', 'false'))"
    is_valid = f"""
        size(_items) = 2 AND get(_items, 1)['_seal'] = string(xxhash64(_text))
        AND (_text RLIKE r'{_FLAT_WITHOUT_ESCAPES}' OR _text RLIKE r'{_VALID_STRINGS}'
            AND json_array_length(regexp_replace({wrapped_json}, 'NaN|Infinity', '0')) = 2)
    """
    return _bind_variable(
        "_text",
        json_expr,
        _bind_variable("_items", items, f"CASE WHEN {is_valid} THEN _items[0] END"),
    )


def normalize_json(json_expr: str, string_fields: Sequence[str]) -> str:
    """Rewrite, token by token, the rare objects that Spark would misparse. Others are unchanged.

    Numbers in ``string_fields`` are quoted to preserve their digits. Overlong numbers are shortened.
    Nonstandard infinities become a syntax error, or a placeholder string if they were quoted.
    """
    unquoted_number_pattern = (
        rf'"(?:{"|".join(map(re.escape, string_fields))})"\s*:\s*[-0-9]'
    )
    may_need_rewrite = rf"""
        octet_length(_raw) > {_MAX_NUMBER_LENGTH} OR contains(_raw, '+I') OR contains(_raw, '-I')
        OR contains(_raw, r'\u00') OR _raw RLIKE r'{unquoted_number_pattern}'
    """
    is_top_level_value = """
        get(_tokens, _at - 1) = ':' AND aggregate(slice(_tokens, 1, _at), 0,
            (depth, mark) -> depth + int(mark IN ('{', '[')) - int(mark IN ('}', ']'))) = 1
    """
    is_string_field = f"get_json_object(get(_tokens, _at - 2), '$') IN ({', '.join(map(repr, string_fields))})"
    rewritten = f"""array_join(transform(_tokens, (_token, _at) -> CASE
        WHEN _token IN {_NONSTANDARD_INFINITIES} THEN '?'
        WHEN _token RLIKE r'{_NUMBER}' THEN CASE
            WHEN ({is_string_field}) IS TRUE AND {is_top_level_value} THEN '"' || _token || '"'
            WHEN length(_token) > {_MAX_NUMBER_LENGTH} THEN string(double(_token))
            ELSE _token END
        WHEN (get_json_object(_token, '$') IN {_NONSTANDARD_INFINITIES}) IS TRUE
            AND NOT {is_string_field} AND {is_top_level_value} THEN '"?"'
        ELSE _token END), ' ')"""
    normalized = _bind_variable(
        "_tokens", f"regexp_extract_all(_raw, r'{_TOKEN}', 0)", rewritten
    )
    return _bind_variable(
        "_raw",
        json_expr,
        f"if(({may_need_rewrite}) AND _raw RLIKE r'{_VALID_STRINGS}', {normalized}, _raw)",
    )
