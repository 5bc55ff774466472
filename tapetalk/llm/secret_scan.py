"""Detect credentials in text using pattern matching and structural validation.

Three base kinds are reported on a pattern match alone: assignments to names such as ``password``,
cloud access key ids, and long hex strings. Other base64 or hex candidates are decoded and reported
only if they parse as a private key or signed token, or contain a plaintext credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tapetalk.llm.columns import with_struct_fields
from tapetalk.llm.key_formats import (
    armoured_key_kind,
    from_base64,
    is_signed_token,
    private_key_kind,
)
from tapetalk.llm.memory import limit_arrow_batch_size
from tapetalk.llm.texts import map_texts

BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "openpgp_key",
    "signed_token",
    "encoded_credential",
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Candidate patterns. An armoured body may contain literal or escaped line breaks (e.g. in a JSON string).
_ARMOURED_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----([^-]*(?:-[^-]+)*)-----END [A-Z0-9 ]+-----"
)
_LINE_BREAK_PATTERN = re.compile(r"[\n\r]|\\[nr]")
_BASE64_PATTERN = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*={0,2}|[A-Za-z0-9+/_-]{24,}={0,2}"
)
_MIXED_CASE_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{32,}")
_JWT_PATTERN = re.compile(r"(?<![\w-])(?=([\w-]{16,}\.[\w-]+\.[\w-]{43,}))", re.ASCII)
_ENCODED_RUN_PATTERN = r"[A-Za-z0-9+/_-]{24}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    label_chars: int = 0


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by start, then
    by kind in ``BASE_KINDS`` and ``CONFIRMED_KINDS`` order. Spans of different kinds may overlap.
    An assignment span covers both the name and the value, which must be at least six characters long.
    ``label_chars`` is the length of the prefix before the value, or 0 for other kinds.

    Null or empty text has no spans. Duplicate rows are preserved, and empty input returns no rows.
    """
    spans = map_texts(
        _scan_texts,
        "array<struct<kind:string,start:bigint,end:bigint,label_chars:bigint>>",
    )
    return with_struct_fields(
        limit_arrow_batch_size(docs), struct(spans.alias("secrets"))
    )


def redact_spans(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace secret spans with ``placeholder``, merging overlaps and preserving assignment labels."""

    def strip_label(span: Column) -> Column:
        return struct(
            (span["start"] + span["label_chars"]).alias("start"),
            span["end"].alias("end"),
        )

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted_text = when(
            span["start"] >= acc["end"], concat(acc["text"], gap_text, lit(placeholder))
        )
        max_end = greatest(acc["end"], span["end"])
        return struct(
            coalesce(redacted_text, acc["text"]).alias("text"), max_end.alias("end")
        )

    initial = struct(lit(""), lit(0)).cast("struct<text:string,end:bigint>")
    spans = sort_array(transform(secrets, strip_label))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _find_assignments(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span(
                "assign", *match.span(), label_chars=match.start(2) - match.start()
            )


def _find_access_keys(text: str) -> Iterator[Span]:
    return (
        Span("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )


def _find_hex_runs(text: str) -> Iterator[Span]:
    return (Span("hex", *match.span()) for match in _HEX_PATTERN.finditer(text))


def _classify_decoded_secret(data: bytes) -> str | None:
    if kind := private_key_kind(data):
        return kind
    plaintext = data.decode() if data.isascii() else ""
    return (
        "encoded_credential"
        if any(_find_assignments(plaintext)) or any(_find_access_keys(plaintext))
        else None
    )


def _find_confirmed_secrets(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(match[1]):
            yield Span("signed_token", *match.span(1))
    scan_offset = 0
    for block in _ARMOURED_PATTERN.finditer(text):
        if kind := armoured_key_kind(_LINE_BREAK_PATTERN.split(block[1])):
            yield from _find_unarmoured_secrets(text, scan_offset, block.start())
            yield Span(kind, *block.span())
            scan_offset = block.end()
    yield from _find_unarmoured_secrets(text, scan_offset, len(text))


def _find_unarmoured_secrets(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _MIXED_CASE_HEX_PATTERN.finditer(text, start, end):
        if len(match[0]) % 2 == 0 and (
            kind := _classify_decoded_secret(bytes.fromhex(match[0]))
        ):
            yield Span(kind, *match.span())
    for match in _BASE64_PATTERN.finditer(text, start, end):
        # The last line may be part of the value or an unrelated word, so try with and without it.
        for candidate in (match[0].rstrip(), match[0].rpartition("\n")[0].rstrip()):
            if kind := _classify_decoded_secret(
                from_base64(_LINE_BREAK_PATTERN.sub("", candidate))
            ):
                yield Span(kind, match.start(), match.start() + len(candidate))
                break


# Prefilter with Arrow's regex engine so that each detector scans only the few candidate texts.
_DETECTORS = (
    (_ASSIGNMENT_PATTERN.pattern, _find_assignments),
    (_ACCESS_KEY_PATTERN.pattern, _find_access_keys),
    (_HEX_PATTERN.pattern, _find_hex_runs),
    (f"{_ENCODED_RUN_PATTERN}|-----BEGIN ", _find_confirmed_secrets),
)


def _scan_texts(texts: pa.Array) -> pa.Array:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for prefilter, detector in _DETECTORS:
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            spans[row] += detector(texts[row].as_py())
    kinds = BASE_KINDS + CONFIRMED_KINDS
    sorted_spans = [
        sorted(row_spans, key=lambda span: (span.start, kinds.index(span.kind)))
        for row_spans in spans
    ]
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label_chars": pa.int64(),
    }
    return pa.array(sorted_spans, pa.list_(pa.struct(fields)))
