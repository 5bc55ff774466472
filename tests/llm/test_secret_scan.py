"""Test secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

from __future__ import annotations

import base64
import re
from hashlib import sha256
from operator import itemgetter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapetalk.llm.key_formats import armoured_key_kind, private_key_kind
from tapetalk.llm.queries import document_secrets
from tapetalk.llm.secret_scan import BASE_KINDS, redact_spans, with_secrets
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents

RANDOM_BYTES = Random(0).randbytes(400)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def encode_ascii_armour(
    data: bytes, label: str = "PRIVATE KEY", headers: str = "", checksum: str = ""
) -> str:
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}{checksum}-----END {label}-----"


def make_jwt(header: bytes, signature_bytes: int) -> str:
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_bytes])
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


CURVE = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:40])] * 8
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, RANDOM_BYTES[:40])] * 5
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        CURVE,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(RANDOM_BYTES[:51], RANDOM_BYTES),
}

# One OpenPGP secret-key packet per header format, and a user ID packet.
SECRET_PACKETS = [
    b"\x94\x59\4" + RANDOM_BYTES[:88],
    b"\x95\x01\x91\4" + RANDOM_BYTES,
    b"\xc5\x59\6" + RANDOM_BYTES[:88],
    b"\xc5\xc0\xd1\4" + RANDOM_BYTES,
    b"\xc5\xff\0\0\x01\x91\4" + RANDOM_BYTES,
]
USER_PACKET = b"\xb4\x06nobody"
ENCRYPTION = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{RANDOM_BYTES[:16].hex().upper()}\n\n"


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows_by_id = collect_by_id(with_secrets(documents(spark, texts)))
    return [
        list(map(itemgetter("kind", "start", "end"), rows_by_id[doc_id]["secrets"]))
        for doc_id in range(len(texts))
    ]


def test_base_spans_match_reference(spark):
    rng = Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0123456789ab", "x"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(400)
    ]
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in scan(spark, texts)
    ]
    assert actual == [reference_base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = reference_base_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_rows(document_secrets(spark, sample_folder), expected)


def test_detects_structured_secrets_in_every_encoding(spark):
    cases = [
        ("signed_token", make_jwt(b'{"alg":"HS256"}', 32)),
        ("signed_token", make_jwt(b' {"alg": "RS256"}', 256)),
    ]
    cases.append(
        (
            "encoded_credential",
            base64.b64encode(b"user=nobody password=opens-nothing").decode(),
        )
    )
    for kind, key in KEYS.items():
        unarmoured = [
            base64.b64encode(key).decode(),
            base64.encodebytes(key).decode().strip(),
            key.hex().upper(),
        ]
        cases += [
            (kind, encoded)
            for encoded in [
                encode_ascii_armour(key),
                encode_ascii_armour(key).replace("\n", "\\n"),
                *unarmoured,
            ]
        ]
    actual = scan(spark, [f"é😀 {encoded}\nmore" for _, encoded in cases])
    validated_spans = [[span for span in spans if span[0] != "hex"] for spans in actual]
    assert validated_spans == [[(kind, 3, 3 + len(encoded))] for kind, encoded in cases]


def test_detects_armoured_keys_with_headers_and_checksum(spark):
    cases = [
        (
            "encrypted_key",
            encode_ascii_armour(RANDOM_BYTES, "RSA PRIVATE KEY", ENCRYPTION),
        )
    ] + [
        (
            "openpgp_key",
            encode_ascii_armour(
                packet + USER_PACKET,
                "PGP PRIVATE KEY BLOCK",
                "Comment: made-up\n\n",
                checksum,
            ),
        )
        for packet in SECRET_PACKETS
        for checksum in ("", "=AAAA\n")
    ]
    cases += [
        (kind, encoded.replace("\n", line_ending))
        for kind, encoded in cases
        for line_ending in ("\\n", "\r\n  ")
    ]
    actual = scan(spark, [f"é😀 {encoded}\nmore" for _, encoded in cases])
    assert actual == [[(kind, 3, 3 + len(encoded))] for kind, encoded in cases]


@pytest.mark.parametrize("packet", SECRET_PACKETS, ids=lambda packet: packet[:2].hex())
def test_rejects_truncated_packets_and_trailing_bytes(packet):
    malformed = [
        *(packet[:end] for end in range(len(packet))),
        packet + b"\0",
        packet + USER_PACKET[:-1],
    ]
    assert not any(
        armoured_key_kind([base64.b64encode(data).decode()]) for data in malformed
    )


def test_no_false_positives_on_secret_like_text(spark):
    public_key = encode_der(0x30, CURVE, encode_der(3, b"\0" + RANDOM_BYTES[:32]))
    texts = [
        encode_ascii_armour(RANDOM_BYTES),
        encode_ascii_armour(RANDOM_BYTES[:-1], "RSA PRIVATE KEY", ENCRYPTION),
        encode_ascii_armour(
            b"\x98\x59\4" + RANDOM_BYTES[:88] + USER_PACKET, "PGP PUBLIC KEY BLOCK"
        ),
        encode_ascii_armour(public_key, "PUBLIC KEY"),
        encode_ascii_armour(KEYS["ec_key"].replace(b"\x06\x05", b"\x06\x06")),
        base64.b64encode(b"an ordinary sentence with nothing to hide").decode(),
        make_jwt(b'{"alg":"HS256"}', 40),
        make_jwt(b'{"alg":"none"}', 32),
        make_jwt(b'{"typ":"anything"}', 32),
        make_jwt(b'["alg", "HS256"]', 32),
        make_jwt(RANDOM_BYTES[:30], 32),
    ]
    assert scan(spark, texts) == [[]] * len(texts)


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_rejects_truncated_keys_and_trailing_bytes(key):
    assert not any(private_key_kind(key[:end]) for end in range(len(key)))
    assert private_key_kind(key + b"\0") is None


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=6))
def test_corrupted_keys_never_raise(key, offset, replacement):
    assert private_key_kind(
        key[:offset] + replacement + key[offset + len(replacement) :]
    ) in (None, *KEYS)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    # In the second text, the hex span overlaps the assignment's name.
    texts = ['my "Api_Key" = "opens-nothing"', f"{'0' * 24}apikey: opens-nothing"]
    assert scan(spark, texts) == [
        [("assign", 4, 29)],
        [("hex", 0, 25), ("assign", 24, 45)],
    ]
    redacted_df = with_secrets(documents(spark, texts)).select(
        redact_spans(col("text"), col("secrets"), "?")
    )
    assert_rows(redacted_df, [('my "Api_Key" = "?"',), ("?pikey: ?",)])


def test_overlapping_spans_are_redacted_once(spark):
    docs = with_secrets(
        documents(spark, [f"😀 token={'ab' * 12}zz and AKIA{'A' * 16}.", "plain", None])
    )
    redacted_df = docs.select(redact_spans(col("text"), col("secrets")))
    assert_rows(
        redacted_df, [("😀 token=[SECRET] and [SECRET].",), ("plain",), (None,)]
    )
