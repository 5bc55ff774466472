"""Format validation that distinguishes private keys and signed tokens from other high-entropy data.

Each check parses the whole structure, so an incorrect length or a truncated value fails validation.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

# ASN.1 tags (ITU-T X.690), and the bit that marks a constructed (nested) value.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20

# The PKCS OID prefix 1.2.840.113549.1, and its PKCS #5 and #12 arcs, which contain the
# password-based encryption schemes.
_PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")
_PBE_OID_PREFIXES = (_PKCS_OID_PREFIX + b"\x05", _PKCS_OID_PREFIX + b"\x0c")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# The header of an encrypted PEM block (RFC 1421): a cipher name and an IV one cipher block long.
_DEK_INFO_PATTERN = re.compile(r"DEK-Info: *[A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})")

# OpenPGP (RFC 9580): the secret key packet tag, its versions, and the trailing ASCII armour checksum.
_SECRET_KEY_PACKET = 5
_KEY_VERSIONS = range(3, 7)
_ARMOUR_CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}$")

# Signature sizes in bytes for the fixed-size JWT algorithms (RFC 7518). RSA needs at least 128.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}
_MIN_SIGNATURE_BYTES = 32


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes if malformed."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except binascii.Error:
        return b""


def armoured_key_kind(lines: list[str]) -> str | None:
    """Detect the private key type from the optional headers and base64 body between ``BEGIN`` and ``END``."""
    body = "".join("".join(line.split()) for line in lines if ":" not in line)
    data = from_base64(_ARMOUR_CHECKSUM.sub("", body))
    if dek_match := next(
        filter(None, (_DEK_INFO_PATTERN.fullmatch(line.strip()) for line in lines)),
        None,
    ):
        return (
            "encrypted_key"
            if data and len(data) % (len(dek_match[1]) // 2) == 0
            else None
        )
    return "openpgp_key" if _is_openpgp_key(data) else private_key_kind(data)


def private_key_kind(data: bytes) -> str | None:
    """Return the private key type, or None for anything else, including public keys and certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data[len(_OPENSSH_MAGIC) :]) else None
    outer = (
        _parse_der_values(memoryview(data)) if data[:1] == bytes([_SEQUENCE]) else None
    )
    if not outer or len(outer) != 1 or not _has_valid_der_lengths(outer):
        return None
    fields = _parse_der_values(outer[0][1])
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if tags[1:3] == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(contents[1]):
        return "pkcs8_key"
    return "ec_key" if tags[1:2] == [_OCTETS] and contents[0] == b"\1" else None


def is_signed_token(token: str) -> bool:
    """Check that a three-part JWT has a JSON header with ``alg``, a payload and a signature of valid length."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none" or not payload:
        return False
    return len(signature) == _SIGNATURE_BYTES.get(
        algorithm, max(len(signature), _MIN_SIGNATURE_BYTES)
    )


def _parse_der_values(data: memoryview) -> list[tuple[int, memoryview]] | None:
    """Parse consecutive DER values into (tag, content) pairs. Return None unless they span the input exactly."""
    values = []
    while len(data) >= 2:
        start, length = 2, data[1]
        if length >= 0x80:
            start += length - 0x80
            length = int.from_bytes(data[2:start], "big")
        if data[1] == 0x80 or start + length > len(data):
            return None
        values.append((data[0], data[start : start + length]))
        data = data[start + length :]
    return None if data else values


def _has_valid_der_lengths(values: list[tuple[int, memoryview]]) -> bool:
    pending = list(values)
    while pending:
        tag, content = pending.pop()
        if tag & _DER_CONSTRUCTED_BIT:
            children = _parse_der_values(content)
            if children is None:
                return False
            pending += children
    return True


def _parse_algorithm_oid(identifier: memoryview) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if there is none."""
    values = _parse_der_values(identifier)
    return bytes(values[0][1]) if values and values[0][0] == _OBJECT_ID else b""


def _is_openpgp_key(data: bytes) -> bool:
    """Check that the input starts with a secret key packet and consists entirely of complete packets."""
    offset = 0
    while offset < len(data) - 1 and data[offset] & 0x80:
        tag, start, length = _parse_packet_header(data, offset)
        if offset == 0 and (
            tag != _SECRET_KEY_PACKET or _read_uint(data, start, 1) not in _KEY_VERSIONS
        ):
            return False
        offset = start + length
    return 0 < offset == len(data)


def _parse_packet_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body offset and body length of an OpenPGP packet in legacy or current format."""
    tag_byte = data[offset]
    length_byte = data[offset + 1]
    if not tag_byte & 0x40:
        width = 1 << (tag_byte & 3)
        return (
            tag_byte >> 2 & 0x0F,
            offset + 1 + width,
            _read_uint(data, offset + 1, width),
        )
    if length_byte < 192:
        return tag_byte & 0x3F, offset + 2, length_byte
    if length_byte < 224:
        return (
            tag_byte & 0x3F,
            offset + 3,
            _read_uint(data, offset + 1, 2) - (192 << 8) + 192,
        )
    return tag_byte & 0x3F, offset + 6, _read_uint(data, offset + 2, 4)


def _read_uint(data: bytes, offset: int, width: int) -> int:
    return int.from_bytes(data[offset : offset + width], "big")


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH key layout: cipher, KDF, KDF options, key count, public keys and private section."""

    def skip_fields(offset: int, num_fields: int) -> int:
        while num_fields and offset <= len(data):
            offset = offset + 4 + _read_uint(data, offset, 4)
            num_fields = num_fields - 1
        return offset

    offset = skip_fields(0, 3)
    num_keys = _read_uint(data, offset, 4)
    return num_keys > 0 and skip_fields(offset + 4, num_keys + 1) == len(data)
