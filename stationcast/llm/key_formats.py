"""Structural validation that distinguishes private keys and signed JWTs from other high-entropy text."""

from __future__ import annotations

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# DER-encoded OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes of the RFC 7518 algorithms that have a fixed size. All others need at least 64 bytes.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}
_MIN_SIGNATURE_BYTES = 64
# Lower bound: even an encoded key on a 160-bit curve is larger than this.
_MIN_KEY_BYTES = 24
# Recursion limit, well above the nesting depth of any key format.
_MAX_NESTING = 12

Element = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if ``data`` is a complete private key, otherwise None.

    Public keys and certificates are not secrets, so they return None.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data)
        return (
            _detect_der_key_type(_parse_der_elements(data))
            if data[:1] == bytes([_SEQUENCE])
            else None
        )
    except ValueError:
        return None


def is_encrypted_key(data: bytes, iv: bytes) -> bool:
    """Check that ``data`` is long enough for a key and is a multiple of the cipher block size, ``len(iv)``."""
    return len(data) > _MIN_KEY_BYTES and len(data) % len(iv) == 0


def is_signed_jwt(token: str) -> bool:
    """Check that ``header.payload.signature`` has a JSON header and a valid signature length for its algorithm."""
    header, payload, signature = map(decode_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not payload or not isinstance(algorithm, str) or algorithm.lower() == "none":
        return False
    if algorithm in _SIGNATURE_BYTES:
        return len(signature) == _SIGNATURE_BYTES[algorithm]
    return len(signature) >= _MIN_SIGNATURE_BYTES


def _parse_der_elements(data: bytes, depth: int = 0) -> list[Element]:
    """Recursively parse DER into (tag, content) pairs. Lengths must add up exactly at every nesting level."""
    elements, pos = [], 0
    while pos < len(data):
        if depth > _MAX_NESTING or pos + 2 > len(data):
            raise ValueError("not a DER element")
        tag = data[pos]
        length = data[pos + 1]
        pos = pos + 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[pos : pos + n_length_bytes], "big")
            pos = pos + n_length_bytes
        if pos + length > len(data):
            raise ValueError("an element is longer than its parent")
        content = data[pos : pos + length]
        pos = pos + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _detect_der_key_type(elements: list[Element]) -> str | None:
    if len(elements) != 1:
        return None
    fields = elements[0][1]
    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _get_algorithm_oid(fields[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if not fields or fields[0] not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):
        return None
    if tags[1:3] == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[1]):
        return "pkcs8_key"
    if tags[1:2] == [_OCTETS] and fields[0][1] == b"\1" and len(fields[1][1]) >= 20:
        return "ec_key"
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    return "dsa_key" if tags == [_INTEGER] * 6 else None


def _get_algorithm_oid(identifier: Element) -> bytes:
    """Return the leading OID of an ASN.1 sequence, or empty bytes if it has none."""
    children = identifier[1]
    return children[0][1] if children and children[0][0] == _OBJECT_ID else b""


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Validate the OpenSSH layout: three cipher and KDF strings, a key count, the public keys, the private keys."""

    def read_uint32(pos: int) -> int:
        if pos + 4 > len(data):
            raise ValueError("the container is cut off")
        return int.from_bytes(data[pos : pos + 4], "big")

    def skip_strings(pos: int, count: int) -> int:
        for _ in range(count):
            pos += 4 + read_uint32(pos)
        return pos

    count_pos = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = read_uint32(count_pos)
    return (
        "openssh_key"
        if n_keys and skip_strings(count_pos + 4, n_keys + 1) == len(data)
        else None
    )
