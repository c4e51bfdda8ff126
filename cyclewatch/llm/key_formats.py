"""Detect private keys and signed tokens in encoded data by parsing their structure.

Each detector takes decoded bytes and returns the format name, or None. Public keys and certificates
are not secrets, so they return None.
"""

import base64
import json
import re

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 32
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_MIN_KEY_BYTES = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY = 5

# The signature sizes, in bytes, of the JSON Web Signature algorithms (RFC 7518, 8037 and 8812).
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if it is invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def _parse_der_elements(
    data: memoryview, depth: int = 0
) -> list[tuple[int, memoryview | list]]:
    """Recursively parse DER into (tag, content) pairs. Lengths must add up exactly at every depth."""
    elements = []
    while data:
        if len(data) < 2 or data[1] == 0x80 or depth > _MAX_DEPTH:
            raise ValueError("Not DER")
        tag, start = data[0], 2 + max(data[1] - 0x80, 0)
        end = start + (data[1] if start == 2 else int.from_bytes(data[2:start], "big"))
        if end > len(data):
            raise ValueError("An element is longer than what holds it")
        content, data = data[start:end], data[end:]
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


def _get_algorithm_oid(identifier: list) -> bytes:
    return (
        bytes(identifier[0][1])
        if identifier and identifier[0][0] == _OBJECT_ID
        else b""
    )


def detect_der_key(data: bytes) -> str | None:
    """Detect a DER-encoded private key in PKCS #1, PKCS #8, PKCS #12, SEC 1 or OpenSSL DSA format."""
    if data[:1] != bytes([_SEQUENCE]):
        return None
    try:
        ((_, fields),) = _parse_der_elements(memoryview(data))
    except ValueError:
        return None
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    version = int.from_bytes(contents[0], "big") if tags[:1] == [_INTEGER] else None

    if (
        version in (0, 1)
        and tags[:9] == [_INTEGER] * 9
        and len(contents[1]) >= _MIN_KEY_BYTES
    ):
        return "rsa_key"
    if version == 0 and tags == [_INTEGER] * 6 and len(contents[1]) >= _MIN_KEY_BYTES:
        return "dsa_key"
    if (
        version == 1
        and tags[1:2] == [_OCTET_STRING]
        and len(contents[1]) >= _MIN_KEY_BYTES
    ):
        return "ec_key"
    if (
        version in (0, 1)
        and tags[1:3] == [_SEQUENCE, _OCTET_STRING]
        and _get_algorithm_oid(contents[1])
    ):
        return "pkcs8_key"
    if tags == [_SEQUENCE, _OCTET_STRING] and _get_algorithm_oid(
        contents[0]
    ).startswith(_PASSWORD_SCHEMES):
        return "encrypted_key"
    if version == 3 and tags[1:2] == [_SEQUENCE] and _get_algorithm_oid(contents[1]):
        return "pkcs12_store"
    return None


def openssh_key(data: bytes) -> str | None:
    """Detect an OpenSSH private key: three strings, a key count, the public keys and the private section."""
    if not data.startswith(_OPENSSH_MAGIC):
        return None

    def skip_strings(offset: int, count: int) -> int:
        while count and offset <= len(data):
            offset = offset + 4 + int.from_bytes(data[offset : offset + 4], "big")
            count = count - 1
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    key_count = int.from_bytes(data[offset : offset + 4], "big")
    # Authenticated ciphers append a 16-byte tag.
    return (
        "openssh_key"
        if key_count and len(data) - skip_strings(offset + 4, key_count + 1) in (0, 16)
        else None
    )


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at `offset` (RFC 9580, section 4.2)."""
    header_byte = data[offset]
    first_octet = data[offset + 1]
    if not header_byte & 0x40:
        start = offset + 1 + (1 << (header_byte & 3))
        return (
            header_byte >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start], "big"),
        )
    start = offset + (2 if first_octet < 192 else 3 if first_octet < 224 else 6)
    rest = int.from_bytes(data[offset + 2 : start], "big")
    length = (
        first_octet
        if first_octet < 192
        else (first_octet - 192 << 8) + rest + 192 if first_octet < 224 else rest
    )
    return header_byte & 0x3F, start, start + length


def pgp_key(data: bytes) -> str | None:
    """Detect OpenPGP packets that span the input exactly and start with a secret key of a known version."""
    offset = 0
    while offset + 1 < len(data) and data[offset] & 0x80:
        tag, start, end = _parse_pgp_packet(data, offset)
        is_key = (
            tag == _PGP_SECRET_KEY
            and start + 2 * _MIN_KEY_BYTES <= end <= len(data)
            and 3 <= data[start] <= 6
        )
        if not offset and not is_key:
            return None
        offset = end
    return "pgp_key" if 0 < offset == len(data) else None


def detect_private_key(data: bytes) -> str | None:
    """Detect a private key in any supported binary format."""
    return detect_der_key(data) or openssh_key(data) or pgp_key(data)


def detect_pem_key(body: str) -> str | None:
    """Detect a private key in the text between PEM BEGIN and END lines, even if quoted, indented or escaped."""
    text = re.sub(r"\\+[rn]", "\n", body)
    # Header lines contain a colon, and only a checksum can follow the padding, so drop both.
    encoded = "".join(line for line in text.splitlines() if ":" not in line).partition(
        "="
    )[0]
    data = decode_base64(re.sub(r"[^A-Za-z0-9+/]", "", encoded))
    # Legacy PEM encryption declares a cipher and an IV, and pads the data to a multiple of the block size.
    if (
        iv_match := re.search(r"DEK-Info: [\w-]+,([0-9A-F]{32}|[0-9A-F]{16})", text)
    ) and data:
        return "encrypted_key" if len(data) % (len(iv_match[1]) // 2) == 0 else None
    return detect_private_key(data)


def detect_jwt(segments: list[str]) -> tuple[str, int] | None:
    """Detect a signed or encrypted JWT at the start of `segments`, and return its format and segment count."""
    try:
        header = json.loads(decode_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if "enc" in header:
        return (
            ("jwe", 5)
            if len(segments) == 5 and all(map(decode_base64, segments[2:]))
            else None
        )
    has_valid_signature_size = len(decode_base64(segments[2])) in _SIGNATURE_SIZES.get(
        header["alg"], ()
    )
    return ("jwt", 3) if has_valid_signature_size else None
