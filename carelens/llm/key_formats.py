"""Structural validation of decoded private keys and signed tokens."""

import base64
import binascii
import json
import re

# Field tag patterns for each DER private key format, in hexadecimal: 02 integer, 04 octet string,
# 30 sequence, and a0, a1 and 81 for optional fields.
_DER_TAG_PATTERNS = {
    "rsa_private_key": "(02){9}(30)?",
    "dsa_private_key": "(02){6}",
    "ec_private_key": "0204(a0)?(a1)?",
    "pkcs8_private_key": "023004(a0)?(a1|81)?",
}
_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
# OID prefixes for password-based encryption: PKCS #5 (1.2.840.113549.1.5) and PKCS #12 (1.2.840.113549.1.12).
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# Block sizes, in bytes, of the ciphers that can appear in an encrypted PEM key's header.
_CIPHER_BLOCK_BYTES = {
    "AES": 16,
    "ARIA": 16,
    "CAMELLIA": 16,
    "SEED": 16,
    "BF": 8,
    "DES": 8,
    "IDEA": 8,
    "RC2": 8,
}
# Size of a minimal 256-bit elliptic-curve key after padding.
_MIN_KEY_BYTES = 40

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5
_PGP_VERSIONS = range(3, 7)

# Valid signature lengths, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


def decode_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe base64, with or without padding. Return None if the input is invalid."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text.encode() + b"=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return None


def private_key_kind(data: bytes) -> str | None:
    """Return the key type if `data` is a complete private key. Public keys and certificates are not secrets."""
    if _is_openssh_key(data):
        return "openssh_private_key"
    return "pgp_private_key" if _is_pgp_key(data) else _der_key_kind(data)


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the payload is valid base64 and the signature length matches the algorithm in the JSON header."""
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(decode_base64(header) or "")["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return (
        decode_base64(payload) is not None
        and len(decode_base64(signature) or b"") in valid_lengths
    )


def is_encrypted_key(cipher: str, iv_hex: str, data: bytes) -> bool:
    """Check that the cipher is known, the IV is one block, and `data` is block-aligned and long enough for a key."""
    block_size = _CIPHER_BLOCK_BYTES.get(cipher.partition("-")[0])
    return (
        len(iv_hex) / 2 == block_size
        and len(data) >= _MIN_KEY_BYTES
        and len(data) % block_size == 0
    )


def _parse_der_fields(data: memoryview) -> list[tuple[int, memoryview]] | None:
    """Parse DER fields into (tag, content) pairs. Return None unless they consume `data` exactly."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(data[offset : offset + length_octets])
            offset = offset + length_octets
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields if offset == len(data) else None


def _has_valid_der_lengths(data: memoryview) -> bool:
    """Check that the DER field lengths are consistent at every nesting level."""
    stack = [data]
    while stack:
        fields = _parse_der_fields(stack.pop())
        if fields is None:
            return False
        stack += [content for tag, content in fields if tag & _CONSTRUCTED]
    return True


def _der_key_kind(data: bytes) -> str | None:
    view = memoryview(data)
    outer = (
        _parse_der_fields(view)
        if data[:1] == bytes([_SEQUENCE]) and _has_valid_der_lengths(view)
        else None
    )
    fields = _parse_der_fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not fields:
        return None
    tags_hex = bytes(tag for tag, _ in fields).hex()
    first_field = bytes(fields[0][1])
    if tags_hex == "3004":
        return (
            "encrypted_private_key"
            if first_field[2:].startswith(_PBE_OID_PREFIXES)
            else None
        )
    has_version = first_field in (b"\0", b"\1")
    return next(
        (
            kind
            for kind, pattern in _DER_TAG_PATTERNS.items()
            if has_version and re.fullmatch(pattern, tags_hex)
        ),
        None,
    )


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, options, a key count of 1, and length-prefixed public and private parts."""
    if not data.startswith(_OPENSSH_MAGIC):
        return False

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[count_offset : count_offset + 4]) == 1 and skip_strings(
        count_offset + 4, 2
    ) == len(data)


def _is_pgp_key(data: bytes) -> bool:
    """Check for an OpenPGP secret-key packet followed by further packets that together consume `data` exactly."""
    offset, num_packets = 0, 0
    while offset + 2 < len(data) and data[offset] & 0x80:
        header = data[offset]
        first_octet = data[offset + 1]
        if not header & 0x40:
            tag = header >> 2 & 0x0F
            length_octets = 1 << (header & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + length_octets])
        elif first_octet < 192:
            tag = header & 0x3F
            length_octets = 1
            length = first_octet
        elif first_octet < 224:
            tag = header & 0x3F
            length_octets = 2
            length = (first_octet - 192 << 8) + data[offset + 2] + 192
        else:
            tag = header & 0x3F
            length_octets = 5
            length = int.from_bytes(data[offset + 2 : offset + 6])
        offset += 1 + length_octets
        if not num_packets and (
            tag != _PGP_SECRET_KEY_TAG
            or int.from_bytes(data[offset : offset + 1]) not in _PGP_VERSIONS
        ):
            return False
        offset = offset + length
        num_packets = num_packets + 1
    return num_packets > 1 and offset == len(data)
