"""Detects private keys and signed tokens by validating their structure, including all nested length fields."""

import base64
import json
import re

# DER tags used by key formats, mapped to the one-character codes used in the tag patterns below.
_DER_TAG_CODES = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0x30: "s",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16
# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c01"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenSSH ciphers that append an authentication tag to the key, and the size of that tag.
_AEAD_CIPHERS = (
    b"aes128-gcm@openssh.com",
    b"aes256-gcm@openssh.com",
    b"chacha20-poly1305@openssh.com",
)
_AUTH_TAG_BYTES = 16
# OpenPGP (RFC 9580): the secret key packet type, the key versions in use, and the public-key algorithm IDs.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Signature sizes in bytes for the JSON Web Signature algorithms with fixed-size signatures.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, content) pairs, checking recursively that they span the data exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size >= 0x80:
            n_length_bytes = size - 0x80
            size = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
            if size < 0x80:
                raise ValueError("a length is not in its shortest form")
        content = data[offset : offset + size]
        offset = offset + size
        if offset > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError(
                "an element overruns its parent or nests deeper than any key"
            )
        if tag & _CONSTRUCTED:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _parse_der_fields(data: bytes) -> tuple[str, list[bytes]]:
    elements = _parse_der_elements(data)
    return "".join(_DER_TAG_CODES.get(tag, "?") for tag, _ in elements), [
        content for _, content in elements
    ]


def _detect_der_key_kind(data: bytes) -> str | None:
    _, (body,) = _parse_der_fields(data)
    tag_codes, fields = _parse_der_fields(body)
    integers = [
        int.from_bytes(field) for code, field in zip(tag_codes, fields) if code == "i"
    ]
    if tag_codes == "i" * 9 and integers[0] == 0:
        return "rsa_private_key"
    if tag_codes == "i" * 6 and integers[0] == 0:
        return "dsa_private_key"
    if re.fullmatch("io0?1?", tag_codes) and integers[0] == 1 and len(fields[1]) >= 20:
        return "ec_private_key"
    if re.fullmatch("iso0?1?", tag_codes) and integers[0] <= 1:
        has_algorithm_oid = _parse_der_fields(fields[1])[0].startswith("d")
        return (
            "pkcs8_private_key"
            if has_algorithm_oid and len(_parse_der_elements(fields[2])) == 1
            else None
        )
    if tag_codes == "so":
        cipher_tag_codes, cipher_fields = _parse_der_fields(fields[0])
        if cipher_tag_codes.startswith("d") and cipher_fields[0].startswith(
            _PBE_OID_PREFIXES
        ):
            return "encrypted_private_key"
    return None


def _skip_length_prefixed_strings(data: bytes, offset: int, count: int) -> int:
    """Return the offset after `count` strings, each with a 4-byte length prefix."""
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("a string overruns the data")
    return offset


def _detect_openssh_key_kind(data: bytes) -> str | None:
    cipher = data[
        len(_OPENSSH_MAGIC)
        + 4 : _skip_length_prefixed_strings(data, len(_OPENSSH_MAGIC), 1)
    ]
    offset = _skip_length_prefixed_strings(data, len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4])
    end = len(data) - _AUTH_TAG_BYTES * (cipher in _AEAD_CIPHERS)
    return (
        "openssh_private_key"
        if n_keys and _skip_length_prefixed_strings(data, offset + 4, n_keys + 1) == end
        else None
    )


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the type, body start and body end of the OpenPGP packet at `offset`."""
    header, first_octet, second_octet = data[offset : offset + 3]
    if not header & 0x40:
        packet_type = header >> 2 & 0x0F
        start = offset + 1 + 2 ** (header & 3)
        size = int.from_bytes(data[offset + 1 : start])
    elif first_octet < 192:
        packet_type = header & 0x3F
        start = offset + 2
        size = first_octet
    elif first_octet < 255:
        packet_type = header & 0x3F
        start = offset + 3
        size = 192 + 256 * (first_octet - 192) + second_octet
    else:
        packet_type = header & 0x3F
        start = offset + 6
        size = int.from_bytes(data[offset + 2 : offset + 6])
    if not header & 0x80 or start + size > len(data):
        raise ValueError("this is no packet, or it overruns the data")
    return packet_type, start, start + size


def _detect_pgp_key_kind(data: bytes) -> str | None:
    packet_type, start, end = _parse_pgp_packet(data, 0)
    version, *_, algorithm = data[start : start + 6]
    if (
        packet_type != _PGP_SECRET_KEY
        or version not in _PGP_VERSIONS
        or algorithm not in _PGP_ALGORITHMS
    ):
        return None
    while end < len(data):
        *_, end = _parse_pgp_packet(data, end)
    return "pgp_private_key"


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key in `data`, or None. Public keys and certificates do not count as secrets."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_kind(data)
        return (
            _detect_der_key_kind(data)
            if data.startswith(b"\x30")
            else _detect_pgp_key_kind(data)
        )
    except ValueError:
        return None


def is_encrypted_pem_key(label: str, body: str, data: bytes) -> bool:
    """Return whether a PEM private key declares a CBC cipher and an IV, and has block-aligned data."""
    dek_info = re.search(
        r"DEK-Info: *[A-Z0-9-]{3,20}-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b", body
    )
    return (
        bool(dek_info and data)
        and label.endswith("PRIVATE KEY")
        and 2 * len(data) % len(dek_info[1]) == 0
    )


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether three base64 segments form a JSON Web Signature whose signature size matches its `alg`."""
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    if not isinstance(algorithm, str) or not decode_base64(payload):
        return False
    signature_size = len(decode_base64(signature))
    if re.fullmatch("[RP]S(256|384|512)", algorithm):
        return signature_size >= 128 and signature_size % 8 == 0
    return signature_size in _SIGNATURE_BYTES.get(algorithm, ())
