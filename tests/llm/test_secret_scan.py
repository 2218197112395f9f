"""Tests for secret detection by regex and structural validation. All keys, tokens and passwords here are fake."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.key_formats import detect_private_key_kind
from tallyfold.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.support import documents, make_edge_case_rows


def make_random_bytes(size: int) -> bytes:
    return b"\x01" + random.Random(size).randbytes(size - 1)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    n_length_bytes = (len(content).bit_length() + 7) // 8
    length = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + n_length_bytes]) + len(content).to_bytes(n_length_bytes)
    )
    return bytes([tag]) + length + content


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes) -> str:
    return f"-----BEGIN PRIVATE KEY-----\n{textwrap.fill(b64(data), 64)}\n-----END PRIVATE KEY-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        make_random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
ENCRYPTION_ALGORITHM_IDENTIFIER = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
KEYS = {
    "rsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, make_random_bytes(60 + extra)) for extra in range(8)),
    ),
    "dsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, make_random_bytes(40 + extra)) for extra in range(5)),
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, make_random_bytes(32)),
        encode_der(0xA0, encode_der(6, make_random_bytes(8))),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, make_random_bytes(32))),
    ),
    "encrypted_private_key": encode_der(
        0x30, ENCRYPTION_ALGORITHM_IDENTIFIER, encode_der(4, make_random_bytes(144))
    ),
    "openssh_private_key": b"".join(
        (
            b"openssh-key-v1\0",
            encode_ssh_strings(b"none", b"none", b""),
            b"\0\0\0\1",
            encode_ssh_strings(make_random_bytes(51), make_random_bytes(136)),
        )
    ),
    "pgp_private_key": b"\x94\x58\x04time\x16"
    + make_random_bytes(82)
    + b"\xcd\x06nobody"
    + b"\xc2\xc0\x08"
    + make_random_bytes(200),
}


def find_regex_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = (
        (
            "assign",
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    )
    matches = (
        (kind, match, min_length)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match, min_length in matches
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in ("assign", "access", "hex")
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_every_encoding(kind):
    key = KEYS[kind]
    encoded_keys = (
        b64(key),
        key.hex(),
        key.hex().upper(),
        encode_pem(key),
        textwrap.fill(b64(key), 64),
    )
    for encoded_key in (
        *encoded_keys,
        encode_pem(key).replace("\n", "\\n"),
        b64(encode_pem(key).encode()),
    ):
        assert find_validated_secrets(f"é😀 {encoded_key}\nand so on") == [
            (kind, encoded_key)
        ]


@pytest.mark.parametrize("kind", KEYS)
def test_rejects_keys_with_inconsistent_lengths(kind):
    key = KEYS[kind]
    assert detect_private_key_kind(key + b"\0") is None
    for corrupted_key in (key[:-1], key[:20] + key[21:]):
        assert not find_validated_secrets(encode_pem(corrupted_key))


@pytest.mark.parametrize(
    "between", ['\\n" +\n  "', "\n// ", "\n> ", "\r\n  # ", "',\n'", "\\\\n", " "]
)
def test_detects_keys_quoted_in_code_and_email(between):
    for kind, key in KEYS.items():
        quoted = encode_pem(key).replace("\n", between)
        assert find_validated_secrets(f'key = "{quoted}";') == [(kind, quoted)]


def test_detects_armoured_pgp_key_with_header_and_checksum():
    lines = (
        encode_pem(KEYS["pgp_private_key"])
        .replace("PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
        .split("\n")
    )
    block = "\n".join(
        [lines[0], "Comment: made-up key", "", *lines[1:-1], "=AbC1", lines[-1]]
    )
    assert find_validated_secrets(block) == [("pgp_private_key", block)]


def test_encrypted_pem_key_requires_cipher_block_alignment():
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{make_random_bytes(16).hex().upper()}\n\n"
    aligned_pem, unaligned_pem = (
        encode_pem(make_random_bytes(size)).replace("\n", headers, 1)
        for size in (128, 120)
    )
    assert find_validated_secrets(aligned_pem) == [
        ("encrypted_private_key", aligned_pem)
    ]
    assert not find_validated_secrets(unaligned_pem) and not find_validated_secrets(
        aligned_pem.replace("PRIVATE KEY", "MESSAGE")
    )


def test_aead_openssh_key_requires_trailing_auth_tag():
    header = b"openssh-key-v1\0" + encode_ssh_strings(
        b"aes256-gcm@openssh.com", b"bcrypt", make_random_bytes(24)
    )
    key = (
        header
        + b"\0\0\0\1"
        + encode_ssh_strings(make_random_bytes(51), make_random_bytes(144))
    )
    assert (
        detect_private_key_kind(key + make_random_bytes(16)),
        detect_private_key_kind(key),
    ) == ("openssh_private_key", None)


def test_rejects_non_secrets_resembling_keys_or_tokens():
    public_key = encode_der(
        0x30, ALGORITHM_IDENTIFIER, encode_der(3, make_random_bytes(33))
    )
    length_overrun_key = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, b"\x06\x09abc"),
        encode_der(4, encode_der(4, make_random_bytes(32))),
    )
    invalid_tokens = (
        make_jwt({"alg": "HS256"}, 33),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": []}, 32),
    )
    for text in (
        encode_pem(public_key),
        b64(length_overrun_key),
        b64(make_random_bytes(300)),
        make_random_bytes(64).hex(),
        "A" * 5000,
        *invalid_tokens,
    ):
        assert not find_validated_secrets(text)


@pytest.mark.parametrize(
    ("algorithm", "size"), [("HS256", 32), ("ES384", 96), ("RS256", 256)]
)
def test_detects_signed_jwts(algorithm, size):
    token = make_jwt({"alg": algorithm}, size)
    assert (
        find_validated_secrets(f"Bearer {token}.")
        == find_validated_secrets(f"eyebrows_raised.{token}")
        == [("signed_token", token)]
    )


@given(st.binary(max_size=60))
def test_key_detection_does_not_raise_on_arbitrary_bytes(data):
    for candidate in (
        data,
        encode_der(0x30, data),
        b"\x30" + data,
        KEYS["pgp_private_key"] + data,
        b"openssh-key-v1\0" + data,
    ):
        assert detect_private_key_kind(candidate) in (None, *KEYS)


def test_scan_matches_reference_regexes(spark):
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "toKen",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "😀",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(parts, [1] * 10 + [5, 5, 1], k=40)))
        for doc_id in range(500)
    ] + make_edge_case_rows()
    actual = find_secrets(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert {secret.kind for row in actual for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert all(row.secrets == find_regex_spans(row.text) for row in actual)


def test_redaction_masks_all_secrets_and_preserves_other_text(spark):
    cases = {
        1: ('é token = "0123456789abcdef0123" end', 'é [SECRET]" end'),
        2: (
            f"a {encode_pem(KEYS['ec_private_key'])} b {make_jwt({'alg': 'HS256'}, 32)}",
            "a [SECRET] b [SECRET]",
        ),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    redacted_df = redact_secrets(documents(spark, rows + make_edge_case_rows())).select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, text) for doc_id, (_, text) in cases.items()
    ] + make_edge_case_rows()
    assert sorted(map(tuple, redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert not redact_secrets(documents(spark, [])).collect()
