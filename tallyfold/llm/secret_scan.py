"""Detects and redacts credentials by pattern matching, and by decoding candidates and validating their structure."""

import re
from collections.abc import Iterator
from itertools import filterfalse
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfold.llm.corpus import repartition_if_small, with_text_columns
from tallyfold.llm.key_formats import (
    decode_base64,
    is_encrypted_pem_key,
    is_signed_token,
    detect_private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_ARMOURED = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
_ESCAPED_BREAKS = re.compile(r"\\[rn]")
_ARMOUR_HEADERS = re.compile("(?:Proc-Type|DEK-Info|Version|Comment|Charset):.*")
_BASE64_RUNS = re.compile("[A-Za-z0-9+/=]+")
# Base64-like runs that are not payload: source code operators and comment markers around a line, and OpenPGP checksums.
_NON_PAYLOAD_RUN = re.compile("[+/]{1,3}=?|=[^=]{4}")
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(?=((e[wy][\w-]{10,}+)\.([\w-]++)\.([\w-]++)))", re.ASCII
)
_WRAPPED_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,}+\r?\n)++)[A-Za-z0-9+/]*+={0,2}"
)
_BASE64 = re.compile("[A-Za-z0-9+/_-]{40,}={0,2}")
_ANY_HEX = re.compile("[0-9A-Fa-f]{54,}")
# Any text with a finding matches this prefilter, which Arrow evaluates in one linear pass. Most texts skip the full scan.
_PREFILTER_PATTERN = rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|AKIA|-----BEGIN |[0-9a-f]{{16}}|[A-Za-z0-9+/_-]{{40}}"""


class Secret(NamedTuple):
    """A detected secret. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def _find_pattern_secrets(text: str) -> Iterator[Secret]:
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    for kind, matches in zip(
        PATTERN_KINDS, (assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text))
    ):
        yield from (Secret(kind, *match.span()) for match in matches)


def _decode_base64_lines(lines: str) -> bytes:
    """Decode base64 lines, which may have headers and be quoted, indented or commented out."""
    runs = _BASE64_RUNS.findall(
        _ARMOUR_HEADERS.sub("", _ESCAPED_BREAKS.sub("\n", lines))
    )
    return decode_base64("".join(filterfalse(_NON_PAYLOAD_RUN.fullmatch, runs)))


def _find_pem_secrets(text: str, max_depth: int) -> Iterator[Secret]:
    for match in _ARMOURED.finditer(text):
        data = _decode_base64_lines(match[2])
        if kind := (
            "encrypted_private_key"
            if is_encrypted_pem_key(*match.groups(), data)
            else _classify_secret(data, max_depth)
        ):
            yield Secret(kind, *match.span())


def _decode_candidates(text: str, max_depth: int) -> Iterator[tuple[bytes, int, int]]:
    for match in _WRAPPED_BASE64.finditer(text):
        # The characters after the last full line may be the rest of the payload or just the next word of the text.
        lines = (
            match[1]
            if _classify_secret(_decode_base64_lines(match[1]), max_depth)
            else match[0]
        ).rstrip()
        yield _decode_base64_lines(lines), match.start(), match.start() + len(lines)
    for match in _BASE64.finditer(text):
        yield decode_base64(match[0]), *match.span()
    for match in _ANY_HEX.finditer(text):
        if len(match[0]) % 2 == 0:
            yield bytes.fromhex(match[0]), *match.span()


def _classify_secret(data: bytes, max_depth: int) -> str | None:
    """Return the kind of key or token in `data`, if any, decoding up to `max_depth` nested encodings (as in config files)."""
    kind = detect_private_key_kind(data)
    if kind is None and max_depth and data.isascii():
        return next(
            (
                secret.kind
                for secret in _find_validated_secrets(data.decode(), max_depth - 1)
            ),
            None,
        )
    return kind


def _find_validated_secrets(text: str, max_depth: int = 3) -> Iterator[Secret]:
    tokens = (
        match
        for match in _SIGNED_TOKEN.finditer(text)
        if is_signed_token(*match.group(2, 3, 4))
    )
    findings = [Secret("signed_token", *match.span(1)) for match in tokens]
    findings += _find_pem_secrets(text, max_depth)
    candidates = _decode_candidates(text, max_depth)
    findings += [
        Secret(kind, *span)
        for data, *span in candidates
        if (kind := _classify_secret(data, max_depth))
    ]
    max_end = 0
    for secret in sorted(findings, key=lambda secret: (secret.start, -secret.end)):
        if secret.end > max_end:
            max_end = secret.end
            yield secret


def scan_text(text: str) -> list[Secret]:
    """Return all findings sorted by start offset. On ties, pattern matches come first, in `PATTERN_KINDS` order."""
    return sorted(
        [*_find_pattern_secrets(text), *_find_validated_secrets(text)],
        key=lambda secret: secret.start,
    )


def _scan(texts: pa.Array) -> list[list[Secret]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan_text(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], placeholder
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add `secrets`, a list of (kind, start, end) with code point offsets. The list is empty for null or empty text.

    Three kinds are detected by regex alone: 'assign' (a value of 12 or more characters assigned to a name such as
    `password`), 'access' (a cloud access key id) and 'hex' (16 or more hex digits). The others are reported only if
    base64 or hex decodes to a private key in DER, OpenSSH, OpenPGP or encrypted PEM format, or to a signed token.
    Findings of different kinds may overlap. The scan itself requires no shuffle.
    """
    return with_text_columns(
        repartition_if_small(documents), lambda texts: [_scan(texts)], _SECRETS_SCHEMA
    )


def redact_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Like `find_secrets`, but also replace each finding in `text`. Nulls and texts without findings are unchanged."""

    def redact(texts: pa.Array) -> list:
        findings = _scan(texts)
        pairs = zip(texts.to_pylist(), findings)
        return [
            [
                _redact_text(text, secrets, placeholder) if secrets else text
                for text, secrets in pairs
            ],
            findings,
        ]

    return with_text_columns(
        repartition_if_small(documents), redact, f"text string, {_SECRETS_SCHEMA}"
    )
