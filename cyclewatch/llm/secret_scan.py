"""Detect and redact secrets in text.

Three kinds are detected by regex alone: `assign` (the value assigned to a password, secret, token or API
key), `access` (a cloud access key id) and `hex` (a long hexadecimal string). Any other base64 or hex string
is only a candidate. It is decoded, and reported under the name of its format if it parses as a private key
or a signed token (`key_formats`), even under nested encodings.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, explode

from cyclewatch.llm.key_formats import (
    detect_pem_key,
    decode_base64,
    detect_private_key,
    detect_jwt,
)
from cyclewatch.llm.tables import utf8_safe_text

# Each kind maps to a regex, whose capture group is the secret, and a minimum secret length.
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

_PEM_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([^-]*(?:-(?!----)[^-]*)*)-----END \1-----"
)
_JWT_PATTERN = re.compile(r"(?<![\w-])(?=(e[wy][\w-]{14,}(?:\.[\w-]*){2,4}))", re.ASCII)
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_CONTINUATION_LINE_PATTERN = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
# JSON- and URL-escaped whitespace, quotes and separators. These escapes end in a valid base64 character.
_ESCAPE_PATTERN = re.compile(r"(?:\\{1,4}[nrt]|%(?i:0[9AD]|2[027C]|3[AD]))+")
_HEX_PATTERN = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})+)")
# Matches every text that contains a secret or a candidate. Arrow evaluates it much faster than the Python scan.
_PREFILTER_PATTERN = (
    _ASSIGNMENT_PATTERN
    + r"|AKIA|[0-9a-f]{32}|[A-Za-z0-9+/_-]{40}|-----BEGIN |e[wy][\w-]{14,}\.[\w-]*\."
)


class Secret(NamedTuple):
    """A secret's kind and its span in code points (zero-based, end-exclusive)."""

    kind: str
    start: int
    end: int


def _detect_encoded_secret(encoded: str) -> str | None:
    """Return the format of a hex- or base64-encoded secret, if any. Recursion terminates as each layer is shorter."""
    hex_match = _HEX_PATTERN.fullmatch(encoded)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(encoded)
    return detect_private_key(decoded) or next(
        (secret.kind for secret in _find_validated_secrets(decoded.decode("latin-1"))),
        None,
    )


def _find_wrapped_line_spans(text: str, first_line: re.Match) -> list[tuple[int, int]]:
    """Return the spans of an encoded string and its possible continuation lines. All but the last are equally long."""
    spans = [first_line.span()]
    width = len(first_line[0])
    while spans[-1][1] - spans[-1][0] == width and (
        line := _CONTINUATION_LINE_PATTERN.match(text, spans[-1][1])
    ):
        if len(line[1]) > width:
            break
        spans.append(line.span(1))
    return spans


def _find_bare_keys(text: str, start: int, end: int) -> Iterator[Secret]:
    while first_line := _BASE64_PATTERN.search(text, start, end):
        spans = _find_wrapped_line_spans(text, first_line)
        start = spans[-1][1]
        # A short last line may just be the next word, and equal-length lines may be separate values.
        for candidate in (spans, spans[:-1]):
            if len(candidate) > 1 and (
                kind := _detect_encoded_secret(
                    "".join(text[slice(*span)] for span in candidate)
                )
            ):
                yield Secret(kind, candidate[0][0], candidate[-1][1])
                spans = spans[len(candidate) :]
                break
        yield from (
            Secret(kind, *span)
            for span in spans
            if (kind := _detect_encoded_secret(text[slice(*span)]))
        )


def _find_validated_secrets(text: str) -> Iterator[Secret]:
    """Yield candidates that parse as keys or tokens. Escapes become padded line breaks to preserve offsets."""
    normalised = _ESCAPE_PATTERN.sub(lambda escape: "\n".ljust(len(escape[0])), text)
    cursor = 0
    for pem_match in _PEM_PATTERN.finditer(text):
        if kind := detect_pem_key(pem_match[2]):
            yield Secret(kind, *pem_match.span())
            yield from _find_bare_keys(normalised, cursor, pem_match.start())
            cursor = pem_match.end()
    yield from _find_bare_keys(normalised, cursor, len(text))
    for candidate in _JWT_PATTERN.finditer(normalised):
        segments = candidate[1].split(".")
        if token_info := detect_jwt(segments):
            kind, segment_count = token_info
            yield Secret(
                kind,
                candidate.start(),
                candidate.start() + len(".".join(segments[:segment_count])),
            )


def find_secrets(text: str, whole_matches: bool = False) -> list[Secret]:
    """Return all secrets in a text, sorted by start. Ties follow `SECRET_PATTERNS` order, with validated secrets last.

    An assignment's span covers only its value, or starts at its keyword if `whole_matches` is set.
    """
    pattern_secrets = [
        Secret(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_secrets, *_find_validated_secrets(text)],
        key=lambda secret: secret.start,
    )


def _candidate_mask(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def scan_secrets(documents: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each `find_secrets` result for the full `text`.

    Secrets of different kinds may overlap. A null or empty text has none. Each input row produces one output
    row, including duplicates and rows with nulls, and no shuffle is needed. An existing `secrets` column is
    replaced, and all other columns are preserved.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _candidate_mask(texts))
        secrets = [
            find_secrets(text.as_py(), whole_matches) if is_candidate else []
            for text, is_candidate in rows
        ]
        return pa.array(
            secrets,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return documents.drop("secrets").select(
        "*", explode(array(scan(utf8_safe_text()))).alias("secrets")
    )


def _redact_text(text: str, placeholder: str) -> str | None:
    parts, cursor = [], 0
    for _, start, end in find_secrets(text):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def redact_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each secret in `text`, or each group of overlapping secrets, with `placeholder`.

    All rows and other columns are preserved. Null texts and texts without secrets are left unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _candidate_mask(texts))
        return pa.array(
            [
                _redact_text(text.as_py(), placeholder) if is_candidate else None
                for text, is_candidate in rows
            ],
            pa.string(),
        )

    return documents.withColumn("text", coalesce(redact(utf8_safe_text()), "text"))
