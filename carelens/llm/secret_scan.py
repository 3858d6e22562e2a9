"""Secret detection and redaction.

Three regular expressions match password assignments, access key ids and long hexadecimal strings. In addition, anything
that looks encoded is decoded, and is reported only if it parses as a private key, a signed token, or text that itself
contains a secret. This excludes random identifiers, images, certificates and placeholder keys in documentation.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col

from carelens.llm.corpus import configure_arrow_batch_size, unpack_row, pack_row
from carelens.llm.key_formats import (
    decode_base64,
    is_encrypted_key,
    is_signed_token,
    private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"

_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ARMOURED = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]++)\.([\w-]*+)\.([\w-]++)", re.ASCII)
# The shortest secret, `token=` plus its value, is 19 characters in base64.
_MIN_ENCODED_LENGTH = math.ceil((len("token=") + _MIN_ASSIGNED_LENGTH) * 4 / 3)
_ENCODED_LINE = rf"[A-Za-z0-9+/_-]{{{_MIN_ENCODED_LENGTH},}}"
_LONG_LINE = r"[A-Za-z0-9+/_-]{32,}"
_ENCODED = re.compile(rf"{_ENCODED_LINE}+=?=?")
# Long lines are also matched on their own, since an adjacent shorter line may be an ordinary word.
_WRAPPED = [
    re.compile(
        rf"({line}+(?:{_LINE_BREAK}{line}+)*+=?=?)({_LINE_BREAK}[A-Za-z0-9+/_-]++=?=?)?"
    )
    for line in (_ENCODED_LINE, _LONG_LINE)
]
_CIPHER_HEADER = re.compile(r"DEK-Info:\s*+([A-Z0-9-]++),([0-9A-Fa-f]++)")

# Every finding contains one of these patterns, so a single linear scan rules out most documents.
_PREFILTER_PATTERN = "|".join([_ASSIGNMENT, _ACCESS_KEY, _ENCODED_LINE, "-----BEGIN "])

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,confirmed:boolean>>"
_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "confirmed": pa.bool_(),
        }
    )
)


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. It is `confirmed` if it was successfully decoded and parsed."""

    kind: str
    start: int
    end: int
    confirmed: bool


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start`, `end` and `confirmed` of every finding in the full `text`.

    Findings may overlap and are sorted by start, then in `PATTERN_KINDS` order, with confirmed ones last. Null and
    empty texts have none. Ids are ignored, duplicates are kept, and empty input gives empty output. Does not shuffle.
    """
    return unpack_row(
        docs.select(pack_row()),
        secrets=_detect_secret_spans(docs.sparkSession, col("row.text")),
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", confirmed_only: bool = False
) -> DataFrame:
    """Replace each span of `text` reported by `find_secrets` with a single `mask`, in time linear in the text length.

    All rows and other columns are preserved, and null and empty texts are unchanged. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)

    # Return null for clean texts, so that only the few redacted ones are serialised back to the JVM.
    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row_index, text in _find_candidate_rows(texts):
            if secrets := [
                secret
                for secret in scan(text)
                if secret.confirmed or not confirmed_only
            ]:
                masked[row_index] = mask.join(_split_around_secrets(text, secrets))
        return pa.array(masked, pa.string())

    text = col("row.text").cast("string")
    redacted = col("row").withField("text", coalesce(mask_texts(text), text))
    return unpack_row(docs.select(pack_row()).select(redacted.alias("row")))


def _split_around_secrets(text: str, secrets: list[Secret]) -> Iterator[str]:
    """Yield the parts of `text` outside the secret spans, merging spans that overlap."""
    max_end = 0
    for secret in secrets:
        if secret.start >= max_end:
            yield text[max_end : secret.start]
        max_end = max(max_end, secret.end)
    yield text[max_end:]


def _find_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the index and text of each row that matches the prefilter."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row_index, texts[row_index].as_py()


def _detect_secret_spans(spark: SparkSession, text: Column) -> Column:
    configure_arrow_batch_size(spark)

    @arrow_udf(_SPANS_TYPE)
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row_index, candidate_text in _find_candidate_rows(texts):
            findings[row_index] = scan(candidate_text)
        return pa.array(findings, _ARROW_TYPE)

    return scan_for_secrets(text.cast("string"))


def scan(text: str) -> list[Secret]:
    return sorted(
        [*_scan_by_pattern(text), *_scan_by_structure(text)],
        key=lambda secret: secret.start,
    )


def _scan_by_pattern(text: str) -> Iterator[Secret]:
    for kind, pattern in zip(PATTERN_KINDS, (_ASSIGNMENT, _ACCESS_KEY, _HEX)):
        for match in re.finditer(pattern, text, re.ASCII):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                yield Secret(kind, *match.span(), confirmed=False)


def _scan_by_structure(text: str) -> Iterator[Secret]:
    """Yield confirmed secrets, skipping any whose span is contained in another."""
    encoded_candidates = [
        (_encoded_kind(data), *span) for data, span in _decode_base64_runs(text)
    ]
    max_end = 0
    for kind, start, end in sorted(
        [*_find_keys_and_tokens(text), *encoded_candidates],
        key=lambda candidate: (candidate[1], -candidate[2]),
    ):
        if kind and end > max_end:
            max_end = end
            yield Secret(kind, start, end, confirmed=True)


def _find_keys_and_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, start and end of each ASCII-armoured key and signed token that parses."""
    for match in _ARMOURED.finditer(text):
        if kind := _armoured_kind(*match.groups()):
            yield kind, *match.span()
    for match in _TOKEN.finditer(text):
        if is_signed_token(*match.groups()):
            yield "signed_token", *match.span()


def _decode_base64_runs(text: str) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Yield the decoded bytes and span of each base64 or hex run.

    Long lines may be separate values, so they are decoded both individually and joined. A short trailing line is
    treated as an ordinary word unless it completes a private key or decodes to valid text.
    """
    trailing_lines = {match.span(): "" for match in _ENCODED.finditer(text)}
    for match in (match for pattern in _WRAPPED for match in pattern.finditer(text)):
        trailing_lines[match.span(1)] = ""
        trailing_lines.setdefault(match.span(), match[2])
    for (start, end), trailing_line in trailing_lines.items():
        encoded = re.sub(_LINE_BREAK, "", text[start:end])
        if data := (
            bytes.fromhex(encoded)
            if re.fullmatch(r"(?:[0-9a-fA-F]{2})++", encoded)
            else decode_base64(encoded)
        ):
            decoded_suffix = (
                data.decode(errors="replace")[-len(trailing_line) * 3 // 4 :]
                if trailing_line
                else ""
            )
            if "\ufffd" not in decoded_suffix or private_key_kind(data):
                yield data, (start, end)


def _armoured_kind(label: str, body: str) -> str | None:
    lines = re.split(_LINE_BREAK, body)
    is_checksum = re.compile(r"=[^=]{4}\s*").fullmatch
    data = decode_base64(
        "".join(
            part
            for line in lines
            if ":" not in line and not is_checksum(line)
            for part in line.split()
        )
    )
    if not data:
        return None
    if label.endswith("PRIVATE KEY") and (header := _CIPHER_HEADER.search(body)):
        return (
            "encrypted_private_key"
            if is_encrypted_key(*header.groups(), data)
            else None
        )
    return private_key_kind(data)


def _encoded_kind(data: bytes) -> str | None:
    """Classify the secret in `data`, if any, at any encoding depth. Each layer is shorter, so the search terminates."""
    if kind := private_key_kind(data):
        return kind
    stack, seen = [data], {data}
    while stack:
        text = stack.pop().decode(errors="replace")
        nested_payloads = {data for data, _ in _decode_base64_runs(text)} - seen
        is_credential = any(secret.kind != "hex" for secret in _scan_by_pattern(text))
        if (
            is_credential
            or any(_find_keys_and_tokens(text))
            or any(map(private_key_kind, nested_payloads))
        ):
            return "encoded_secret"
        seen |= nested_payloads
        stack += nested_payloads
    return None
