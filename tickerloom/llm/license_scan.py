"""Detect licences by matching the digest of their normalised text against known licences.

Normalisation ignores what the SPDX matching guidelines call insignificant: case, whitespace,
punctuation and comment markers, list numbers, copyright lines and equivalent spellings. Any other
change produces a different digest, so a modified licence never matches the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions.sql import aliased_columns
from tickerloom.llm.columns import (
    as_struct,
    row_hash,
    text_or_empty,
    non_conflicting_names,
)
from tickerloom.llm.license_catalog import standard_licenses
from tickerloom.llm.tasks import map_column
from tickerloom.operators.keyed import salted_join
from tickerloom.session import materialize

# Spelling variants mapped to their canonical form. Stems cover all inflections of a word.
_EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Require a symbol, year or placeholder so wrapped licence text starting with "copyright" is kept.
_COPYRIGHT_LINE = re.compile(
    r"[^\w©(]*+(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+(?:\d{4}|copyright))"
)
_LIST_NUMBER = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s")
_OTHER_SIGNS = re.compile(r"\W+")
_ASCII_SIGNS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ROW = ("kept", "row", "task")
_UNITS = {"units": "array<struct<scope:string,start:bigint,end:bigint,digest:binary>>"}
_MAX_BROADCAST_DIGESTS = 2**18


def scan_licenses(
    documents: DataFrame,
    known: DataFrame | None = None,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the ``known`` licences.

    ``known`` has ``license_id`` and ``text`` columns and defaults to :func:`standard_licenses`. A
    row may supply the ``digest`` from a previous scan instead of the text.

    Each output row has the ``keep`` columns, the full-text ``digest``, the sorted licence ids in
    ``licenses``, and ``matches``: ``(start, end, scope, license_id)`` with offsets in code points
    and a scope of ``text``, ``paragraph`` or ``line``. Text shared by two licences matches both.

    Null, empty and wordless texts have no matches, and long texts are not truncated. Duplicate rows
    and null ids are preserved, and output columns replace ``keep`` columns of the same name. Rows
    in ``known`` with no id, or with neither words nor a digest, are ignored.
    """
    passthrough_cols = non_conflicting_names(keep, ["digest", "licenses", "matches"])
    texts_df = documents.select(
        *aliased_columns(
            kept=as_struct(passthrough_cols),
            row=row_hash(documents, [*passthrough_cols, text]),
        ),
        # Duplicate rows are grouped only within their input partition, which avoids a hot key.
        *aliased_columns(task="spark_partition_id()", text=text_or_empty(text)),
    )
    units_df = _digest_units(texts_df, _ROW)
    digests_df = _known_digests(
        standard_licenses(documents.sparkSession) if known is None else known
    )
    if digests_df.count() <= _MAX_BROADCAST_DIGESTS:
        joined_df = units_df.join(broadcast(digests_df), "digest", "left")
    else:
        units_df = materialize(units_df, "license-units")
        joined_df = salted_join(units_df, digests_df, ["digest"], "row, start", "left")

    match_expr = "IF(license_id IS NULL, NULL, struct(start, end, scope, license_id))"
    aggregated_df = (
        joined_df.filter("scope = 'text' OR license_id IS NOT NULL")
        .groupBy(*_ROW)
        .agg(
            *aliased_columns(
                digest="max(IF(scope = 'text', digest, NULL))",
                matches=f"sort_array(collect_set({match_expr}))",
                entire="count_if(scope = 'text')",
            )
        )
    )
    # Restore duplicates: each input row produced one full-text row per match, or one if unmatched.
    row_count_expr = (
        "entire div greatest(size(filter(matches, hit -> hit.scope = 'text')), 1)"
    )
    return aggregated_df.selectExpr(
        "*", f"explode(sequence(1, {row_count_expr}))"
    ).selectExpr(
        "kept.*",
        "lower(hex(digest)) AS digest",
        "sort_array(array_distinct(matches.license_id)) AS licenses",
        "matches",
    )


def _known_digests(known: DataFrame) -> DataFrame:
    license_texts_df = known.select(
        "license_id", *aliased_columns(text=text_or_empty("text"))
    )
    full_text_df = _digest_units(license_texts_df, ["license_id"]).filter(
        "scope = 'text'"
    )
    digests_df = full_text_df.select("digest", "license_id")
    if "digest" in known.columns:
        digests_df = digests_df.union(known.selectExpr("unhex(digest)", "license_id"))
    valid_df = digests_df.filter(
        f"license_id IS NOT NULL AND digest <> X'{_digest([]).hex()}'"
    )
    return materialize(valid_df.distinct(), "license-digests")


def _digest_units(texts_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    def digest_batch(column: pa.Array) -> list:
        return [[list(_iter_text_units(text)) for text in column.to_pylist()]]

    return map_column(texts_df, "text", digest_batch, _UNITS, keep).selectExpr(
        *keep, "inline(units)"
    )


def _iter_text_units(text: str) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield a unit for the full text and for each paragraph or line smaller than its parent."""
    lines = _canonical_lines(text)
    line_offsets = list(
        accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
    )
    line_groups = groupby(range(len(lines)), key=lambda i: bool(lines[i]))
    paragraphs = [
        list(line_indices) for has_words, line_indices in line_groups if has_words
    ]

    def build_unit(scope: str, first: int, last: int) -> tuple[str, int, int, bytes]:
        return (
            scope,
            line_offsets[first],
            line_offsets[last + 1] - 1,
            _digest(lines[first : last + 1]),
        )

    yield build_unit("text", 0, len(lines) - 1)
    for line_indices in paragraphs:
        if len(paragraphs) > 1:
            yield build_unit("paragraph", line_indices[0], line_indices[-1])
        if len(line_indices) > 1:
            yield from (build_unit("line", i, i) for i in line_indices)


def _canonical_lines(text: str) -> list[bytes]:
    """Normalise each line to the letters and digits that are significant for matching."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    for variant, canonical in _EQUIVALENTS.items():
        normalized = normalized.replace(variant, canonical)
    return [_normalize_line(line) for line in normalized.split("\n")]


def _normalize_line(line: str) -> bytes:
    if _COPYRIGHT_LINE.match(line):
        return b""
    list_marker = _LIST_NUMBER.match(line)
    stripped = (
        line[list_marker.end() if list_marker else 0 :]
        .encode()
        .translate(None, _ASCII_SIGNS)
    )
    return (
        stripped
        if stripped.isascii()
        else _OTHER_SIGNS.sub("", stripped.decode()).encode()
    )


def _digest(lines: Sequence[bytes]) -> bytes:
    return hashlib.sha256(b"".join(lines)).digest()
