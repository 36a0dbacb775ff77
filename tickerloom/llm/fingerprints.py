"""Fingerprint documents by winnowing, using only Spark SQL functions.

Each n-gram of ``gram`` tokens gets a rolling hash. The minimum of every ``window`` consecutive
hashes is selected, with ties going to the rightmost. Selection depends only on the tokens in the
window, so two texts that share ``gram + window - 1`` consecutive tokens are guaranteed to select a
hash from that passage at matching positions (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerloom.functions.sql import let, literal, aliased_columns, quoted
from tickerloom.llm.columns import text_or_empty, non_conflicting_names
from tickerloom.operators.keyed import salted_join
from tickerloom.session import materialize

# Cap the token length so that scripts written without spaces still produce many tokens.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]{1,32}"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"

# Appending to a SQL array copies it, so restart after this many hashes to keep the cost linear.
_RUN = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Tokens are matches of the ``token`` regex in the lowercased text."""

    gram: int = 5
    window: int = 4
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError(
                "A gram and a window must each have a length of at least 1."
            )


def fingerprint_documents(
    documents: DataFrame,
    scheme: WinnowingConfig = WinnowingConfig(),
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    into: str = "fingerprint",
) -> DataFrame:
    """Return the ``keep`` columns and a fingerprint for each row, without a shuffle.

    A fingerprint is an array of ``(hash, position)`` in text order, where the position is the
    n-gram's zero-based token offset. It is empty if the text is null, empty or has no tokens. Text
    shorter than an n-gram counts as one n-gram, and text with fewer n-grams than a window counts as
    one window. Time and memory are linear in the text length. Duplicate rows are preserved,
    identical texts get identical fingerprints, and ``into`` replaces a ``keep`` column of that name.
    """
    passthrough_columns = map(quoted, non_conflicting_names(keep, [into.lower()]))
    return documents.selectExpr(
        *passthrough_columns,
        f"{_winnow(text_or_empty(text), scheme)} AS {quoted(into)}",
    )


def jaccard_similarity(left: str, right: str) -> str:
    """Build SQL for the Jaccard similarity (0 to 1) of two fingerprints' hashes, 1 if both empty."""
    return let(
        "IF(total = 0, 1D, shared / (total - shared))",
        shared=f"size(array_intersect({left}.hash, {right}.hash))",
        total=f"size(array_distinct({left}.hash)) + size(array_distinct({right}.hash))",
    )


def locate_passages(fingerprints_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Match each selected n-gram to its first occurrence, in the document with the smallest id.

    Returns the id and ``position`` of every n-gram that also occurs in an earlier document, with
    that occurrence's ``source_id`` and ``source_position``. A passage shared by a million documents
    therefore yields a million rows rather than every pair. Documents with a null id are excluded.
    """
    ngrams_df = fingerprints_df.selectExpr(
        f"{quoted(id_column)} AS id", "inline_outer(fingerprint)"
    )
    ngrams_df = materialize(
        ngrams_df.filter("id IS NOT NULL AND hash IS NOT NULL"), "grams"
    )
    sources_df = ngrams_df.groupBy("hash").agg(
        *aliased_columns(source="min(struct(id, position))", last="max(id)")
    )
    shared_df = sources_df.filter("source.id < last")
    return (
        salted_join(ngrams_df, shared_df, ["hash"], "id, position")
        .filter("source.id < id")
        .selectExpr(
            f"id AS {quoted(id_column)}",
            "position",
            "source.id AS source_id",
            "source.position AS source_position",
        )
    )


def _winnow(text: str, scheme: WinnowingConfig) -> str:
    tokens = f"regexp_extract_all(lower({text}), {literal(scheme.token)}, 0)"
    num_windows = f"IF(size(tokens) = 0, 0, greatest(grams - {scheme.window - 1}, 1))"
    positions = (
        f"array_distinct(slice({_window_minima(scheme.window)}, 1, {num_windows}))"
    )
    return let(
        f"transform({positions}, place -> named_struct('hash', hashes[place], 'position', place))",
        tokens=f"transform({tokens}, token -> xxhash64(token))",
        grams=f"greatest(size(tokens) - {scheme.gram - 1}, 1)",
        hashes=_rolling_hashes(scheme.gram),
    )


def _rolling_hashes(ngram_size: int) -> str:
    """Build SQL for cyclic polynomial hashes: rotate, then XOR out the old token and in the new."""
    deltas = f"""zip_with(
        slice(tokens, 1, grams - 1), slice(tokens, {ngram_size + 1}, grams - 1),
        (leaving, entering) -> {_rotate_left("leaving", ngram_size)} ^ entering)"""
    initial_hash = f"""aggregate(
        slice(tokens, start, {ngram_size}), 0L, (state, token) -> {_rotate_left("state", 1)} ^ token)"""
    chunk_hashes = f"""aggregate(
        slice(changes, start, {_RUN - 1}), array({initial_hash}),
        (run, change) -> array_append(run, {_rotate_left("element_at(run, -1)", 1)} ^ change))"""
    return let(
        f"flatten(transform(sequence(1, grams, {_RUN}), start -> {chunk_hashes}))",
        changes=deltas,
    )


def _window_minima(window_size: int) -> str:
    """Build SQL for the index of the minimum hash in the window starting at each n-gram.

    Each pass merges two windows into one of up to twice the width.
    """
    minima, width = "sequence(0, grams - 1)", 1
    while width < window_size:
        shift = min(width, window_size - width)
        merged = f"""zip_with(
            minima, slice(minima, {shift + 1}, grams),
            (earlier, later) -> IF(hashes[later] <= hashes[earlier], later, earlier))"""
        minima = let(merged, minima=minima)
        width = width + shift
    return minima


def _rotate_left(value: str, bits: int) -> str:
    return (
        f"(shiftleft({value}, {bits % 64}) | shiftrightunsigned({value}, {-bits % 64}))"
    )
