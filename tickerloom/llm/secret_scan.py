"""Scan every revision of every file for secrets, using only native DataFrame operations.

Most revisions repeat a text that was already scanned, so scans are incremental. Each text is
identified by its SHA-256 (``blob``) and each rule by a hash of its definition (``version``). A
ledger records the (blob, version) pairs already scanned and their findings. A scan processes only
new pairs, then joins the ledger's findings back to every row with that blob. The ledger stores
offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import let, literal, literals, aliased_columns, quoted
from tickerloom.llm.columns import (
    as_struct,
    row_hash,
    text_or_empty,
    non_conflicting_names,
)
from tickerloom.operators.keyed import salted_join
from tickerloom.session import ScratchSpace, materialize, new_scratch_path
from tickerloom.sources.store import StoredTable


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not produce empty matches. The secret is capture group ``group``, which must
    end where the match ends. Secrets shorter than ``min_length`` are ignored. By default a span
    covers only the secret, which suits masking. With ``whole_match`` it also covers the matched
    prefix, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++(?:-----END [A-Z ]++-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", group=1),
)

_LEDGER_COLUMNS = {
    "blob": "binary",
    "versions": "array<string>",
    "findings": "array<struct<version:string,start:bigint,end:bigint>>",
}


class SecretLedger:
    """A record of completed scans, stored in a table at ``path`` (scratch space by default).

    Each scan appends its rows in a single commit, so a failed scan marks no pairs as scanned.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._table = StoredTable(
            spark, path or new_scratch_path(spark, "secret-ledger")
        )
        self._table.create(_LEDGER_COLUMNS)

    def entries(self) -> DataFrame:
        """Return the rule ``versions`` applied and their ``findings``, per ``blob`` and scan."""
        return self._table.read()

    def scan(
        self,
        history: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        *,
        text: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return each row's ``keep`` columns (e.g. path and revision), ``blob`` and ``spans``.

        ``spans`` lists ``(kind, start, end)`` in code points, end exclusive, sorted by start and
        then by rule order. Spans from different rules may overlap. Null and empty texts have no
        spans, and long texts are scanned in full. Duplicate rows and null ids are preserved.
        ``keep`` columns named ``blob`` or ``spans`` are overwritten.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        keep_columns = non_conflicting_names(keep, ["blob", "spans"])
        hashed_df = history.select(
            *aliased_columns(
                kept=as_struct(keep_columns),
                place=row_hash(history, keep_columns),
                text=text_or_empty(text),
            )
        ).selectExpr("*", f"{_content_hash('text')} AS blob")
        blob_refs_df = materialize(hashed_df.drop("text"), "blob-places")
        with ScratchSpace(history.sparkSession) as scratch:
            # Materialize so Spark knows the size: a small table can be joined without shuffling texts.
            unscanned_df = scratch.materialize(
                self._unseen(blob_refs_df, rules), "unseen-blobs"
            )
            if not unscanned_df.isEmpty():
                self._table.append(
                    _scan_blobs(hashed_df.join(unscanned_df, ["blob", "place"]), rules)
                )
        return salted_join(
            blob_refs_df, self._spans(rules), ["blob"], "place", "left"
        ).selectExpr("kept.*", "blob", "coalesce(spans, array()) AS spans")

    def _unseen(
        self, blob_refs_df: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return blobs with unscanned rule ``versions``, each with one source row hash (``place``)."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(*aliased_columns(seen="flatten(collect_list(versions))"))
        )
        missing_versions_expr = (
            f"array_except({_rule_versions_array(rules)}, coalesce(seen, array()))"
        )
        blobs_df = blob_refs_df.groupBy("blob").agg(
            *aliased_columns(place="min(place)")
        )
        return (
            blobs_df.join(scanned_df, "blob", "left")
            .selectExpr("blob", "place", f"{missing_versions_expr} AS versions")
            .filter("size(versions) > 0")
        )

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``spans`` of each blob that has findings for the current rule versions."""
        kinds_expr = f"array({literals(rule.kind for rule in rules)})"
        spans_expr = f"""transform(
            sort_array(collect_set(struct(start, rule, end))),
            hit -> struct({kinds_expr}[hit.rule] AS kind, hit.start AS start, hit.end AS end))"""
        return (
            self.entries()
            .selectExpr("blob", "inline(findings)")
            .selectExpr(
                "*",
                f"int(array_position({_rule_versions_array(rules)}, version)) - 1 AS rule",
            )
            .filter("rule >= 0")
            .groupBy("blob")
            .agg(*aliased_columns(spans=spans_expr))
        )


def redact(
    documents: DataFrame,
    scan_results: DataFrame,
    placeholder: str = "<SECRET>",
    *,
    text: str = "text",
    id_column: str = "doc_id",
    length_column: str | None = None,
) -> DataFrame:
    """Return ``documents`` with the spans in ``scan_results`` replaced by ``placeholder``.

    Overlapping or adjacent spans are merged into one placeholder. Texts without spans, including
    nulls, are unchanged. All rows and columns are preserved, including duplicate rows and null
    ids. If ``length_column`` exists, it is set to the new length, in code points, of each
    redacted text.
    """
    id_expr = quoted(id_column)
    spans_df = scan_results.filter("size(spans) > 0").select(
        *aliased_columns(key=f"struct({id_expr} AS id, blob)"), "spans"
    )
    join_key_expr = (
        f"struct({id_expr} AS id, {_content_hash(text_or_empty(text))} AS blob)"
    )
    keyed_df = documents.select(
        *aliased_columns(document=as_struct(documents.columns), key=join_key_expr)
    )
    column_exprs = {name: f"document.{quoted(name)}" for name in documents.columns}
    masked_expr = _mask_spans(f"make_valid_utf8({column_exprs[text]})", placeholder)
    column_exprs[text] = f"coalesce(masked, {column_exprs[text]})"
    if length_column in column_exprs:
        column_exprs[length_column] = (
            f"coalesce(length(masked), {column_exprs[length_column]})"
        )
    return (
        keyed_df.join(materialize(spans_df.distinct(), "secret-spans"), "key", "left")
        .selectExpr("document", f"IF(spans IS NULL, NULL, {masked_expr}) AS masked")
        .selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
        )
    )


def _content_hash(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256))"


def _rule_versions_array(rules: Sequence[SecretRule]) -> str:
    return f"array({literals(rule.version for rule in rules)})"


def _scan_blobs(unscanned_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with its missing rule ``versions`` and return the ledger rows.

    Spark SQL returns regex matches but not their offsets, so offsets are computed as a running sum
    of the lengths of the matches and the gaps between them.
    """
    deltas_expr = f"posexplode_outer(concat({', '.join(map(_match_offset_deltas, rules))})) AS (number, step)"
    end_expr = (
        "sum(step.advance) OVER (PARTITION BY blob, step.version ORDER BY number)"
    )
    finding_expr = "struct(step.version AS version, end - step.size AS start, end)"
    # Duplicate rows share a row hash, so deduplicate their matches map-side before the shuffle.
    return (
        unscanned_df.selectExpr("blob", "versions", deltas_expr)
        .distinct()
        .repartition("blob")
        .selectExpr("*", f"{end_expr} AS end")
        .groupBy("blob", "versions")
        .agg(
            *aliased_columns(
                findings=f"collect_list(IF(step.size IS NULL, NULL, {finding_expr}))"
            )
        )
    )


def _match_offset_deltas(rule: SecretRule) -> str:
    """Build SQL for each match's span size and its end offset relative to the previous match's end.

    The size is null if the secret is shorter than the rule's ``min_length``.
    """
    pattern = literal(rule.pattern)
    version = literal(rule.version)
    lengths_expr = f"""zip_with(
        split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        (gap, hit) -> struct(length(gap) AS gap, length(hit) AS hit))"""
    span_length_expr = "lengths.hit" if rule.whole_match else "length(secret)"
    size_expr = f"IF(length(secret) >= {rule.min_length}, {span_length_expr}, NULL)"
    deltas_expr = f"""zip_with(
        {lengths_expr}, regexp_extract_all(text, {pattern}, {rule.group}),
        (lengths, secret) -> struct(
            {version} AS version, lengths.gap + lengths.hit AS advance, {size_expr} AS size))"""
    return f"IF(array_contains(versions, {version}) AND text RLIKE {pattern}, {deltas_expr}, array())"


def _mask_spans(text_expr: str, placeholder: str) -> str:
    """Build SQL that joins the text segments outside all spans, separated by the placeholder.

    With starts and ends sorted independently, a segment is unmasked wherever an end precedes the
    next start. Fixed-width UTF-32 allows slicing by byte offset, which keeps the cost linear for
    long texts. Each segment gets a byte order mark so decoding never strips one from the text.
    """
    segments_expr = f"""zip_with(
        array_prepend(sort_array(spans.end), 0L), array_append(spans.start, bigint(length({text_expr}))),
        (start, end) -> struct(start AS start, end - start AS size))"""
    unmasked_expr = f"filter({segments_expr}, (part, place) -> part.size > 0 OR place IN (0, size(spans)))"
    bytes_expr = "substr(wide, int(4 * part.start + 1), int(4 * part.size))"
    decoded_expr = f"transform({unmasked_expr}, part -> decode(concat(X'0000FEFF', {bytes_expr}), 'UTF-32'))"
    return let(
        f"array_join({decoded_expr}, {literal(placeholder)})",
        wide=f"encode({text_expr}, 'UTF-32')",
    )
