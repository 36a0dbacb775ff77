"""Filter pages and their aliases against a URL blocklist, using only DataFrame operations.

A blocked page can reappear under other URLs through redirects, mirrors and canonical links. These
links form a URL graph, and a block propagates to the whole connected component.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import literals, aliased_columns, quoted
from tickerloom.llm import urls
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.components import with_roots
from tickerloom.operators.keyed import salted_join
from tickerloom.session import materialize

# DNS limit on labels per domain name, which also bounds the host of any rule.
_MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, *, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Parse rules like ``example.com/ads/`` into ``host``, ``path`` and ``verdict`` columns."""
    rules_df = spark.sql(
        f"""
        SELECT explode(CAST(array({literals(block)}) AS array<string>)) AS rule, 'block' AS verdict
        UNION ALL SELECT explode(CAST(array({literals(allow)}) AS array<string>)), 'allow'"""
    )
    url = urls.address_to_url("rule")
    return rules_df.select(
        *aliased_columns(host=urls.extract_host(url), path=urls.extract_path(url)),
        "verdict",
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    id_column: str = "page_id",
) -> DataFrame:
    """Classify each row of ``pages`` (an id, ``url`` and ``html``) as allowed or blocked.

    A rule matches URLs on its ``host`` or any subdomain whose path starts with its ``path``. The
    longest matching rule takes precedence, with ties resolved to ``allow``, so an explicit allow
    applies regardless of the page's aliases. A page with no matching rule is blocked if a rule
    blocks any of its aliases, crawled or not. Aliases come from canonical links, meta refresh tags,
    inferred redirects from ``www`` hosts and index pages, and ``redirects``, a crawler log with
    ``source_url`` and ``target_url`` columns.

    Returns the id, ``host``, ``path``, ``rule`` (or null), ``verdict``, ``alias_class`` (the
    smallest normalized URL among the aliases) and ``blocked_alias`` (the alias whose block the page
    inherits, or null). A URL that is null or has no host is allowed and has no aliases. Null or
    empty HTML yields no links, and long HTML is not truncated. Duplicate rows and null ids are
    preserved. Other columns are ignored, as are rules and redirects that contain a null.
    """
    targets = urls.extract_declared_targets("html", "url")
    parsed_df = pages.select(
        *aliased_columns(
            id=quoted(id_column), url=text_or_empty("url"), html=text_or_empty("html")
        )
    ).select(
        "id", "url", *aliased_columns(node=urls.normalize_url("url"), targets=targets)
    )
    parsed_df = materialize(parsed_df, "page-links")

    edges_df = _build_alias_edges(parsed_df, redirects)
    nodes_df = edges_df.selectExpr("explode(array(node, target)) AS node").distinct()
    verdicts_df = with_roots(nodes_df, edges_df).join(
        _match_rules(nodes_df, rules), "node", "left"
    )
    verdicts_df = materialize(verdicts_df, "ruled-addresses")
    blocked_roots_df = (
        verdicts_df.filter("verdict = 'block'")
        .groupBy("root")
        .agg(*aliased_columns(blocked="min(node)"))
    )
    components_df = salted_join(verdicts_df, blocked_roots_df, ["root"], "node", "left")
    return salted_join(
        parsed_df, components_df, ["node"], "id, url", "left"
    ).selectExpr(
        f"id AS {quoted(id_column)}",
        f"{urls.extract_host('url')} AS host",
        f"{urls.extract_path('url')} AS path",
        "rule",
        "coalesce(verdict, IF(blocked IS NULL, 'allow', 'block')) AS verdict",
        "root AS alias_class",
        "IF(rule IS NULL, blocked, NULL) AS blocked_alias",
    )


def _build_alias_edges(
    parsed_pages: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Build edges from ``node`` to ``target``. Every URL has at least one, possibly a self-loop."""
    explicit_edges_df = parsed_pages.selectExpr(
        "node", "explode_outer(targets) AS target"
    )
    if redirects is not None:
        endpoint_exprs = (
            urls.normalize_url(text_or_empty(name))
            for name in ("source_url", "target_url")
        )
        explicit_edges_df = explicit_edges_df.union(
            redirects.selectExpr(*endpoint_exprs)
        )
    explicit_edges_df = explicit_edges_df.filter("node IS NOT NULL")
    nodes_df = explicit_edges_df.selectExpr("explode(array(node, target)) AS node")
    inferred_edges_df = nodes_df.selectExpr(
        "node", f"{urls.infer_redirect_target('node')} AS target"
    )
    return explicit_edges_df.filter("target IS NOT NULL").union(
        inferred_edges_df.filter("node IS NOT NULL")
    )


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``verdict`` per matched URL. Scales to any number of rules."""
    url = urls.address_to_url("node")
    label_count = f"least(size(split(host, '[.]')), {_MAX_LABELS})"
    domain_suffixes = f"transform(sequence(1, {label_count}), depth -> substring_index(host, '.', -depth))"
    candidates_df = nodes.select(
        "node",
        *aliased_columns(host=urls.extract_host(url), path=urls.extract_path(url)),
    ).selectExpr("node", "path", f"explode({domain_suffixes}) AS domain")
    valid_rules_df = rules.filter(
        "verdict IN ('allow', 'block') AND host <> ''"
    ).select(
        *aliased_columns(
            domain=urls.extract_host(urls.address_to_url("host")), prefix="path"
        ),
        "verdict",
    )
    matches_df = (
        salted_join(candidates_df, valid_rules_df, ["domain"], "node")
        .filter("startswith(path, prefix)")
        .selectExpr("node", "concat(domain, prefix) AS rule", "verdict")
    )
    best_match_expr = "max(struct(length(rule), verdict = 'allow', rule, verdict))"
    best_matches_df = matches_df.groupBy("node").agg(
        *aliased_columns(best=best_match_expr)
    )
    return best_matches_df.select("node", "best.rule", "best.verdict")
