"""Spark SQL expressions for parsing and normalizing URLs and extracting alias links."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tickerloom.functions.sql import let, literal

_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)\??([^#]*)")
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = literal(r"^(?:$|(?:utm_\w+|gclid|fbclid|msclkid)=)")
# Host affixes that do not change the site: user info, www or m, a trailing dot, a default port.
_HOST_AFFIX_PATTERN = literal(
    r"^(?:.*@)?(?:(?:www|m)\.(?=[^.]+\.[^.]))?|\.?(?::80|:443)?$"
)
_DEFAULT_PAGE_PATTERN = literal(r"^$|/index\.(?:html?|php)$")

# Comments and scripts match outside the capture group, so tags inside them are skipped.
_HEAD_TAG_PATTERN = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref"""
_META_REFRESH_PATTERN = r"""meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url"""
_TARGET_URL_PATTERN = literal(
    rf"""(?is)^(?:{_CANONICAL_LINK_PATTERN}|{_META_REFRESH_PATTERN})\s*=\s*["']?\s*([^"'\s]*)"""
)


def extract_host(url: str) -> str:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return f"translate({_extract_url_part(url, 1)}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_path(url: str) -> str:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: str) -> str:
    """Strip a URL's scheme, fragment and tracking parameters; null if it has no host."""
    query_params = f"filter(split({_extract_url_part(url, 3)}, '&'), pair -> pair NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    query = f"nullif(concat('?', array_join({query_params}, '&')), '?')"
    return f"concat(nullif({extract_host(url)}, ''), {extract_path(url)}, coalesce({query}, ''))"


def address_to_url(address: str) -> str:
    """Prepend ``://`` so :func:`extract_host` and :func:`extract_path` can parse the address."""
    return f"concat('://', {address})"


def infer_redirect_target(address: str) -> str:
    """Infer the conventional redirect target by stripping host affixes and index page names."""
    url = address_to_url(address)
    host = f"regexp_replace({extract_host(url)}, {_HOST_AFFIX_PATTERN}, '')"
    path = f"regexp_replace({extract_path(url)}, {_DEFAULT_PAGE_PATTERN}, '/')"
    return rf"concat({host}, {path}, regexp_extract({address}, r'(?s)\?.*', 0))"


def extract_declared_targets(html: str, url: str) -> str:
    """Extract the normalized target URLs of a page's canonical links and meta refresh tags."""
    tags = f"regexp_extract_all({html}, {_HEAD_TAG_PATTERN}, 1)"
    links = f"transform({tags}, tag -> replace(regexp_extract(tag, {_TARGET_URL_PATTERN}, 1), '&amp;', '&'))"
    normalized_url = let(normalize_url("resolved"), resolved=_resolve_link("link", url))
    return (
        f"array_compact(transform(array_remove({links}, ''), link -> {normalized_url}))"
    )


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, {group})"


def _resolve_link(link: str, base_url: str) -> str:
    """Resolve a link against ``base_url``; null for non-page links such as ``mailto:``."""
    origin = address_to_url(extract_host(base_url))
    resolved_relative_url = let(
        f"""concat(
            {origin}, array_join(slice(folders, 1, greatest(size(folders) - levels, 1)), '/'),
            '/', substr({link}, length(dots) + 1))""",
        dots=rf"regexp_extract({link}, r'^(?:\.\.?/)*+', 0)",
        levels=r"1 + regexp_count(dots, r'\.\./')",
        folders=f"split({extract_path(base_url)}, '/')",
    )
    return f"""CASE
        WHEN {link} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' THEN {link}
        WHEN {link} RLIKE '^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)' THEN NULL
        WHEN startswith({link}, '//') THEN concat(':', {link})
        WHEN startswith({link}, '/') THEN concat({origin}, {link})
        WHEN startswith({link}, '?') THEN concat({origin}, {extract_path(base_url)}, {link})
        ELSE {resolved_relative_url} END"""
