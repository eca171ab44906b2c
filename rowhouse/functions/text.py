"""Extract tags, URLs and plain text from posts."""

from __future__ import annotations

import string

from rowhouse.functions.sql import quote

_TAG_PATTERN = quote(r"<([^<>]+)>")
_URL_AUTHORITY_PATTERN = quote(
    rf"[hH][tT][tT][pP][sS]?://([{string.ascii_letters}{string.digits}.\-]+)"
)
_URL_PATTERN = quote(r"(?i)https?://[\w\-.~:/?#@!$&+,;=%]*[\w\-~/#=]")
_MARKUP_PATTERN = quote(r"<[^<>]*>|&\w+;")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. ``lower`` would also convert non-ASCII letters."""
    lowered = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if({text} RLIKE '[A-Z]', {lowered}, {text})"


def extract_tags(tags: str = "tags") -> str:
    """Extract the distinct lowercased names from a tag string such as ``<a><b>``."""
    return f"array_distinct(regexp_extract_all({ascii_lower(tags)}, {_TAG_PATTERN}))"


def extract_url_authorities(text: str) -> str:
    """Extract the authority of each HTTP(S) URL in the text, excluding any port."""
    return f"if(contains({text}, '://'), regexp_extract_all({text}, {_URL_AUTHORITY_PATTERN}), NULL)"


def extract_urls(text: str) -> str:
    """Extract full HTTP(S) URLs, stopping at brackets or quotes and excluding trailing periods."""
    return f"if(contains({text}, '://'), regexp_extract_all({text}, {_URL_PATTERN}, 0), NULL)"


def normalize_host(authority: str) -> str:
    """Lowercase the host and strip trailing dots and a leading ``www.``."""
    return rf"regexp_replace(trim(TRAILING '.' FROM {ascii_lower(authority)}), '^www\\.', '')"


def strip_markup(html: str) -> str:
    """Replace each HTML tag and entity with a space."""
    return f"regexp_replace({html}, {_MARKUP_PATTERN}, ' ')"
