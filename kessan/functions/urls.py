"""URL helpers for links found in index pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and host of an absolute URL.
BASE_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def url_base(url: Column) -> Column:
    """``scheme://host`` of an absolute URL, null when there is none."""
    base = F.regexp_extract(url, BASE_PATTERN, 1)
    return F.when(base != F.lit(""), base)


def resolve_url(href: Column, base: Column) -> Column:
    """Resolve a link against a site root.

    ``/x`` gives base + ``/x`` (so ``//host/x`` gives base + ``//host/x``),
    anything starting with ``http`` is kept, any other text gives
    base + ``/`` + href.
    """
    return (F.when(href.startswith("/"), F.concat(base, href))
            .when(href.startswith("http"), href)
            .otherwise(F.concat(base, F.lit("/"), href)))


def query_param(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` (empty text when present but blank),
    null when the URL does not carry it."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))
