"""Anchors in landed index pages and the workbook links among them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.urls import resolve_url, url_base

# HTML comments (an unclosed one runs to the end) and script/style elements.
NOISE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
# The href value of an <a> start tag: double-quoted, single-quoted or bare.  Other
# attributes are matched whole, since a quoted value may hold ">" or " href=".
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>"']+)"""
HREF_PATTERN = rf"""(?is)<a(?:\s+[^\s=>"']+(?:\s*=\s*{VALUE})?)*?\s+href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per ``<a href>`` of every page with html, in document order.

    Comments, scripts and styles are removed first.  Quotes are stripped
    and character references decoded (``&amp;`` gives ``&``); the value is
    otherwise kept as written.
    """
    cleaned = F.regexp_replace(F.col("html"), NOISE_PATTERN, "")
    raw = pages.filter(F.col("html").isNotNull()).select(
        "page_id", "url",
        F.posexplode(F.regexp_extract_all(cleaned, F.lit(HREF_PATTERN), 1)).alias("link_no", "raw"))
    quoted = (F.length("raw") >= 2) & (
        (F.col("raw").startswith('"') & F.col("raw").endswith('"'))
        | (F.col("raw").startswith("'") & F.col("raw").endswith("'")))
    value = F.when(quoted, F.expr("substring(raw, 2, length(raw) - 2)")).otherwise(F.col("raw"))
    decoded = F.when(value.contains("&"), F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"), value)).otherwise(value)
    return raw.select("page_id", "url", F.col("link_no").cast("int").alias("link_no"),
                      decoded.alias("href"))


def workbook_links_by_page(pages: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """``page_id, url`` of every workbook link, resolved against the page's
    site root.  Only hrefs ending exactly in ``suffix`` count (case matters;
    a query string or fragment after it disqualifies)."""
    links = extract_links(pages)
    base = url_base(F.col("url"))
    return (links.filter(F.col("href").endswith(suffix))
            .select("page_id", resolve_url(F.col("href"), base).alias("url")))


def workbook_links(pages: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """The distinct absolute workbook URLs linked from the index pages."""
    return workbook_links_by_page(pages, suffix).select("url").distinct()
