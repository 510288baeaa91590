"""Anchors in index pages: decoys are ignored, values kept as written."""

from __future__ import annotations

from kessan.sources.links import extract_links, workbook_links

# A made-up index page with every decoy the landed pages carry.
PAGE = """<html><head><script>var s = '<a href="/in-script.xlsx">';</script>
<style>a[href="/in-style.xlsx"] {}</style></head><body>
<!-- <a href="/in-comment.xlsx">old</a> -->
<a href="/listing/a.xlsx">site path</a>
<A HREF='listing/b.xlsx'>relative, upper case</A>
<a class="x" href=https://www.exchange.example/c.xlsx>bare full URL</a>
<a href="//cdn.example/d.xlsx">protocol-relative</a>
<a href="/e.XLSX">upper suffix</a><a href="/f.xlsx?v=1">query</a><a href="/g.xls">old format</a>
<a href="/h.pdf">pdf</a><a data-href="/i.xlsx">no href</a><a name="top">anchor</a>
<a href="/j.xlsx?x=1&amp;y=2">entity</a><a href="/k&amp;l.xlsx">entity in path</a>
</body></html>"""


def test_links_in_document_order(spark):
    pages = spark.createDataFrame([(1, "https://www.exchange.example/listing/index.html", PAGE),
                                   (2, "https://www.exchange.example/x", None)],
                                  "page_id bigint, url string, html string")
    got = [(r.link_no, r.href) for r in extract_links(pages).orderBy("link_no").collect()]
    assert got == [(0, "/listing/a.xlsx"), (1, "listing/b.xlsx"), (2, "https://www.exchange.example/c.xlsx"),
                   (3, "//cdn.example/d.xlsx"), (4, "/e.XLSX"), (5, "/f.xlsx?v=1"), (6, "/g.xls"),
                   (7, "/h.pdf"), (8, "/j.xlsx?x=1&y=2"), (9, "/k&l.xlsx")]
    urls = sorted(r.url for r in workbook_links(pages).collect())
    assert urls == ["https://www.exchange.example//cdn.example/d.xlsx", "https://www.exchange.example/c.xlsx",
                    "https://www.exchange.example/k&l.xlsx", "https://www.exchange.example/listing/a.xlsx",
                    "https://www.exchange.example/listing/b.xlsx"]
