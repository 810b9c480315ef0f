"""Href rules and HTML forms, table-driven."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arcmirror.functions.html import page_hrefs
from arcmirror.operators.links import extract_links, list_directories, list_files

LONG = "d" * 200_000

# (html, hrefs a tolerant HTML parser reads, taking the last repeated attribute)
HTML_FORMS = [
    ('<A HREF="x/">', ["x/"]),
    ("<a href='x/'>", ["x/"]),
    ("<a href=x/>", ["x/"]),
    ('<a\nhref = "x/">', ["x/"]),
    ('<a title="a>b" href="x/">', ["x/"]),
    ('<a title=" href=n/" href="x/">', ["x/"]),
    ('<a data-href="n/" href="x/">', ["x/"]),
    ('<a href="1/" href="2/">', ["2/"]),
    ('<a href=" x/ ">', [" x/ "]),
    ('<a href="a&amp;b.parquet">', ["a&b.parquet"]),
    ('<a href="">', [""]),
    ("<a href>", [None]),
    ('<a name="top">', [None]),
    ("<a>", [None]),
    ('<article href="n/">', []),
    ('<!-- <a href="n/"> -->', []),
    ('<script>"<a href="n/">"</script>', []),
    ('<style>a{}</style><a HREF=z.parquet>z</a>', ["z.parquet"]),
    (f'<a href="{LONG}">', [LONG]),
    ('<a href="x&#47;">', ["x/"]),
    ("<img alt='<a href=\"n/\">'>", []),
    ('<a href="x" href>', [None]),
    ('<a href="&lt;&#x41;&amp&quot;">', ['<A&"']),
    ('<a/href="q">', ["q"]),
    ('<a href= href=">" href="">', ['href="']),
    ('<a href=x"y" title=">">', ['x"y"']),
    ("", []),
    (None, []),
]


def test_html_forms(spark):
    rows = [(i, html) for i, (html, _) in enumerate(HTML_FORMS)]
    df = spark.createDataFrame(rows, "i int, html string").select("i", page_hrefs(F.col("html")).alias("h"))
    got = {r.i: list(r.h) for r in df.collect()}
    for i, (html, want) in enumerate(HTML_FORMS):
        assert got[i] == want, (html[:60] if html else html, got[i][:3])


# (href, directory or None, file name or None) with file_filter 'compounds'
HREF_RULES = [
    ("2024-01/", "2024-01", None),
    ("latest/", "latest", None),
    ("../", None, None),
    ("./", ".", None),
    ("/", "", None),
    ("/pub/x/", "pub/x", None),
    ("../../", "../..", None),
    ("compounds.parquet", None, "compounds.parquet"),
    ("old_compounds_2.parquet", None, "old_compounds_2.parquet"),
    ("compounds/other.parquet", None, "compounds/other.parquet"),
    ("compounds%20a.parquet", None, "compounds%20a.parquet"),
    ("/x/compounds.parquet", None, "/x/compounds.parquet"),
    ("compounds.parquet/", "compounds.parquet", None),
    ("Compounds.parquet", None, None),
    ("compounds.PARQUET", None, None),
    ("compounds.parquet?v=1", None, None),
]


def _page(spark, html, status=200, page_id=1, url="https://h.example/a/"):
    return spark.createDataFrame(
        [(page_id, url, status, html)], "page_id long, url string, http_status int, html string")


def test_href_rules(spark):
    html = "".join(f'<a href="{h}">x</a>' for h, _, _ in HREF_RULES) + "<a>no href</a>"
    pages = _page(spark, html)
    dirs = [r.directory for r in list_directories(pages).orderBy("dir_pos").collect()]
    files = [r.href for r in list_files(pages, "compounds").orderBy("file_pos").collect()]
    assert dirs == [d for _, d, _ in HREF_RULES if d is not None]
    assert files == [f for _, _, f in HREF_RULES if f is not None]
    urls = [r.file_url for r in list_files(pages, "compounds").collect()]
    assert "https://h.example/a//x/compounds.parquet" in urls


def test_error_pages_and_copies(spark):
    html = '<a href="d/">d</a><a href="compounds.parquet">f</a>'
    rows = [(1, "https://h/", 200, html), (1, "https://h/", 200, html), (2, "https://h/e/", 500, html),
            (3, "https://h/n/", None, None), (4, "https://h/z/", 200, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string")
    assert extract_links(pages).count() == 4  # the copy of page 1 counts once; status is ignored
    assert list_directories(pages).count() == 1
    assert list_files(pages, "").count() == 1


@pytest.mark.parametrize("keyword,expected", [("", 2), ("_", 1), ("%", 0)])
def test_keyword_is_literal(spark, keyword, expected):
    pages = _page(spark, '<a href="a_b.parquet">1</a><a href="ab.parquet">2</a>')
    assert list_files(pages, keyword).count() == expected
