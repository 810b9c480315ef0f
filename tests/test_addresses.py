"""Run folders given as URIs, unusual URLs, and character references."""

from __future__ import annotations

import html

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arcmirror.functions.html import page_hrefs
from arcmirror.operators.fetch import fetch_pages
from arcmirror.plans import jobs
from arcmirror.sources.openers import UrlOpener, encoded_url
from arcmirror.sources.storage import Storage


def test_storage_under_a_file_uri(tmp_path):
    for mount in (f"{tmp_path}/a", f"file:{tmp_path}/b", f"file://{tmp_path}/c"):
        Storage(mount).write_atomic("hdfs://m/x/f.parquet", [b"ab", b"c"], 3)
    for name in "abc":
        assert (tmp_path / name / "hdfs/m/x/f.parquet").read_bytes() == b"abc"
    assert Storage("hdfs://nn/run").local_path("s3a://b/f") is None
    assert Storage("hdfs://nn/run").rebased("s3a://b/f") == "hdfs://nn/run/s3a/b/f"


def test_stream_state_under_a_file_uri_resumes(spark, sf0001, tmp_path):
    """The table comes as a folder of part files; the second call adds nothing."""
    source = tmp_path / "tables"
    (source / "index_pages.parquet").mkdir(parents=True)
    pages = pq.read_table(f"{sf0001}/index_pages.parquet")
    half = pages.num_rows // 2
    pq.write_table(pages.slice(0, half), source / "index_pages.parquet/part-0.parquet")
    (source / "archive_roots.parquet").symlink_to(f"{sf0001}/archive_roots.parquet")
    folder = f"file:{tmp_path}/state"
    first = jobs.stream_manifest_job(spark, str(source), folder).count()
    pq.write_table(pages.slice(half), source / "index_pages.parquet/part-1.parquet")
    got = jobs.stream_manifest_job(spark, str(source), folder)
    expected = jobs.manifest_from_snapshots_job(spark, sf0001)
    assert 0 < first <= got.count() == expected.count()
    assert got.select(expected.columns).exceptAll(expected).isEmpty()


def test_every_url_gives_a_row(spark, tmp_path):
    (tmp_path / "é x").mkdir()
    (tmp_path / "é x" / "index.html").write_text("<a href='b/'>b</a>")
    (tmp_path / "index.html").write_text("ok")
    urls = [f"file://{tmp_path}/", f"file://{tmp_path}/é x/", f"file://{tmp_path}/no such/", "no scheme"]
    rows = {r.url: r for r in fetch_pages(spark.createDataFrame([(u,) for u in urls], "url string"), UrlOpener(),
                                          f"{tmp_path}/out", retries=1).collect()}
    assert [rows[u].html for u in urls] == ["ok", "<a href='b/'>b</a>", None, None]
    assert rows[urls[2]].error and rows[urls[3]].error


def test_encoded_url():
    assert encoded_url("https://bücher.example/a b/é%20c?q=ü&r=1") == "https://xn--bcher-kva.example/a%20b/%C3%A9%20c?q=%C3%BC&r=1"


@pytest.mark.parametrize("value", ["caf&eacute;/", "a&#0000000047;b", "a&#x000002F;b", "&#128;&#x9f;", "a&amp;b&lt", "x&copy=1", "&notaname;", "&#99999999999;", "&NotEqualTilde;"])
def test_character_references(spark, value):
    got = spark.range(1).select(page_hrefs(F.lit(f'<a href="{value}">'))[0]).first()[0]
    assert got == ("x&copy=1" if value.startswith("x&copy") else "&notaname;" if "notaname" in value else html.unescape(value))
