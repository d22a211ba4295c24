"""Tests for discovering links, folders, years and archives in fetched listing pages. All sites are synthetic."""

import pytest

from quarterbook.plans import discovery
from quarterbook.sources.listings import resolve_url, with_links
from tests import brute_force
from tests.brute_force import Crawler
from tests.helpers import assert_same_rows, read_table_rows

# Reference resolution examples from RFC 3986, section 5.4, with base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = """
    g:h g:h  g http://a/b/c/g  ./g http://a/b/c/g  g/ http://a/b/c/g/  /g http://a/g  //g http://g
    ?y http://a/b/c/d;p?y  g?y http://a/b/c/g?y  #s http://a/b/c/d;p?q#s  g?y#s http://a/b/c/g?y#s
    ;x http://a/b/c/;x  . http://a/b/c/  ./ http://a/b/c/  .. http://a/b/  ../g http://a/b/g  ../.. http://a/
    ../../../../g http://a/g  /./g http://a/g  /../g http://a/g  g. http://a/b/c/g.  ..g http://a/b/c/..g
    ./../g http://a/b/g  ./g/. http://a/b/c/g/  g/../h http://a/b/c/h  g;x=1/../y http://a/b/c/y
    g?y/../x http://a/b/c/g?y/../x  g#s/../x http://a/b/c/g#s/../x  http:g http:g
""".split()


def test_resolve_url_follows_rfc_3986():
    hrefs = RFC_EXAMPLES[::2]
    targets = RFC_EXAMPLES[1::2]
    assert [resolve_url("http://a/b/c/d;p?q", href) for href in hrefs] == targets


@pytest.mark.parametrize(
    "base, href, target",
    [
        ("http://a/b/?q#f", "", "http://a/b/?q#f"),
        ("http://a", "x", "http://a/x"),
        ("http://a/b/", "X//%2e?#", "http://a/b/X//%2e?#"),
        ("http://a/b/", "HTTPS://Other/./x", "HTTPS://Other/x"),
        ("http://a/b/", "1T:2025.zip", "http://a/b/1T:2025.zip"),
        ("http://a/b/", "http://[bad/x", None),
    ],
)
def test_resolve_url_applies_no_extra_normalization(base, href, target):
    assert resolve_url(base, href) == target


def test_extracts_links_from_malformed_html(spark):
    cases = {
        '<a href="a">one<a href="b">two': [("one", "a"), ("two", "b")],
        "<a href>x</a><a>y</a><a href='z'/>outside": [("x", ""), ("y", ""), ("", "z")],
        '<a href="a" href="b"> 1 < 2 <!-- c --> &lt;3&#x21; </a>': [("1 < 2<3!", "a")],
        '<a href="?a=1&amp;b">x<script>"</a>"</script>y</a>': [("xy", "?a=1&b")],
        '<![odd[ ]]><abbr>no</abbr><img alt="<a href=x>"><a href=y>ok</a>': [
            ("ok", "y")
        ],
        None: [],
    }
    pages = spark.createDataFrame(
        [(html, "http://a/", html) for html in cases],
        "case string, url string, html string",
    )
    actual = {
        row.case: [(link.link_text, link.href) for link in row.links]
        for row in with_links(pages).collect()
    }
    assert actual == cases


def test_extract_listing_links(spark, data_dir):
    expected = [
        (page["page_id"], link_no, *link)
        for page in read_table_rows(data_dir, "listing_pages")
        for link_no, link in enumerate(brute_force.links(page), 1)
    ]
    assert_same_rows(discovery.extract_listing_links(spark, data_dir), expected)


def test_find_statement_folders(spark, data_dir):
    crawler = Crawler(data_dir)
    expected = [
        (start_page["url"], *crawler.folder(start_page))
        for start_page in crawler.starts
        if crawler.folder(start_page)[0]
    ]
    assert_same_rows(discovery.find_statement_folders(spark, data_dir), expected)


def test_list_filing_years(spark, data_dir):
    crawler = Crawler(data_dir)
    expected = [
        (url, rank, *year)
        for url in crawler.pages
        for rank, year in enumerate(crawler.years(url), 1)
    ]
    assert_same_rows(discovery.list_filing_years(spark, data_dir), expected)


def test_discover_latest_archives(spark, data_dir):
    assert_same_rows(
        discovery.discover_latest_archives(spark, data_dir), Crawler(data_dir).latest()
    )


def test_empty_latest_year_does_not_fall_back_to_previous_year(spark, odd_dir):
    latest = discovery.discover_latest_archives(spark, odd_dir, count=1).select(
        "site", "file_name"
    )
    assert_same_rows(
        latest, [("a", "3T2025.zip"), ("b", "5T2025.zip"), ("c", "3T2025.zip")]
    )


def test_build_archive_manifest(spark, data_dir):
    assert_same_rows(
        discovery.build_archive_manifest(spark, data_dir), Crawler(data_dir).manifest()
    )


def test_pending_archive_downloads(spark, data_dir):
    downloaded_paths = {
        row["archive_path"] for row in read_table_rows(data_dir, "filing_archives")
    }
    urls = {}
    for site, year, name, url in Crawler(data_dir).manifest():
        urls.setdefault(f"{site}/{year}/{name}", []).append(url)
    expected = [
        (path, min(filter(None, urls[path]), default=None))
        for path in urls.keys() - downloaded_paths
    ]
    assert_same_rows(discovery.pending_archive_downloads(spark, data_dir), expected)


def test_crawl_listing_depths(spark, data_dir):
    assert_same_rows(
        discovery.crawl_listing_depths(spark, data_dir),
        Crawler(data_dir).depths().items(),
    )
