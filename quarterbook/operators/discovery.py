"""Discover published archives in fetched folder listings.

A site's start page links to its statements folder, that folder to one folder per year, and each year to its
quarterly archives. Functions that take ``pages`` expect the ``links`` column added by ``get_current_links``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.graphs import compute_hop_counts
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import first_row_per_group
from quarterbook.distributed.sizing import repartition_if_small
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.text import contains_any
from quarterbook.sources.listings import with_links

# Word stem that identifies the accounting statements link by its text or href.
STATEMENTS_KEYWORD = "demonstrac"

LATEST_ARCHIVES = 3


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, even if it failed."""
    return first_row_per_group(
        fetches, ["url"], [F.desc("fetched_at"), F.desc("page_id")]
    )


def get_current_links(fetches: DataFrame, start_pages_only: bool = False) -> DataFrame:
    """Return one row per URL, with the ``site``, ``is_start`` and ``links`` of its latest fetch."""
    pages = get_latest_fetches(fetches).select("site", "url", "is_start", "html")
    return with_links(
        repartition_if_small(
            pages.where("is_start") if start_pages_only else pages, "url"
        )
    )


def explode_links(fetches: DataFrame) -> DataFrame:
    """Return one row per link in every fetch, including older fetches."""
    pages = with_links(
        repartition_if_small(fetches.select("page_id", "url", "html"), "page_id")
    )
    return pages.select("page_id", F.inline("links"))


def is_archive_link(link: Column) -> Column:
    """Check whether the href ends in ``.zip`` (case-sensitive). A query string after the name prevents a match."""
    return link["href"].endswith(".zip")


def statement_folders(pages: DataFrame, keyword: str = STATEMENTS_KEYWORD) -> DataFrame:
    """Return the first link on each start page whose text or href contains the keyword."""
    matches = pages.where("is_start").select(
        "url", F.inline(_first_link_matching(keyword))
    )
    return matches.select(
        F.col("url").alias("start_url"),
        "link_no",
        F.col("target_url").alias("folder_url"),
    )


def find_year_folders(pages: DataFrame) -> DataFrame:
    """Return links whose name is a four-digit year, ranked newest first per page. Ties keep their page order."""
    years = pages.select(
        F.col("url").alias("page_url"),
        F.posexplode(_year_links()).alias("index", "year"),
    )
    return years.select(
        "page_url",
        (F.col("index") + 1).alias("rank"),
        "year.fiscal_year",
        "year.year_url",
    )


def select_latest_archives(
    pages: DataFrame, limit: int = LATEST_ARCHIVES, keyword: str = STATEMENTS_KEYWORD
) -> DataFrame:
    """Return up to ``limit`` archives from each start page's latest year, ranked by name descending.

    A year with fewer archives is not padded with archives from the previous year.
    """
    link_index = _build_link_index(pages, keyword)
    latest_years = link_index.select(
        F.col("url").alias("folder_url"), F.inline(F.slice("years", 1, 1))
    )
    latest_archives = link_index.select(
        F.col("url").alias("year_url"),
        F.posexplode(F.slice("archives", 1, limit)).alias("index", "archive"),
    )
    year_folders = lookup_join(_starts(link_index), latest_years, "folder_url")
    return lookup_join(year_folders, latest_archives, "year_url").select(
        "site",
        "start_url",
        (F.col("index") + 1).alias("rank"),
        "fiscal_year",
        "archive.file_name",
        "archive.archive_url",
    )


def build_manifest(pages: DataFrame, keyword: str = STATEMENTS_KEYWORD) -> DataFrame:
    """List every archive that each site publishes, across all years.

    Links are deduplicated at every hop to avoid join fan-out.
    """
    link_index = _build_link_index(pages, keyword)
    folders = _starts(link_index).select("site", "folder_url").distinct()
    years = link_index.select(F.col("url").alias("folder_url"), F.inline("years"))
    archives = link_index.select(F.col("url").alias("year_url"), F.inline("archives"))
    year_folders = (
        lookup_join(folders, years, "folder_url")
        .select("site", "fiscal_year", "year_url")
        .distinct()
    )
    published = lookup_join(year_folders, archives, "year_url")
    return published.select(
        "site", "fiscal_year", "file_name", "archive_url"
    ).distinct()


def with_archive_path(archives: DataFrame) -> DataFrame:
    """Add ``archive_path``, the download destination of each listed archive."""
    return archives.withColumn(
        "archive_path", F.concat_ws("/", "site", "fiscal_year", "file_name")
    )


def find_pending_downloads(manifest: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Return one row per archive not yet downloaded, with its minimum URL. Corrupt archives count as downloaded."""
    expected = (
        with_archive_path(manifest)
        .groupBy("archive_path")
        .agg(F.min("archive_url").alias("archive_url"))
    )
    return expected.join(downloaded.select("archive_path"), "archive_path", "left_anti")


def compute_listing_depths(pages: DataFrame) -> DataFrame:
    """Compute each page's ``depth``: the minimum hop count from any start page, or null if unreachable."""
    targets = F.transform(
        "links", lambda link: F.substring_index(link["target_url"], "#", 1)
    )
    nodes = pages.select(
        F.col("url").alias("node"),
        F.col("is_start").alias("is_source"),
        F.array_distinct(F.array_compact(targets)).alias("targets"),
    )
    return compute_hop_counts(nodes).toDF("url", "depth")


def _build_link_index(pages: DataFrame, keyword: str) -> DataFrame:
    """Materialize each page's folder, year and archive links so that the HTML is parsed only once."""
    folder = F.when(
        F.col("is_start"), F.get(_first_link_matching(keyword), 0)["target_url"]
    )
    link_columns = (
        folder.alias("folder_url"),
        _year_links().alias("years"),
        _archive_links().alias("archives"),
    )
    return materialize(pages.select("site", "url", *link_columns))


def _starts(link_index: DataFrame) -> DataFrame:
    return link_index.select(
        "site", F.col("url").alias("start_url"), "folder_url"
    ).dropna(subset="folder_url")


def _first_link_matching(keyword: str) -> Column:
    def contains_keyword(link):
        return contains_any(link["link_text"], [keyword]) | contains_any(
            link["href"], [keyword]
        )

    return F.slice(F.filter("links", contains_keyword), 1, 1)


def _year_links() -> Column:
    links = F.filter("links", lambda link: _link_name(link).rlike(r"\A[0-9]{4}\z"))
    return _sort_links_by_name_desc(links, "fiscal_year", "int", "year_url")


def _archive_links() -> Column:
    return _sort_links_by_name_desc(
        F.filter("links", is_archive_link), "file_name", "string", "archive_url"
    )


def _sort_links_by_name_desc(
    links: Column, name_field: str, name_type: str, url_field: str
) -> Column:
    """Return the name and target URL of each link, sorted by name descending. Ties keep their page order."""

    def to_sortable_struct(link):
        return F.struct(
            _link_name(link).cast(name_type).alias(name_field),
            (-link["link_no"]).alias("earliness"),
            link["target_url"].alias(url_field),
        )

    return F.sort_array(F.transform(links, to_sortable_struct), asc=False)


def _link_name(link: Column) -> Column:
    return F.replace(link["link_text"], F.lit("/"), F.lit(""))
