"""Company directory with deterministic pagination and search by name or tax id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.columns import DIRECTORY_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import with_row_number
from quarterbook.distributed.workspace import materialize
from quarterbook.operators.expenses import Expenses
from quarterbook.operators.lookups import collect_ordered_entries
from quarterbook.operators.search import (
    block_index,
    find_literal_matches,
    find_regex_matches,
)

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def build_company_directory(expenses: Expenses) -> DataFrame:
    """Return the distinct tax id, name and state across all lines. Unmatched lines produce one all-null entry."""
    return expenses.distinct(DIRECTORY_COLUMNS)


def paginate(directory: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return every entry with its ``entry_no``, its ``page_no`` and the ``total`` entry count."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )
    entries = materialize(directory)
    return with_row_number(entries, DIRECTORY_COLUMNS, "entry_no").select(
        "entry_no",
        (F.floor((F.col("entry_no") - 1) / page_size) + 1).alias("page_no"),
        *DIRECTORY_COLUMNS,
        entries.agg(F.count("*")).scalar().alias("total"),
    )


def search_by_substring(directory: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the literal substring matches for each ``term``, a distinct lower-cased ``search_text``."""
    terms = searches.select(F.lower("search_text").alias("term")).where(
        F.col("term") != ""
    )
    normalized = directory.withColumn("name", F.lower("legal_name"))
    entries = materialize(
        normalized.withColumn("entry_no", F.monotonically_increasing_id())
    )
    return (
        find_literal_matches(entries, terms.distinct())
        .join(entries, "entry_no")
        .select("term", *DIRECTORY_COLUMNS)
    )


def search_pages(directory: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one page of ``entries`` and the ``total`` match count for each search.

    The lower-cased ``search_text`` is a Java regular expression; if it is missing, every entry matches. A search
    with an invalid regex or out-of-range pagination parameters is marked ``rejected`` without failing the batch.
    """
    requests = materialize(validate_searches(searches))
    entries = _with_entry_number(directory)
    is_ok = F.col("status") == "ok"
    valid_requests = requests.where(is_ok)
    match_blocks = _group_matches_by_block(
        find_regex_matches(entries, valid_requests.select("term").distinct())
    )
    totals = match_blocks.groupBy("term").agg(F.sum("found").alias("total"))
    # The window stays small because it only processes one count per block of entries.
    block_offset = F.sum("found").over(
        Window.partitionBy("term").orderBy("block")
    ) - F.col("found")
    match_blocks = match_blocks.join(
        match_blocks.select("term", "block", block_offset.alias("before")),
        ["term", "block"],
    )

    # Bucket each term's match positions by block size, so an equi-join finds the block for each requested position.
    offset = (F.col("page_no").cast("bigint") - 1) * F.col("page_size")
    positions = valid_requests.select(
        "search_id",
        "term",
        F.explode(F.sequence(offset + 1, offset + F.col("page_size"))),
    )
    positions = positions.toDF("search_id", "term", "place").withColumn(
        "sheet", block_index(F.col("place"))
    )
    buckets = F.explode(
        F.sequence(
            block_index(F.col("before") + 1),
            block_index(F.col("before") + F.col("found")),
        )
    )
    entry_no = F.get("run", (F.col("place") - F.col("before") - 1).cast("int")).alias(
        "entry_no"
    )
    page_entries = positions.join(
        match_blocks.withColumn("sheet", buckets), ["term", "sheet"]
    ).select("search_id", entry_no)
    pages = collect_ordered_entries(
        page_entries.join(entries, "entry_no"),
        ["search_id"],
        DIRECTORY_COLUMNS,
        "entries",
    )

    results = lookup_join(requests, totals, "term", "left").join(
        pages, "search_id", "left"
    )
    return results.select(
        "search_id",
        "status",
        "page_no",
        "page_size",
        F.when(is_ok, F.coalesce("total", F.lit(0))).alias("total"),
        F.when(is_ok, F.coalesce("entries", F.array())).alias("entries"),
    )


def validate_searches(searches: DataFrame) -> DataFrame:
    """Return each search with its lower-cased ``term``, pagination defaults applied, and a validation ``status``."""
    is_valid_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "term"
    ).isNotNull()
    is_valid = (
        (F.col("page_no") >= 1)
        & F.col("page_size").between(1, MAX_PAGE_SIZE)
        & is_valid_regex
    )
    return (
        searches.fillna(
            {"search_text": "", "page_no": 1, "page_size": DEFAULT_PAGE_SIZE}
        )
        .select(
            "search_id", F.lower("search_text").alias("term"), "page_no", "page_size"
        )
        .withColumn("status", F.when(is_valid, "ok").otherwise("rejected"))
    )


def _with_entry_number(directory: DataFrame) -> DataFrame:
    """Sort and number the directory once, so the matches of any search can be ordered by ``entry_no``."""
    entries = materialize(directory.withColumn("name", F.lower("legal_name")))
    return materialize(with_row_number(entries, DIRECTORY_COLUMNS, "entry_no"))


def _group_matches_by_block(matches: DataFrame) -> DataFrame:
    """Aggregate matches by term and ``block`` into sorted entry numbers (``run``) and a count (``found``)."""
    blocks = matches.groupBy("term", block_index(F.col("entry_no")).alias("block"))
    return materialize(
        blocks.agg(
            F.sort_array(F.collect_list("entry_no")).alias("run"),
            F.count("*").alias("found"),
        )
    )
