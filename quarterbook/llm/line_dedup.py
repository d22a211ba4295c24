"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` consecutive lines that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number. Lines are split on line feeds and compared after
    trimming spaces, tabs and carriage returns. Blank lines do not count towards a window, but are removed if they
    fall inside a duplicate one. Windows overlap, so longer repeated passages are removed in full. All other lines
    are unchanged. Adds ``n_lines`` and ``n_removed``, overwriting any existing columns with those names.

    Duplicate detection shuffles only 128-bit window hashes, with map-side aggregation of frequent windows.
    The text is shuffled once, for the join with the duplicate ranges.

    Null or empty text has no lines and is unchanged; text with all its lines removed becomes empty. A null ``doc_id``
    sorts first. Rows that share an id are ordered by text hash, and identical rows get the same result.
    """
    # Make the temporary column names longer than any input column name to avoid collisions.
    key_col, ranges_col, lines_col, retained_col = (
        "_" * max(map(len, docs.columns)) + name
        for name in ("key", "cut", "all", "kept")
    )
    duplicate_ranges = materialize(_find_duplicate_ranges(docs, window_size)).toDF(
        key_col, ranges_col
    )
    all_lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    # The duplicate ranges grow with the corpus, so they are never broadcast.
    return (
        docs.withColumn(key_col, _document_key())
        .join(duplicate_ranges.hint("shuffle_hash"), key_col, "left")
        .withColumn(lines_col, all_lines)
        .withColumn(
            retained_col, _lines_outside_ranges(F.col(lines_col), F.col(ranges_col))
        )
        .withColumn("text", F.coalesce(F.array_join(retained_col, "\n"), "text"))
        .withColumn("n_lines", F.array_size(lines_col).cast("bigint"))
        .withColumn(
            "n_removed",
            F.coalesce(
                F.array_size(lines_col) - F.array_size(retained_col), F.lit(0)
            ).cast("bigint"),
        )
        .drop(key_col, ranges_col, lines_col, retained_col)
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its two hashes, ``document`` key, and ``first`` and ``last`` line numbers."""

    def number_and_trim(line, index):
        return F.struct(
            (index + 1).alias("number"), F.btrim(line, F.lit(" \t\r")).alias("content")
        )

    def hash_window(line, index):
        window_lines = [F.get("lines", index + offset) for offset in range(window_size)]
        content = F.concat_ws(
            "\n", *(window_line["content"] for window_line in window_lines)
        )
        hashes = F.xxhash64(content).alias("hash"), F.xxhash64(
            F.lit(window_size), content
        ).alias("check")
        return F.struct(
            *hashes,
            line["number"].alias("first"),
            window_lines[-1]["number"].alias("last")
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), number_and_trim),
        lambda line: line["content"] != "",
    )
    # Explode a single-element array so that Spark does not recompute the lines for every window.
    documents = docs.select(_document_key().alias("document"), lines.alias("lines"))
    documents = documents.select("document", F.explode(F.array("lines")).alias("lines"))
    return documents.select(
        "document", F.inline(F.transform("lines", hash_window))
    ).where(F.col("last").isNotNull())


def _find_duplicate_ranges(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted line ranges of duplicate windows for each document that has any."""
    windows = materialize(_hash_line_windows(docs, window_size))
    position = F.struct("document", "first")
    window_stats = windows.groupBy("hash", "check").agg(
        F.min(position).alias("original"), F.count("*").alias("uses")
    )
    first_occurrences = materialize(window_stats.where(F.col("uses") > 1).drop("uses"))
    duplicates = lookup_join(windows, first_occurrences, ["hash", "check"]).where(
        position != F.col("original")
    )
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered")
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    """Return the lines outside the sorted ``ranges``, or null if there are no ranges. Ranges may overlap or touch."""

    def slice_gap_before(current_range, index):
        previous_end = F.coalesce(F.get(ranges, index - 1)["last"], F.lit(0))
        return F.slice(
            lines,
            previous_end + 1,
            F.greatest(current_range["first"] - previous_end - 1, F.lit(0)),
        )

    trailing_lines = F.slice(
        lines, F.try_element_at(ranges, F.lit(-1))["last"] + 1, F.array_size(lines)
    )
    return F.concat(F.flatten(F.transform(ranges, slice_gap_before)), trailing_lines)
