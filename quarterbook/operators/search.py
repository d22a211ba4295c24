"""Match search terms against directory entries. Terms stay in a DataFrame, however many there are.

``entries`` must be materialized, with a unique ``entry_no``, a lowercase ``name`` and a ``tax_id``. ``terms`` has
distinct values of ``term``. Matches are returned as pairs of ``term`` and ``entry_no``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize

ENTRIES_PER_BLOCK = 1024

_KEY_LENGTH = 4
_REGEX_SYNTAX = r"[\\^$.|?*+()\[\]{}]"


def find_literal_matches(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the entries whose name or tax id contains each term as a literal substring. Terms must be non-empty.

    Each term is joined to an inverted index on its rarest n-gram; only those candidates are checked for the full term.
    """
    lengths = range(1, _KEY_LENGTH + 1)
    entry_ngrams = F.concat(
        *(
            _ngram_hashes(text, F.lit(length))
            for text in ("name", "tax_id")
            for length in lengths
        )
    )
    postings = entries.select(
        "entry_no",
        "name",
        "tax_id",
        F.explode(F.array_distinct(entry_ngrams)).alias("key"),
    )
    term_ngrams = terms.select(
        "term",
        F.explode(_ngram_hashes("term", F.least(F.length("term"), F.lit(_KEY_LENGTH)))),
    )
    ngram_counts = term_ngrams.toDF("term", "key").join(
        postings.groupBy("key").count(), "key", "left"
    )
    join_keys = materialize(
        ngram_counts.groupBy("term").agg(
            F.min_by("key", F.coalesce("count", F.lit(0))).alias("key")
        )
    )
    contains_term = F.col("name").contains(F.col("term")) | F.col("tax_id").contains(
        F.col("term")
    )
    return (
        lookup_join(postings, join_keys, "key")
        .where(contains_term)
        .select("term", "entry_no")
    )


def find_regex_matches(entries: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the entries whose name or tax id matches each term, a valid regex. An empty term matches every entry.

    Literal terms use the n-gram join. Other terms have no join key, so they are replicated to every block of
    entries and compiled once per block. Entry numbers must be consecutive.
    """
    is_literal = (F.col("term") != "") & ~F.col("term").rlike(_REGEX_SYNTAX)
    last_block = entries.agg(F.max(block_index(F.col("entry_no")))).scalar()
    term_blocks = terms.where(~is_literal).select(
        "term", F.explode(F.sequence(F.lit(0), last_block)).alias("block")
    )
    block_entries = F.collect_list(F.struct("entry_no", "name", "tax_id")).alias(
        "entries"
    )
    blocks = entries.groupBy(block_index(F.col("entry_no")).alias("block")).agg(
        block_entries
    )
    is_match = (
        (F.regexp_instr("name", "term") > 0)
        | (F.regexp_instr("tax_id", "term") > 0)
        | (F.col("term") == "")
    )
    matches = (
        blocks.join(term_blocks.hint("merge"), "block")
        .select("term", F.inline("entries"))
        .where(is_match)
    )
    return matches.select("term", "entry_no").union(
        find_literal_matches(entries, terms.where(is_literal))
    )


def block_index(row_number: Column) -> Column:
    """Return the zero-based block index for a one-based row number."""
    return F.floor((row_number - 1) / ENTRIES_PER_BLOCK)


def _ngram_hashes(text: str, length: Column) -> Column:
    placeholders = F.array_repeat(
        F.lit(0), F.coalesce(F.length(text), F.lit(0)) - length + 1
    )
    return F.transform(
        placeholders, lambda _, index: F.xxhash64(F.substr(text, index + 1, length))
    )
