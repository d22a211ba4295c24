"""Find all near-duplicate legal names within a state, using blocking keys to avoid an all-pairs comparison.

Two names within edit distance two need no edits in their common prefix or suffix. Their edits are at the first and
last positions where they differ, so deleting at most those two characters from each makes them equal. These are branch
positions, as in a trie: a name can first differ from another only where a name with the same prefix diverges from it.

Each deletion variant at a name's branch positions yields a blocking key, and edit distance is computed only for names
that share a key. Finding the branch positions takes two rows per character, and a long common prefix adds no keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.filters import filter_without_pushdown
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.sizing import get_shuffle_partitions
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.text import strip
from quarterbook.operators.statistics import is_attributable

MAX_EDIT_DISTANCE = 2


def find_similar_names(registry: DataFrame) -> DataFrame:
    """Return pairs of distinct names in the same state, stripped and lower-cased, within edit distance two.

    An edit inserts, deletes or replaces one code point. ``name_a`` is the name that sorts first in each pair.
    """
    names = registry.where(is_attributable()).select(
        "state_code", F.lower(strip("legal_name")).alias("name")
    )
    # The names are small but explode into many rows later, so fix the partition count to prevent coalescing.
    names = names.repartition(
        get_shuffle_partitions(names.sparkSession), "state_code", "name"
    ).distinct()
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()))
    keys = materialize(generate_blocking_keys(names))
    shared_keys = materialize(keys.groupBy("key").count().where(F.col("count") > 1))
    keys = materialize(
        lookup_join(keys, shared_keys, "key", "left_semi").select("id", "key")
    )
    candidates = lookup_join(
        keys.toDF("id_a", "key"), keys.toDF("id_b", "key"), "key"
    ).where(F.col("id_a") < F.col("id_b"))
    # Similar names share many keys, so deduplicate the candidate pairs before computing edit distance.
    pairs = (
        candidates.select("id_a", "id_b")
        .distinct()
        .join(names.toDF("state_code", "one", "id_a"), "id_a")
    )
    pairs = pairs.join(
        names.toDF("state_code", "other", "id_b"), ["state_code", "id_b"]
    ).select(
        "state_code",
        F.least("one", "other").alias("name_a"),
        F.greatest("one", "other").alias("name_b"),
        F.levenshtein("one", "other", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return filter_without_pushdown(pairs, F.col("distance") > 0)


def generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Return one row per ``id`` and blocking ``key``, a hash of the state and a deletion variant of the name."""

    def hash_key(text: Column) -> Column:
        return F.xxhash64("state_code", text)

    def delete_char(text: Column, pos: Column) -> Column:
        return F.overlay(text, F.lit(""), pos, 1)

    def build_two_deletion_keys(first: Column) -> Column:
        # Also try the next position, since two adjacent insertions need not end at a branch position.
        later_positions = F.array_append(
            F.filter("from_end", lambda last: last > first), first + 1
        )
        return F.transform(
            later_positions,
            lambda last: hash_key(delete_char(delete_char(F.col("name"), last), first)),
        )

    one_deletion = F.transform(
        F.concat("from_start", "from_end"),
        lambda pos: hash_key(delete_char(F.col("name"), pos)),
    )
    two_deletions = F.flatten(F.transform("from_start", build_two_deletion_keys))
    keys = F.array_distinct(
        F.concat(F.array(hash_key(F.col("name"))), one_deletion, two_deletions)
    )
    return names.join(_find_branch_positions(names), "id").select(
        "id", F.explode(keys).alias("key")
    )


def _find_branch_positions(names: DataFrame) -> DataFrame:
    """Return the positions in each name where another name diverges or ends, scanning ``from_start`` and ``from_end``."""

    def build_trie_edges(pos: Column) -> Column:
        character = F.when(pos > 0, F.substr("name", pos, F.lit(1)))
        affixes = {True: F.left("name", pos - 1), False: F.substr("name", pos + 1)}
        nodes = [
            F.struct(
                F.lit(forward),
                F.xxhash64("state_code", F.lit(forward), affixes[forward]),
            )
            for forward in affixes
        ]
        return F.transform(
            F.array(*nodes),
            lambda node: F.struct(pos, node.col1, node.col2, F.xxhash64(character)),
        )

    columns = "place", "forward", "passed", "character"
    positions = F.sequence(F.lit(0), F.length("name") + 1)
    edges = names.select(
        "id",
        "name",
        F.inline(F.flatten(F.transform(positions, build_trie_edges))).alias(*columns),
    )
    # Each scan goes one position past its last character, so that the end of a name counts as an outgoing edge.
    edges = edges.where(
        F.when(F.col("forward"), F.col("place") > 0).otherwise(
            F.col("place") <= F.length("name")
        )
    )
    trie_nodes = edges.groupBy("passed").agg(
        (F.min("character") != F.max("character")).alias("is_fork")
    )
    branch_edges = lookup_join(
        edges.drop("name"),
        materialize(trie_nodes.where("is_fork").select("passed")),
        "passed",
    )
    pos, is_forward = F.col("place"), F.col("forward")
    return branch_edges.groupBy("id").agg(
        F.collect_list(F.when(is_forward, pos)).alias("from_start"),
        F.collect_list(F.when(~is_forward, pos)).alias("from_end"),
    )
