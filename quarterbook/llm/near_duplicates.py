"""Near-duplicate document detection by Jaccard similarity of word shingles, using an exact metric-space join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.graphs import connected_components
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import eager_shuffle_cleanup, materialize
from quarterbook.llm.metric_join import join_regions
from quarterbook.llm.shingles import ShingledCorpus


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of shingles
    of ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` / 100. Shingles are compared by 63-bit hashes; the result is otherwise exact.

    Text that is null or has no words has an empty set and matches nothing. Rows with a null id are dropped. Rows that
    share an id are deduplicated, keeping the largest set. Other columns are ignored. Empty input gives empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        documents, links = _similarity_join(
            docs, shingle_words, percent, every_link=False
        )
        components = materialize(
            connected_components(
                links.selectExpr("doc_id as node", "other_id as neighbour")
            )
        )
    labelled = lookup_join(
        documents,
        components.withColumnRenamed("node", "representative"),
        "representative",
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, as defined in ``find_near_duplicate_components``, without expanding exact duplicates.

    Returns the documents (``doc_id``, ``n_shingles`` and the ``representative`` of their shingle set), and every link
    between representatives (``doc_id``, a larger ``other_id``, ``similarity``).
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        return _similarity_join(docs, shingle_words, percent, every_link=True)


def _similarity_join(
    docs: DataFrame, shingle_words: int, percent: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent.")
    corpus = ShingledCorpus(docs, shingle_words)
    members = materialize(corpus.starting_regions(percent))
    shingle_sets = materialize(corpus.sets_of(members))
    return corpus.documents, materialize(
        join_regions(members, shingle_sets, percent, every_link)
    )
