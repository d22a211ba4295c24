"""Pipeline that turns raw documents into packed training sequences. Part of ``quarterbook.llm``.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.jobs import is_held_out
from quarterbook.llm.line_dedup import remove_repeated_lines
from quarterbook.llm.near_duplicates import find_near_duplicate_components
from quarterbook.llm.packing import pack_documents
from quarterbook.llm.quality import fit_quality_model, score_quality
from quarterbook.llm.tables import read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are scored using the class prior.

    If there is no labelled training data, all documents are kept. Duplicate rows get the same prediction.
    """
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    if not len(model.labels):
        return docs
    return (
        score_quality(_pack_other_columns(docs), model)
        .where(F.col("predicted") == 1)
        .transform(_restore_columns, docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of three or more lines, and drop documents that become blank as a result.

    ``n_chars`` is updated to match. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    has_removed_lines = F.col("n_removed") > 0
    cleaned_df = remove_repeated_lines(_pack_other_columns(docs)).where(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    return cleaned_df.withColumn(
        "rest", F.col("rest").withField("n_chars", n_chars)
    ).transform(_restore_columns, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents with no words or no ID are always kept. Rows that share an ID are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicate_components(docs)
        .where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return lookup_join(
        _pack_other_columns(docs), materialize(duplicate_ids), "doc_id", "left_anti"
    ).transform(_restore_columns, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap benchmark passages. Rows with null text are kept."""
    flagged_df = find_contamination(
        _pack_other_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).transform(_restore_columns, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of all rows into sequences of at most 2048 tokens, each with its source ``doc_ids``."""
    return pack_documents(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Extra columns pass through the stages unchanged, whatever their names. Empty input produces no sequences.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in the ``rest`` struct so that operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(_quote_identifier, docs.drop("text").columns)).alias("rest"),
    )


def _restore_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(
        *(
            "text" if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
