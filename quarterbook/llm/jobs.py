"""Jobs that apply the corpus operators to the corpus tables. Each takes a SparkSession and the tables' directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.line_dedup import remove_repeated_lines
from quarterbook.llm.near_duplicates import find_near_duplicate_components
from quarterbook.llm.neighbour_graph import build_graph
from quarterbook.llm.neighbour_search import find_nearest_neighbours
from quarterbook.llm.packing import pack_documents
from quarterbook.llm.pii import fit_pii_model, redact_personal_data
from quarterbook.llm.pii_examples import generate_synthetic_examples
from quarterbook.llm.pii_spans import RULE_KINDS
from quarterbook.llm.quality import fit_quality_model, score_quality
from quarterbook.llm.quotations import format_conversations, link_quotations
from quarterbook.llm.tables import read_corpus_table
from quarterbook.llm.token_files import read_token_files, write_token_files
from quarterbook.llm.tokens import ID_TYPE
from quarterbook.llm.warc import read_warc, write_warc
from quarterbook.sinks.output import OutputFolder


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout set reserved for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def thread_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a list of messages in reply order, with quoted passages removed."""
    return format_conversations(
        link_quotations(read_corpus_table(spark, data_dir, "conversations"))
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a vote of its nearest labelled neighbours, and flag held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files under ``warc``, then read back each page's payload size and digest.

    A revisit record reports the size and digest of the response it refers to. A corrupt file fails the job.
    """
    warc_dir = OutputFolder(spark, output_dir).path("warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    integrity_check = F.assert_true(
        F.col("error").isNull(), F.concat_ws(": ", "file", "offset", "error")
    ).isNull()
    payload_cols = F.octet_length("payload").cast("bigint").alias(
        "payload_bytes"
    ), F.sha1("payload").alias("payload_digest")
    page_stats = F.struct("page_id", *payload_cols).alias("own")
    records = materialize(
        read_warc(spark, warc_dir)
        .where(integrity_check)
        .select("record_id", "record_type", "refers_to", page_stats)
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = responses.join(
        revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id"
    )
    response_lookup = materialize(
        referenced_responses.selectExpr(
            "record_id as refers_to", "own as response"
        ).distinct()
    )
    pages = lookup_join(revisits, response_lookup, "refers_to", "left").unionByName(
        responses, allowMissingColumns=True
    )
    resolved_stats = F.when(
        F.col("record_type") == "revisit", F.col("response")
    ).otherwise(F.col("own"))
    return pages.withColumn("full", resolved_stats).selectExpr(
        "own.page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        "response.page_id as refers_to",
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines, keeping the first occurrence, and count removed lines per document."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours of each whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(vectors), vectors.where(F.col("vec_id") % query_every == 0)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, and list each piece with its token id checksum."""
    return list_pieces(
        pack_documents(
            read_corpus_table(spark, data_dir, "documents"),
            tokenizer_file=tokenizer_file,
        )
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of that piece's token ids."""
    token_ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids_crc32", F.crc32(token_ids)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based PII spans, and list them together with the model-detected spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind):
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans):
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return redact_personal_data(
        docs, fit_pii_model(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component, linking at 80% 5-word shingle overlap."""
    return find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all token ids as range-coded files under ``tokens``, and return each document's offset and checksum."""
    tokens_dir = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_file=tokenizer_file,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def flag_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and flag contaminated documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
