import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.jobs import archive_pages
from quarterbook.llm.tables import SCHEMAS
from quarterbook.llm.warc import _find_candidate_records, read_warc, write_warc
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_df, generate_text

PAGES_SCHEMA = SCHEMAS["pages"]


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def test_records_nested_in_payloads_are_candidates_but_are_not_returned(
    spark, tmp_path
):
    # Synthetic payloads: consecutive complete records, one ending with its enclosing record, and one extending past EOF.
    blocks = [
        b"plain",
        record(b"inner") * 5,
        record(b"ends with its host")[:-4],
        record(b"x" * 9000)[:80],
        b"",
    ] * 3
    file = tmp_path / "nested.warc"
    file.write_bytes(b"".join(map(record, blocks)))
    assert (
        len(_find_candidate_records(file.as_uri(), file.stat().st_size, 0, 1 << 20))
        == len(blocks) + 3 * 6
    )
    for split_bytes in (37, 1 << 20):
        rows = read_warc(spark, str(tmp_path), split_bytes).collect()
        assert [
            row.payload for row in sorted(rows, key=lambda row: row.offset)
        ] == blocks


def test_corruption_is_reported_once_per_file_and_other_files_are_read(spark, tmp_path):
    # Deliberately corrupt files, and a gzip member that stores another one uncompressed.
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"cut off")[:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + record(b"unreachable"))
    (tmp_path / "empty.warc").write_bytes(b"")
    inner = gzip.compress(record(b"inner"))
    (tmp_path / "stored.warc.gz").write_bytes(
        gzip.compress(record(inner), 0) + gzip.compress(record(b"last"))
    )
    records_df = read_warc(spark, str(tmp_path), 50).select(
        F.substring_index("file", "/", -1), "payload", F.isnull("error")
    )
    expected = [
        ("cut.warc", b"whole", True),
        ("cut.warc", None, False),
        ("junk.warc", None, False),
    ]
    assert_same_rows(
        records_df,
        [*expected, ("stored.warc.gz", inner, True), ("stored.warc.gz", b"last", True)],
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_warc_round_trip_preserves_pages(spark, tmp_path, compressed):
    pages = [
        (1, "http://a.example/é", "<p>é🙂\r\n\r\n</p>"),
        (2, None, None),
        (None, "a b\r\nWARC-Type: x", ""),
    ]
    pages += [
        (4, "long", generate_text(0, 200_000)),
        *[(5, "twice", record(b"x").decode())] * 2,
    ]
    conflicting_columns_df = create_df(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    files = write_warc(
        conflicting_columns_df, str(tmp_path), compressed=compressed, file_bytes=500
    ).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(pages)
    sanitized_urls = {
        None: "about:blank",
        "a b\r\nWARC-Type: x": "a%20b%0D%0AWARC-Type:%20x",
    }
    payloads = [
        (page_id, sanitized_urls.get(url, url), (html or "").encode())
        for page_id, url, html in pages
    ]
    stored_df = read_warc(spark, str(tmp_path), 100_000).select(
        "page_id", "url", "payload", "payload_digest"
    )
    assert_same_rows(
        stored_df, [(*row, hashlib.sha1(row[2]).hexdigest()) for row in payloads]
    )


def test_job_deduplicates_large_payloads_as_revisit_records(
    spark, tmp_path, as_if_large
):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (i, f"u{i}", html)
        for i, html in enumerate([large_html] * 20 + [small_html, small_html, None, ""])
    ]
    create_df(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_reference = ("revisit", 19) if page_id < 19 else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_same_rows(archive_pages(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).collect() == []
