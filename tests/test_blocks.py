"""Tests that block-based file reads do not depend on block boundaries. All files are synthetic."""

import hashlib
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.functions.delimited import RECORD_PATTERN
from quarterbook.plans import acquisition, consolidation, registry, warehouse
from quarterbook.sinks.output import OutputFolder
from quarterbook.sources import archives, blocks
from quarterbook.sources.tables import read_table
from tests.helpers import assert_same_rows, csv_rows, reassemble_files, write_tables
from tests.odd_tables import LATE, make_zip_archive

FILING_CSV = (
    '\ufeff"DESCRICAO\nda conta";REG_ANS;VL_SALDO_FINAL\r\n'
    '"Despesas\r\ncom ""saúde"";\n🏥";001;1.5\r\n'
    "\r\n"
    'Clinica ""Sol"" SA;2""3;2\r'
    '\ufeffEventos 5";"";3'
).encode()
EXPECTED_RECORDS = [
    (1, "001", 'Despesas\r\ncom "saúde";\n🏥', "1.5"),
    (2, '2""3', 'Clinica ""Sol"" SA', "2"),
    (3, None, '\ufeffEventos 5"', "3"),
]


@pytest.fixture(params=[1, 1 << 20], ids=["a piece for every byte", "one piece"])
def any_block_size(request, monkeypatch):
    for module in (blocks, archives):
        monkeypatch.setattr(module, "BLOCK_BYTES", request.param)


def cut(data: bytes, block_size: int) -> list[dict]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "BLOCK_BYTES", block_size)
        return list(
            blocks.iter_blocks(
                (data[i : i + block_size] for i in range(0, len(data), block_size)),
                blocks.DELIMITED,
            )
        )


@given(st.text('a;""\r\né', max_size=60), st.integers(1, 9))
@settings(deadline=None, max_examples=1000)
def test_block_splitting_preserves_records(text, block_size):
    file_blocks = cut(text.encode(), block_size)
    records = []
    assert b"".join(block["content"] for block in file_blocks) == text.encode()
    for block in file_blocks:
        assert block["records_before"] == len(records)
        records += re.findall(RECORD_PATTERN, block["content"].decode())
    assert records == re.findall(RECORD_PATTERN, text)
    assert {block["header"].decode() for block in file_blocks} == set(
        records[:1] or [""]
    )


@pytest.mark.parametrize(
    "data", [b'head\n"never closed\n' + b"line\n" * 1000, "é".encode() * 2000]
)
def test_block_size_is_bounded_with_unclosed_quote_or_oversized_line(monkeypatch, data):
    monkeypatch.setattr(blocks, "LONGEST_RECORD_BYTES", 100)
    contents = [block["content"].decode() for block in cut(data, 7)]
    assert "".join(contents) == data.decode() and max(map(len, contents)) <= 200


def test_filings(spark, tmp_path, any_block_size):
    files = [
        ("extraido/a.csv", LATE, FILING_CSV),
        ("extraido/late fault.csv", LATE, FILING_CSV + b"\n\xc3"),
    ]
    data_dir = write_tables(tmp_path / "data", filing_files=files)
    records = consolidation.read_filing_files(spark, data_dir, tmp_path)
    assert_same_rows(
        records, [("extraido/a.csv", *record) for record in EXPECTED_RECORDS]
    )
    assert_same_rows(
        csv_rows(tmp_path / "reports/skipped_files"),
        [("extraido/late fault.csv", "not_utf8")],
    )


def test_archive_members(spark, tmp_path, any_block_size):
    members = {
        "a.csv": FILING_CSV,
        "late fault.csv": FILING_CSV + b"\n\xc3",
        "scan.pdf": bytes(range(256)),
        "empty.txt": b"",
    }
    data_dir = write_tables(
        tmp_path / "data",
        filing_archives=[("x.zip", LATE, make_zip_archive(*members.items()))],
    )
    output = OutputFolder(spark)
    unpacked = acquisition.store_unpacked(
        read_table(spark, data_dir, "filing_archives"), output
    )
    assert reassemble_files(unpacked.blocks()) == {
        f"extraido/{name}": data for name, data in members.items()
    }
    expected_metadata = [
        (len(data), hashlib.sha256(data).hexdigest()) for data in members.values()
    ]
    assert_same_rows(unpacked.files.select("size_bytes", "sha256"), expected_metadata)
    expenses = consolidation.consolidate_and_report(unpacked.blocks(), output)
    assert_same_rows(
        expenses.select("reg_id", "amount_raw"), [("001", "1.5"), (None, "3")]
    )

    lines = enumerate(re.split("\r?\n", FILING_CSV.decode("utf-8-sig")), 1)
    expected = [("a.csv", *line, None) for line in lines] + [
        ("late fault.csv", None, None, "not_utf8")
    ]
    assert_same_rows(
        acquisition.expand_archive_lines(spark, data_dir).drop(
            "archive_path", "member_no"
        ),
        expected,
    )


def test_registry_files(spark, tmp_path, any_block_size):
    content = (
        "REGISTRO_OPERADORA;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;;;;;;UF\r"
        '2""3;1;Clínica ""Sol"" SA;;"a ""b""\rc";;;;;;SP\r'
        "4;2;Beta;;;;;;;;RJ\r"
    )
    data_dir = write_tables(
        tmp_path, registry_files=[(1, date(2026, 1, 5), content.encode("latin-1"))]
    )
    expected = [
        ('2""3', "1", 'Clínica ""Sol"" SA', 'a "b"\rc', "SP"),
        ("4", "2", "Beta", None, "RJ"),
    ]
    by_header_df = registry.read_registry_files(spark, data_dir).drop(
        "file_id", "downloaded_on"
    )
    assert_same_rows(
        by_header_df, [(record_no, *row) for record_no, row in enumerate(expected, 1)]
    )
    assert_same_rows(
        warehouse.load_registry_by_position(spark, data_dir).drop("trade_name"),
        expected,
    )
