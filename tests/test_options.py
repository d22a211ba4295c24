"""Every job respects the input parsing options it accepts. The company data is synthetic."""

import inspect

import pytest

from quarterbook.jobs import get_all_jobs
from quarterbook.plans.registry import registry_change_report
from tests.helpers import write_tables
from tests.odd_tables import (
    LATE,
    REGISTRY_HEADER,
    anchors,
    make_filing_csv,
    make_registry_row,
    make_zip_archive,
)

FILING_PATH = "a/2025/extraido/1T2025.csv"
FILING_CSV = make_filing_csv("1;Despesas;12,50", "1;Despesas;3.00", "1;Gastos;77.00")

OPTION_VALUES = {
    "decimal_comma": True,
    "keywords": ["GASTO"],
    "registry_encoding": "UTF-8",
}

JOB_OPTION_PAIRS = [
    (name, option)
    for name, job in get_all_jobs().items()
    for option in inspect.signature(job).parameters
    if option in OPTION_VALUES
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    links = {
        "": "demonstracoes/",
        "demonstracoes/": "2025/",
        "demonstracoes/2025/": "1T2025.zip",
    }
    return write_tables(
        tmp_path_factory.mktemp("options"),
        listing_pages=[
            (
                page_id,
                "a",
                f"https://a.example/{folder}",
                not folder,
                LATE,
                anchors(link),
            )
            for page_id, (folder, link) in enumerate(links.items())
        ],
        filing_archives=[
            ("a/2025/1T2025.zip", LATE, make_zip_archive(("1T2025.csv", FILING_CSV)))
        ],
        filing_files=[(FILING_PATH, LATE, FILING_CSV)],
        filing_lines=[(1, 1, FILING_PATH, LATE, "1", "4", "Despesas", "0", "12,50")],
        ledger_lines=[("1", "12,50", 2025, "1T2025")],
        registry=[make_registry_row("1", "1", "Saúde")],
        registry_files=[
            (
                1,
                LATE.date(),
                make_filing_csv(
                    "1;1;Saúde;;Cooperativa;;;;;;SP", header=REGISTRY_HEADER
                ),
            )
        ],
    )


@pytest.mark.parametrize("name, option", JOB_OPTION_PAIRS)
def test_option_changes_job_result(spark, tables, name, option):
    job = get_all_jobs()[name]
    default_rows, override_rows = (
        job(spark, tables, **options).collect()
        for options in ({}, {option: OPTION_VALUES[option]})
    )
    assert sorted(map(repr, override_rows)) != sorted(map(repr, default_rows))


def test_change_report_is_empty_with_correct_encoding(spark, tables):
    assert registry_change_report(spark, tables, registry_encoding="UTF-8").isEmpty()
