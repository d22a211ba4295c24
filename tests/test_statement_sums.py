"""Sort-based and join-based code paths produce the same subtotals, and typical statements need only two shuffles."""

import random
import re

import pytest

from quarterbook.operators import statements
from quarterbook.plans.statements import check_statement_sums
from quarterbook.plans.statements_sql import CHECK_STATEMENT_SUMS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    write_tables,
)
from tests.odd_tables import LATE
from tests.test_distributed import largest_partition_share


def make_filing_line(
    delivery_id: int,
    line_no: int,
    reg_id: str | None,
    account_code: str | None,
    closing_balance: str | None,
) -> tuple:
    return (
        delivery_id,
        line_no,
        "a/2025/extraido/1T2025.csv",
        LATE,
        reg_id,
        account_code,
        None,
        None,
        closing_balance,
    )


@pytest.mark.parametrize(
    "most_lines", [0, 10, 1000], ids=["all joined", "mixed", "most sorted"]
)
def test_edge_case_statements_match_reference_sql(
    spark, tmp_path, monkeypatch, most_lines
):
    monkeypatch.setattr(statements, "SMALL_GROUP_ROWS", most_lines)
    # Synthetic data: null, empty, padded, accented and very long codes, skipped hierarchy levels and duplicate lines.
    reg_ids = ["1", " 1 ", "2", "", None]
    codes = [
        None,
        "",
        " 4",
        "3",
        "4",
        "4 ",
        "40",
        "41",
        "411",
        "4111",
        "412",
        "42",
        "4201",
        "4é",
        "4é1",
        "4😀1",
    ]
    amounts = ["0", "1", "1.00", "2", "-1", "0.005"] * 2 + ["x", None]
    choice = random.Random(1).choice
    lines = [
        make_filing_line(i % 40, i, choice(reg_ids), choice(codes), choice(amounts))
        for i in range(1500)
    ]
    lines += [
        make_filing_line(1, -length, "1", "4" * length, "1")
        for length in (statements.LONGEST_SORTED_CODE + 1, 200)
    ]
    lines += [
        make_filing_line(
            2, -offset - 1, "1", "4" * (statements.LONGEST_SORTED_CODE - offset), "1"
        )
        for offset in (0, 1)
    ]
    data_dir = write_tables(tmp_path, filing_lines=lines + lines[::3])
    assert_matches_sql(
        check_statement_sums(spark, data_dir), data_dir, CHECK_STATEMENT_SUMS
    )


def test_statements_with_only_empty_account_codes_have_no_subtotals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        filing_lines=[
            make_filing_line(1, 1, "1", "", "1"),
            make_filing_line(1, 2, "1", "", "1"),
        ],
    )
    assert_same_rows(check_statement_sums(spark, data_dir), [])


def test_typical_statements_need_two_shuffles(spark, generated_dir):
    checks_df = check_statement_sums(spark, generated_dir)
    assert checks_df.collect()
    final_plan = get_physical_plan(checks_df).partition("Initial Plan")[0]
    assert (
        len(re.findall("Exchange hashpartitioning", final_plan)) == 2
        and "Join" not in final_plan
    )


def test_sort_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(statements, "SORTED_LINES_PER_TASK", 2)
    statement_count = 3 * spark.sparkContext.defaultParallelism
    lines = [
        make_filing_line(i, len(code), "1", code, "1")
        for i in range(statement_count)
        for code in ("4", "41")
    ]
    assert (
        check_statement_sums(
            spark, write_tables(tmp_path, filing_lines=lines)
        ).rdd.getNumPartitions()
        >= statement_count
    )


def test_single_large_statement_does_not_cause_partition_skew(
    spark, tmp_path, many_partitions
):
    lines = [
        make_filing_line(1, i, "1", f"4{i}", "1")
        for i in range(2 * statements.SMALL_GROUP_ROWS)
    ]
    assert (
        largest_partition_share(
            check_statement_sums(spark, write_tables(tmp_path, filing_lines=lines))
        )
        < 0.25
    )
