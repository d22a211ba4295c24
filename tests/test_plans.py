"""Physical plan checks that guard against performance regressions on large tables."""

import contextlib
import io
import re

import pytest

from quarterbook.distributed.graphs import compute_hop_counts
from quarterbook.distributed.workspace import materialize
from quarterbook.operators import directory, enrichment, ledger
from quarterbook.plans import (
    acquisition,
    consolidation,
    end_to_end,
    exports,
    quality,
    registry,
    reports,
    serving,
    statistics,
    supplied,
    validation,
    warehouse,
)
from quarterbook.session import session_settings
from quarterbook.sources.stage_files import VALIDATED_HEADERS
from quarterbook.sources.tables import read_table
from tests.helpers import executed_plans, get_physical_plan

# The JVM never JIT-compiles methods larger than this, so they always run interpreted.
MAX_JIT_METHOD_BYTES = 8000


def find_table_scan(table: str, plan: str) -> str:
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    return scan


def get_executed_nodes(plans: list[str]) -> list[str]:
    """Return the details of each plan node, excluding initial plan nodes replaced by adaptive query execution."""
    return [
        details
        for plan in plans
        for node_id, details in re.findall(r"\n(\(\d+\)) (.*?)\n(?=\n)", plan, re.S)
        if node_id in plan.partition("\n\n")[0].partition("Initial Plan")[0]
    ]


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        reports.top_growth_companies,
        statistics.top_companies_per_state,
        quality.quality_by_period_and_state,
    ],
    ids=lambda job: job.__name__,
)
def test_report_scans_ledger_once_and_aggregates_before_shuffle(
    spark, odd_dir, no_broadcast, job
):
    plan = get_physical_plan(job(spark, odd_dir))
    first_stage = plan.partition(find_table_scan("ledger_lines", plan))[0].rpartition(
        "Exchange"
    )[2]
    assert "partial_count" in first_stage and "Join" not in first_stage
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_report_prunes_unused_columns(spark, odd_dir):
    scan = find_table_scan(
        "ledger_lines", get_physical_plan(reports.top_states_by_expense(spark, odd_dir))
    )
    assert scan.endswith("ReadSchema: struct<reg_id:string,amount_raw:string>")


def test_reporting_window_filter_is_pushed_down(spark, odd_dir):
    scan = find_table_scan(
        "ledger_lines",
        get_physical_plan(statistics.latest_quarters_statistics(spark, odd_dir)),
    )
    assert "EqualTo(fiscal_year,2025), In(period_label, [2T2025,3T2025,4T2025])" in scan


def validated_lines(spark, data_dir):
    companies = enrichment.build_company_lookup(read_table(spark, data_dir, "registry"))
    return enrichment.validate(
        ledger.expense_lines(read_table(spark, data_dir, "filing_lines")), companies
    )


@pytest.mark.parametrize(
    "job",
    [
        consolidation.read_filing_files,
        registry.read_registry_files,
        statistics.outlier_expense_lines,
        validated_lines,
    ],
    ids=lambda job: job.__name__,
)
def test_codegen_methods_stay_within_jit_size_limit(spark, odd_dir, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with contextlib.redirect_stdout(io.StringIO()) as codegen_output:
            job(spark, odd_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", codegen_output.getvalue())
    ]
    assert method_sizes and all(
        0 < size <= MAX_JIT_METHOD_BYTES for size in method_sizes
    )


@pytest.mark.parametrize(
    "job, table, column",
    [
        (acquisition.acquire_latest_archives, "filing_archives", "zip_bytes"),
        (end_to_end.refresh_reports_from_listings, "filing_archives", "zip_bytes"),
        (consolidation.read_filing_files, "filing_files", "file_bytes"),
        (registry.read_registry_files, "registry_files", "file_bytes"),
        (validation.enrich_ledger, "ledger_lines", "reg_id"),
        (warehouse.load_warehouse_tables, "ledger_lines", "reg_id"),
        (serving.serve_expense_histories, "ledger_lines", "reg_id"),
    ],
)
def test_large_input_is_scanned_once(spark, odd_dir, job, table, column):
    with executed_plans(spark) as plans:
        job(spark, odd_dir).collect()
    scans = [node for node in get_executed_nodes(plans) if f"/{table}.parquet" in node]
    assert sum(column in scan.partition("ReadSchema")[2] for scan in scans) == 1


def test_staging_scans_ledger_once_without_registry_broadcast(
    spark, generated_dir, no_broadcast
):
    with executed_plans(spark) as plans:
        exports.stage_csv_round_trip(spark, generated_dir)
    assert (
        sum("/ledger_lines.parquet" in node for node in get_executed_nodes(plans)) == 1
    )


def test_supplied_csv_is_parsed_once_and_materialized_lines_are_scanned_twice(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Synthetic test data.
    (tmp_path / "lines.csv").write_text(
        ",".join(VALIDATED_HEADERS.values()) + "\n11,Alfa,,SP,2025,1T2025,5,5.00\n"
    )
    materialized_dfs = []
    monkeypatch.setattr(
        supplied,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with executed_plans(spark) as plans:
        supplied.answer_from_csv(spark, str(tmp_path / "lines.csv"), odd_dir).collect()
    parsed_lines_dir = materialized_dfs[0].inputFiles()[0].split("/")[-2]
    nodes = get_executed_nodes(plans)
    assert sum("/lines.csv" in node for node in nodes) == 1
    assert (
        sum(node.startswith("Scan") and parsed_lines_dir in node for node in nodes) == 2
    )


def test_query_count_is_independent_of_search_term_count(spark):
    entries_df = spark.range(300).selectExpr(
        "string(id) AS tax_id", "'Nome ' || id AS legal_name", "'SP' AS state_code"
    )
    text_expr = (
        "if(id % 2 = 0, concat('nome ', id), concat('^', id, '$')) AS search_text"
    )
    query_counts = []
    for term_count in (4, 3000):
        searches_df = spark.range(100, 100 + term_count).selectExpr(
            "id AS search_id", text_expr, "1 AS page_no", "5 AS page_size"
        )
        with executed_plans(spark) as plans:
            pages = directory.search_pages(entries_df, searches_df).collect()
        assert all(
            page.total == len(page.entries) == (page.search_id < 300) for page in pages
        )
        query_counts.append(len(plans))
    assert query_counts[0] == query_counts[1]


def test_unreachable_pages_are_not_shuffled_at_each_level(spark):
    columns = "id AS node", "id = 0 AS is_source", "array((id + 1) % 6) AS targets"
    graph_df = spark.range(50_000).selectExpr(*columns)
    with executed_plans(spark) as plans:
        assert compute_hop_counts(graph_df).where("hops IS NOT NULL").count() == 6
    exchanges = [
        node for node in get_executed_nodes(plans) if node.startswith("Exchange")
    ]
    assert exchanges and not any("targets" in exchange for exchange in exchanges)
