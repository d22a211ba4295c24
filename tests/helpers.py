"""Test helpers for writing input tables and comparing results regardless of row order."""

import contextlib
import csv
import gzip
import io
import json
import math
import uuid
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quarterbook.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder, **tables) -> str:
    """Append the given tuples to each named input table as one Parquet file, and return the data directory."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        path = Path(table_path(folder, name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path / f"part-{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_table_tuples(data_dir: str, table_name: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_table_rows(data_dir, table_name)]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run the query in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.register(name, pq.read_table(table_path(data_dir, name)))
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the queries executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_latest_executions(1)), default=-1
    )
    yield plans
    plans.extend(
        execution.physicalPlanDescription()
        for execution in get_latest_executions(200)
        if execution.executionId() > baseline_id
    )


def reassemble_files(blocks: DataFrame) -> dict[str, bytes]:
    """Return the bytes of each ``file_path`` by concatenating its blocks in order."""
    files = {}
    for path, _, content in sorted(
        blocks.select("file_path", "block_no", "content").collect()
    ):
        files[path] = files.get(path, b"") + content
    return files


def csv_rows(folder) -> list[dict]:
    """Read the records of the plain or gzipped CSV part files in the folder, in file name order."""
    rows = []
    for path in sorted(Path(folder).glob("part-*")):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", encoding="utf-8", newline=""
        ) as file:
            rows.extend(csv.DictReader(file))
    return rows


def json_rows(folder) -> list[dict]:
    """Read the records of the JSON Lines part files in the folder, parsing floats as exact decimals."""
    lines = (
        line
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_bytes().splitlines()
    )
    return [json.loads(line, parse_float=Decimal) for line in lines]


def read_reported_counts(output_dir) -> dict:
    return json.loads(Path(output_dir, "counts.json").read_text())


def get_file_mtimes(folder) -> dict[str, int]:
    """Return the modification time of each file under the folder, for verifying that a run changed nothing."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def get_sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(_to_nested_tuples, rows), key=get_sort_key)


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
