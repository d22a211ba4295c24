"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.jobs import Job, get_all_jobs
from quarterbook.plans.landing import import_landing_folder
from quarterbook.plans.maintenance import compact_table
from quarterbook.plans.supplied import answer_from_csv, load_stage_files
from quarterbook.session import build_session
from quarterbook.sinks.output import OutputFolder

_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}

# Commands that read other source files, followed by the jobs that read the input tables.
_COMMANDS = (
    import_landing_folder,
    answer_from_csv,
    load_stage_files,
    compact_table,
    *get_all_jobs().values(),
)


def main(
    arguments: Sequence[str] | None = None, jobs: Sequence[Job] = _COMMANDS
) -> None:
    """Run a job and write its result to ``<output-dir>/results/<job>``, or preview it if that option is not set."""
    options = vars(_parser(jobs).parse_args(arguments))
    job = options["job"]
    output_dir = options["output_dir"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)

    spark = build_session(options["master"])
    try:
        result_df = job(
            spark,
            **{
                name: options[name]
                for name in list(inspect.signature(job).parameters)[1:]
            },
        )
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    if output_dir:
        _write_result(
            result_df,
            OutputFolder(spark, f"{output_dir}/results"),
            job.__name__,
            options["format"],
        )
    else:
        _show_result(result_df)


def _write_result(
    df: DataFrame, output: OutputFolder, name: str, file_format: str
) -> None:
    counts = {name: F.count("*")}
    if file_format == "json":
        output.write_json(name, df, counts=counts)
    elif file_format == "csv":
        json_columns = {
            column: F.to_json(column)
            for column, dtype in df.dtypes
            if dtype.startswith("array")
        }
        output.write_csv(name, df.withColumns(json_columns), counts=counts)
    else:
        output.write_table(name, df, counts=counts)


def _show_result(df: DataFrame) -> None:
    """Print the first rows, rounding double columns to two decimal places."""
    rounded = {
        column: F.col(column).try_cast("decimal(38,2)")
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    has_arrays = any(dtype.startswith("array") for _, dtype in df.dtypes)
    df.withColumns(rounded).show(truncate=False, vertical=has_arrays)


def _parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbook", description=main.__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    source_param = list(inspect.signature(job).parameters)[1]
    parser.add_argument(
        source_param,
        help="folder of the input tables" if source_param == "data_dir" else None,
    )
    parser.add_argument(
        "--output-dir",
        help="folder for the result and for whatever else the job stores",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of the result",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", source_param, "output_dir"):
            continue
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(flag, required=True)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
            )
        else:
            option_type = _OPTION_TYPES.get(type(default), str)
            parser.add_argument(
                flag, type=option_type, default=default, help="default: %(default)s"
            )
