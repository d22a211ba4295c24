"""Batch lookups of company profiles and expense histories by tax id.

Tax ids are matched exactly, without trimming or normalization, and nulls never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.columns import PERIOD_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import with_row_number
from quarterbook.distributed.workspace import materialize
from quarterbook.operators.expenses import Expenses

ENTRIES_PER_DOCUMENT = 10_000

PROFILE_COLUMNS = ("legal_name", "modality", "state_code")


def build_company_profiles(expenses: Expenses) -> DataFrame:
    """Return the earliest line's name, modality and state, plus ``history_lines``, for each tax id with lines.

    Ties between registrations sharing a tax id and period are broken by name, modality and state, ascending with nulls
    first. The profiles are materialized, so any number of request batches can be served without rereading the ledger.
    """
    partial_counts = expenses.partial(
        ["tax_id", *PERIOD_COLUMNS, *PROFILE_COLUMNS], F.count("*").alias("lines")
    )
    return materialize(
        partial_counts.dropna(subset="tax_id")
        .groupBy("tax_id")
        .agg(
            F.min(F.struct(*PERIOD_COLUMNS, *PROFILE_COLUMNS)).alias("earliest"),
            F.sum("lines").alias("history_lines"),
        )
        .select(
            "tax_id",
            *(f"earliest.{column}" for column in PROFILE_COLUMNS),
            "history_lines",
        )
    )


def resolve_lookup_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate retried requests on ``request_id`` and ``tax_id``, then apply ``with_profiles``."""
    return with_profiles(requests.select("request_id", "tax_id").distinct(), profiles)


def with_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join requests to profiles on tax id, adding a ``found`` flag."""
    return lookup_join(requests, profiles, "tax_id", "left").select(
        "request_id",
        "tax_id",
        F.col("history_lines").isNotNull().alias("found"),
        *PROFILE_COLUMNS,
        F.coalesce("history_lines", F.lit(0)).alias("history_lines"),
    )


def materialize_requested_lines(
    expenses: Expenses, requests: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize each line's ``tax_id``, period and ``amount`` for the requested tax ids (default: all) in one pass.

    Lines are not aggregated, and those with invalid or non-positive amounts are retained. ``keep`` lists
    additional line columns to include.
    """
    tax_id_source = expenses.lines if expenses.registry is None else expenses.registry
    tax_ids = (
        (tax_id_source if requests is None else requests).select("tax_id").distinct()
    )
    return materialize(
        expenses.lines_of(tax_ids, ["tax_id"]).select(
            "tax_id", *PERIOD_COLUMNS, "amount", *keep
        )
    )


def build_expense_histories(
    lines: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Number the output of ``materialize_requested_lines`` per tax id in period order, as ``entry_no``.

    Pass the output of ``build_company_profiles`` for the same lines, if available, to avoid recounting them.
    """
    order_by = [*map(F.asc_nulls_last, PERIOD_COLUMNS), F.asc_nulls_first("amount")]
    sizes = (
        None
        if profiles is None
        else profiles.select("tax_id", F.col("history_lines").alias("rows"))
    )
    numbered = with_row_number(
        lines.select("tax_id", *PERIOD_COLUMNS, "amount"),
        order_by,
        "entry_no",
        ["tax_id"],
        sizes=sizes,
    )
    return numbered.select("tax_id", "entry_no", *PERIOD_COLUMNS, "amount")


def build_history_documents(
    histories: DataFrame, entries_per_document: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Nest the output of ``build_expense_histories`` into one ordered ``history`` array per tax id and ``part``.

    Long histories are split into consecutive parts to bound the document size.
    """
    part = F.floor((F.col("entry_no") - 1) / entries_per_document) + 1
    return collect_ordered_entries(
        histories.withColumn("part", part),
        ["tax_id", "part"],
        [*PERIOD_COLUMNS, "amount"],
        "history",
    )


def collect_ordered_entries(
    entries: DataFrame, group_columns: Sequence[str], fields: Sequence[str], alias: str
) -> DataFrame:
    """Collect each group's ``fields`` into an array of structs ordered by ``entry_no``.

    The caller must bound the group size.
    """
    sortable_entry = F.struct("entry_no", F.struct(*fields).alias("record"))
    return entries.groupBy(*group_columns).agg(
        F.sort_array(F.collect_list(sortable_entry))["record"].alias(alias)
    )
