"""Enrich ledger lines with company details from the registry, and flag data quality issues without dropping rows.

Join keys are compared as stripped strings, and null keys never match. A duplicate registry key fans out its
lines, and every report counts each copy; ``flag_duplicate_key`` marks them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.columns import COMPANY_DETAIL_COLUMNS, COMPANY_FLAGS, FLAGS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.operators.ledger import validate_amounts
from quarterbook.operators.registry import (
    conform_registry,
    flag_company_details,
    flag_duplicate_keys,
    normalize_key,
)

_UNMATCHED_FLAG_DEFAULTS = {
    "flag_unregistered": True,
    "flag_duplicate_key": False,
    "flag_tax_id_invalid": True,
    "flag_name_blank": True,
}

VALIDATED_DETAILS = (*COMPANY_DETAIL_COLUMNS, "tax_id_digits", *COMPANY_FLAGS)


def build_company_lookup(
    registry: DataFrame, detail_columns: Sequence[str] = VALIDATED_DETAILS
) -> DataFrame:
    """Return the normalized key of each registration with the requested detail and flag columns.

    Flags are computed here, once per registration, instead of once per line after the join.
    """
    companies = conform_registry(registry)
    if "flag_duplicate_key" in detail_columns:
        companies = flag_duplicate_keys(companies)
    if not set(detail_columns) <= set(companies.columns):
        companies = flag_company_details(companies)
    companies = companies.select("reg_id", *detail_columns)
    # The duplicate key flag needs a shuffle; materialize so that size checks and joins don't repeat it.
    return (
        materialize(companies) if "flag_duplicate_key" in detail_columns else companies
    )


def join_companies(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Left-join lines to the output of ``build_company_lookup`` on the normalized key."""
    return fill_unmatched_flags(
        lookup_join(normalize_key(lines), companies, "reg_id", "left")
    )


def fill_unmatched_flags(joined: DataFrame) -> DataFrame:
    """Fill null company flags with their defaults for rows that have no registry match."""
    defaults = {
        flag: value
        for flag, value in _UNMATCHED_FLAG_DEFAULTS.items()
        if flag in joined.columns
    }
    return joined.fillna(defaults) if defaults else joined


def enrich(ledger: DataFrame, registry: DataFrame, suffix: str = "_cad") -> DataFrame:
    """Add the company details, ``flag_unregistered`` and ``flag_duplicate_key`` to every line.

    A line is unregistered if the registry has no tax id for it, even when its key matches. If a detail column
    already exists in the ledger, it is kept and the registry's column is added with ``suffix``.
    """
    flags = ("flag_unregistered", "flag_duplicate_key")
    renames = {
        column: column + suffix
        for column in COMPANY_DETAIL_COLUMNS
        if column in ledger.columns
    }
    companies = build_company_lookup(
        registry, (*COMPANY_DETAIL_COLUMNS, *flags)
    ).withColumnsRenamed(renames)
    return join_companies(ledger.drop(*flags), companies)


def validate(
    ledger: DataFrame, companies: DataFrame, decimal_comma: bool = False
) -> DataFrame:
    """Add the ``build_company_lookup`` columns, the parsed ``amount`` and all six quality flags to every line."""
    added_columns = (*COMPANY_DETAIL_COLUMNS, "amount", "tax_id_digits", *FLAGS)
    joined = join_companies(ledger.drop(*VALIDATED_DETAILS), companies)
    return validate_amounts(joined, decimal_comma).select(
        *ledger.drop(*added_columns).columns, *added_columns
    )
