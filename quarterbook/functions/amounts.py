"""Exact parsing of monetary amounts, and arithmetic shared by the reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_CANONICAL_AMOUNT_PATTERN = r"\A-?+[0-9]{1,16}+\.[0-9][0-9]\z"
_DECIMAL_POINT_PATTERN = (
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
)
_DECIMAL_COMMA_PATTERN = r"\A\s*+[+-]?+(?:\d{1,3}(?:\.\d{3})++|\d++),\d++\s*+\z"

# Cents are summed in three slices of this many bits. No slice overflows until a group reaches 8 * 10^12 rows.
_SLICE_BITS = 20


def parse_point_amount(text: ColumnOrName) -> Column:
    """Parse a number such as ``-12.5``, ``.5`` or ``1e3``, rounding to cents with ties away from zero.

    Return null for malformed input or a magnitude of 10^16 or more. Input is validated by regex first, since each
    failed cast incurs an exception. Non-canonical values are also range-checked as doubles, because an
    extreme exponent makes even ``try_cast`` to a decimal hang or fail the task.
    """
    text = as_column(text)
    amount = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    range_checked = F.when(magnitude < 0.001, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, amount
    )
    return F.when(text.rlike(_CANONICAL_AMOUNT_PATTERN), amount).when(
        text.rlike(_DECIMAL_POINT_PATTERN), range_checked
    )


def parse_comma_amount(text: ColumnOrName) -> Column:
    """Parse a decimal-comma number such as ``12,50`` or ``-1.234,56``, rounded to cents. Return null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_DECIMAL_COMMA_PATTERN),
        F.translate(text, ",.", ".").try_cast(AMOUNT_TYPE),
    )


def parse_amount(text: ColumnOrName, decimal_comma: bool = False) -> Column:
    """Parse an amount with a decimal point, also accepting a decimal comma if ``decimal_comma`` is set."""
    amount = parse_point_amount(text)
    return F.coalesce(amount, parse_comma_amount(text)) if decimal_comma else amount


def parse_cents(text: ColumnOrName, decimal_comma: bool = False) -> Column:
    """Parse like ``parse_amount``, but return integer cents. Canonical values only need the decimal point removed."""
    text = as_column(text)
    cents = F.replace(text, F.lit(".")).try_cast("bigint")
    return F.when(text.rlike(_CANONICAL_AMOUNT_PATTERN), cents).otherwise(
        to_cents(parse_amount(text, decimal_comma))
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an exact decimal with two places."""
    return as_column(cents) * F.lit(Decimal("0.01"))


def is_nonpositive(amount: ColumnOrName) -> Column:
    """Return whether the amount is zero or negative. Null returns false, as it counts as invalid instead."""
    return F.coalesce(as_column(amount) <= 0, F.lit(False))


def positive_or_null(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive, otherwise null, which aggregates ignore.

    Prefer this to filtering before an aggregate: Spark would push the filter below the parsing and
    parse every amount twice.
    """
    return F.when(as_column(amount) > 0, as_column(amount))


def total_or_zero(total: ColumnOrName) -> Column:
    """Cast the value to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(as_column(total), F.lit(0)).cast(TOTAL_TYPE)


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return total_or_zero(F.sum(amount))


def sum_cents(cents: ColumnOrName) -> Column:
    """Compute ``sum_amounts`` from cents using integer arithmetic. Intended for full ledger scans.

    Summing wide decimals allocates on every row, and a single integer sum could overflow with ten very large amounts.
    """
    cents, base = as_column(cents), 1 << _SLICE_BITS
    high = F.sum(F.shiftright(cents, 2 * _SLICE_BITS)).cast("decimal(19)")
    middle = F.sum(F.shiftright(cents, _SLICE_BITS).bitwiseAND(base - 1))
    low = F.sum(cents.bitwiseAND(base - 1))
    return total_or_zero(from_cents((high * base + middle) * base + low))


def mean_from_total(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded mean from an exact total, or null if the count is 0."""
    return F.try_divide(as_column(total).cast("double"), as_column(count))


def growth_pct(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change, or null if ``before`` is not positive.

    Integer cents are exact as doubles, so equal ratios give equal results and tie in a ranking.
    """
    before = as_column(before)
    after = as_column(after)
    change_cents = ((after - before) * 100).cast("double")
    return F.when(before > 0, change_cents / (before * 100).cast("double") * 100)
