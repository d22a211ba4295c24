"""Reporting view of expense lines and their companies that avoids a line-level join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.workspace import materialize
from quarterbook.functions.amounts import (
    positive_or_null,
    mean_from_total,
    sum_amounts,
    sum_cents,
)
from quarterbook.functions.text import is_blank
from quarterbook.operators.enrichment import (
    VALIDATED_DETAILS,
    build_company_lookup,
    fill_unmatched_flags,
)
from quarterbook.operators.ledger import with_amount, with_cents
from quarterbook.operators.registry import normalize_key


@dataclass(frozen=True, eq=False)
class Expenses:
    """Ledger lines and the registry, or, without a registry, lines already enriched with company details.

    Given a registry, lines are pre-aggregated per filer before the join. The ledger is then read once and
    never shuffled, and even a filer with a third of all lines does not skew the join.
    The results match those of joining first, including the fan-out caused by duplicate registry keys.
    """

    lines: DataFrame
    registry: DataFrame | None = None
    decimal_comma: bool = False
    sums: DataFrame | None = None

    def summed(self, group_columns: Sequence[str]) -> Self:
        """Return a copy with ``sums`` materialized per group, for jobs that run several queries.

        ``tally`` and ``distinct`` then read those instead of the lines, if they need no other columns.
        """
        valid, positive = (
            F.struct(*_partial_aggregate_exprs(positive, spread=True))
            for positive in (False, True)
        )
        return replace(
            self,
            sums=materialize(
                self.partial(
                    group_columns, valid.alias("valid"), positive.alias("positive")
                )
            ),
        )

    def where(self, condition: Column) -> Self:
        """Return a copy filtered by a condition on the lines' own columns."""
        return replace(self, lines=self.lines.where(condition), sums=None)

    def of_tax_id(self, tax_id: str) -> Self:
        """Return a copy restricted to the registrations with the given tax id and their lines."""
        has_tax_id = F.col("tax_id") == tax_id
        if self.registry is None:
            return self.where(has_tax_id)
        registry = self.registry.where(has_tax_id)
        lines = lookup_join(
            _with_join_key(self.lines), normalize_key(registry), "reg_id", "left_semi"
        )
        return replace(self, lines=lines, registry=registry, sums=None)

    def partial(self, group_columns: Sequence[str], *aggregates: Column) -> DataFrame:
        """Compute partial aggregates over the lines and their ``cents``, as one or more unmerged rows per group.

        ``group_columns`` may include the period columns, company details and company flags.
        """
        lines = with_cents(self.lines, self.decimal_comma)
        if self.registry is None:
            return lines.groupBy(*group_columns).agg(*aggregates)
        details = [column for column in group_columns if column in VALIDATED_DETAILS]
        per_filer = lines.groupBy(
            "reg_id", *(column for column in group_columns if column not in details)
        ).agg(*aggregates)
        companies = build_company_lookup(self.registry, details)
        joined = lookup_join(
            _with_join_key(per_filer), companies, "reg_id", "left", even_rows=True
        )
        return fill_unmatched_flags(joined).drop("reg_id")

    def distinct(self, columns: Sequence[str]) -> DataFrame:
        """Return the distinct values of ``columns`` across all lines, with or without a valid amount."""
        groups = (
            self.sums
            if self._is_summed(columns)
            else self.partial(columns, F.count("*").alias("lines"))
        )
        return groups.select(*columns).distinct()

    def tally(
        self, group_columns: Sequence[str], positive: bool = False, spread: bool = False
    ) -> DataFrame:
        """Return ``line_count`` and ``total`` for each group that has valid amounts, including null-key groups.

        With ``positive``, only amounts above zero count. With ``spread``, the result also has ``squares``, the sum
        of squared deviations from the group mean.
        """
        if self._is_summed(group_columns):
            precomputed = self.sums.select(
                *group_columns, "positive.*" if positive else "valid.*"
            )
            partials = precomputed if spread else precomputed.drop("squares")
        else:
            partials = self.partial(
                group_columns, *_partial_aggregate_exprs(positive, spread)
            )
        return merge_partial_aggregates(
            partials.where(F.col("line_count") > 0), group_columns
        )

    def lines_of(self, companies: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the individual lines of ``companies``, which must be unique on the detail columns ``join_keys``.

        The other columns of ``companies`` are added to their lines. Amounts are parsed only for the matching lines.
        """
        if self.registry is None:
            lines = lookup_join(self.lines, companies, join_keys)
        else:
            filers = materialize(
                lookup_join(
                    build_company_lookup(self.registry, join_keys), companies, join_keys
                )
            )
            lines = lookup_join(_with_join_key(self.lines), filers, "reg_id")
        return with_amount(lines.drop("reg_id"), self.decimal_comma)

    def _is_summed(self, group_columns: Sequence[str]) -> bool:
        return self.sums is not None and set(group_columns) <= set(self.sums.columns)


def merge_partial_aggregates(
    partials: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates of disjoint sets of lines into one row per group."""
    aggregates = [
        F.sum("line_count").alias("line_count"),
        sum_amounts("total").alias("total"),
    ]
    if "squares" in partials.columns:
        aggregates.append(
            (F.sum("squares") + _between_group_sum_of_squares()).alias("squares")
        )
    return partials.groupBy(*group_columns).agg(*aggregates)


def aggregate_by_filer(ledger: DataFrame) -> DataFrame:
    """Return the ``line_count`` of all lines and the ``total`` of valid amounts for each normalized key."""
    lines = normalize_key(with_cents(ledger))
    return lines.groupBy("reg_id").agg(
        F.count("*").alias("line_count"), sum_cents("cents").alias("total")
    )


def aggregate_positive_by_filer(
    ledger: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize the ``line_count`` and ``total`` of positive amounts by non-blank key and ``group_columns``."""
    positive_cents = positive_or_null("cents")
    grouped = normalize_key(with_cents(ledger)).groupBy("reg_id", *group_columns)
    totals = materialize(
        grouped.agg(
            F.count(positive_cents).alias("line_count"),
            sum_cents(positive_cents).alias("total"),
        )
    )
    return totals.where((F.col("line_count") > 0) & ~is_blank("reg_id"))


def _with_join_key(df: DataFrame) -> DataFrame:
    """Normalize the join key and replace null with a space, a sentinel that matches no normalized key.

    For a nullable key, Spark pushes a null filter down to the scan, which would needlessly strip every line's key.
    """
    return normalize_key(df).fillna({"reg_id": " "})


def _partial_aggregate_exprs(positive: bool, spread: bool) -> list[Column]:
    cents = positive_or_null("cents") if positive else F.col("cents")
    aggregates = [F.count(cents).alias("line_count"), sum_cents(cents).alias("total")]
    if spread:
        aggregates.append((F.var_pop(cents) * F.count(cents) / 100**2).alias("squares"))
    return aggregates


def _between_group_sum_of_squares() -> Column:
    """Sum ``n * (m - M)^2`` over partial aggregates with count n and mean m, where M is their grand mean.

    This equals ``C(m, n * m) - M * C(m, n)``, where C is the co-moment that ``regr_sxy`` accumulates. It takes
    one pass, like a naive sum of squares, but is numerically stable when amounts are large and close together.
    """
    mean = (F.col("total") / F.col("line_count")).cast("double")
    grand_mean = mean_from_total(F.sum("total"), F.sum("line_count"))
    sum_of_squares = F.regr_sxy(mean, "total") - grand_mean * F.regr_sxy(
        mean, "line_count"
    )
    return F.greatest(sum_of_squares, F.lit(0.0))
