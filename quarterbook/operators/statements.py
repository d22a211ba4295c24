"""Reconcile subtotals, detect restatements and compute expense ratios for filed statements.

A statement is the lines of one normalized key in one delivery. Resent lines are deduplicated, and account codes
are compared exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.columns import COMPANY_KEY_COLUMNS, PERIOD_COLUMNS
from quarterbook.distributed.joins import lookup_join
from quarterbook.distributed.numbering import (
    SMALL_GROUP_ROWS,
    first_row_per_group,
    with_row_number,
)
from quarterbook.distributed.workspace import materialize
from quarterbook.functions import ColumnOrName
from quarterbook.functions.amounts import (
    TOTAL_TYPE,
    total_or_zero,
    parse_amount,
    sum_amounts,
)
from quarterbook.functions.paths import period_columns
from quarterbook.operators.enrichment import build_company_lookup
from quarterbook.operators.ledger import is_expense
from quarterbook.operators.registry import normalize_key

# Leading digit of income and expense account codes.
INCOME_CODE, EXPENSE_CODE = "3", "4"

# Maximum code length for the sort-based parent lookup, which needs one column per code length.
LONGEST_SORTED_CODE = 32

# Target number of lines each task sorts and aggregates, so task memory does not grow with the table.
SORTED_LINES_PER_TASK = 100_000

_STATEMENT = ["delivery_id", "reg_id"]
_ACCOUNT = [*_STATEMENT, "account_code"]
_DELIVERY = ["file_path", "delivery_id"]


def check_subtotals(filing_lines: DataFrame) -> DataFrame:
    """Reconcile each parent account's ``balance`` with the total of its direct children and add a ``status``.

    An account's parent is the longest code in the statement that is a proper prefix of its own. Any non-numeric
    amount makes the balance null and dependent checks ``unreadable``; other checks are ``ok`` or ``mismatch``.

    Small statements are shuffled once and checked in account code order. Statements with very many lines
    or very long codes are distributed across tasks using joins instead.
    """
    valid_lines = filing_lines.dropna(subset=["reg_id", "account_code"])
    size_metrics = F.count("*").alias("lines"), F.max(F.length("account_code")).alias(
        "longest_code"
    )
    sizes = materialize(
        normalize_key(valid_lines).groupBy(_STATEMENT).agg(*size_metrics)
    )
    is_small = (F.col("lines") <= SMALL_GROUP_ROWS) & (
        F.col("longest_code") <= LONGEST_SORTED_CODE
    )

    small = lookup_join(
        _deduplicate_lines(valid_lines), sizes.where(~is_small), _STATEMENT, "left_anti"
    )
    oversized = lookup_join(
        _deduplicate_lines(valid_lines), sizes.where(~is_small), _STATEMENT, "left_semi"
    )
    subtotals = _compute_subtotals_by_sort(small, sizes.where(is_small)).unionByName(
        _compute_subtotals_by_join(oversized)
    )
    totals_match = F.col("balance") == F.col("child_total")
    return subtotals.withColumn(
        "status",
        F.when(totals_match, "ok")
        .when(~totals_match, "mismatch")
        .otherwise("unreadable"),
    )


def compute_expense_ratios(filing_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``income``, ``expenses`` and their ``ratio`` per company and period, using each path's latest delivery.

    Subtotals are excluded to avoid double counting. The ratio is null unless income is positive.
    """
    latest = first_row_per_group(
        _deliveries(filing_lines),
        ["file_path"],
        [F.desc("received_at"), F.desc("delivery_id")],
    )
    lines = lookup_join(
        filing_lines.dropna(subset=["reg_id", "account_code"]),
        latest.select(_DELIVERY),
        _DELIVERY,
    )
    accounts = _deduplicate_lines(lines, "file_path").groupBy("file_path", *_ACCOUNT)
    accounts = materialize(accounts.agg(F.sum("amount").alias("amount")))
    category = F.left("account_code", F.lit(1))
    categories = {"income": INCOME_CODE, "expenses": EXPENSE_CODE}
    filer_totals = (
        accounts.where(category.isin(*categories.values()))
        .join(
            accounts.select(*_STATEMENT, _explode_code_prefixes()).distinct(),
            _ACCOUNT,
            "left_anti",
        )
        .withColumns(period_columns("file_path"))
        .groupBy("reg_id", *PERIOD_COLUMNS)
        .agg(
            *(
                sum_amounts(F.when(category == code, F.col("amount"))).alias(name)
                for name, code in categories.items()
            )
        )
    )
    enriched = lookup_join(
        filer_totals,
        build_company_lookup(registry, COMPANY_KEY_COLUMNS),
        "reg_id",
        "left",
        even_rows=True,
    )
    totals = enriched.groupBy(*COMPANY_KEY_COLUMNS, *PERIOD_COLUMNS).agg(
        *(sum_amounts(name).alias(name) for name in categories)
    )
    return totals.withColumn(
        "ratio",
        F.when(F.col("income") > 0, F.col("expenses").cast("double") / F.col("income")),
    )


def find_restated_accounts(filing_lines: DataFrame) -> DataFrame:
    """Return the expense accounts ``added``, ``removed`` or ``changed`` between consecutive deliveries of a path."""
    versions = with_row_number(
        _deliveries(filing_lines),
        ["received_at", "delivery_id"],
        "place",
        ["file_path"],
    )
    previous = versions.selectExpr(
        "file_path", "place + 1 as place", "delivery_id as previous_delivery_id"
    )
    pair_columns = ["file_path", "later_id", "previous_delivery_id"]
    pairs = versions.withColumnRenamed("delivery_id", "later_id").join(
        previous, ["file_path", "place"]
    )
    pair_lookup = materialize(
        pairs.select(
            *pair_columns, F.explode(F.array(*pair_columns[1:])).alias("delivery_id")
        )
    )
    # Most paths are delivered only once, so this join filters out their lines early.
    paired_lines = lookup_join(filing_lines.where(is_expense()), pair_lookup, _DELIVERY)

    def sum_for_delivery(id_column):
        return F.sum(
            F.when(F.col("delivery_id") == F.col(id_column), total_or_zero("amount"))
        ).cast(TOTAL_TYPE)

    before = F.col("total_before")
    after = F.col("total_after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        _deduplicate_lines(paired_lines, *pair_columns)
        .groupBy(*pair_columns, "reg_id", "account_code")
        .agg(
            sum_for_delivery("previous_delivery_id").alias("total_before"),
            sum_for_delivery("later_id").alias("total_after"),
        )
        .where(~before.eqNullSafe(after))
        .select(
            *pair_columns,
            "reg_id",
            "account_code",
            change_kind.alias("change_kind"),
            before,
            after,
        )
        .withColumn(
            "difference",
            (total_or_zero(after) - total_or_zero(before)).cast(TOTAL_TYPE),
        )
        .withColumnRenamed("later_id", "delivery_id")
    )


def _compute_subtotals_by_sort(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute each parent's ``balance``, ``child_count`` and ``child_total`` with one shuffle by statement.

    When sorted by code, an account is immediately followed by its descendants, so only the most recent code of each
    length can be an ancestor of a line. The statement ``sizes`` determine those lengths and the partition count.
    """
    [(line_count, max_code_length)] = sizes.agg(
        F.sum("lines"), F.max("longest_code")
    ).collect()
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        (line_count or 0) // SORTED_LINES_PER_TASK + 1,
    )
    code = F.col("account_code")
    statement_window = Window.partitionBy(*_STATEMENT).orderBy(code)
    running_window = statement_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def find_ancestor(length):
        last_code = F.last(
            F.when(F.length(code) == length, code), ignorenulls=True
        ).over(running_window)
        return F.when(
            (F.length(code) > length) & code.startswith(last_code),
            F.left(code, F.lit(length)),
        )

    accounts = (
        lines.repartition(num_partitions, *_STATEMENT)
        .withColumn(
            "parent",
            F.coalesce(*map(find_ancestor, reversed(range(max_code_length or 1)))),
        )
        .groupBy(_ACCOUNT)
        .agg(
            _total_if_complete("amount").alias("balance"),
            F.max("parent").alias("parent"),
        )
        .withColumn(
            "subtotal",
            F.when(F.lead(code).over(statement_window).startswith(code), code),
        )
    )
    # Emit each balance under its parent's code and, if it is a subtotal, under its own code too.
    stacked_codes = F.stack(
        F.lit(2), "parent", F.lit(True), "subtotal", F.lit(False)
    ).alias("account_code", "is_child")
    entries = accounts.select(*_STATEMENT, "balance", stacked_codes).dropna(
        subset="account_code"
    )
    is_child = F.col("is_child")
    balance = F.col("balance")
    return entries.groupBy(_ACCOUNT).agg(
        F.max(F.when(~is_child, balance)).alias("balance"),
        F.count_if(is_child).alias("child_count"),
        _total_if_complete(F.when(is_child, balance).otherwise(0)).alias("child_total"),
    )


def _compute_subtotals_by_join(lines: DataFrame) -> DataFrame:
    """Compute the same rows as ``_compute_subtotals_by_sort`` for any statement size by joining on code prefixes."""
    accounts = materialize(
        lines.groupBy(_ACCOUNT).agg(_total_if_complete("amount").alias("balance"))
    )
    candidates = accounts.select(
        *_STATEMENT,
        F.col("account_code").alias("child"),
        "balance",
        _explode_code_prefixes(),
    )
    child_totals = (
        lookup_join(candidates, accounts.select(_ACCOUNT), _ACCOUNT)
        .groupBy(*_STATEMENT, "child", "balance")
        .agg(F.max(F.length("account_code")).alias("parent_length"))
        .groupBy(*_STATEMENT, F.left("child", "parent_length").alias("account_code"))
        .agg(
            F.count("*").alias("child_count"),
            _total_if_complete("balance").alias("child_total"),
        )
    )
    return accounts.join(child_totals, _ACCOUNT)


def _deduplicate_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Return distinct lines with their account key, line number, parsed ``amount`` and the ``keep`` columns."""
    amount = parse_amount("closing_raw").alias("amount")
    return normalize_key(lines).select(*_ACCOUNT, "line_no", amount, *keep).distinct()


def _deliveries(filing_lines: DataFrame) -> DataFrame:
    return materialize(
        filing_lines.groupBy(_DELIVERY).agg(F.max("received_at").alias("received_at"))
    )


def _explode_code_prefixes() -> Column:
    """Explode ``account_code`` into one row per proper prefix, including the empty string."""
    placeholders = F.array_repeat(F.lit(0), F.length("account_code"))
    return F.explode(
        F.transform(placeholders, lambda _, length: F.left("account_code", length))
    ).alias("account_code")


def _total_if_complete(amount: ColumnOrName) -> Column:
    return F.when(F.count(amount) == F.count("*"), F.sum(amount)).cast(TOTAL_TYPE)
