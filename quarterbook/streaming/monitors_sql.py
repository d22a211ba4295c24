"""DuckDB reference queries for the streaming aggregate tables after all input has been processed."""

from quarterbook.plans.common_sql import (
    IS_EXPENSE,
    IS_REPORTABLE,
    STATISTICS,
    WITH_JOINED,
    amount,
    total,
)

STREAM_COMPANY_STATISTICS = f"""
{WITH_JOINED}
SELECT {STATISTICS}, count(*) AS line_count FROM joined WHERE {IS_REPORTABLE} GROUP BY legal_name, state_code
"""

STREAM_DAILY_INTAKE_QUALITY = f"""
WITH lines AS (
    SELECT received_at::DATE AS received_on, {IS_EXPENSE} AS is_expense, {amount('closing_raw')} AS amount
    FROM filing_lines
)
SELECT received_on, count(*) AS line_count, count(*) FILTER (is_expense) AS expense_lines,
       count(*) FILTER (is_expense AND amount IS NULL) AS amount_invalid,
       count(*) FILTER (is_expense AND amount <= 0) AS amount_nonpositive,
       {total('amount', 'is_expense AND amount > 0')} AS positive_total
FROM lines
GROUP BY received_on
"""
