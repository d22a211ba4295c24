"""DuckDB SQL reference queries for the financial statement jobs."""

from quarterbook.plans.common_sql import (
    IS_EXPENSE,
    REGISTRATIONS,
    amount,
    fiscal_year,
    period_label,
    stripped,
    total,
)

_WITH_LINES = f"""
WITH lines AS (
    SELECT DISTINCT * REPLACE ({stripped('reg_id')} AS reg_id), {amount('closing_raw')} AS amount FROM filing_lines
),
deliveries AS (
    SELECT file_path, delivery_id, lag(delivery_id) OVER path AS previous_id, lead(delivery_id) OVER path AS next_id
    FROM (SELECT file_path, delivery_id, max(received_at) AS received_at FROM filing_lines GROUP BY ALL)
    WINDOW path AS (PARTITION BY file_path ORDER BY received_at, delivery_id)
)"""

CHECK_STATEMENT_SUMS = f"""
{_WITH_LINES},
accounts AS (
    SELECT delivery_id, reg_id, account_code, if(count(amount) = count(*), sum(amount), NULL)::DECIMAL(28, 2) AS balance
    FROM lines GROUP BY delivery_id, reg_id, account_code
),
children AS (
    SELECT parent.*, child.balance AS own
    FROM accounts child JOIN accounts parent USING (delivery_id, reg_id)
    WHERE starts_with(child.account_code, parent.account_code) AND child.account_code <> parent.account_code
    QUALIFY 1 = row_number() OVER (
        PARTITION BY delivery_id, reg_id, child.account_code ORDER BY length(parent.account_code) DESC)
)
SELECT delivery_id, reg_id, account_code, balance, count(*) AS child_count,
       if(count(own) = count(*), sum(own), NULL)::DECIMAL(28, 2) AS child_total,
       CASE balance = child_total WHEN true THEN 'ok' WHEN false THEN 'mismatch' ELSE 'unreadable' END AS status
FROM children GROUP BY delivery_id, reg_id, account_code, balance
"""

EXPENSE_TO_INCOME_RATIO = f"""
{_WITH_LINES}, {REGISTRATIONS},
current_lines AS (SELECT * FROM lines JOIN deliveries USING (file_path, delivery_id) WHERE next_id IS NULL),
leaves AS (
    SELECT * FROM current_lines line
    WHERE reg_id IS NOT NULL AND account_code[1] IN ('3', '4') AND NOT EXISTS (
        SELECT 1 FROM current_lines below
        WHERE below.delivery_id = line.delivery_id AND below.reg_id = line.reg_id
          AND starts_with(below.account_code, line.account_code) AND below.account_code <> line.account_code)
)
SELECT legal_name, state_code, {fiscal_year('file_path')} AS fiscal_year, {period_label('file_path')} AS period_label,
       {total('amount', "account_code[1] = '3'")} AS income, {total('amount', "account_code[1] = '4'")} AS expenses,
       CASE WHEN income > 0 THEN expenses::DOUBLE / income::DOUBLE END AS ratio
FROM leaves LEFT JOIN registrations USING (reg_id)
GROUP BY 1, 2, 3, 4
"""

RESTATEMENT_CHANGES = f"""
{_WITH_LINES},
accounts AS (
    SELECT file_path, delivery_id, reg_id, account_code, {total('amount')} AS total
    FROM lines WHERE {IS_EXPENSE} GROUP BY ALL
),
compared AS (
    SELECT pair.file_path, pair.delivery_id, previous_id AS previous_delivery_id, reg_id, account_code,
           max(total) FILTER (accounts.delivery_id = previous_id) AS total_before,
           max(total) FILTER (accounts.delivery_id = pair.delivery_id) AS total_after
    FROM deliveries pair JOIN accounts USING (file_path) WHERE previous_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (total_before, total_after),
       CASE WHEN total_before IS NULL THEN 'added' WHEN total_after IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       total_before, total_after, (coalesce(total_after, 0) - coalesce(total_before, 0))::DECIMAL(28, 2) AS difference
FROM compared WHERE total_before IS DISTINCT FROM total_after
"""
