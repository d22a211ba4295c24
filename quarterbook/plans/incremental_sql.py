"""DuckDB reference query for the ledger with all restatements applied."""

from quarterbook.plans.common_sql import IS_EXPENSE, amount

REPLACE_RESTATED_FILINGS = f"""
WITH current_lines AS (
    SELECT * FROM filing_lines
    QUALIFY delivery_id = first(delivery_id) OVER (
        PARTITION BY file_path ORDER BY received_at DESC, delivery_id DESC)
)
SELECT DISTINCT delivery_id, line_no, file_path, reg_id, {amount('closing_raw')} AS amount
FROM current_lines
WHERE {IS_EXPENSE}
"""
