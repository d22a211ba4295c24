"""DuckDB SQL reference queries for the statistics jobs."""

from quarterbook.plans.common_sql import (
    IS_REPORTABLE,
    MEAN,
    STATISTICS,
    WITH_JOINED,
    total,
)

AGGREGATE_COMPANY_EXPENSES = f"""
{WITH_JOINED}
SELECT {STATISTICS} FROM joined WHERE {IS_REPORTABLE} GROUP BY legal_name, state_code
"""

LATEST_QUARTERS_STATISTICS = f"""
{WITH_JOINED},
quarters AS (
    SELECT DISTINCT fiscal_year, period_label
    FROM ledger_lines
    WHERE period_label IN ('1T' || fiscal_year, '2T' || fiscal_year, '3T' || fiscal_year, '4T' || fiscal_year)
),
latest AS (
    SELECT * FROM quarters
    WHERE fiscal_year = (SELECT max(fiscal_year) FROM quarters)
    ORDER BY period_label DESC LIMIT 3
)
SELECT {STATISTICS}
FROM joined JOIN latest USING (fiscal_year, period_label)
WHERE {IS_REPORTABLE}
GROUP BY legal_name, state_code
"""

SERVE_OVERALL_STATISTICS = f"""
{WITH_JOINED},
largest AS (
    SELECT tax_id, legal_name, {total('amount')} AS total
    FROM joined
    WHERE amount > 0 AND tax_id IS NOT NULL AND legal_name IS NOT NULL
    GROUP BY tax_id, legal_name
    ORDER BY total DESC, tax_id, legal_name LIMIT 5
)
SELECT {total('amount')} AS total, {MEAN} AS mean,
       (SELECT coalesce(list(largest ORDER BY total DESC, tax_id, legal_name), []) FROM largest) AS top_companies
FROM joined
WHERE amount > 0
"""

TOP_COMPANIES_PER_STATE = f"""
{WITH_JOINED}
SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY sum(amount) DESC, tax_id, legal_name)::INTEGER AS rank,
       tax_id, legal_name, {total('amount')} AS total
FROM joined
WHERE amount > 0 AND tax_id IS NOT NULL AND legal_name IS NOT NULL
GROUP BY state_code, tax_id, legal_name
QUALIFY rank <= 5
"""

OUTLIER_EXPENSE_LINES = f"""
{WITH_JOINED},
companies AS (
    SELECT {STATISTICS} FROM joined WHERE {IS_REPORTABLE}
    GROUP BY legal_name, state_code
    HAVING min(amount) < max(amount)
)
SELECT legal_name, state_code, fiscal_year, period_label, amount, (amount::DOUBLE - mean) / stddev AS z_score
FROM joined JOIN companies USING (legal_name, state_code)
WHERE amount > 0 AND abs(z_score) > 3
"""
