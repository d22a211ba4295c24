"""DuckDB reference queries for the round-trip results of the export jobs."""

from quarterbook.plans.common_sql import LINES, WITH_JOINED, total
from quarterbook.plans.serving_sql import (
    SERVE_COMPANY_PROFILES,
    SERVE_COMPANY_SEARCH_PAGES,
)
from quarterbook.plans.statistics_sql import SERVE_OVERALL_STATISTICS

STAGE_CSV_ROUND_TRIP = f"""
{WITH_JOINED}
SELECT nullif(reg_id, '') AS reg_id, amount, fiscal_year, nullif(period_label, '') AS period_label,
       nullif(tax_id, '') AS tax_id, nullif(legal_name, '') AS legal_name, nullif(modality, '') AS modality,
       nullif(state_code, '') AS state_code, flag_unregistered
FROM joined
"""

EXPORT_COMPRESSED_LEDGER = f"""
WITH {LINES}
SELECT fiscal_year, nullif(period_label, '') AS period_label, count(*) AS line_count,
       count(*) FILTER (amount <= 0) AS nonpositive_count, {total('amount')} AS total
FROM lines
GROUP BY ALL
"""

EXPORT_HISTORIES_JSON = f"""
{WITH_JOINED}
SELECT tax_id, count(*) AS entry_count, count(*) FILTER (amount IS NULL) AS null_amounts,
       count(DISTINCT row(fiscal_year, period_label)) AS period_count, {total('amount')} AS total
FROM joined
WHERE tax_id IS NOT NULL
GROUP BY tax_id
"""

EXPORT_ANSWERS_JSON = f"""
SELECT 'searches' AS kind, count(*) AS documents, coalesce(sum(len(entries)), 0)::BIGINT AS companies
FROM ({SERVE_COMPANY_SEARCH_PAGES})
UNION ALL SELECT 'profiles', count(*), count(*) FILTER (found) FROM ({SERVE_COMPANY_PROFILES})
UNION ALL SELECT 'statistics', 1, len(top_companies) FROM ({SERVE_OVERALL_STATISTICS})
"""
