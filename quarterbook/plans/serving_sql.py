"""DuckDB SQL reference queries for the serving jobs."""

from quarterbook.plans.common_sql import WITH_JOINED

_ENTRY_ORDER = "tax_id NULLS FIRST, legal_name NULLS FIRST, state_code NULLS FIRST"

_WITH_DIRECTORY = f"{WITH_JOINED}, directory AS (SELECT DISTINCT tax_id, legal_name, state_code FROM joined)"

PAGINATE_COMPANY_DIRECTORY = f"""
{_WITH_DIRECTORY}
SELECT row_number() OVER (ORDER BY {_ENTRY_ORDER}) AS entry_no, (entry_no - 1) // 10 + 1 AS page_no,
       tax_id, legal_name, state_code, count(*) OVER () AS total
FROM directory
"""

SEARCH_COMPANIES_LITERAL = f"""
{_WITH_DIRECTORY},
terms AS (SELECT DISTINCT lower(search_text) AS term FROM search_requests WHERE search_text <> '')
SELECT term, tax_id, legal_name, state_code
FROM terms JOIN directory ON contains(lower(legal_name), term) OR contains(tax_id, term)
"""

# DuckDB and Java use different regex dialects; they agree except on constructs such as lookarounds.
SERVE_COMPANY_SEARCH_PAGES = f"""
{_WITH_DIRECTORY},
requests AS MATERIALIZED (
    SELECT search_id, coalesce(lower(search_text), '') AS term, coalesce(page_no, 1) AS page,
           coalesce(page_size, 10) AS size,
           page >= 1 AND size BETWEEN 1 AND 100 AND try(regexp_matches('', term)) IS NOT NULL AS is_valid,
           CASE WHEN is_valid THEN term END AS pattern
    FROM search_requests
),
matches AS (
    SELECT search_id, directory AS entry,
           row_number() OVER (PARTITION BY search_id ORDER BY {_ENTRY_ORDER}) AS place,
           (place - 1) // size + 1 = page AS is_shown
    FROM requests JOIN directory
      ON pattern = '' OR regexp_matches(lower(legal_name), pattern) OR regexp_matches(tax_id, pattern)
),
answers AS (
    SELECT search_id, count(*) AS total, list(entry ORDER BY place) FILTER (is_shown) AS entries
    FROM matches GROUP BY search_id
)
SELECT search_id, CASE WHEN is_valid THEN 'ok' ELSE 'rejected' END AS status, page AS page_no, size AS page_size,
       CASE WHEN is_valid THEN coalesce(total, 0) END AS total,
       CASE WHEN is_valid THEN coalesce(entries, []) END AS entries
FROM requests LEFT JOIN answers USING (search_id)
"""

ANSWERED_REQUESTS = f"""
{WITH_JOINED},
profiles AS (
    SELECT tax_id, legal_name, modality, state_code, count(*) OVER (PARTITION BY tax_id) AS line_count
    FROM joined
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tax_id
        ORDER BY fiscal_year NULLS FIRST, period_label NULLS FIRST, legal_name NULLS FIRST,
                 modality NULLS FIRST, state_code NULLS FIRST)
)
SELECT DISTINCT request_id, tax_id, line_count IS NOT NULL AS found, legal_name, modality, state_code,
       coalesce(line_count, 0) AS history_lines
FROM company_requests LEFT JOIN profiles USING (tax_id)
"""

SERVE_COMPANY_PROFILES = f"SELECT * EXCLUDE (history_lines) FROM ({ANSWERED_REQUESTS})"

SERVE_EXPENSE_HISTORIES = f"""
{WITH_JOINED}
SELECT tax_id,
       row_number() OVER (
           PARTITION BY tax_id ORDER BY fiscal_year NULLS LAST, period_label NULLS LAST, amount NULLS FIRST
       ) AS entry_no,
       fiscal_year, period_label, amount
FROM joined
WHERE tax_id IN (SELECT tax_id FROM company_requests)
"""
