"""DuckDB reference queries for the warehouse reports."""

from quarterbook.plans.common_sql import MEAN, WITH_JOINED, total


def _normalize_text(column: str) -> str:
    return f"rtrim(lower(strip_accents({column})), ' ')"


_REPORT_CTES = f"""
totals AS (
    SELECT legal_name, state_code, fiscal_year, period_label, {total('amount')} AS total, count(*) AS line_count
    FROM valid GROUP BY ALL
),
named_totals AS (
    SELECT *, fiscal_year || '_' || period_label AS period_key
    FROM totals
    WHERE legal_name IS NOT NULL AND state_code IS NOT NULL AND period_key IS NOT NULL
),
growth AS (
    SELECT legal_name, state_code,
           first(total ORDER BY fiscal_year, period_label) AS first_total,
           last(total ORDER BY fiscal_year, period_label) AS last_total,
           CASE WHEN first_total > 0
                THEN ((last_total - first_total) * 100)::DOUBLE / (first_total * 100)::DOUBLE * 100
           END AS growth_pct
    FROM named_totals GROUP BY legal_name, state_code
),
top_growth AS (
    SELECT row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, legal_name, state_code)::INTEGER AS rank, *
    FROM growth QUALIFY rank <= 5
),
top_states AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, state_code NULLS FIRST)::INTEGER AS rank,
           state_code, {total('amount')} AS total
    FROM valid GROUP BY state_code QUALIFY rank <= 5
),
breakdown AS (
    SELECT state_code, legal_name, {total('amount')} AS total, {MEAN} AS mean,
           row_number() OVER (PARTITION BY state_code ORDER BY sum(amount) DESC, legal_name NULLS FIRST)::INTEGER
               AS rank
    FROM valid GROUP BY state_code, legal_name
),
means AS (
    SELECT fiscal_year, period_label, count(*) AS line_count, {MEAN} AS mean, sum(amount) AS period_total
    FROM valid GROUP BY fiscal_year, period_label
),
compared AS (
    SELECT legal_name, state_code, fiscal_year, period_label, total, mean AS period_mean,
           (total * means.line_count > period_total)::INTEGER AS above_mean
    FROM totals JOIN means USING (fiscal_year, period_label)
),
often_above AS (
    SELECT legal_name, state_code, sum(above_mean)::BIGINT AS periods_above
    FROM compared GROUP BY legal_name, state_code HAVING periods_above >= 2
)"""

_WITH_REPORTS = f"{WITH_JOINED}, valid AS (SELECT * FROM joined WHERE amount IS NOT NULL), {_REPORT_CTES}"

COMPANY_PERIOD_TOTALS = f"{_WITH_REPORTS} SELECT * FROM totals"

TOP_GROWTH_COMPANIES = f"{_WITH_REPORTS} SELECT * FROM top_growth"

TOP_STATES_BY_EXPENSE = f"{_WITH_REPORTS} SELECT * FROM top_states"

STATE_COMPANY_BREAKDOWN = f"{_WITH_REPORTS} SELECT * FROM breakdown"

PERIOD_LINE_MEANS = (
    f"{_WITH_REPORTS} SELECT fiscal_year, period_label, line_count, mean FROM means"
)

COMPARE_TO_PERIOD_MEAN = f"{_WITH_REPORTS} SELECT * FROM compared"

COMPANIES_OFTEN_ABOVE_MEAN = f"{_WITH_REPORTS} SELECT * FROM often_above"

COMPANY_FIRST_LAST_TOTALS = f"""
{_WITH_REPORTS}
SELECT legal_name, state_code, min(period_key) AS first_period, max(period_key) AS last_period,
       arg_min(total, period_key) AS first_total, arg_max(total, period_key) AS last_total
FROM named_totals
GROUP BY legal_name, state_code
"""

QUARTERLY_COMPANY_CHANGE = f"""
{_WITH_REPORTS}
SELECT legal_name, state_code, fiscal_year, period_label, total,
       lag(total) OVER (PARTITION BY legal_name, state_code ORDER BY fiscal_year, period_label) AS previous_total,
       CASE WHEN previous_total > 0
            THEN ((total - previous_total) * 100)::DOUBLE / (previous_total * 100)::DOUBLE * 100
       END AS growth_pct
FROM named_totals
"""

STATE_MEAN_PER_COMPANY = f"""
{_WITH_REPORTS},
states AS (SELECT state_code, {total('total')} AS total, count(*) AS company_count FROM breakdown GROUP BY ALL)
SELECT *, total::DOUBLE / company_count AS mean_per_company,
       total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS share
FROM states
"""

COMPANY_TOTALS_IGNORING_SPELLING = f"""
{WITH_JOINED}
SELECT {_normalize_text('state_code')} AS state_key, {_normalize_text('joined.legal_name')} AS name_key,
       min(legal_name) AS legal_name, count(DISTINCT joined.legal_name) AS spellings,
       {total('amount')} AS total, {MEAN} AS mean
FROM joined
WHERE amount IS NOT NULL
GROUP BY state_key, name_key
"""

REPORTS_IGNORING_SPELLING = f"""
{WITH_JOINED},
valid AS (
    SELECT * REPLACE (min(legal_name) OVER (PARTITION BY {_normalize_text('legal_name')}) AS legal_name,
                      min(state_code) OVER (PARTITION BY {_normalize_text('state_code')}) AS state_code)
    FROM joined WHERE amount IS NOT NULL
),
{_REPORT_CTES}
SELECT 'top_growth_companies' AS report, legal_name, state_code, growth_pct AS measure FROM top_growth
UNION ALL SELECT 'top_states_by_expense', NULL, state_code, total::DOUBLE FROM top_states
UNION ALL SELECT 'state_company_breakdown', legal_name, state_code, total::DOUBLE FROM breakdown
UNION ALL SELECT 'companies_often_above_mean', legal_name, state_code, periods_above::DOUBLE FROM often_above
"""
