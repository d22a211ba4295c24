"""DuckDB reference queries for the data quality and audit jobs."""

from quarterbook.plans.common_sql import (
    EXPENSE_LINES,
    IS_EXPENSE,
    IS_REPORTABLE,
    JOINED,
    LINES,
    REGISTRATIONS,
    WITH_JOINED,
    amount,
    stripped,
    total,
)

_FLAG_COUNTS = """
    count(*) AS line_count,
    count(*) FILTER (flag_amount_invalid) AS amount_invalid,
    count(*) FILTER (flag_amount_nonpositive) AS amount_nonpositive,
    count(*) FILTER (flag_unregistered) AS unregistered,
    count(*) FILTER (flag_duplicate_key) AS duplicate_key,
    count(*) FILTER (flag_tax_id_invalid) AS tax_id_invalid,
    count(*) FILTER (flag_name_blank) AS name_blank"""

_WITH_FILERS = f"""
WITH {REGISTRATIONS}, {LINES},
filers AS (SELECT reg_id, count(*) AS line_count, {total('amount')} AS total FROM lines GROUP BY reg_id)"""

QUALITY_SUMMARY = f"""
{WITH_JOINED}
SELECT {_FLAG_COUNTS}, tax_id_invalid / nullif(line_count, 0) AS tax_id_invalid_share FROM joined
"""

QUALITY_BY_PERIOD_AND_STATE = f"""
{WITH_JOINED}
SELECT fiscal_year, period_label, state_code, {_FLAG_COUNTS} FROM joined GROUP BY ALL
"""

STAGE_ROW_COUNTS = f"""
WITH {REGISTRATIONS}, {EXPENSE_LINES}, {JOINED},
reportable AS (SELECT legal_name, state_code FROM joined WHERE {IS_REPORTABLE})
SELECT 'files' AS stage, count(DISTINCT file_path) AS row_count FROM filing_lines
UNION ALL SELECT 'raw', count(*) FROM filing_lines
UNION ALL SELECT 'expenses', count(*) FROM lines
UNION ALL SELECT 'enriched', count(*) FROM joined
UNION ALL SELECT 'reportable', count(*) FROM reportable
UNION ALL SELECT 'companies', count(*) FROM (SELECT DISTINCT * FROM reportable)
"""

UNREGISTERED_FILERS = f"""
{_WITH_FILERS}
SELECT reg_id,
       CASE WHEN reg_id IS NULL THEN 'no_key'
            WHEN reg_id NOT IN (SELECT reg_id FROM registrations WHERE reg_id IS NOT NULL) THEN 'not_in_registry'
            WHEN reg_id IN (SELECT reg_id FROM registrations WHERE tax_id IS NULL) THEN 'no_tax_id'
       END AS cause,
       line_count, total
FROM filers
WHERE cause IS NOT NULL
"""

_KEY_AS_NUMBER = r"CASE WHEN regexp_full_match(reg_id, '[0-9]+(\.0+)?') THEN ltrim(split_part(reg_id, '.', 1), '0') END"

SUGGEST_KEY_REPAIRS = f"""
{_WITH_FILERS},
registered AS (SELECT DISTINCT reg_id AS repaired_id, {_KEY_AS_NUMBER} AS number FROM registrations)
SELECT reg_id, repaired_id, line_count, total
FROM filers JOIN registered ON number = {_KEY_AS_NUMBER}
QUALIFY count(*) OVER (PARTITION BY reg_id) = 1 AND reg_id <> repaired_id
"""

LIST_MISSED_QUARTERS = f"""
WITH {LINES},
filed AS (
    SELECT reg_id, make_date(period_label[3:]::INTEGER, 3 * period_label[1]::INTEGER, 1) AS day
    FROM lines WHERE reg_id <> '' AND regexp_full_match(period_label, '[1-4]T[0-9]{{4}}')
),
due AS (SELECT reg_id, unnest(generate_series(min(day), max(day), INTERVAL 3 MONTH)) AS day FROM filed GROUP BY reg_id),
missed AS (
    SELECT reg_id, day, printf('%dT%04d', quarter(day), year(day)) AS label,
           day - INTERVAL 3 MONTH * row_number() OVER (PARTITION BY reg_id ORDER BY day) AS run
    FROM due ANTI JOIN filed USING (reg_id, day)
)
SELECT reg_id, arg_min(label, day) AS first_missed, arg_max(label, day) AS last_missed,
       count(*)::INTEGER AS missed_quarters
FROM missed GROUP BY reg_id, run
"""

DUPLICATE_REGISTRATION_IMPACT = f"""
{_WITH_FILERS},
repeated AS (
    SELECT reg_id, count(*) AS registrations,
           count(DISTINCT row(tax_id, legal_name, modality, state_code)) AS versions
    FROM registrations WHERE copies > 1 GROUP BY reg_id
)
SELECT repeated.*, coalesce(line_count, 0) AS line_count, coalesce(total, 0)::DECIMAL(28, 2) AS total,
       coalesce(filers.total * (registrations - 1), 0)::DECIMAL(28, 2) AS excess_total
FROM repeated LEFT JOIN filers USING (reg_id)
"""

GROUP_RELATED_REGISTRATIONS = f"""
{_WITH_FILERS.replace('WITH', 'WITH RECURSIVE', 1)},
ties AS (
    SELECT DISTINCT one.reg_id, other.reg_id AS other_id
    FROM registrations AS one JOIN registrations AS other USING (tax_id_digits)
    WHERE length(tax_id_digits) = 14 AND tax_id_digits <> '00000000000000' AND other.reg_id IS NOT NULL
),
reach (reg_id, other_id) AS (
    SELECT reg_id, reg_id FROM registrations WHERE reg_id IS NOT NULL
    UNION
    SELECT reach.reg_id, ties.other_id FROM reach JOIN ties ON ties.reg_id = reach.other_id
),
members AS (SELECT reg_id, min(other_id) AS group_id FROM reach GROUP BY reg_id)
SELECT reg_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(total) OVER (PARTITION BY group_id), 0)::DECIMAL(28, 2) AS group_total
FROM members LEFT JOIN filers USING (reg_id)
"""

RECONCILE_REPORT_TOTALS = f"""
{WITH_JOINED}
SELECT state_code, {total('amount')} AS all_total, {total('amount', 'amount < 0')} AS negative_total,
       {total('amount', 'amount > 0')} AS positive_total, {total('amount', IS_REPORTABLE)} AS reportable_total,
       {total('amount', f'amount > 0 AND NOT ({IS_REPORTABLE})')} AS unattributed_total
FROM joined
WHERE amount IS NOT NULL
GROUP BY state_code
"""

KEYWORD_FILTER_AUDIT = f"""
WITH titles AS (
    SELECT lower({stripped('description')}) AS title, count(*) AS line_count,
           {total(amount('closing_raw'))} AS total
    FROM filing_lines GROUP BY title
)
SELECT title,
       [word FOR word IN ['despesa', 'despesas', 'sinistro', 'evento'] IF contains(title, word)] AS keywords,
       len(keywords) > 0 AS kept, line_count, total
FROM titles
"""

EXPENSES_WITHOUT_SUBTOTALS = f"""
WITH lines AS (
    SELECT DISTINCT delivery_id, line_no, {stripped('reg_id')} AS reg_id, account_code,
           {IS_EXPENSE} AS is_expense, {amount('opening_raw')} AS opening, {amount('closing_raw')} AS closing
    FROM filing_lines
    WHERE reg_id IS NOT NULL AND account_code IS NOT NULL
),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lines AS other
        WHERE other.delivery_id = own.delivery_id AND other.reg_id = own.reg_id
          AND other.account_code <> own.account_code AND starts_with(other.account_code, own.account_code)
    ) AS is_subtotal
    FROM lines AS own
    WHERE is_expense
)
SELECT delivery_id, reg_id, count(*) FILTER (is_subtotal) AS subtotal_lines, {total('closing')} AS gross_total,
       {total('closing', 'NOT is_subtotal')} AS detail_total,
       {total('closing::DECIMAL(28, 2) - opening', 'NOT is_subtotal')} AS detail_movement
FROM marked
GROUP BY delivery_id, reg_id
"""
