"""DuckDB SQL reference queries for the validation jobs."""

from quarterbook.plans.common_sql import WITH_JOINED, amount, blank

_DECIMAL_COMMA_PATTERN = (
    r"[\t-\r ]*[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+[\t-\r ]*"
)

VALIDATE_LEDGER_AMOUNTS = f"""
SELECT reg_id, amount_raw, fiscal_year, period_label, {amount('amount_raw')} AS amount,
       amount IS NULL AS flag_amount_invalid, coalesce(amount <= 0, false) AS flag_amount_nonpositive
FROM ledger_lines
"""

PARSE_DECIMAL_COMMA_AMOUNTS = f"""
WITH readings AS (
    SELECT *, {amount('amount_raw')} AS with_point,
           CASE WHEN regexp_full_match(amount_raw, '{_DECIMAL_COMMA_PATTERN}')
                THEN try_cast(replace(replace(amount_raw, '.', ''), ',', '.') AS DECIMAL(18, 2))
           END AS with_comma
    FROM ledger_lines
)
SELECT reg_id, amount_raw, fiscal_year, period_label,
       CASE WHEN with_point IS NOT NULL THEN 'point' WHEN with_comma IS NOT NULL THEN 'comma'
            ELSE 'invalid' END AS notation,
       coalesce(with_point, with_comma) AS amount
FROM readings
"""

VALIDATE_ENRICHED_LEDGER = f"""
{WITH_JOINED}
SELECT reg_id, amount_raw, fiscal_year, period_label, tax_id, legal_name, modality, state_code, amount,
       tax_id_digits, flag_amount_invalid, flag_amount_nonpositive, flag_unregistered, flag_duplicate_key,
       flag_tax_id_invalid, flag_name_blank
FROM joined
"""

QUARANTINE_UNREPORTABLE_LINES = f"""
{WITH_JOINED}
SELECT reg_id, amount_raw, fiscal_year, period_label, legal_name, state_code, amount,
       CASE WHEN amount IS NULL THEN 'amount_invalid' WHEN amount <= 0 THEN 'amount_nonpositive'
            WHEN flag_name_blank THEN 'name_blank' WHEN {blank('state_code')} THEN 'state_blank'
       END AS reason
FROM joined
WHERE reason IS NOT NULL
"""
