"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries deliberately use row-level joins and full window ranking, so that they verify the jobs'
optimizations independently. Each input table is exposed as a view of the same name.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_DECIMAL_POINT_PATTERN = (
    r"[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*"
)


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only whitespace."""
    return f"coalesce({stripped(expr)} = '', true)"


def amount(expr: str) -> str:
    """Return SQL that parses an amount in decimal-point notation, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_POINT_PATTERN}') THEN try_cast({expr} AS DECIMAL(18, 2)) END"


def total(expr: str, condition: str = "true") -> str:
    """Return SQL that sums ``expr`` over the rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::DECIMAL(28, 2)"


def fiscal_year(path: str) -> str:
    """Return SQL that extracts the last four-digit path segment as the fiscal year."""
    return f"[part FOR part IN string_split({path}, '/') IF regexp_full_match(part, '[0-9]{{4}}')][-1]::INTEGER"


def period_label(path: str) -> str:
    """Return SQL that extracts the stem of the last path segment containing ``T`` and ending in ``.csv``."""
    segments = f"[part FOR part IN string_split({path}, '/') IF contains(part, 'T') AND suffix(part, '.csv')]"
    return f"replace({segments}[-1], '.csv', '')"


IS_EXPENSE = (
    "coalesce(regexp_matches(lower(description), 'despesa|sinistro|evento'), false)"
)

IS_REPORTABLE = (
    f"amount > 0 AND NOT {blank('legal_name')} AND NOT {blank('state_code')}"
)

MEAN = "sum(amount)::DOUBLE / count(amount)"

STATISTICS = f"legal_name, state_code, {total('amount')} AS total, {MEAN} AS mean, stddev_samp(amount) AS stddev"

REGISTRATIONS = f"""
registrations AS (
    SELECT {stripped('reg_id')} AS reg_id, tax_id, legal_name, modality, state_code,
           regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id_digits,
           count(registry.reg_id) OVER (PARTITION BY {stripped('registry.reg_id')}) AS copies
    FROM registry
)"""

LINES = f"""
lines AS (
    SELECT {stripped('reg_id')} AS reg_id, amount_raw, fiscal_year, period_label, {amount('amount_raw')} AS amount
    FROM ledger_lines
)"""

EXPENSE_LINES = f"""
lines AS (
    SELECT delivery_id, line_no, {stripped('reg_id')} AS reg_id, {amount('closing_raw')} AS amount
    FROM filing_lines
    WHERE {IS_EXPENSE}
)"""

JOINED = f"""
joined AS (
    SELECT lines.*, tax_id, legal_name, modality, state_code, tax_id_digits,
           amount IS NULL AS flag_amount_invalid,
           coalesce(amount <= 0, false) AS flag_amount_nonpositive,
           tax_id IS NULL AS flag_unregistered,
           coalesce(copies > 1, false) AS flag_duplicate_key,
           coalesce(length(tax_id_digits) <> 14, true) AS flag_tax_id_invalid,
           {blank('legal_name')} AS flag_name_blank
    FROM lines LEFT JOIN registrations USING (reg_id)
)"""

WITH_JOINED = f"WITH {REGISTRATIONS}, {LINES}, {JOINED}"
