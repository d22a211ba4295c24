"""DuckDB reference queries for the consolidation jobs. Jobs that parse raw files are tested against ``csv``."""

from quarterbook.plans.common_sql import IS_EXPENSE, amount, fiscal_year, period_label

LIST_EXTRACTED_FILES = f"""
SELECT file_path, string_split(file_path, '/')[-1] AS file_name, octet_length(file_bytes) AS size_bytes,
       {fiscal_year('file_path')} AS fiscal_year, {period_label('file_path')} AS period_label
FROM filing_files
WHERE file_path LIKE '%extraido%/%'
"""

EXTRACT_EXPENSE_LINES = f"""
SELECT delivery_id, line_no, reg_id, {amount('closing_raw')} AS amount,
       {fiscal_year('file_path')} AS fiscal_year, {period_label('file_path')} AS period_label,
       coalesce(amount <= 0, false) AS flag_amount_nonpositive
FROM filing_lines
WHERE {IS_EXPENSE}
"""
