"""DuckDB SQL for the expected output of the append-only streaming jobs after all input is processed."""

from quarterbook.columns import FLAGS
from quarterbook.plans.common_sql import EXPENSE_LINES, JOINED, REGISTRATIONS
from quarterbook.plans.serving_sql import ANSWERED_REQUESTS

STREAM_DROP_REDELIVERED_LINES = """
SELECT DISTINCT delivery_id, line_no, file_path, reg_id, account_code, description, opening_raw, closing_raw
FROM filing_lines
"""

STREAM_VALIDATE_FILING_LINES = f"""
WITH {REGISTRATIONS}, {EXPENSE_LINES}, {JOINED}
SELECT delivery_id, line_no, reg_id, amount, tax_id, legal_name, state_code, {', '.join(FLAGS)} FROM joined
"""

STREAM_COMPANY_LOOKUPS = ANSWERED_REQUESTS
