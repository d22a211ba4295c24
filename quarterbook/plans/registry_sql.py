"""DuckDB reference query for registry validation. Jobs that parse raw files are tested against ``csv``."""

from quarterbook.plans.common_sql import REGISTRATIONS, blank

VALIDATE_REGISTRY = f"""
WITH {REGISTRATIONS}
SELECT reg_id, tax_id, legal_name, modality, state_code, tax_id_digits,
       copies > 1 AS flag_duplicate_key,
       coalesce(length(tax_id_digits) <> 14, true) AS flag_tax_id_invalid,
       {blank('legal_name')} AS flag_name_blank
FROM registrations
"""
