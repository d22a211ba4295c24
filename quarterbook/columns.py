"""Column groups shared by all jobs."""

PERIOD_COLUMNS = ("fiscal_year", "period_label")

# Reports identify a company by name and state, so registrations that share both count as one company.
COMPANY_KEY_COLUMNS = ("legal_name", "state_code")

# Registry columns used to enrich ledger lines.
COMPANY_DETAIL_COLUMNS = ("tax_id", "legal_name", "modality", "state_code")

# Company directory columns, in sort key order.
DIRECTORY_COLUMNS = ("tax_id", "legal_name", "state_code")

AMOUNT_FLAGS = ("flag_amount_invalid", "flag_amount_nonpositive")
COMPANY_FLAGS = (
    "flag_unregistered",
    "flag_duplicate_key",
    "flag_tax_id_invalid",
    "flag_name_blank",
)
FLAGS = AMOUNT_FLAGS + COMPANY_FLAGS
