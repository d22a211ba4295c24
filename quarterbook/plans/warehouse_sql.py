"""DuckDB SQL reference query for the control totals of a warehouse load."""

from quarterbook.columns import FLAGS
from quarterbook.plans.common_sql import IS_REPORTABLE, WITH_JOINED, total

LOAD_WAREHOUSE_TABLES = f"""
{WITH_JOINED},
aggregates AS (
    SELECT legal_name, try_cast(sum(amount) AS DECIMAL(18, 2)) AS total
    FROM joined WHERE {IS_REPORTABLE} GROUP BY legal_name, state_code
)
SELECT 'expenses' AS table_name, count(*) AS row_count, count(nullif(legal_name, '')) AS named_rows,
       {total('amount')} AS amount_total, count(*) FILTER ({' OR '.join(FLAGS)}) AS flagged_rows
FROM joined
UNION ALL SELECT 'registrations', count(*), count(nullif(legal_name, '')), NULL, NULL FROM registry
UNION ALL SELECT 'aggregates', count(*), count(legal_name), {total('total')}, NULL FROM aggregates
"""
