"""DuckDB reference query for heavy hitters. Other estimates have no fixed result and are tested by error bounds."""

from quarterbook.plans.common_sql import LINES

APPROX_HEAVY_FILERS = f"""
WITH {LINES}
SELECT reg_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS all_lines
FROM lines
WHERE reg_id <> ''
GROUP BY reg_id
QUALIFY estimated_lines * 1000 >= all_lines
"""
