"""DuckDB reference SQL used to test the queries in this package that have an exact expected result."""

from forumlake.analytics.expected_sql import timeline
from forumlake.operators.expected_sql import named_log

UNUSUAL_ACTION_SEQUENCES = f"""
WITH {named_log},
moves AS (
    SELECT user_id, time, lag(action) OVER timeline AS a, action AS b
    FROM named_log WHERE user_id IS NOT NULL AND action IS NOT NULL WINDOW {timeline} QUALIFY a IS NOT NULL
),
chances AS (
    SELECT *, (count(*) FILTER (time < '2025-02-01') OVER (PARTITION BY a, b) + 1)
              / (count(*) FILTER (time < '2025-02-01') OVER (PARTITION BY a) + (SELECT count(*) FROM action_type)) AS p
    FROM moves
)
SELECT user_id, count(*) AS steps, avg(-ln(p)) AS surprise FROM chances WHERE time >= '2025-02-01' GROUP BY user_id"""
