"""Batch DuckDB reference queries that define each streaming job's expected final output in tests."""

from forumlake.analytics.expected_sql import switches
from forumlake.operators.expected_sql import build_load_sql, named_log, is_well_formed
from forumlake.plans.expected_sql import (
    feed_ctes,
    zero_ids_sql,
    empty_names_sql,
    report,
)

STREAM_DAILY_REPORT = f"WITH {named_log} {report('named_log')}"

STREAM_LOAD_REQUESTS = f"""
SELECT seq, id, user_id, action, status, entity, entity_id, time FROM ({build_load_sql("requests", empty_names_sql, zero_ids_sql)})"""

STREAM_FEED_UPSERT = f"WITH {feed_ctes} SELECT * FROM winners"

STREAM_FIRST_VISITS = f"""
SELECT ip, min(seq) AS first_seq, arg_min(time, seq) AS first_time, arg_min(action, seq) AS asked_action,
       max(seq) AS last_seq
FROM requests WHERE {is_well_formed} GROUP BY ip"""

STREAM_LOGIN_STATE = f"""
WITH {switches}
SELECT user_id, action <> 'logout' AS logged_in, id AS switch_id, time AS switch_time,
       count(*) OVER (PARTITION BY user_id) AS switches
FROM switches QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time DESC, id DESC) = 1"""

STREAM_VISITOR_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(time) OVER (PARTITION BY ip ORDER BY time), time) > 1800, true) AS opens
    FROM (SELECT DISTINCT * FROM requests)
)
SELECT ip, min(time) AS start_time, max(time) AS end_time, count(*) AS requests, count(user_name) AS named_requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY time) AS visit FROM marked) GROUP BY ip, visit"""

STREAM_ERROR_RATE_ALERTS = f"""
WITH {named_log}
SELECT time_bucket(INTERVAL 15 MINUTE, time) - range * INTERVAL 15 MINUTE AS span_start, count(*) AS log_rows,
       count(*) FILTER (status = 'error') AS errors, errors / log_rows AS error_rate
FROM named_log, range(4) GROUP BY span_start HAVING errors >= 5 AND errors * 4 >= log_rows"""

STREAM_EARLY_REPLIES = """
SELECT m.id AS message_id, topic_id, t.user_id AS owner_id, m.user_id AS author_id,
       date_diff('second', t.created_time, m.created_time) AS seconds_after
FROM messages m JOIN topics t ON t.id = topic_id
WHERE m.user_id IS DISTINCT FROM t.user_id AND seconds_after BETWEEN 0 AND 86400"""

STREAM_LATE_DELIVERIES = """
SELECT time::DATE AS day, count(*) FILTER (original AND NOT overdue) AS on_time,
       count(*) FILTER (original AND overdue) AS late, count(*) FILTER (NOT original) AS repeats
FROM (SELECT time, delivery_no = min(delivery_no) OVER (PARTITION BY log_id) AS original,
             received_time >= time::DATE + INTERVAL 26 HOUR AS overdue
      FROM log_feed WHERE log_id IS NOT NULL AND time IS NOT NULL)
GROUP BY ALL"""
