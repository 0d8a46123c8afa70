"""Independent DuckDB reference queries that give the expected results for this package's tests."""

from forumlake.operators.expected_sql import (
    normalize_name_sql,
    named_log,
    report_counts,
)

timeline = "timeline AS (PARTITION BY user_id ORDER BY time, id)"
switches = f"""{named_log},
switches AS (FROM successes WHERE action IN ('registration', 'login', 'logout') AND user_id IS NOT NULL)"""

WEEKLY_MONTHLY_REPORT = f"""
WITH {named_log}
SELECT grain, date_trunc(grain, time)::DATE AS period_start, count(DISTINCT day) AS active_days,
       count(DISTINCT user_id) AS active_users, {report_counts},
       coalesce(anonymous_messages / nullif(total_messages, 0) * 100, 0) AS anonymous_percentage
FROM named_log, (VALUES ('week'), ('month')) grains(grain) GROUP BY grain, period_start"""

CALENDAR_TOPIC_GROWTH = f"""
WITH {named_log},
counts AS (SELECT day, {report_counts} FROM named_log GROUP BY day),
days AS (
    SELECT d.day, coalesce(topics_created, 0) AS topics_created, coalesce(topics_deleted, 0) AS topics_deleted,
           (SELECT coalesce(sum(topics_created - topics_deleted), 0)::BIGINT FROM counts c WHERE c.day <= d.day)
               AS topics_at_close,
           (SELECT count(*) FROM topics WHERE created_time::DATE <= d.day) AS surviving_topics
    FROM (SELECT range::DATE AS day FROM range(DATE '2024-10-01', DATE '2025-02-01', INTERVAL 1 DAY)) d
    LEFT JOIN counts USING (day)
)
SELECT * EXCLUDE (net), if(topics_at_close > net, net / (topics_at_close - net) * 100, NULL) AS change_percent
FROM (SELECT *, topics_created - topics_deleted AS net FROM days)"""

ACTIVITY_CUBE = f"""
WITH {named_log}
SELECT coalesce(m, '(all)') AS month, coalesce(a, '(all)') AS action, coalesce(s, '(all)') AS status,
       count(*) AS log_rows, count(*) - count(user_id) AS anonymous_rows, count(DISTINCT user_id) AS users
FROM (SELECT strftime(time, '%Y-%m') AS m, coalesce(action, '(unknown)') AS a,
             coalesce(status, '(unknown)') AS s, user_id
      FROM named_log)
GROUP BY CUBE (m, a, s) HAVING log_rows > 0"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (SELECT DISTINCT time::DATE AS day, user_id FROM activity_log)
SELECT d.day, count(DISTINCT user_id) FILTER (v.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""

ERROR_SPIKES = f"""
WITH {named_log},
hours AS (
    SELECT action, date_trunc('hour', time) AS hour_start, count(*) AS errors,
           count(*) - count(user_id) AS anonymous_errors
    FROM named_log WHERE status = 'error' AND action IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(errors), 0) FROM hours b WHERE b.action = h.action AND b.hour_start < h.hour_start
                 AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR) AS earlier
    FROM hours h WHERE hour_start >= (SELECT date_trunc('hour', min(time)) FROM activity_log) + INTERVAL 168 HOUR
)
SELECT * EXCLUDE (earlier), earlier / 168 AS baseline FROM compared WHERE errors >= 3 AND errors * 168 > 5 * earlier"""

LONGEST_LOG_SILENCES = """
SELECT row_number() OVER (ORDER BY seconds DESC, last_before) AS position, *
FROM (SELECT lag(time) OVER (ORDER BY time) AS last_before, time AS first_after,
             date_diff('second', last_before, first_after) AS seconds
      FROM (SELECT DISTINCT time FROM activity_log))
WHERE seconds IS NOT NULL QUALIFY position <= 20"""

LATE_LOG_ROWS = """
SELECT time::DATE AS day, count(*) AS log_rows, count(*) FILTER (delay > 3600) AS late_hour,
       count(*) FILTER (delay > 86400) AS late_day, max(delay) AS max_delay_seconds
FROM (SELECT time, date_diff('second', time, max(time) OVER (ORDER BY id)) AS delay FROM activity_log) GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {named_log},
members AS (
    SELECT user_id, date_trunc('week', min(time))::DATE AS cohort_week FROM successes
    WHERE action = 'registration' AND user_id IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT *, unnest(range(((SELECT max(day) FROM named_log) - cohort_week) // 7 + 1)) AS week_no FROM members
),
seen AS (SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM activity_log)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(week) AS active_users,
       active_users / cohort_size AS retention
FROM weeks w LEFT JOIN seen s ON s.user_id = w.user_id AND s.week = cohort_week + 7 * week_no::INT
GROUP BY cohort_week, week_no"""

USER_SESSIONS = f"""
WITH {named_log},
marked AS (
    SELECT *, coalesce(date_diff('second', lag(time) OVER timeline, time) > 1800, true) AS opens
    FROM named_log WHERE user_id IS NOT NULL WINDOW {timeline}
)
SELECT user_id, session_no, min(time) AS start_time, max(time) AS end_time, count(*) AS log_rows,
       count(*) FILTER (status = 'success' AND action = 'write_message') AS messages,
       count(*) FILTER (status = 'error') AS errors
FROM (SELECT *, count(*) FILTER (opens) OVER timeline AS session_no FROM marked WINDOW {timeline}) GROUP BY ALL"""

USER_ACTIVITY_PROFILE = f"""
WITH {named_log}
SELECT u.id AS user_id, name, min(time) FILTER (status = 'success' AND action = 'registration') AS registered_time,
       max(time) AS last_seen, count(DISTINCT day) AS active_days, count(l.id) AS log_rows,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'success' AND action = 'write_message') AS messages_written,
       (SELECT count(*) FROM topics t WHERE t.user_id = u.id) AS topics_owned,
       (SELECT count(*) FROM messages m WHERE m.user_id = u.id) AS messages_kept
FROM forum_users u LEFT JOIN named_log l ON l.user_id = u.id GROUP BY u.id, name"""

REGISTRATION_FUNNEL = f"""
WITH {named_log},
steps AS (SELECT *, row_number() OVER timeline AS n FROM successes WHERE user_id IS NOT NULL WINDOW {timeline}),
entered AS (
    SELECT user_id, min(n) AS reached, min(time) AS since FROM steps WHERE action = 'registration' GROUP BY ALL
),
timely AS (SELECT steps.* FROM steps JOIN entered USING (user_id) WHERE time <= since + INTERVAL 168 HOUR),
viewed AS (
    SELECT user_id, min(n) AS reached FROM timely JOIN entered e USING (user_id)
    WHERE action = 'view_topic' AND n > e.reached GROUP BY ALL
),
wrote AS (
    SELECT user_id, min(n) AS reached FROM timely JOIN viewed v USING (user_id)
    WHERE action = 'write_message' AND n > v.reached GROUP BY ALL
),
started AS (
    SELECT DISTINCT user_id FROM timely JOIN wrote USING (user_id) WHERE action = 'create_topic' AND n > reached
)
SELECT date_trunc('week', since)::DATE AS week, count(*) AS registered, count(viewed.user_id) AS viewed,
       count(wrote.user_id) AS wrote, count(started.user_id) AS started_topic
FROM entered LEFT JOIN viewed USING (user_id) LEFT JOIN wrote USING (user_id) LEFT JOIN started USING (user_id)
GROUP BY week"""

DAILY_TOP_POSTERS = f"""
WITH {named_log},
counts AS (
    SELECT day, user_id, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM successes WHERE action = 'write_message' GROUP BY day, user_id
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY messages DESC, user_id) AS position,
       user_id, name, messages, share
FROM counts LEFT JOIN forum_users ON id = user_id WHERE user_id IS NOT NULL QUALIFY position <= 10"""

FREQUENT_ACTION_PATHS = f"""
WITH {named_log},
runs AS (
    SELECT user_id, lag(action, 2) OVER timeline AS first_action, lag(action) OVER timeline AS second_action,
           action AS third_action
    FROM named_log WHERE user_id IS NOT NULL AND action IS NOT NULL WINDOW {timeline}
    QUALIFY date_diff('second', lag(time) OVER timeline, time) <= 1800
        AND date_diff('second', lag(time, 2) OVER timeline, lag(time) OVER timeline) <= 1800
)
SELECT first_action, second_action, third_action, count(*) AS occurrences, count(DISTINCT user_id) AS users
FROM runs GROUP BY ALL HAVING users * 100 >= (SELECT count(DISTINCT user_id) FROM runs)"""

AUDIT_LOGIN_RULES = f"""
WITH {named_log},
states AS (
    SELECT *, count(*) FILTER (action = 'registration') OVER earlier AS registrations,
           last_value(CASE WHEN action IN ('registration', 'login') THEN 'in' WHEN action = 'logout' THEN 'out' END
                      IGNORE NULLS) OVER earlier AS state
    FROM successes WHERE user_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, user_id, time, action,
       CASE WHEN action = 'registration' AND registrations > 0 THEN 'registered_twice'
            WHEN action = 'login' AND state = 'in' THEN 'already_logged_in'
            WHEN action IN ('logout', 'create_topic', 'delete_topic') AND state = 'out' THEN 'not_logged_in'
            WHEN action IN ('login', 'logout', 'create_topic', 'delete_topic') AND state IS NULL THEN 'not_registered'
       END AS breach
FROM states WHERE breach IS NOT NULL"""

LOGIN_INTERVALS = f"""
WITH {switches}
SELECT id AS login_id, user_id, time AS login_time,
       min(time) FILTER (action = 'logout') OVER (PARTITION BY user_id ORDER BY time DESC, id DESC) AS logout_time,
       date_diff('second', login_time, logout_time) AS seconds
FROM switches WINDOW {timeline} QUALIFY action <> 'logout' AND lag(action, 1, 'logout') OVER timeline = 'logout'"""

PEAK_LOGGED_IN_USERS = f"""
WITH {switches}, intervals AS ({LOGIN_INTERVALS}),
moves AS (
    SELECT time, 0 AS step FROM switches UNION ALL SELECT login_time, 1 FROM intervals
    UNION ALL SELECT logout_time, -1 FROM intervals WHERE logout_time IS NOT NULL
)
SELECT time::DATE AS day, max(users) AS peak_users, first(time ORDER BY users DESC, time) AS peak_time,
       arg_max(users, time) AS closing_users
FROM (SELECT time, (sum(step) OVER (ORDER BY time))::BIGINT AS users FROM moves) GROUP BY ALL"""

TOPIC_SUMMARY = """
WITH latest AS (
    FROM messages WHERE created_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic_id ORDER BY created_time DESC, id DESC) = 1
)
SELECT t.id AS topic_id, title, name AS owner_name, count(m.id) AS messages,
       count(m.id) - count(m.user_id) AS anonymous_messages, count(DISTINCT m.user_id) AS authors,
       coalesce(sum(length(m.content)), 0)::BIGINT AS content_chars,
       l.id AS last_message_id, l.user_id AS last_user_id, l.created_time AS last_time
FROM topics t LEFT JOIN forum_users u ON u.id = t.user_id
LEFT JOIN messages m ON m.topic_id = t.id LEFT JOIN latest l ON l.topic_id = t.id
GROUP BY ALL"""

TOPIC_LIFETIMES = f"""
WITH {named_log},
lives AS (
    SELECT entity_id AS topic_id, first(user_id ORDER BY time, id) FILTER (action = 'create_topic') AS owner_id,
           min(time) FILTER (action = 'create_topic') AS created_time,
           min(time) FILTER (action = 'delete_topic') AS deleted_time
    FROM successes WHERE action IN ('create_topic', 'delete_topic') AND entity_id IS NOT NULL GROUP BY ALL
)
SELECT *, date_diff('second', created_time, deleted_time) AS lifetime_seconds,
       topic_id IN (SELECT id FROM topics) AS stored
FROM lives"""

FIRST_REPLY_TIMES = """
WITH waits AS (
    SELECT date_trunc('week', created_time)::DATE AS week,
           (SELECT date_diff('second', t.created_time, min(m.created_time)) FROM messages m
            WHERE m.topic_id = t.id AND m.created_time >= t.created_time
              AND m.user_id IS DISTINCT FROM t.user_id) AS wait
    FROM topics t WHERE created_time IS NOT NULL
)
SELECT week, count(*) AS topics, count(wait) AS answered,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(count(wait) * 9 + 9) // 10] AS p90_seconds, avg(wait) AS mean_seconds
FROM waits GROUP BY week"""

TRENDING_TOPICS = """
WITH daily AS (
    SELECT m.created_time::DATE AS day, topic_id, title, count(*) AS messages
    FROM messages m JOIN topics t ON t.id = topic_id WHERE day IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(b.messages), 0)::BIGINT FROM daily b
               WHERE b.topic_id = d.topic_id AND b.day BETWEEN d.day - 7 AND d.day - 1) AS previous_week
    FROM daily d
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, topic_id) AS position, * EXCLUDE (day)
FROM (SELECT *, 7 * messages - previous_week AS rise FROM compared) WHERE rise > 0 QUALIFY position <= 10"""

THREAD_POSITIONS = """
SELECT id AS message_id, topic_id, row_number() OVER thread AS position, lag(id) OVER thread AS previous_id,
       date_diff('second', lag(created_time) OVER thread, created_time) AS seconds_since_previous,
       count(DISTINCT user_id) OVER thread AS authors_so_far
FROM messages WINDOW thread AS (PARTITION BY topic_id ORDER BY created_time NULLS LAST, id)"""

DOUBLE_POSTS = """
SELECT id AS message_id, user_id, topic_id, lag(id) OVER same AS previous_id,
       date_diff('second', lag(created_time) OVER same, created_time) AS seconds_apart
FROM messages WHERE user_id IS NOT NULL AND created_time IS NOT NULL
WINDOW same AS (PARTITION BY user_id, topic_id, content ORDER BY created_time, id) QUALIFY seconds_apart <= 120"""

POSTING_CONCENTRATION = """
WITH counts AS (
    SELECT date_trunc('month', created_time)::DATE AS month, user_id, count(*) AS n FROM messages
    WHERE user_id IS NOT NULL AND created_time IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT month, count(*) AS authors, sum(n)::BIGINT AS total, list(n ORDER BY n DESC) AS ns FROM counts GROUP BY ALL
)
SELECT month, authors, total AS messages, list_sum(ns[:(authors + 99) // 100]) / total AS top1_share,
       list_sum(ns[:(authors + 9) // 10]) / total AS top10_share,
       (SELECT sum(abs(a.n - b.n)) FROM counts a JOIN counts b USING (month) WHERE a.month = m.month)
           / (2 * authors * total) AS gini
FROM months m"""

VISITOR_CONVERSION = """
WITH firsts AS (SELECT DISTINCT ip, seq, time FROM requests QUALIFY seq = min(seq) OVER (PARTITION BY ip))
SELECT f.time::DATE AS day, count(DISTINCT f.ip) AS new_addresses,
       count(DISTINCT f.ip) FILTER (r.time::DATE > f.time::DATE) AS returned,
       count(DISTINCT f.ip) FILTER (action = 'registration' AND user_name IS NOT NULL
                                    AND r.time <= f.time + INTERVAL 168 HOUR) AS asked_to_register,
       asked_to_register / new_addresses AS conversion
FROM firsts f LEFT JOIN requests r ON r.ip = f.ip AND r.seq > f.seq GROUP BY day"""

ADDRESS_LOGIN_BURSTS = """
SELECT ip, max(n) AS peak_logins, first(time ORDER BY n DESC, time) AS peak_time, count(*) AS total_logins
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY time RANGE INTERVAL 59 SECOND PRECEDING) AS n
      FROM (SELECT DISTINCT * FROM requests WHERE action = 'login'))
GROUP BY ip HAVING peak_logins >= 10"""

FREE_USER_NAMES = f"""
SELECT min(seq) AS first_seq, arg_min(user_name, seq) AS name, count(DISTINCT seq) AS attempts FROM requests
WHERE action = 'registration' AND length(user_name) <= 255
  AND {normalize_name_sql("user_name")} NOT IN (SELECT {normalize_name_sql("name")} FROM forum_users)
GROUP BY {normalize_name_sql("user_name")}"""

TOPICS_BY_USER_NAME = f"""
SELECT u.id AS user_id, t.id AS topic_id, name, title, created_time
FROM forum_users u LEFT JOIN topics t ON t.user_id = u.id
WHERE {normalize_name_sql("name")} IN (SELECT {normalize_name_sql("user_name")} FROM requests)"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT *, min(seq) OVER (PARTITION BY {normalize_name_sql("user_name")}) AS first_seq FROM requests WHERE user_name IS NOT NULL
),
private AS (FROM (SELECT DISTINCT ip, first_seq FROM uses) QUALIFY count(*) OVER (PARTITION BY ip) <= 20),
links AS (SELECT DISTINCT a.first_seq AS one, b.first_seq AS other FROM private a JOIN private b USING (ip)),
reached(first_seq, origin) AS (
    SELECT first_seq, first_seq FROM uses
    UNION SELECT other, origin FROM reached JOIN links ON one = first_seq WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT DISTINCT first_seq, user_name AS name FROM uses WHERE seq = first_seq)
JOIN (SELECT first_seq, min(origin) AS group_id FROM reached GROUP BY first_seq) USING (first_seq)"""
