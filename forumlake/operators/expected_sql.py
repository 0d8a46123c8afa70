"""Expected results of this package's queries, implemented independently in DuckDB SQL for the tests.

Each constant is named after its query. The lower-case SQL fragments are shared with the other packages.
"""

named_log = """
named_log AS (
    SELECT l.*, l.time::DATE AS day, a.title AS action, s.name AS status, e.name AS entity
    FROM activity_log l
    LEFT JOIN action_type a ON a.id = l.action_id
    LEFT JOIN status_type s ON s.id = l.status_type_id
    LEFT JOIN entity_type e ON e.id = l.entity_type_id
),
successes AS (SELECT * FROM named_log WHERE status = 'success')"""

report_counts = """
    count(user_id) FILTER (status = 'success' AND action = 'registration') AS new_users,
    count(*) FILTER (status = 'success' AND action = 'write_message') AS total_messages,
    count(*) FILTER (status = 'success' AND action = 'write_message' AND user_id IS NULL) AS anonymous_messages,
    count(*) FILTER (status = 'success' AND action = 'create_topic') AS topics_created,
    count(*) FILTER (status = 'success' AND action = 'delete_topic') AS topics_deleted"""

in_period = "day BETWEEN '2024-10-01' AND '2025-01-31'"

is_well_formed = """
    action IN (SELECT title FROM action_type)
    AND coalesce(length(user_name), 0) <= 255
    AND (action <> 'create_topic' OR coalesce(length(text) <= 255, false))
    AND (action <> 'write_message' OR coalesce(strlen(text) <= 65535, false))"""

erasure_targets_cte = "targets AS (SELECT id FROM forum_users WHERE id IN (SELECT user_id FROM delete_orders))"


def normalize_name_sql(name: str) -> str:
    return f"lower(strip_accents({name}))"


def parse_date_sql(text: str) -> str:
    date_pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return f"CASE WHEN regexp_full_match({text}, '{date_pattern}') AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


def build_load_sql(
    requests_table: str, existing_names_sql: str, max_ids_sql: str
) -> str:
    """Build the query for one load, returning every well-formed request with its outcome and assigned ids."""
    return f"""
    WITH taken AS (SELECT {normalize_name_sql("name")} AS who FROM ({existing_names_sql})),
    highest AS ({max_ids_sql}),
    visits AS (
        SELECT seq, time, text, if(is_first, 'first_visit', action) AS action,
               if(is_first, NULL, user_name) AS user_name, if(is_first, NULL, topic_ref) AS topic_ref
        FROM (SELECT *, seq = min(seq) OVER (PARTITION BY ip) AS is_first
              FROM (SELECT DISTINCT * FROM {requests_table} WHERE {is_well_formed}))
    ),
    claimed AS (
        SELECT *, min(seq) FILTER (action = 'registration' AND who IS NOT NULL AND NOT is_taken)
                      OVER (PARTITION BY who ORDER BY seq) AS registered_seq,
               last_value(CASE action WHEN 'login' THEN true WHEN 'logout' THEN false END IGNORE NULLS)
                   OVER earlier AS last_attempt,
               max(seq) FILTER (action IN ('login', 'logout')) OVER earlier AS last_attempt_seq
        FROM (SELECT *, coalesce(who IN (SELECT who FROM taken), false) AS is_taken
              FROM (SELECT *, {normalize_name_sql("user_name")} AS who FROM visits))
        WINDOW earlier AS (PARTITION BY who ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    identified AS (
        SELECT claimed.*,
               if(registered_seq IS NULL, NULL, highest.users + dense_rank() OVER (ORDER BY registered_seq)) AS user_id,
               if(registered_seq IS NULL, NULL, if(last_attempt_seq > registered_seq, last_attempt, true)) AS logged_in
        FROM claimed, highest
    ),
    made AS (
        SELECT c.seq, c.user_id, highest.topics + row_number() OVER (ORDER BY c.seq) AS id,
               (SELECT min(d.seq) FROM identified d
                WHERE d.action = 'delete_topic' AND d.logged_in AND d.user_id = c.user_id
                  AND d.topic_ref = c.seq AND d.seq > c.seq) AS deleted_seq
        FROM identified c, highest WHERE c.action = 'create_topic' AND c.logged_in
    ),
    explained AS (
        SELECT r.*, t.id AS topic_id, t.deleted_seq,
               CASE
                   WHEN action = 'registration' AND who IS NULL THEN 'no_name'
                   WHEN action = 'registration' AND is_taken THEN 'name_taken'
                   WHEN action = 'registration' AND r.seq > registered_seq THEN 'already_registered'
                   WHEN action IN ('login', 'logout', 'create_topic', 'delete_topic') AND r.user_id IS NULL
                       THEN 'no_user'
                   WHEN action = 'login' AND logged_in THEN 'already_logged_in'
                   WHEN action IN ('logout', 'create_topic', 'delete_topic') AND NOT logged_in THEN 'logged_out'
                   WHEN action IN ('delete_topic', 'write_message') AND t.id IS NULL THEN 'no_topic'
                   WHEN action IN ('delete_topic', 'write_message') AND t.deleted_seq < r.seq THEN 'topic_deleted'
                   WHEN action = 'delete_topic' AND t.user_id <> r.user_id THEN 'not_owner'
                   WHEN action = 'view_topic'
                        AND count(*) FILTER (t.seq = r.seq) OVER so_far
                            = count(*) FILTER (t.deleted_seq = r.seq) OVER so_far THEN 'empty_forum'
               END AS reason
        FROM identified r
        LEFT JOIN made t ON t.seq = if(action = 'create_topic', r.seq, if(topic_ref < r.seq, topic_ref, NULL))
        WINDOW so_far AS (ORDER BY r.seq)
    ),
    tagged AS (
        SELECT *, if(reason IS NULL, 'success', 'error') AS status,
               CASE WHEN reason IS NULL AND action IN ('create_topic', 'delete_topic') THEN 'topic'
                    WHEN reason IS NULL AND action = 'write_message' THEN 'message' END AS entity
        FROM explained
    )
    SELECT tagged.*, highest.logs + row_number() OVER (ORDER BY seq) AS id,
           CASE entity WHEN 'topic' THEN topic_id
                       WHEN 'message' THEN highest.messages + count(*) FILTER (entity = 'message') OVER (ORDER BY seq)
           END AS entity_id
    FROM tagged, highest"""


_max_stored_ids = """
    SELECT coalesce(max(id), 0) AS logs, (SELECT coalesce(max(id), 0) FROM forum_users) AS users,
           coalesce(greatest(max(entity_id) FILTER (entity = 'topic'), (SELECT max(id) FROM topics)), 0) AS topics,
           coalesce(greatest(max(entity_id) FILTER (entity = 'message'), (SELECT max(id) FROM messages)), 0) AS messages
    FROM named_log"""
load = f"{named_log}, load AS ({build_load_sql('requests', 'SELECT name FROM forum_users', _max_stored_ids)})"

staged = """
staged AS (
    SELECT *, table_name IN ('forum_users', 'topics', 'messages') AS known,
           CASE table_name WHEN 'forum_users' THEN user_id WHEN 'topics' THEN topic_id
                           WHEN 'messages' THEN message_id END AS own_id,
           CASE WHEN created_time IS NULL THEN 'explicit_null'
                WHEN created_time = 'DEFAULT' THEN 'default'
                WHEN created_time >= '0001' AND length(created_time) = 19
                     AND strftime(try_cast(created_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = created_time THEN 'given'
                ELSE 'invalid' END AS origin
    FROM staged_rows
),
offences AS (
    SELECT row_no, 'table_name' AS column_name, table_name, 'unknown_table' AS rule FROM staged WHERE NOT known
    UNION ALL SELECT row_no, 'user_id', table_name, 'not_null' FROM staged
        WHERE table_name IN ('forum_users', 'topics') AND user_id IS NULL
    UNION ALL SELECT row_no, 'topic_id', table_name, 'not_null' FROM staged
        WHERE table_name IN ('topics', 'messages') AND topic_id IS NULL
    UNION ALL SELECT row_no, 'message_id', table_name, 'not_null' FROM staged
        WHERE table_name = 'messages' AND message_id IS NULL
    UNION ALL SELECT row_no, 'body', table_name, 'not_null' FROM staged WHERE known AND body IS NULL
    UNION ALL SELECT row_no, 'body', table_name, 'too_long' FROM staged
        WHERE known AND if(table_name = 'messages', strlen(body) > 65535, length(body) > 255)
    UNION ALL SELECT row_no, 'created_time', table_name, 'bad_time' FROM staged
        WHERE table_name IN ('topics', 'messages') AND origin = 'invalid'
)"""

ADHOC_SQL_QUERY = f"""
WITH {named_log}
SELECT user_id, action, name, count(*) AS failures, max(time) AS last_time
FROM named_log JOIN forum_users u ON u.id = user_id
WHERE status = 'error' AND action IS NOT NULL AND day BETWEEN '2024-12-01' AND '2024-12-31'
GROUP BY ALL"""

CHECK_COLUMNS = f"WITH {staged} SELECT * FROM offences"

_stored_names = f"""
    SELECT 'forum_users' AS table_name, id, {normalize_name_sql("name")} AS key FROM forum_users
    UNION ALL SELECT 'action_type', id, {normalize_name_sql("title")} FROM action_type
    UNION ALL SELECT 'entity_type', id, {normalize_name_sql("name")} FROM entity_type
    UNION ALL SELECT 'status_type', id, {normalize_name_sql("name")} FROM status_type"""

CHECK_UNIQUE_KEYS = f"""
WITH {staged},
members AS (
    SELECT table_name, 'unique_name' AS rule, 'stored' AS source, id AS row_ref, key FROM ({_stored_names})
    UNION ALL SELECT table_name, 'unique_name', 'staged', row_no, {normalize_name_sql("body")} FROM staged
        WHERE table_name = 'forum_users'
    UNION ALL SELECT table_name, 'primary_key', 'staged', row_no, own_id::VARCHAR FROM staged
    UNION ALL SELECT 'forum_users', 'primary_key', 'stored', id, id::VARCHAR FROM forum_users
    UNION ALL SELECT 'topics', 'primary_key', 'stored', id, id::VARCHAR FROM topics
    UNION ALL SELECT 'messages', 'primary_key', 'stored', id, id::VARCHAR FROM messages
    UNION ALL SELECT 'activity_log', 'primary_key', 'stored', id, id::VARCHAR FROM activity_log
)
SELECT table_name, rule, source, row_ref, count(*) OVER (PARTITION BY table_name, rule, key) AS group_size
FROM members WHERE key IS NOT NULL QUALIFY group_size > 1"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, id, {column} AS missing_id FROM {child}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"""
    for child, column, parent in (
        ("activity_log", "user_id", "forum_users"),
        ("activity_log", "action_id", "action_type"),
        ("activity_log", "entity_type_id", "entity_type"),
        ("activity_log", "status_type_id", "status_type"),
        ("topics", "user_id", "forum_users"),
        ("messages", "user_id", "forum_users"),
        ("messages", "topic_id", "topics"),
    )
)

CHECK_DATASET = f"""
SELECT table_name, 'foreign_key' AS rule, count(*) AS violations FROM ({CHECK_FOREIGN_KEYS}) GROUP BY ALL
UNION ALL
SELECT table_name, 'unique_name', count(*)
FROM (SELECT * FROM ({_stored_names}) QUALIFY count(*) OVER (PARTITION BY table_name, key) > 1) GROUP BY ALL
UNION ALL
SELECT table_name, 'too_long', count(*)
FROM (SELECT 'forum_users' AS table_name FROM forum_users WHERE length(name) > 255
      UNION ALL SELECT 'topics' FROM topics WHERE length(title) > 255
      UNION ALL SELECT 'messages' FROM messages WHERE strlen(content) > 65535) GROUP BY ALL"""

DEFAULT_CREATED_TIME = f"""
WITH {staged}
SELECT row_no, table_name,
       CASE origin WHEN 'default' THEN TIMESTAMP '2025-03-31 12:00:00'
                   WHEN 'given' THEN try_cast(created_time AS TIMESTAMP) END AS created_time, origin
FROM staged WHERE table_name IN ('topics', 'messages')"""

RECONCILE_ENTITIES_WITH_LOG = f"""
WITH {named_log},
logged AS (
    SELECT 'user' AS entity, user_id AS id, min(time) AS logged_time FROM successes
        WHERE action = 'registration' GROUP BY ALL
    UNION ALL SELECT 'topic', entity_id, min(time) FROM successes WHERE action = 'create_topic' GROUP BY ALL
    UNION ALL SELECT 'message', entity_id, min(time) FROM successes WHERE action = 'write_message' GROUP BY ALL
),
kept AS (
    SELECT 'user' AS entity, id, true AS is_stored FROM forum_users
    UNION ALL SELECT 'topic', id, true FROM topics UNION ALL SELECT 'message', id, true FROM messages
),
sides AS (
    SELECT *, entity = 'topic' AND id IN (
        SELECT entity_id FROM successes WHERE action = 'delete_topic' AND entity_id IS NOT NULL) AS is_deleted
    FROM logged FULL JOIN kept USING (entity, id) WHERE id IS NOT NULL
)
SELECT entity, id,
       CASE WHEN is_stored AND is_deleted THEN 'undeleted' WHEN logged_time IS NULL THEN 'unlogged'
            WHEN is_stored IS NULL AND NOT is_deleted AND entity <> 'message' THEN 'missing' END AS finding,
       logged_time
FROM sides WHERE finding IS NOT NULL"""

REPORT_AFTER_USER_ERASURE = f"""
WITH {named_log}, {erasure_targets_cte},
before AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS yesterday, {report_counts} FROM named_log WHERE {in_period} GROUP BY day
),
after AS (
    SELECT day, {report_counts}
    FROM (SELECT * REPLACE (if(user_id IN (FROM targets), NULL, user_id) AS user_id) FROM named_log) GROUP BY day
)
SELECT day, b.total_messages, b.new_users AS new_users_before, a.new_users AS new_users_after,
       b.anonymous_messages AS anonymous_messages_before, a.anonymous_messages AS anonymous_messages_after,
       (SELECT count(*) FROM topics WHERE created_time::DATE <= yesterday) AS topics_yesterday_before,
       (SELECT count(*) FROM topics WHERE created_time::DATE <= yesterday AND user_id NOT IN (FROM targets))
           AS topics_yesterday_after
FROM before b JOIN after a USING (day)"""

LOAD_SUMMARY = f"""
WITH {load}
SELECT (SELECT count(*) FROM requests) AS rows_read,
       (SELECT count(*) - count(DISTINCT seq) FROM requests) AS repeats,
       (SELECT count(DISTINCT seq) FROM requests WHERE NOT ({is_well_formed})) AS quarantined,
       count(*) AS logs, count(reason) AS errors,
       count(*) FILTER (status = 'success' AND action = 'registration') AS users,
       count(*) FILTER (status = 'success' AND action = 'create_topic') AS topics,
       count(*) FILTER (status = 'success' AND action = 'write_message') AS messages
FROM load"""

REQUEST_ERROR_REASONS = (
    f"WITH {load} SELECT seq, action, reason FROM load WHERE status = 'error'"
)
MARK_FIRST_VISITS = (
    f"WITH {load} SELECT seq, time, user_name, action, topic_ref FROM load"
)
LOGIN_STATE = f"""
WITH {load}
SELECT seq, user_id, action, logged_in FROM load WHERE action IN ('login', 'logout', 'create_topic', 'delete_topic')"""
TAG_ENTITIES = f"WITH {load} SELECT seq, action, entity, entity_id FROM load WHERE entity IS NOT NULL"

_request_outcomes = f"WITH {load} SELECT seq, user_id, reason FROM load"
JUDGE_REGISTRATIONS = f"{_request_outcomes} WHERE action = 'registration'"
JUDGE_LOGINS = f"{_request_outcomes} WHERE action = 'login'"
JUDGE_LOGOUTS = f"{_request_outcomes} WHERE action = 'logout'"
JUDGE_TOPIC_CREATES = f"{_request_outcomes} WHERE action = 'create_topic'"
JUDGE_TOPIC_DELETES = f"{_request_outcomes} WHERE action = 'delete_topic'"
JUDGE_MESSAGES = f"{_request_outcomes} WHERE action = 'write_message'"
JUDGE_TOPIC_VIEWS = f"{_request_outcomes} WHERE action = 'view_topic'"

FILTER_PERIOD = f"SELECT *, time::DATE AS day, (user_id IS NULL)::INT AS anonymous FROM activity_log WHERE {in_period}"
FILTER_ACTION = f"""
WITH {named_log} SELECT * EXCLUDE (day, action, status, entity) FROM successes WHERE action = 'write_message'"""

DAILY_METRICS = f"""
WITH {named_log}
SELECT day, count(*) AS log_rows, {report_counts}, topics_created - topics_deleted AS net_topic_change
FROM named_log WHERE {in_period} GROUP BY day"""

ACTIVE_DAYS = f"SELECT day, log_rows FROM ({DAILY_METRICS})"
DAILY_NEW_USERS = f"SELECT day, new_users FROM ({DAILY_METRICS}) WHERE new_users > 0"
DAILY_TOPICS_CREATED = (
    f"SELECT day, topics_created FROM ({DAILY_METRICS}) WHERE topics_created > 0"
)
DAILY_TOPICS_DELETED = (
    f"SELECT day, topics_deleted FROM ({DAILY_METRICS}) WHERE topics_deleted > 0"
)
DAILY_MESSAGES = f"""
SELECT day, total_messages, anonymous_messages, anonymous_messages / total_messages * 100 AS anonymous_percentage
FROM ({DAILY_METRICS}) WHERE total_messages > 0"""

TOPICS_TOTAL_BY_DAY = f"""
SELECT *, lag(topics_total, 1, 0) OVER (ORDER BY day) AS total_topics_on_yesterday
FROM (SELECT day, (SELECT count(*) FROM topics WHERE created_time::DATE <= day) AS topics_total FROM ({ACTIVE_DAYS}))"""
