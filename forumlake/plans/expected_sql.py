"""Reference DuckDB SQL that independently defines the expected results of this package's queries for tests."""

from forumlake.operators.expected_sql import (
    CHECK_FOREIGN_KEYS,
    erasure_targets_cte,
    normalize_name_sql,
    in_period,
    build_load_sql,
    load,
    named_log,
    report_counts,
    staged,
    parse_date_sql,
)

empty_names_sql = "SELECT '' AS name WHERE false"
zero_ids_sql = "SELECT 0 AS logs, 0 AS users, 0 AS topics, 0 AS messages"

feed_ctes = """
encoded AS (
    SELECT f.*, a.id AS action_id, e.id AS entity_type_id, s.id AS status_type_id,
           CASE WHEN log_id IS NULL THEN 'no_id' WHEN time IS NULL THEN 'no_time'
                WHEN a.id IS NULL THEN 'bad_action' WHEN s.id IS NULL THEN 'bad_status'
                WHEN entity IS NOT NULL AND e.id IS NULL THEN 'bad_entity' END AS problem
    FROM log_feed f
    LEFT JOIN action_type a ON a.title = f.action
    LEFT JOIN entity_type e ON e.name = f.entity
    LEFT JOIN status_type s ON s.name = f.status
),
winners AS (
    SELECT log_id AS id, user_id, action_id, entity_type_id, entity_id, status_type_id, time, delivery_no
    FROM encoded WHERE problem IS NULL QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY log_id)
)"""


def report(log_source: str, topics_table: str = "topics", report_key: str = "") -> str:
    """Build the daily report SQL over decoded log rows, with a separate report per ``report_key`` value if given."""
    key_prefix, partition_clause = (
        (f"{report_key},", f"PARTITION BY {report_key}") if report_key else ("", "")
    )
    return f"""
    SELECT * EXCLUDE (divisor),
           coalesce(anonymous_messages / nullif(total_messages, 0) * 100, 0) AS anonymous_percentage,
           total_topics_today / divisor * 100 AS topics_change_percent
    FROM (
        SELECT *, greatest(total_topics_on_yesterday, 1) AS divisor FROM (
            SELECT {key_prefix} day, new_users, total_messages, anonymous_messages,
                   topics_created - topics_deleted AS total_topics_today,
                   (SELECT count(*) FROM {topics_table} WHERE created_time::DATE <= yesterday) AS total_topics_on_yesterday
            FROM (SELECT {key_prefix} day, lag(day) OVER ({partition_clause} ORDER BY day) AS yesterday, {report_counts}
                  FROM {log_source} GROUP BY {key_prefix} day)))"""


DAILY_ACTIVITY_REPORT = f"WITH {named_log} {report(f'named_log WHERE {in_period}')}"

REPORT_MANY_PERIODS = f"""
WITH {named_log},
periods AS (
    SELECT order_no, {parse_date_sql("start_date")} AS first_day, {parse_date_sql("end_date")} AS last_day FROM report_orders
)
{report("named_log JOIN periods ON day BETWEEN first_day AND last_day", report_key="order_no")}"""

LOAD_REQUESTS = f"WITH {load} SELECT seq, id, user_id, action, status, entity, entity_id, time FROM load"

LOAD_NEW_USERS = f"""
WITH {load}
SELECT user_id AS id, user_name AS name, seq, time AS registered_time,
       coalesce((SELECT arg_max(action, seq) = 'login' FROM load later
                 WHERE later.who = r.who AND later.seq > r.seq AND action IN ('login', 'logout')), true) AS logged_in
FROM load r WHERE action = 'registration' AND status = 'success'"""

LOAD_NEW_TOPICS = f"""
WITH {load}
SELECT entity_id AS id, user_id, text AS title, time AS created_time, seq
FROM load WHERE action = 'create_topic' AND status = 'success' AND deleted_seq IS NULL"""

LOAD_NEW_MESSAGES = f"""
WITH {load}
SELECT entity_id AS id, user_id, topic_id, text AS content, time AS created_time, seq
FROM load WHERE entity = 'message' AND deleted_seq IS NULL"""

LOAD_RESTART = f"WITH {load} " + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(old) AS rows_before, count(old) AS rows_after_stop,
           count(*) AS rows_after_restart, count(DISTINCT id) AS distinct_ids, max(id) AS highest_id
    FROM (SELECT id, true AS old FROM {table} UNION ALL SELECT {id_column}, NULL FROM load WHERE {insert_condition})"""
    for table, id_column, insert_condition in (
        ("activity_log", "id", "true"),
        ("forum_users", "user_id", "action = 'registration' AND status = 'success'"),
        ("topics", "entity_id", "entity = 'topic' AND deleted_seq IS NULL"),
        ("messages", "entity_id", "entity = 'message' AND deleted_seq IS NULL"),
    )
)

_first_names = "SELECT user_name AS name FROM first_load WHERE action = 'registration' AND status = 'success'"
_first_ids = """
    SELECT count(*) AS logs, coalesce(max(user_id), 0) AS users, coalesce(max(topic_id), 0) AS topics,
           count(*) FILTER (entity = 'message') AS messages FROM first_load"""

SUCCESSIVE_LOADS = f"""
WITH first_load AS ({build_load_sql("(FROM requests WHERE time < '2025-04-16')", empty_names_sql, zero_ids_sql)}),
second_load AS ({build_load_sql("(FROM requests WHERE time >= '2025-04-16')", _first_names, _first_ids)})
SELECT load_no, action, status, count(*) AS log_rows, min(id) AS first_log_id, max(id) AS last_log_id,
       max(user_id) AS highest_user_id, max(entity_id) AS highest_entity_id
FROM (SELECT 1 AS load_no, * FROM first_load UNION ALL SELECT 2, * FROM second_load) GROUP BY ALL"""

SETUP_LOAD_REPORT = f"""
WITH load AS (SELECT *, time::DATE AS day FROM ({build_load_sql("requests", empty_names_sql, zero_ids_sql)})),
survivors AS (SELECT time AS created_time FROM load WHERE entity = 'topic' AND deleted_seq IS NULL)
{report("load WHERE day BETWEEN '2025-04-01' AND '2025-04-30'", "survivors")}"""

RESET_DATASET = " UNION ALL ".join(
    [
        f"SELECT '{table}' AS table_name, count(*) AS rows_before, 0 AS rows_after, 1 AS next_id FROM {table}"
        for table in ("activity_log", "forum_users", "topics", "messages")
    ]
    + [
        f"SELECT '{table}', count(*), count(*), coalesce(max(id), 0) + 1 FROM {table}"
        for table in ("action_type", "entity_type", "status_type")
    ]
)

LOG_ARCHIVE_BY_DAY = """
SELECT time::DATE AS day, count(*) AS log_rows, count(*) - count(user_id) AS anonymous_rows,
       min(id) AS first_id, max(id) AS last_id, min(time) AS first_time, max(time) AS last_time
FROM activity_log GROUP BY ALL"""

DATABASE_PUBLISH = f"""
SELECT time::DATE AS day, count(*) FILTER (NOT refused) AS inserted,
       count(*) FILTER (NOT refused AND user_id IS NULL) AS anonymous, count(*) FILTER (refused) AS held_back
FROM (SELECT *, id IN (SELECT id FROM ({CHECK_FOREIGN_KEYS}) WHERE table_name = 'activity_log') AS refused
      FROM activity_log)
GROUP BY ALL"""

DATABASE_PUBLISH_DATASET = f"""
WITH named AS (
    SELECT table_name, id, name AS text,
           CASE WHEN length(name) > 255 THEN 'too_long'
                WHEN id > min(id) FILTER (length(name) <= 255) OVER (PARTITION BY table_name, {normalize_name_sql("name")})
                THEN 'duplicate_name' END AS reason
    FROM (SELECT 'forum_users' AS table_name, id, name FROM forum_users
          UNION ALL SELECT 'action_type', id, title FROM action_type
          UNION ALL SELECT 'entity_type', id, name FROM entity_type
          UNION ALL SELECT 'status_type', id, name FROM status_type)
),
parents AS (SELECT table_name AS parent, id FROM named WHERE reason IS NULL),
users AS (SELECT id FROM parents WHERE parent = 'forum_users'),
threads AS (
    SELECT 'topics', id, title,
           CASE WHEN length(title) > 255 THEN 'too_long' WHEN user_id NOT IN (FROM users) THEN 'missing_parent' END
               AS reason
    FROM topics
),
judged AS (
    FROM named UNION ALL FROM threads
    UNION ALL
    SELECT 'messages', id, content,
           CASE WHEN strlen(content) > 65535 THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (FROM users)
                  OR topic_id NOT IN (SELECT id FROM threads WHERE reason IS NULL) THEN 'missing_parent' END
    FROM messages
    UNION ALL
    SELECT 'activity_log', id, '',
           CASE WHEN user_id IS NOT NULL AND user_id NOT IN (FROM users)
                  OR action_id NOT IN (SELECT id FROM parents WHERE parent = 'action_type')
                  OR status_type_id NOT IN (SELECT id FROM parents WHERE parent = 'status_type')
                  OR entity_type_id IS NOT NULL
                     AND entity_type_id NOT IN (SELECT id FROM parents WHERE parent = 'entity_type')
                THEN 'missing_parent' END
    FROM activity_log
)
SELECT table_name, count(id) FILTER (reason IS NULL) AS inserted,
       count(id) FILTER (reason = 'too_long') AS too_long,
       count(id) FILTER (reason = 'duplicate_name') AS duplicate_name,
       count(id) FILTER (reason = 'missing_parent') AS missing_parent,
       inserted AS rows_after_repeat, coalesce(sum(strlen(text)) FILTER (reason IS NULL), 0)::BIGINT AS text_bytes
FROM (VALUES ('activity_log'), ('forum_users'), ('topics'), ('messages'),
             ('action_type'), ('entity_type'), ('status_type')) all_tables(table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name"""

RESOLVED_LOG_EXPORT = f"""
WITH {named_log},
traced AS (
    SELECT l.*, m.id AS message_id, if(entity = 'topic', entity_id, m.topic_id) AS topic_id
    FROM named_log l LEFT JOIN messages m ON m.id = if(entity = 'message', entity_id, NULL)
)
SELECT l.id, time, l.user_id, u.name AS user_name, action, status, entity, entity_id,
       CASE entity WHEN 'topic' THEN t.id IS NOT NULL WHEN 'message' THEN message_id IS NOT NULL END AS entity_exists,
       topic_id, t.title AS topic_title
FROM traced l LEFT JOIN forum_users u ON u.id = l.user_id LEFT JOIN topics t ON t.id = topic_id"""

BACKUP_AND_RESTORE = "SELECT * FROM messages"

ENCODE_LOG_FEED = f"""
WITH {feed_ctes} SELECT delivery_no, log_id, action_id, entity_type_id, status_type_id, problem FROM encoded"""

MERGE_LOG_FEED = f"""
WITH {feed_ctes}, changed AS (SELECT * EXCLUDE (delivery_no) FROM winners EXCEPT FROM activity_log)
SELECT *, if(id IN (SELECT id FROM activity_log), 'updated', 'inserted') AS change FROM changed
UNION ALL SELECT *, 'kept' FROM activity_log WHERE id NOT IN (SELECT id FROM changed)"""

EXTEND_LOOKUPS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, {name_column} AS name, false AS added FROM {table}
    UNION ALL
    SELECT '{table}', (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY first_no), name, true
    FROM (SELECT min(delivery_no) AS first_no, arg_min({feed_column}, delivery_no) AS name FROM log_feed
          WHERE length({feed_column}) <= 255 AND {normalize_name_sql(feed_column)} NOT IN (SELECT {normalize_name_sql(name_column)} FROM {table})
          GROUP BY {normalize_name_sql(feed_column)})"""
    for table, name_column, feed_column in (
        ("action_type", "title", "action"),
        ("entity_type", "name", "entity"),
        ("status_type", "name", "status"),
    )
)

REFRESH_DAILY_COUNTS = f"""
WITH {named_log},
before AS (SELECT day, count(*) AS log_rows, {report_counts} FROM named_log GROUP BY day),
after AS (
    SELECT time::DATE AS day, count(*) AS log_rows, {report_counts}
    FROM (SELECT m.*, a.title AS action, s.name AS status FROM ({MERGE_LOG_FEED}) m
          LEFT JOIN action_type a ON a.id = action_id LEFT JOIN status_type s ON s.id = status_type_id)
    GROUP BY day
)
SELECT *, CASE WHEN day NOT IN (SELECT day FROM before) THEN 'new'
               WHEN day IN (SELECT day FROM (FROM after EXCEPT FROM before)) THEN 'revised' ELSE 'same' END AS change
FROM after"""

IMPORT_STAGED_ROWS = f"""
WITH {staged},
valid AS (FROM staged WHERE row_no NOT IN (SELECT row_no FROM offences)),
stored_ids AS (
    SELECT 'forum_users' AS table_name, id AS own_id FROM forum_users
    UNION ALL SELECT 'topics', id FROM topics UNION ALL SELECT 'messages', id FROM messages
),
fresh AS (
    FROM valid ANTI JOIN stored_ids USING (table_name, own_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, own_id)
),
new_users AS (
    FROM fresh WHERE table_name = 'forum_users' AND {normalize_name_sql("body")} NOT IN (SELECT {normalize_name_sql("name")} FROM forum_users)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY {normalize_name_sql("body")})
),
user_ids AS (SELECT id FROM forum_users UNION SELECT own_id FROM new_users),
new_topics AS (FROM fresh WHERE table_name = 'topics' AND user_id IN (FROM user_ids)),
new_messages AS (
    FROM fresh WHERE table_name = 'messages' AND (user_id IS NULL OR user_id IN (FROM user_ids))
        AND topic_id IN (SELECT id FROM topics UNION SELECT own_id FROM new_topics)
),
accepted AS (SELECT row_no FROM (FROM new_users UNION ALL FROM new_topics UNION ALL FROM new_messages))
SELECT row_no, table_name,
       CASE WHEN NOT known THEN 'unknown_table'
            WHEN row_no NOT IN (SELECT row_no FROM valid) THEN 'bad_value'
            WHEN row_no NOT IN (SELECT row_no FROM fresh) THEN 'duplicate_id'
            WHEN row_no IN (FROM accepted) THEN 'accepted'
            WHEN table_name = 'forum_users' THEN 'duplicate_name' ELSE 'missing_parent' END AS verdict
FROM staged"""

DELETE_TOPICS_CASCADE = """
SELECT o.topic_id, batch_no, t.id IS NOT NULL AS deleted, count(m.id) AS messages_deleted,
       count(m.id) - count(m.user_id) AS anonymous_deleted
FROM (SELECT topic_id, min(batch_no) AS batch_no FROM delete_orders WHERE topic_id IS NOT NULL GROUP BY ALL) o
LEFT JOIN topics t ON t.id = o.topic_id LEFT JOIN messages m ON m.topic_id = t.id
GROUP BY ALL"""

DELETE_USERS_RESTRICTED = """
WITH named AS (
    SELECT DISTINCT batch_no, user_id, user_id IN (SELECT id FROM forum_users) AS is_stored,
           user_id IN (SELECT id FROM forum_users INTERSECT
                       (SELECT user_id FROM topics UNION SELECT user_id FROM messages)) AS blocks
    FROM delete_orders WHERE user_id IS NOT NULL
),
outcomes AS (
    SELECT batch_no, user_id,
           CASE WHEN refused THEN 'refused'
                WHEN is_stored AND batch_no = min(batch_no) OVER (PARTITION BY user_id, refused) THEN 'deleted'
                ELSE 'absent' END AS outcome, blocks
    FROM (SELECT *, bool_or(blocks) OVER (PARTITION BY batch_no) AS refused FROM named)
)
SELECT *, (SELECT count(*) FROM activity_log l WHERE l.user_id = o.user_id AND outcome = 'deleted') AS log_rows_cleared
FROM outcomes o"""

ERASE_USERS_WITH_CONTENT = f"""
WITH {erasure_targets_cte}
SELECT u.id AS user_id,
       (SELECT count(*) FROM topics t WHERE t.user_id = u.id) AS topics_deleted,
       (SELECT count(*) FROM messages JOIN topics t ON t.id = topic_id WHERE t.user_id = u.id) AS messages_cascaded,
       (SELECT count(*) FROM messages m WHERE m.user_id = u.id
          AND topic_id NOT IN (SELECT t.id FROM topics t WHERE t.user_id IN (FROM targets))) AS messages_deleted,
       (SELECT count(*) FROM activity_log l WHERE l.user_id = u.id) AS log_rows_cleared
FROM targets u"""

PURGE_DELETED_DATA = f"""
WITH {erasure_targets_cte},
gone AS (SELECT id FROM topics WHERE id IN (SELECT topic_id FROM delete_orders) OR user_id IN (FROM targets)),
posts AS (SELECT *, topic_id NOT IN (FROM gone) AND (user_id IN (FROM targets)) IS NOT TRUE AS stays FROM messages),
counted(table_name, rows_before, rows_live, anonymous) AS (
    SELECT 'activity_log', count(*), count(*), count(*) FILTER (user_id IS NULL OR user_id IN (FROM targets))
    FROM activity_log
    UNION ALL SELECT 'forum_users', count(*), count(*) FILTER (id NOT IN (FROM targets)), 0 FROM forum_users
    UNION ALL SELECT 'topics', count(*), count(*) FILTER (id NOT IN (FROM gone)), 0 FROM topics
    UNION ALL SELECT 'messages', count(*), count(*) FILTER (stays), count(*) FILTER (stays AND user_id IS NULL)
              FROM posts
    UNION ALL SELECT 'action_type', count(*), count(*), 0 FROM action_type
    UNION ALL SELECT 'entity_type', count(*), count(*), 0 FROM entity_type
    UNION ALL SELECT 'status_type', count(*), count(*), 0 FROM status_type
)
SELECT table_name, rows_before, rows_live, rows_live AS rows_on_disk, anonymous AS anonymous_on_disk,
       0::BIGINT AS traces_on_disk
FROM counted"""

EXPIRE_OLD_LOG = f"""
WITH {named_log}
SELECT day, count(*) FILTER (day >= '2024-12-01') AS rows_kept, count(*) FILTER (day < '2024-12-01') AS rows_expired,
       {report_counts}
FROM named_log GROUP BY day"""

RENUMBER_LOG = "SELECT id AS old_id, row_number() OVER (ORDER BY time, id) AS new_id, time FROM activity_log"

REMOVE_DOUBLE_LOGGED_ROWS = """
SELECT id, time, min(id) OVER same AS kept_id, count(*) OVER same AS copies
FROM activity_log WHERE user_id IS NOT NULL OR entity_id IS NOT NULL
WINDOW same AS (PARTITION BY user_id, action_id, entity_type_id, entity_id, status_type_id, time)
QUALIFY id > kept_id"""

REPAIR_BROKEN_REFERENCES = f"""
WITH broken AS (
    SELECT table_name, column_name, id FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL
    SELECT 'messages', 'owner', m.id FROM messages m JOIN topics t ON t.id = topic_id
    WHERE t.user_id NOT IN (SELECT id FROM forum_users)
)
SELECT table_name, id,
       CASE WHEN bool_or(column_name = 'topic_id') THEN 'deleted'
            WHEN table_name = 'activity_log' AND bool_and(column_name = 'user_id') THEN 'user_cleared'
            ELSE 'quarantined' END AS repair
FROM broken GROUP BY table_name, id"""

BACKFILL_MISSING_LOG_ROWS = f"""
WITH {named_log},
content AS (
    SELECT user_id, 'create_topic' AS action, 'topic' AS entity, id AS entity_id, created_time AS time FROM topics
    UNION ALL SELECT user_id, 'write_message', 'message', id, created_time FROM messages
)
SELECT (SELECT coalesce(max(id), 0) FROM activity_log)
           + row_number() OVER (ORDER BY time, entity DESC, entity_id) AS id, *
FROM content ANTI JOIN successes USING (action, entity_id) WHERE time IS NOT NULL"""
