"""The forum's business rules, evaluated over a whole batch of requests at once.

Requests take effect in ``seq`` order, but need no sequential processing. An IP address's first
visit, a name's registration and a topic's deletion are each the minimum ``seq`` of a group.
A registered user is logged in after any login attempt and logged out after any logout attempt,
whether or not it succeeded, so login state depends only on the latest attempt. Each ``evaluate_*``
step sets ``reason`` for the failed requests of its action and leaves it null for successful ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.events import first_matching_condition, is_action
from forumlake.functions.measures import row_count
from forumlake.functions.text import content_too_long, name_key, name_too_long
from forumlake.operators.joins import flag_matches, skew_safe_join
from forumlake.operators.lookups import encode_lookups
from forumlake.operators.ranking import first_per_group
from forumlake.operators.sequences import last_before, add_running_values
from forumlake.sources.forum import Forum

# The actions whose outcome depends on whether the user is logged in.
MEMBER_ACTIONS = ("login", "logout", "create_topic", "delete_topic")


def accepted(action: str) -> Column:
    """Return a predicate that matches evaluated requests of the given action that succeeded."""
    return is_action(action) & F.isnull("reason")


def validate_requests(requests: DataFrame, forum: Forum) -> DataFrame:
    """Add a ``problem`` column with the validation error that prevents evaluation, or null if valid."""
    encoded = encode_lookups(requests, forum, ["action"])
    validation_error = first_matching_condition(
        unknown_action=F.isnull("action_id"),
        name_too_long=name_too_long("user_name"),
        no_text=is_action("create_topic", "write_message") & F.isnull("text"),
        title_too_long=is_action("create_topic") & name_too_long("text"),
        content_too_long=is_action("write_message") & content_too_long("text"),
    )
    return encoded.select(*requests.columns, validation_error.alias("problem"))


def get_valid_requests(requests: DataFrame, forum: Forum) -> DataFrame:
    return (
        validate_requests(requests, forum).filter(F.isnull("problem")).drop("problem")
    )


def first_visits(requests: DataFrame) -> DataFrame:
    """Return each IP address with the ``seq`` of its first request."""
    return requests.groupBy("ip").agg(F.min("seq").alias("seq"))


def mark_first_visits(requests: DataFrame, first_requests: DataFrame) -> DataFrame:
    """Deduplicate requests and convert each IP address's first request to an anonymous ``first_visit``.

    The ``ip`` and ``text`` columns are dropped to reduce the size of downstream shuffles.
    """
    deduplicated = requests.select(
        "seq", "time", "user_name", "action", "topic_ref"
    ).distinct()
    is_first_visit = F.col("_first")
    return flag_matches(deduplicated, first_requests.select("seq"), "_first").select(
        "seq",
        "time",
        F.when(~is_first_visit, F.col("user_name")).alias("user_name"),
        F.when(is_first_visit, "first_visit")
        .otherwise(F.col("action"))
        .alias("action"),
        F.when(~is_first_visit, F.col("topic_ref")).alias("topic_ref"),
    )


def filter_available_names(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Return the candidates, one per ``name_key``, whose name is not taken by an existing user."""
    existing_names = users.select(name_key("name").alias("name_key")).distinct()
    return candidates.join(existing_names, "name_key", "left_anti")


def get_first_registration_attempts(requests: DataFrame) -> DataFrame:
    """Return the first registration per ``name_key`` in deduplicated requests, with its spelling and ``attempts`` count."""
    registrations = requests.filter(
        is_action("registration") & F.col("user_name").isNotNull()
    ).select(
        name_key("user_name").alias("name_key"),
        F.col("user_name").alias("name"),
        "seq",
        "time",
    )
    return first_per_group(
        registrations, ["name_key"], "seq", row_count().alias("attempts")
    )


def evaluate_registrations(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each request's user name to a ``user_id`` as of its ``seq``, and evaluate the registrations.

    ``accounts`` has the ``id``, ``name`` and registration ``seq`` of each user in this load, plus
    ``logged_in``, their state before their first login or logout in the load.
    """
    account_lookup = accounts.select(
        name_key("name").alias("name_key"),
        F.col("id").alias("account_id"),
        F.col("seq").alias("registered_seq"),
        "logged_in",
    )
    keyed_requests = requests.withColumn("name_key", name_key("user_name"))
    joined = skew_safe_join(
        keyed_requests, account_lookup, "name_key", spread_nulls_by="seq"
    )
    # A registration with no matching account means that the name already existed before this load.
    reason = first_matching_condition(
        no_name=F.isnull("name_key"),
        name_taken=F.isnull("account_id"),
        already_registered=F.col("seq") > F.col("registered_seq"),
    )
    is_registered = F.col("seq") >= F.col("registered_seq")
    return joined.select(
        *[column for column in requests.columns if column != "user_name"],
        F.when(is_registered, F.col("account_id")).alias("user_id"),
        F.when(is_registered, F.col("logged_in")).alias("logged_in"),
        F.when(is_action("registration"), reason).alias("reason"),
    )


def add_login_state(requests: DataFrame, request_count: int | None = None) -> DataFrame:
    """Set ``logged_in`` to the user's state just before each request; it stays null without a user.

    Passing ``request_count`` avoids an extra pass over the requests.
    """
    has_user = F.col("user_id").isNotNull()
    state_after_attempt = F.when(is_action("login", "logout"), is_action("login"))
    with_last_attempt = add_running_values(
        requests.filter(has_user),
        ["user_id"],
        ["seq"],
        request_count,
        _attempt=last_before(state_after_attempt),
    )
    with_login_state = with_last_attempt.withColumn(
        "logged_in", F.coalesce("_attempt", "logged_in")
    ).drop("_attempt")
    return with_login_state.unionByName(requests.filter(~has_user))


def evaluate_logins(requests: DataFrame) -> DataFrame:
    return _apply_failure_rules(
        requests,
        "login",
        no_user=F.isnull("user_id"),
        already_logged_in=F.col("logged_in"),
    )


def evaluate_logouts(requests: DataFrame) -> DataFrame:
    return _apply_failure_rules(requests, "logout", **_login_failure_conditions())


def evaluate_topic_creates(requests: DataFrame) -> DataFrame:
    return _apply_failure_rules(requests, "create_topic", **_login_failure_conditions())


def mark_topic_deletions(topics: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each topic's ``deleted_seq``: the first delete request by its logged-in owner after its creation."""
    first_deletes = (
        requests.filter(
            is_action("delete_topic")
            & F.col("logged_in")
            & (F.col("seq") > F.col("topic_ref"))
        )
        .groupBy(F.col("topic_ref").alias("created_seq"), "user_id")
        .agg(F.min("seq").alias("deleted_seq"))
    )
    return topics.join(
        first_deletes.withColumnRenamed("created_seq", "seq"),
        ["seq", "user_id"],
        "left",
    )


def join_target_topics(requests: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the ``topic_id``, ``owner_id`` and ``deleted_seq`` of the topic that each request references."""
    target_topics = topics.select(
        F.col("seq").alias("topic_ref"),
        F.col("id").alias("topic_id"),
        F.col("user_id").alias("owner_id"),
        "deleted_seq",
    )
    join_key = F.when(is_action("create_topic"), F.col("seq")).otherwise(
        F.col("topic_ref")
    )
    return skew_safe_join(
        requests.withColumn("topic_ref", join_key),
        target_topics,
        "topic_ref",
        spread_nulls_by="seq",
    )


def evaluate_topic_deletes(requests: DataFrame) -> DataFrame:
    not_owner = F.col("owner_id") != F.col("user_id")
    return _apply_failure_rules(
        requests,
        "delete_topic",
        **_login_failure_conditions(),
        **_topic_failure_conditions(),
        not_owner=not_owner,
    )


def evaluate_messages(requests: DataFrame) -> DataFrame:
    """Evaluate messages, which require an existing topic but no user or login."""
    return _apply_failure_rules(
        requests, "write_message", **_topic_failure_conditions()
    )


def evaluate_topic_views(requests: DataFrame) -> DataFrame:
    """Evaluate topic views, which fail only while the forum has no topics (``live_topics`` is 0)."""
    return _apply_failure_rules(
        requests, "view_topic", empty_forum=F.col("live_topics") == 0
    )


def tag_entities(requests: DataFrame) -> DataFrame:
    """Add each request's ``status``, and the ``entity`` and ``entity_id`` that it created or deleted."""
    affects_topic = accepted("create_topic") | accepted("delete_topic")
    affects_message = accepted("write_message")
    return requests.withColumns(
        {
            "status": F.when(F.isnull("reason"), "success").otherwise("error"),
            "entity": first_matching_condition(
                topic=affects_topic, message=affects_message
            ),
            "entity_id": F.when(affects_topic, F.col("topic_id")).when(
                affects_message, F.col("message_id")
            ),
        }
    )


def _apply_failure_rules(
    requests: DataFrame, action: str, **failure_conditions: Column
) -> DataFrame:
    return requests.withColumn(
        "reason",
        F.when(
            is_action(action), first_matching_condition(**failure_conditions)
        ).otherwise(F.col("reason")),
    )


def _login_failure_conditions() -> dict[str, Column]:
    return {"no_user": F.isnull("user_id"), "logged_out": ~F.col("logged_in")}


def _topic_failure_conditions() -> dict[str, Column]:
    return {
        "no_topic": F.isnull("topic_id") | (F.col("topic_ref") > F.col("seq")),
        "topic_deleted": F.col("deleted_seq") < F.col("seq"),
    }
