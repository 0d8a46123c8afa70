"""Graph analytics on users connected by replies or shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.topics import filter_replies
from forumlake.functions.measures import row_count
from forumlake.functions.text import name_key
from forumlake.operators import graph
from forumlake.operators.communities import find_communities
from forumlake.operators.joins import skew_safe_join, hint_shuffle_join
from forumlake.operators.pagerank import compute_page_rank
from forumlake.operators.ranking import first_per_group
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize


def build_reply_edges(forum: Forum) -> DataFrame:
    """Build directed edges from reply authors to topic owners, weighted by reply count."""
    return (
        filter_replies(forum.messages, forum.topics)
        .filter(F.col("author_id").isNotNull())
        .groupBy(F.col("author_id").alias("source"), F.col("owner_id").alias("target"))
        .agg(row_count().alias("weight"))
    )


def compute_user_pagerank(forum: Forum) -> DataFrame:
    """Compute each user's PageRank on the reply graph, so replies from influential users carry more weight."""
    return compute_page_rank(materialize(build_reply_edges(forum))).select(
        F.col("node").alias("user_id"),
        F.col("out_weight").alias("replies_written"),
        F.col("in_weight").alias("replies_received"),
        "score",
    )


def find_k_core_members(forum: Forum, min_contacts: int = 3) -> DataFrame:
    """Return the users in the k-core of the undirected reply graph, where k is ``min_contacts``."""
    edges = materialize(graph.to_undirected_edges(build_reply_edges(forum)))
    return graph.compute_k_core(edges, min_contacts).toDF(
        "user_id", "contacts", "core_contacts"
    )


def detect_user_communities(forum: Forum) -> DataFrame:
    """Assign each user who wrote or received a reply to a community, identified by its lowest user id."""
    members = _assign_group_ids(find_communities(build_reply_edges(forum)))
    return members.toDF("user_id", "community_id", "community_size")


def group_linked_accounts(requests: DataFrame, max_accounts: int = 20) -> DataFrame:
    """Group user names into connected components by shared IP address.

    An address used by more than ``max_accounts`` names is treated as public and creates no edges.
    """
    name_ips = materialize(
        requests.filter(F.col("user_name").isNotNull())
        .groupBy(F.col("user_name").alias("name"), "ip")
        .agg(F.min("seq").alias("first_seq"))
        .withColumn("name_key", name_key("name"))
    )
    accounts = materialize(
        first_per_group(name_ips.drop("ip"), ["name_key"], "first_seq")
    )
    account_ips = skew_safe_join(
        name_ips.select("ip", "name_key").distinct(), accounts, "name_key", "inner"
    )
    ip_stats = account_ips.groupBy("ip").agg(
        row_count().alias("accounts"), F.min("first_seq").alias("target")
    )
    # Link each IP's accounts to the earliest one: a star graph connects them without generating all pairs.
    links = skew_safe_join(
        account_ips,
        ip_stats.filter(F.col("accounts").between(2, max_accounts)),
        "ip",
        "inner",
    )
    edges = links.select(F.col("first_seq").alias("source"), "target").filter(
        F.col("source") != F.col("target")
    )
    groups = _assign_group_ids(
        graph.connected_components(materialize(edges))
    ).withColumnRenamed("node", "first_seq")
    return accounts.join(groups, "first_seq", "left").select(
        "first_seq",
        "name",
        F.coalesce("group_id", "first_seq").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group_id`` (the lowest node id sharing its label) and ``group_size``."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), row_count().alias("group_size")
    )
    return skew_safe_join(labels, hint_shuffle_join(groups), "label", "inner").select(
        "node", "group_id", "group_size"
    )
