"""Check the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from forumlake.analytics import queries
from forumlake.operators import graph, pagerank
from forumlake.operators.communities import find_communities
from forumlake.schema import MESSAGES, TOPICS
from forumlake.sources import files
from forumlake.sources.scratch import get_scratch_root
from tests.golden import NOON
from tests.support import count_broadcasts, collect_sorted_rows, read_stored_rows


@pytest.fixture
def forum_of(tables):
    """Return a function that builds forum tables with one reply per (author, topic owner) pair."""

    def build(pairs):
        topics = [(owner, owner, "", None) for owner in {owner for _, owner in pairs}]
        return tables(
            topics=topics,
            messages=[(id_, *pair, "", None) for id_, pair in enumerate(pairs)],
        )

    return build


def count_replies(folder):
    owners = {row[0]: row[1] for row in read_stored_rows(folder, TOPICS)}
    pairs = [
        (row[1], owners[row[2]])
        for row in read_stored_rows(folder, MESSAGES)
        if row[2] in owners
    ]
    return Counter(
        (author, owner) for author, owner in pairs if author not in (None, owner)
    )


def assert_exact_page_rank(spark, folder):
    users, replies_written, replies_received, scores = zip(
        *collect_sorted_rows(queries.user_influence_rank(spark, folder))
    )
    weights = np.zeros((len(users), len(users)))
    for (author, owner), count in count_replies(folder).items():
        weights[users.index(author), users.index(owner)] = count
    assert (list(replies_written), list(replies_received)) == (
        list(weights.sum(axis=1)),
        list(weights.sum(axis=0)),
    )
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(users)) - damped_transitions, np.full(len(users), 0.15 / len(users))
    )
    assert scores == pytest.approx(expected, rel=1e-6)
    assert sum(scores) == pytest.approx(1, abs=1e-12)


def test_pagerank_matches_exact_solution_with_split_hubs(spark, data_dir, monkeypatch):
    monkeypatch.setattr(pagerank, "_LANE_WEIGHT", 20)
    assert_exact_page_rank(spark, str(data_dir / "sf0.01"))


def test_pagerank_handles_closed_cycles_and_dangling_nodes(spark, forum_of):
    assert_exact_page_rank(
        spark,
        forum_of(
            [(1, 2), (2, 3), (3, 1), (4, 1), (4, 5), (4, 5), (6, 6), (None, 5), (7, 4)]
        ),
    )


def test_k_core_iteratively_removes_low_degree_nodes(spark, forum_of):
    # A clique with an attached chain of triangles, which is peeled one node at a time.
    tail_edges = [(user, user - offset) for user in range(5, 10) for offset in (1, 2)]
    folder = forum_of([*combinations(range(5), 2), (1, 0), (3, 3), *tail_edges])
    assert collect_sorted_rows(queries.core_members(spark, folder)) == [
        (0, 4, 4),
        (1, 4, 4),
        (2, 4, 4),
        (3, 5, 4),
        (4, 6, 4),
    ]


@pytest.mark.parametrize("block_edges, most_passes", [(10_000, 2), (300, 10)])
def test_k_core_peels_long_tail_in_few_passes_and_cleans_up_scratch_tables(
    spark, monkeypatch, block_edges, most_passes
):
    original_peel, passes = graph._peel, []
    monkeypatch.setattr(
        graph,
        "_peel",
        lambda *args, blocks: passes.append(blocks) or original_peel(*args, blocks),
    )
    tail_edges = [(user - offset, user) for user in range(5, 900) for offset in (1, 2)]
    edges_df = spark.createDataFrame(
        [*combinations(range(5), 2), *tail_edges], "source long, target long"
    )
    initial_table_count = len(files.list_names(spark, get_scratch_root(spark)))
    assert collect_sorted_rows(graph.compute_k_core(edges_df, 3, block_edges)) == [
        (0, 4, 4),
        (1, 4, 4),
        (2, 4, 4),
        (3, 5, 4),
        (4, 6, 4),
    ]
    assert (
        len(passes) <= most_passes
        and len(files.list_names(spark, get_scratch_root(spark)))
        <= initial_table_count + 3
    )


def test_k_core_matches_brute_force(spark, folder):
    neighbors = defaultdict(set)
    for author, owner in count_replies(folder):
        neighbors[author].add(owner)
        neighbors[owner].add(author)
    core = set(neighbors)
    while low_degree_users := {
        user for user in core if len(neighbors[user] & core) < 3
    }:
        core -= low_degree_users
    expected = [
        (user, len(neighbors[user]), len(neighbors[user] & core))
        for user in sorted(core)
    ]
    assert collect_sorted_rows(queries.core_members(spark, folder)) == expected


def test_links_accounts_transitively_but_ignores_public_ips(spark, tables):
    chain_logins = [
        (f"link {a}", f"chain {name}")
        for a, b in pairwise(range(60))
        for name in (a, b)
    ]
    shared_ip_logins = [
        (f"cafe {size}", f"guest {size} {guest}")
        for size in (20, 21)
        for guest in range(size)
    ]
    logins = chain_logins + shared_ip_logins
    random.Random(5).shuffle(logins)
    folder = tables(
        requests=[
            (seq, NOON, ip, name, "login", None, None)
            for seq, (ip, name) in enumerate(logins)
        ]
    )
    groups = set(
        collect_sorted_rows(
            queries.linked_account_groups(spark, folder), "group_id", "group_size"
        )
    )
    assert Counter(size for _, size in groups) == {60: 1, 20: 1, 1: 21}


def test_detects_planted_communities_despite_hub(spark, forum_of):
    rng = random.Random(3)
    users = range(100, 220)
    community_edges = [
        (user, user // 20 * 20 + rng.randrange(20)) for user in users for _ in range(8)
    ]
    noise_edges = [(user, rng.choice(users)) for user in users[::3]] + [
        (user, 1) for user in users
    ]
    rows = collect_sorted_rows(
        queries.user_communities(spark, forum_of(community_edges + noise_edges))
    )
    community_sizes = Counter(community for _, community, _ in rows)
    assert all(size == community_sizes[community] for _, community, size in rows)
    assert (
        len(community_sizes)
        == len({(user // 20, community) for user, community, _ in rows if user != 1})
        == 6
    )


@pytest.mark.parametrize("find_groups", [find_communities, graph.connected_components])
def test_graph_iterations_do_not_broadcast(spark, find_groups):
    clique_edges = [
        (*pair, 1)
        for start in (0, 4, 8)
        for pair in combinations(range(start, start + 4), 2)
    ]
    edges_df = spark.createDataFrame(
        clique_edges, "source long, target long, weight long"
    )
    rows = []
    assert (
        count_broadcasts(
            spark, lambda: rows.extend(collect_sorted_rows(find_groups(edges_df)))
        )
        == 0
    )
    assert [node for node, _ in rows] == list(range(12))
    assert (
        len({label for _, label in rows})
        == len({(node // 4, label) for node, label in rows})
        == 3
    )
