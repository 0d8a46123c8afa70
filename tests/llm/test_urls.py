"""Tests for URL filtering and rule mining. All URLs are synthetic test data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from forumlake.llm.queries import URL_RULES
from forumlake.llm.urls import filter_urls, mine_rules
from tests.support import collect_sorted_rows

PAGES = "page_id long, url string"
LABELS = "url string, verdict string"


def test_applies_longest_matching_rule_and_handles_edge_case_urls(frame):
    cases = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "https://A.Example.COM/en/1?q=/es/#/",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://a.net/fr", "a.net", "/fr", None, "allow"),
        ("http://a.com?x=/", "a.com", "", None, "allow"),
        ("http://ÄB.com:80/", "Äb.com:80", "/", None, "allow"),
        ("http://a.org/" + "x/" * 50_000, "a.org", "/" + "x/" * 50_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("a.com/en/", "", None)],
    ]
    pages_df = frame(
        [(None, cases[0][0])] * 2
        + [(page_id, case[0]) for page_id, case in enumerate(cases)],
        PAGES,
    )
    classified_rows = collect_sorted_rows(
        filter_urls(pages_df, URL_RULES, frame([], LABELS)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in classified_rows] == [
        case[1:] for case in cases[:1] * 2 + cases
    ]


def test_unseen_hosts_are_blocked_only_by_full_token_combination(frame):
    verdict_by_host = {
        "free-casino": "block",
        "free-books": "allow",
        "casino-history": "allow",
        "lucky": None,
    }
    labelled_urls = [
        (f"http://{host}.test/{i}", verdict)
        for host, verdict in verdict_by_host.items()
        for i in range(20)
    ]
    labelled_urls += [("http://once.test/", "block")] * 50
    hosts = ["casino.for.free", "casino", "once", "old-books"]
    pages_df = frame(enumerate(f"http://{host}.example/" for host in hosts), PAGES)
    classified_df = filter_urls(
        pages_df, [], frame(labelled_urls, LABELS), min_support=0.1
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict", "mined_tokens") == [
        (0, "block", ["host:casino", "host:free"]),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", ["host:books"]),
    ]


def test_tokens_that_always_co_occur_produce_one_rule(frame):
    path = "/".join(map(str, range(100, 2_000)))
    rules_df = mine_rules(
        frame([(f"http://a/{path}/{i}", "block") for i in range(9)], LABELS)
    )
    assert collect_sorted_rows(rules_df) == [(["host:a"], "block", 1.0, 1.0)]


def test_rules_match_brute_force_when_many_baskets_exceed_tree_depth(frame):
    rng = random.Random(1)
    labelled_urls = []
    itemset_counts = defaultdict(Counter)
    for i in range(200):
        words = sorted(rng.sample("abcdefghij", rng.randint(1, 8)))
        verdict = (
            "block"
            if {"a", "b", "c"} <= set(words) or {"d", "e"} <= set(words)
            else "allow"
        )
        labelled_urls.append((f"http:///{'/'.join(words)}/{i}", verdict))
        for size in (1, 2, 3):
            for tokens in combinations(words, size):
                itemset_counts[frozenset(f"path:{word}" for word in tokens)][
                    verdict
                ] += 1
    candidate_rules = [
        (tokens, verdict, count / verdict_counts.total(), count / 200)
        for tokens, verdict_counts in itemset_counts.items()
        for verdict, count in verdict_counts.items()
        if count >= 20 and count / verdict_counts.total() >= 0.7
    ]
    expected = [
        (sorted(tokens), verdict, confidence, support)
        for tokens, verdict, confidence, support in candidate_rules
        if not any(
            other[0] < tokens and other[1] == verdict and other[2] >= confidence
            for other in candidate_rules
        )
    ]
    rules_df = mine_rules(
        frame(labelled_urls, LABELS), min_support=0.1, min_confidence=0.7, tree_depth=6
    )
    assert len(expected) > 10 and collect_sorted_rows(rules_df) == sorted(expected)


def test_empty_table(frame):
    assert filter_urls(frame([], PAGES), URL_RULES).collect() == []
