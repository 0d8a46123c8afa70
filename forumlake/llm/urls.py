"""URL filtering with allowlist and blocklist rules, falling back to mined association rules."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.operators.joins import skew_safe_join, union_all
from forumlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class ListedRule(NamedTuple):
    """An allow or block rule matching ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    labelled: DataFrame | None = None,
    **mining_options: float,
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url`` and an allow or block ``verdict``.

    The longest matching listed ``rule`` applies, with block winning ties. Otherwise the best mined rule
    applies, and its ``mined_tokens`` and ``confidence`` are returned. Pages matching no rule are allowed.
    ``mine_rules`` learns from ``labelled``, which defaults to the pages that match a listed rule.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows and rows
    with a null ID are classified like any other, and other columns are ignored.
    """
    host, path, _ = parse_url_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    classified = materialize(
        parsed.withColumn("listed", _longest_matching_rule(listed_rules)).select(
            *parsed.columns, "listed.*"
        )
    )
    mined_rules = mine_rules(
        classified if labelled is None else labelled, **mining_options
    )
    mined_matches = match_rules(classified.filter(F.col("rule").isNull()), mined_rules)
    return skew_safe_join(
        classified, mined_matches, "url", spread_nulls_by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.col("best.tokens").alias("mined_tokens"),
        "best.confidence",
    )


def parse_url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Return the host (ASCII-lowercased), path and query of a URL. Missing parts are empty strings."""
    host, path, query = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path, query


def tokenize_url(url: Column) -> Column:
    """Return the distinct words and numbers of a URL, each prefixed with its URL part, such as ``host:casino``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+|\p{N}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_part, ("host", "path", "query"), parse_url_parts(url)))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_examples: int = 3,
    min_confidence: float = 0.95,
    max_rule_tokens: int = 3,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine association rules from up to ``max_rule_tokens`` ``tokens`` to a ``verdict``, using every labelled ``url``.

    ``confidence`` and ``support`` are exact, and duplicate labelled URLs count once. A rule must meet both
    ``min_support`` and ``min_examples``, and is pruned if a rule with a proper subset of its tokens is at
    least as confident. Among tokens that occur in exactly the same URLs, only the first in sort order is kept.
    ``tree_depth`` affects only performance; see ``_mine_candidate_itemsets``.
    """
    examples = (
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    example_id = F.monotonically_increasing_id().alias("example")
    examples, total = materialize_with_count(
        examples.select(
            example_id, "verdict", tokenize_url(F.col("url")).alias("items")
        )
    )
    min_count = max(min_support * total, min_examples)
    baskets = materialize(_build_baskets(examples, min_count))
    basket_counts = materialize(
        baskets.groupBy("items", "verdict").count().select("*", example_id)
    )
    matches = _join_matching_rules(
        basket_counts,
        _mine_candidate_itemsets(baskets, min_count, max_rule_tokens, tree_depth),
    )
    verdict_counts = [
        F.sum(F.when(F.col("verdict") == verdict, F.col("count"))).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    itemset_counts = matches.groupBy("rule.tokens").agg(
        F.sum("count").alias("fits"), *verdict_counts
    )
    rules = materialize(
        itemset_counts.unpivot(["tokens", "fits"], [ALLOW, BLOCK], "verdict", "hits")
        .withColumns(
            {
                "confidence": F.col("hits") / F.col("fits"),
                "support": F.col("hits") / max(total, 1),
            }
        )
        .filter((F.col("hits") >= min_count) & (F.col("confidence") >= min_confidence))
        .drop("hits", "fits")
    )
    release_materialized(examples, baskets, basket_counts)
    return materialize(_drop_redundant_rules(rules))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that contains all tokens of some rule, with the ``best`` matching rule.

    Rules are ranked by confidence, then support, with block winning ties.
    """
    urls = pages.select("url", F.unhex(F.sha2("url", 256)).alias("digest")).distinct()
    baskets = urls.select("digest", tokenize_url(F.col("url")).alias("items"))
    matches = _join_matching_rules(
        baskets, rules.select("confidence", "support", "verdict", "tokens")
    )
    return urls.join(
        matches.groupBy("digest").agg(F.max("rule").alias("best")), "digest"
    ).drop("digest")


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every ``rule`` whose ``tokens`` are a subset of its ``items``, dropping ``items``.

    An inverted index maps each token to its rules, and a rule matches if it is joined once per token.
    """
    inverted_index = rules.select(
        F.explode("tokens").alias("token"), F.struct(*rules.columns).alias("rule")
    )
    token_matches = skew_safe_join(
        baskets.withColumn("token", F.explode("items")),
        inverted_index,
        "token",
        "inner",
    )
    match_counts = token_matches.groupBy(*baskets.drop("items").columns, "rule").agg(
        row_count().alias("reached")
    )
    return match_counts.filter(F.col("reached") == F.size("rule.tokens"))


def _longest_matching_rule(listed_rules: Sequence[ListedRule]) -> Column:
    def match_rule(rule: ListedRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        listed_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _build_baskets(examples: DataFrame, min_count: float) -> DataFrame:
    """Return each example's ``verdict`` and its frequent tokens as ``items``."""
    tokens = examples.select("example", "verdict", F.explode("items").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        row_count().alias("uses"), F.bit_xor(F.xxhash64("example")).alias("users")
    )
    frequent_tokens = (
        token_stats.filter(F.col("uses") >= min_count)
        .groupBy("uses", "users")
        .agg(F.min("token").alias("token"))
    )
    baskets = skew_safe_join(tokens, frequent_tokens, "token", "inner").groupBy(
        "example", "verdict"
    )
    return baskets.agg(F.sort_array(F.collect_list("token")).alias("items")).drop(
        "example"
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: float, max_rule_tokens: int, tree_depth: int
) -> DataFrame:
    """Return, as ``tokens``, a superset of the rule-sized itemsets that occur in at least ``min_count`` baskets.

    FP-growth enumerates itemsets of any length, so its cost doubles with each token in a basket. Baskets
    with more than ``tree_depth`` tokens are therefore mined with PrefixSpan, capped at the rule length.
    ``min_count`` is split between the two groups, so every frequent itemset is found in at least one.
    """
    is_long = F.size("items") > tree_depth
    num_short, num_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    long_threshold = min(num_long, min_count / 2)
    itemset_dfs = [baskets.select("items").limit(0)]
    if num_short >= min_count - long_threshold:
        miner = FPGrowth(
            minSupport=(math.ceil(min_count - long_threshold) - 0.5) / num_short
        )
        itemset_dfs.append(
            miner.fit(baskets.filter(~is_long)).freqItemsets.select("items")
        )
    if num_long > long_threshold:
        miner = PrefixSpan(
            minSupport=(math.floor(long_threshold) + 0.5) / num_long,
            maxPatternLength=max_rule_tokens,
        )
        sequences = baskets.filter(is_long).select(F.array("items").alias("sequence"))
        itemset_dfs.append(
            miner.findFrequentSequentialPatterns(sequences).select(
                F.flatten("sequence").alias("items")
            )
        )
    itemsets = union_all(itemset_dfs).select(F.sort_array("items").alias("tokens"))
    return itemsets.filter(F.size("tokens") <= max_rule_tokens).distinct()


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are no more confident than a more general rule, enumerating proper token subsets by bitmask."""
    masks = F.explode(
        F.sequence(F.lit(0), F.expr("shiftleft(1, size(tokens)) - 2"))
    ).alias("mask")
    subset = F.filter("tokens", lambda _, index: F.getbit("mask", index) == 1)
    subsets = rules.select("*", masks).withColumn("subset", subset)
    general_rules = rules.select(
        F.col("tokens").alias("subset"), "verdict", F.col("confidence").alias("general")
    )
    rule_pairs = skew_safe_join(subsets, general_rules, ["subset", "verdict"], "inner")
    redundant = rule_pairs.filter(F.col("general") >= F.col("confidence"))
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )
