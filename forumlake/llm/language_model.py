"""Train a hashed maximum-entropy language model on a corpus and score documents with it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count, zero_fill
from forumlake.llm.arrays import RaggedArray, to_numpy
from forumlake.llm.counting import count_keys
from forumlake.llm.maxent import (
    CLASSES,
    MEMBERS,
    NUM_DEDICATED_OUTCOMES,
    MaxEntModel,
    TokenBatch,
)
from forumlake.llm.workers import ColumnArrays, map_partitions, map_slices
from forumlake.operators.joins import skew_safe_join
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_shuffles,
)

_GRADIENT_BLOCK_SIZE = 4096


class FrequentTokens:
    """Fixed-size hash table in which each slot keeps the most frequent token that hashes to it.

    ``counts`` holds the training count of each slot's token, and ``outcomes`` its dedicated outcome or -1.
    """

    def __init__(self, vocabulary: DataFrame, num_slots: int):
        self.tokens = np.zeros(num_slots, np.uint64)
        self.counts = np.zeros(num_slots, np.int64)
        self.outcomes = np.full(num_slots, -1, np.int16)
        # The fractional term breaks ties deterministically.
        rank = F.col("count") + F.col("token") / 2.0**65
        by_slot = vocabulary.groupBy(
            F.col("token").bitwiseAND(num_slots - 1).alias("cell")
        )
        agg_exprs = [
            F.max_by(name, rank).alias(name)
            for name in ("token", "count", "shared_outcome")
        ]
        tokens, counts, shared_outcomes = map(
            to_numpy, by_slot.agg(*agg_exprs).drop("cell").toArrow().columns
        )
        slots = tokens & (num_slots - 1)
        self.tokens[slots], self.counts[slots] = tokens.view(np.uint64), counts
        top_indices = np.lexsort((tokens, -counts))[:NUM_DEDICATED_OUTCOMES]
        member_ids, class_ids = np.divmod(np.arange(len(top_indices)), CLASSES // 2)
        self.outcomes[slots[top_indices]] = class_ids * MEMBERS + member_ids
        # Change in each outcome's add-one count from moving the top tokens from shared to dedicated outcomes.
        self.moved_mass = np.zeros(CLASSES * MEMBERS, np.int64)
        self.moved_mass[self.outcomes[slots[top_indices]]] = counts[top_indices] + 1
        np.subtract.at(
            self.moved_mass, shared_outcomes[top_indices], counts[top_indices] + 1
        )

    def look_up(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's count (0 if it is not in the table) and outcome."""
        slots = tokens.hashes.values.view(np.int64) & (len(self.tokens) - 1)
        is_hit = self.tokens[slots] == tokens.hashes.values
        dedicated_outcomes = self.outcomes[slots]
        return self.counts[slots] * is_hit, np.where(
            is_hit & (dedicated_outcomes >= 0),
            dedicated_outcomes,
            tokens.shared_outcomes,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds all token counts and stays distributed; the other fields are fixed-size."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: Broadcast[FrequentTokens]
    maxent: MaxEntModel


def train(
    documents: DataFrame, hash_bits: int = 16, table_bits: int = 20, num_steps: int = 4
) -> LanguageModel:
    """Count the tokens in the ``text`` column, then train on them for one epoch.

    Documents are hashed by ``doc_id`` into ``num_steps`` mini-batches. Each step sums one mini-batch's gradient
    across all tasks and updates the weights, so the model does not depend on how the input is partitioned.
    The weight matrix has 2 ** ``hash_bits`` rows, and the counts of up to 2 ** ``table_bits`` tokens are
    broadcast. Tokens are identified by a 64-bit hash. Null text is treated as empty, duplicate rows are
    counted each time, and empty input yields a model with an empty vocabulary.
    """

    def extract_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = TokenBatch(texts)
        hashes = tokens.hashes.values.view(np.int64)
        return {
            "token": hashes,
            "shared_outcome": tokens.shared_outcomes,
            "count": np.ones_like(hashes),
        }

    with short_lived_shuffles(documents.sparkSession):
        token_counts = count_keys(
            documents, ["token", "shared_outcome"], extract_tokens
        )
        vocabulary, metrics = materialize_with_metrics(
            token_counts, tokens=F.sum("count"), distinct=row_count()
        )
        frequent_bc = documents.sparkSession.sparkContext.broadcast(
            FrequentTokens(vocabulary, 1 << table_bits)
        )
        # Each shared outcome reserves one count for an out-of-vocabulary token.
        masses = frequent_bc.value.moved_mass + (
            np.arange(CLASSES * MEMBERS) >= NUM_DEDICATED_OUTCOMES
        )
        for outcome, mass in (
            vocabulary.groupBy("shared_outcome")
            .agg(F.sum(F.col("count") + 1))
            .collect()
        ):
            masses[outcome] += mass
        maxent = MaxEntModel.untrained(masses, hash_bits)
        texts = documents.select(F.xxhash64("doc_id").alias("seed"), "text")
        # Each task emits a full gradient regardless of its row count, so coalesce to full-size partitions.
        num_partitions = texts.rdd.getNumPartitions() // num_steps + 1
        for step in range(num_steps):
            minibatch = texts.filter(F.pmod("seed", F.lit(num_steps)) == step).coalesce(
                num_partitions
            )
            maxent = maxent.updated(_compute_gradient(minibatch, frequent_bc, maxent))
    return LanguageModel(
        vocabulary, metrics["tokens"] or 0, metrics["distinct"], frequent_bc, maxent
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full ``text``.

    ``n_tokens`` includes the end token, so it is 1 for null or empty text. ``n_known`` counts the tokens seen
    in training, and ``base_score`` is the log10 probability under an add-one unigram model. Duplicate rows and
    rows with a null id are scored like any other, and extra columns are ignored. Only tokens too rare
    for the broadcast table are joined with the vocabulary.
    """
    frequent_bc = model.frequent
    maxent_bc = documents.sparkSession.sparkContext.broadcast(model.maxent)

    def score_batch(batch: pa.RecordBatch) -> ColumnArrays:
        tokens = TokenBatch(batch["text"])
        counts, outcomes = frequent_bc.value.look_up(tokens)
        token_log_per_count = maxent_bc.value.log10_per_count(tokens.hashes, outcomes)
        token_stats = (
            (counts == 0).astype(np.int64),
            np.log10(counts + 1),
            token_log_per_count,
        )
        n_rare, log_counts, log_per_count = (
            RaggedArray(stat, tokens.hashes.offsets).sums() for stat in token_stats
        )
        rare_tokens = RaggedArray.of_sizes(
            tokens.hashes.values[counts == 0].view(np.int64), n_rare
        )
        return (
            batch["doc_id"],
            tokens.hashes.sizes,
            log_counts,
            log_per_count,
            rare_tokens.to_arrow(),
        )

    schema = "doc_id long, n_tokens long, log_counts double, log_per_count double, rare array<long>"
    scored = map_slices(documents.select("doc_id", "text"), score_batch, schema)
    scored = materialize(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    rare_matches = skew_safe_join(
        scored.select("row", F.explode("rare").alias("token")),
        model.vocabulary,
        "token",
        "inner",
    )
    rare_stats = rare_matches.groupBy("row").agg(
        row_count().alias("n_found"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
    )
    log_counts = F.col("log_counts") + F.coalesce("log_found", F.lit(0.0))
    log_total = F.log10(F.lit(model.train_tokens + model.distinct_tokens + 1))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + zero_fill("n_found")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )


def _compute_gradient(
    texts: DataFrame, frequent_bc: Broadcast[FrequentTokens], maxent: MaxEntModel
) -> np.ndarray:
    """Return the observed and expected count of each weight. Per-task counts are shuffled and summed in blocks."""
    maxent_bc = texts.sparkSession.sparkContext.broadcast(maxent)
    shape = (2, maxent.weights.size)
    num_blocks = max(2 * maxent.weights.size // _GRADIENT_BLOCK_SIZE, 1)

    def compute_partial_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            tokens = TokenBatch(batch["text"])
            seeds = to_numpy(batch["seed"]).view(np.uint64)
            maxent_bc.value.add_gradient(
                counts, tokens.hashes, frequent_bc.value.look_up(tokens)[1], seeds
            )
        yield _serialize_nonempty_blocks(counts.reshape(num_blocks, -1))

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape, np.int64).reshape(num_blocks, -1)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["slab"]] += np.frombuffer(row["counts"], np.int64)
        return totals

    schema = "slab int, counts binary"
    partial_gradients = map_partitions(
        texts, compute_partial_gradient, schema
    ).repartition("slab")
    summed = map_partitions(
        partial_gradients,
        lambda batches: [_serialize_nonempty_blocks(sum_blocks(batches))],
        schema,
    ).toArrow()
    maxent_bc.destroy()
    return sum_blocks(summed.to_batches()).reshape(shape)


def _serialize_nonempty_blocks(blocks: np.ndarray) -> ColumnArrays:
    nonempty_ids = np.flatnonzero(blocks.any(axis=1))
    return nonempty_ids, [blocks[block_id].tobytes() for block_id in nonempty_ids]
