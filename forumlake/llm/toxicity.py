"""Toxicity scoring of documents after text deobfuscation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.arrays import RaggedArray, run_offsets, to_numpy
from forumlake.llm.deobfuscation import deobfuscate
from forumlake.llm.inputs import sanitized_text
from forumlake.llm.letter_model import train_letter_model
from forumlake.llm.lexicon import LexiconClassifier, extract_features, strength
from forumlake.llm.workers import ColumnArrays, map_slices, map_texts
from forumlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    short_lived_shuffles,
)

THRESHOLD = 0.7
# A feature must occur in this many toxic examples, and be this many times as dense in them as in clean ones.
_MIN_TOXIC_EXAMPLES = 2
_MIN_DENSITY_RATIO = 6.0
_MIN_LOG_LIKELIHOOD_GAIN = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    letter_costs: Broadcast[np.ndarray]
    lexicon: LexiconClassifier

    def restored(self) -> Column:
        """Return the most likely deobfuscation of the ``text`` column, or an empty string for null text."""
        return map_texts(
            sanitized_text(),
            lambda texts: deobfuscate(texts, self.letter_costs.value),
            "string",
        )

    def score(self) -> Column:
        """Return the probability that the whole ``text`` is toxic, independent of other columns and rows.

        Null or empty text gets the model's minimum score.
        """
        return map_texts(
            sanitized_text(),
            lambda texts: self.lexicon.score(
                deobfuscate(texts, self.letter_costs.value)
            ),
            "double",
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_features: int = 1_000,
) -> ToxicityModel:
    """Train the letter model on every ``text``, and the classifier on those whose ``doc_id`` has a label.

    The classifier is fitted on the deobfuscated texts of at most ``max_examples`` labelled IDs, sampled by
    hash, using the ``max_features`` words and stems most associated with toxicity. Duplicate texts count
    once. An ID or text is toxic if any of its labels has ``toxic`` = 1; null labels are ignored.
    """
    letter_costs = documents.sparkSession.sparkContext.broadcast(
        train_letter_model(documents)
    )

    def featurize(batch: pa.RecordBatch) -> ColumnArrays:
        row_idx, features, n_words = extract_features(
            deobfuscate(batch["text"], letter_costs.value)
        )
        order = np.lexsort((features, row_idx))
        run_bounds = run_offsets(row_idx[order], features[order])
        first_idx = order[run_bounds[:-1]]
        distinct_counts = np.bincount(row_idx[first_idx], minlength=len(batch))
        list_arrays = [
            RaggedArray.of_sizes(values, distinct_counts).to_arrow()
            for values in (features[first_idx], np.diff(run_bounds))
        ]
        return batch["toxic"], n_words, *list_arrays

    with short_lived_shuffles(documents.sparkSession):
        schema = "toxic boolean, n_words long, cues array<long>, uses array<int>"
        examples, metrics = materialize_with_metrics(
            map_slices(
                _collect_labelled_examples(documents, labels, max_examples),
                featurize,
                schema,
            ),
            toxic=F.sum(F.size("cues") * F.col("toxic").cast("int")),
            total=F.sum(F.size("cues")),
        )
        toxic_share = ((metrics["toxic"] or 0) + 1) / ((metrics["total"] or 0) + 2)
        lexicon = _fit_classifier(
            examples, _select_features(examples, toxic_share, max_features)
        )
        release_materialized(examples)
    return ToxicityModel(letter_costs, lexicon)


def _collect_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = F.broadcast(
        materialize(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    texts = documents.select("doc_id", sanitized_text()).join(sampled_labels, "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_features(
    examples: DataFrame, toxic_share: float, max_features: int
) -> np.ndarray:
    """Select the features most significantly associated with toxic examples, using a likelihood-ratio test.

    Occurrences within one example are not independent, so the square root of their count is used.
    """
    feature_counts = examples.select(
        "toxic", F.inline(F.arrays_zip("cues", "uses")).alias("cue", "uses")
    )
    toxic_count, clean_count = (
        F.sum(F.sqrt("uses") * (F.col("toxic") == label).cast("int"))
        for label in (True, False)
    )
    gain = sum(
        F.coalesce(
            observed * F.log(observed / (toxic_count + clean_count) / share), F.lit(0.0)
        )
        for observed, share in (
            (toxic_count, toxic_share),
            (clean_count, 1 - toxic_share),
        )
    )
    is_dense = toxic_count / toxic_share >= _MIN_DENSITY_RATIO * clean_count / (
        1 - toxic_share
    )
    is_eligible = is_dense & (F.count_if("toxic") >= _MIN_TOXIC_EXAMPLES)
    scored = feature_counts.groupBy("cue").agg(
        F.when(is_eligible, F.round(gain, 6)).alias("gain")
    )
    top_features = (
        scored.filter(F.col("gain") >= _MIN_LOG_LIKELIHOOD_GAIN)
        .orderBy(F.desc("gain"), "cue")
        .limit(max_features)
    )
    return to_numpy(top_features.toArrow()["cue"])


def _fit_classifier(
    examples: DataFrame, selected_features: np.ndarray
) -> LexiconClassifier:
    """Fit the classifier on the driver, collecting counts for the selected features only."""

    def filter_features(batch: pa.RecordBatch) -> ColumnArrays:
        features = RaggedArray.from_arrow(batch["cues"])
        counts = RaggedArray.from_arrow(batch["uses"])
        is_selected = np.isin(features.values, selected_features)
        row_sizes = np.bincount(features.owners[is_selected], minlength=len(batch))
        list_arrays = [
            RaggedArray.of_sizes(array.values[is_selected], row_sizes).to_arrow()
            for array in (features, counts)
        ]
        return batch["toxic"], batch["n_words"], *list_arrays

    matrix = map_slices(examples, filter_features, examples.schema).toArrow()
    features, counts = (
        RaggedArray.from_arrow(matrix[name].combine_chunks())
        for name in ("cues", "uses")
    )
    values = counts.values * strength(to_numpy(matrix["n_words"]))[features.owners]
    return LexiconClassifier.fit(
        features.owners, features.values, values, to_numpy(matrix["toxic"])
    )
