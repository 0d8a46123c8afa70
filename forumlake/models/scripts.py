"""Classify accounts as human or a type of script, using moderator reviews as training labels."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.timelines import filter_rows_with_user
from forumlake.functions.dates import DAY, HOUR, seconds_between, time_bucket
from forumlake.functions.events import is_failed, is_action
from forumlake.functions.measures import row_count
from forumlake.operators.joins import union_all
from forumlake.operators.lookups import decode_lookups
from forumlake.operators.sequences import lead_value, lag_value, add_running_values
from forumlake.operators.sessions import SESSION_GAP
from forumlake.schema import ACTION_TYPE, GATEWAY_LOG, LOOKUP_SEEDS
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize, write_scratch_folder

HUMAN_LABEL = "human"


def classify_accounts(
    forum: Forum, gateway_log: DataFrame, reviews: DataFrame, folds: int = 5
) -> DataFrame:
    """Return the ``predicted`` class and ``script_probability`` of each account in the forum or gateway log.

    A random forest is trained on each account's latest non-null ``verdict``. One account in ``folds`` is
    ``held_out`` for evaluation. If there are no training labels, every account is classified as human.
    """
    latest_verdict = F.max_by("verdict", "review_no").alias("verdict")
    verdicts = reviews.dropna(subset="verdict").groupBy("user_id").agg(latest_verdict)
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(folds)) == 0
    accounts = (
        _build_account_features(forum, gateway_log)
        .join(verdicts, "user_id", "left")
        .withColumn("held_out", held_out)
    )
    accounts = materialize(accounts).withColumn(
        "features", array_to_vector(F.col("habits"))
    )
    training_df = accounts.filter(F.col("verdict").isNotNull() & ~F.col("held_out"))
    labels = [HUMAN_LABEL]
    probabilities = F.lit([1.0])
    if not training_df.isEmpty():
        indexer = StringIndexer(inputCol="verdict", outputCol="label").fit(training_df)
        classifier = RandomForestClassifier(
            numTrees=50, maxDepth=10, featureSubsetStrategy="onethird", seed=0
        )
        # Save and reload the model to drop its training summary, whose SparkSession cannot be serialized to tasks.
        model_path = write_scratch_folder(
            accounts.sparkSession, classifier.fit(indexer.transform(training_df)).save
        )
        accounts = RandomForestClassificationModel.load(model_path).transform(accounts)
        labels = list(indexer.labels)
        probabilities = vector_to_array(F.col("probability"))
    probability_by_label = F.map_from_arrays(F.lit(labels), F.col("chances"))
    return accounts.withColumn("chances", probabilities).select(
        "user_id",
        "log_rows",
        "verdict",
        "held_out",
        F.element_at(
            F.lit(labels),
            F.array_position("chances", F.array_max("chances")).cast("int"),
        ).alias("predicted"),
        (1 - F.coalesce(probability_by_label[HUMAN_LABEL], F.lit(0.0))).alias(
            "script_probability"
        ),
    )


def _build_account_features(forum: Forum, gateway_log: DataFrame) -> DataFrame:
    """Compute each account's ``log_rows`` and a ``habits`` array of volume, timing and action mix features."""
    logs = union_all(
        filter_rows_with_user(log).select(
            *GATEWAY_LOG.columns, F.lit(log_no).alias("log_no")
        )
        for log_no, log in enumerate((forum.log, gateway_log))
    )
    time = F.col("time")
    lag_lead_columns = {
        "earlier": lag_value(time),
        "later": lead_value(time),
        "earlier_action": lag_value(F.col("action_id")),
    }
    events = add_running_values(
        logs, ["user_id"], ["time", "log_no", "id"], **lag_lead_columns
    )
    gap_before = seconds_between("earlier", time)
    gap_after = seconds_between(time, "later")
    log_gap = F.log1p(gap_before)
    in_session = gap_before <= SESSION_GAP
    indicators = [
        *map(is_action, LOOKUP_SEEDS[ACTION_TYPE]),
        is_failed(),
        F.col("action_id") == F.col("earlier_action"),
        F.hour(time) < 6,
        *[
            F.abs(log_gap - F.log1p(gap_after)) < tolerance
            for tolerance in (0.05, 0.2, 0.6)
        ],
        *[gap_before < seconds for seconds in (4, 15, 60, 240, SESSION_GAP, DAY)],
        F.abs(gap_before - DAY) < 2 * HOUR,
        *[
            time_bucket("earlier", bucket_size) != time_bucket(time, bucket_size)
            for bucket_size in (HOUR, DAY)
        ],
    ]
    features = [
        row_count(),
        *[F.avg(indicator.cast("int")) for indicator in indicators],
        *[
            agg_func(gaps)
            for agg_func in (F.avg, F.stddev)
            for gaps in (log_gap, F.when(in_session, log_gap))
        ],
    ]
    # Impute an out-of-range sentinel when an account has too few rows to compute a feature.
    imputed_features = F.array(
        *[F.coalesce(F.round(feature, 6), F.lit(-1.0)) for feature in features]
    )
    decoded_events = decode_lookups(events, forum, "action", "status")
    return decoded_events.groupBy("user_id").agg(
        row_count().alias("log_rows"), imputed_features.alias("habits")
    )
