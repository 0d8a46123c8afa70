"""Batch ingestion of user requests into a dataset."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from forumlake.functions.dates import Period
from forumlake.operators.integrity import require_sound
from forumlake.operators.judgement import LoadEvaluation
from forumlake.operators.lookups import encode_lookups
from forumlake.plans.lifecycle import init_dataset
from forumlake.plans.report import export_daily_report
from forumlake.schema import (
    ACTIVITY_LOG,
    MESSAGES,
    REQUESTS,
    STRING,
    TOPICS,
    USERS,
    Table,
)
from forumlake.sources.dataset import Transaction, Dataset

QUARANTINED_REQUESTS = REQUESTS.quarantine(problem=STRING)


def ingest_requests(
    requests: DataFrame, folder: str, load_id: str, verify: bool = False
) -> LoadEvaluation | None:
    """Evaluate the requests and publish the resulting log rows, users, topics and messages as one version.

    ``load_id`` is the batch's idempotency key. If the batch was already loaded, this is a no-op that
    returns ``None``, so a load is always safe to retry. With ``verify``, integrity checks run on the
    whole dataset before publishing, and any violation raises.
    """
    dataset = Dataset.open(requests.sparkSession, folder)
    load_marker = f"load {load_id}"
    if load_marker in dataset.marks:
        return None
    evaluation = LoadEvaluation(requests, dataset.forum(), dataset.next_ids)
    txn = dataset.change()
    append_entities(txn, evaluation)
    add_log(txn, evaluation)
    txn.marks[load_marker] = txn.version
    if verify:
        require_sound(txn.flush().forum())
    txn.publish()
    return evaluation


def append_users(txn: Transaction, evaluation: LoadEvaluation) -> None:
    _append_with_reserved_ids(txn, evaluation, USERS, evaluation.new_users)


def append_topics(txn: Transaction, evaluation: LoadEvaluation) -> None:
    _append_with_reserved_ids(txn, evaluation, TOPICS, evaluation.new_topics())


def append_messages(txn: Transaction, evaluation: LoadEvaluation) -> None:
    _append_with_reserved_ids(txn, evaluation, MESSAGES, evaluation.new_messages())


def append_entities(txn: Transaction, evaluation: LoadEvaluation) -> None:
    """Append the load's new users, topics and messages, excluding content deleted in the same load."""
    append_users(txn, evaluation)
    append_topics(txn, evaluation)
    append_messages(txn, evaluation)


def add_log(txn: Transaction, evaluation: LoadEvaluation) -> None:
    """Append the load's log rows and quarantine the requests that produced no log row."""
    _append_with_reserved_ids(
        txn,
        evaluation,
        ACTIVITY_LOG,
        encode_lookups(evaluation.log_rows(), txn.base.forum()),
    )
    txn.append(QUARANTINED_REQUESTS, evaluation.quarantined())


def setup_load_and_report(
    requests: DataFrame,
    folder: str,
    start: str,
    end: str,
    output_path: str,
    lookups: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Initialize an empty dataset, load the requests with integrity checks, and export the daily report."""
    Period.parse(start, end)
    spark = requests.sparkSession
    init_dataset(spark, folder, lookups)
    ingest_requests(requests, folder, "first", verify=True)
    return export_daily_report(spark, folder, start, end, output_path)


def _append_with_reserved_ids(
    txn: Transaction, evaluation: LoadEvaluation, table: Table, df: DataFrame
) -> None:
    txn.append(table, df)
    txn.reserve_ids(table.name, evaluation.highest_ids[table.name])
