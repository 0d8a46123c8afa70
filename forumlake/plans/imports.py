"""Bulk import of rows with preassigned ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.staged import (
    STAGED_LAYOUT,
    to_table_rows,
    validate_staged_rows,
    own_id,
)
from forumlake.schema import STAGED_ROWS, STRING
from forumlake.sources.dataset import Dataset
from forumlake.sources.scratch import materialize

QUARANTINED_STAGED_ROWS = STAGED_ROWS.quarantine(verdict=STRING)


def import_rows(
    dataset: Dataset, staged_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Append staged rows that satisfy all constraints, quarantine the rest, and return the validation results.

    Missing creation times are set to ``now``, which defaults to the current time. The id counters
    are advanced past the imported ids so that later loads do not reuse them.
    """
    now = now or datetime.now().replace(microsecond=0)
    validation_df = materialize(validate_staged_rows(staged_df, dataset.forum()))
    rejected_df = validation_df.filter(F.col("verdict") != "accepted").select(
        "row_no", "verdict"
    )
    accepted_df = staged_df.join(rejected_df, "row_no", "left_anti")
    txn = dataset.change()
    txn.append(QUARANTINED_STAGED_ROWS, staged_df.join(rejected_df, "row_no"))
    for table in STAGED_LAYOUT:
        txn.append(table, to_table_rows(accepted_df, table, now))
    for table_name, max_id in (
        accepted_df.groupBy("table_name").agg(F.max(own_id())).collect()
    ):
        txn.reserve_ids(table_name, max_id)
    txn.publish()
    return validation_df
