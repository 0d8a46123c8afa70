"""Assign records to weighted shards with rendezvous hashing.

Each shard is scored by hashing the record's key with the shard id, and the highest score wins. Adding
a shard, or increasing its weight, therefore only moves records into that shard, and setting a weight
to 0 only moves that shard's records out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.sequences import SlicedWindow
from forumlake.sources.scratch import materialize_with_count

_UNIFORM_HASH_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's zero-based shard id, selecting each shard with probability proportional to its weight.

    Keys are hashed as strings, so widening the key's type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _UNIFORM_HASH_BITS
        )
        uniform = (hash_bits + 0.5) / 2**_UNIFORM_HASH_BITS
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Assign each record a ``shard`` and a ``slot`` within it, numbered consecutively from 0 in key hash order.

    No rows are dropped: rows with the same key, including null, share a shard and get distinct slots.
    Existing ``shard`` and ``slot`` columns are replaced. Large shards are numbered by multiple tasks.
    """
    record = F.struct(
        *[records[f"`{name}`"] for name in records.drop("shard", "slot").columns]
    )
    sharded, row_count = materialize_with_count(
        records.select(
            record.alias("record"),
            rendezvous_shard(F.col(key), weights).alias("shard"),
            F.xxhash64(F.col(key).cast("string")).alias("position"),
            F.monotonically_increasing_id().alias("arrival"),
        )
    )
    numbered = SlicedWindow(
        sharded, ["shard"], ["position", "arrival"], row_count
    ).number(sharded, 0, "slot")
    return numbered.select("record.*", "shard", "slot")


def write_shards(
    records: DataFrame, key: str, weights: Sequence[float], folder: str
) -> None:
    """Write the records as evenly sized Parquet files under ``<folder>/shard=<n>``. The folder must not exist."""
    sharded = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
