"""Assign records to shards by weighted rendezvous hashing, using only built-in Spark functions.

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only
on the key, the shard id and the shard weight, which minimizes data movement: adding or upweighting
a shard only moves records into it, and removing or downweighting one only moves records out of it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from statistics import mode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import let
from wardbook.operators.running import number_in_groups

# Either a count of equally weighted shards numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

# With more bits, adding 0.5 could round the resulting fraction up to exactly 1.
_FRACTION_BITS = 52


def rendezvous_shard(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for a key. Each shard is chosen with probability proportional to its weight.

    The key is hashed as a string, so its type may change; null is treated like any other key. Ties
    go to the higher shard id. Costs one hash per shard for each key and requires no shuffle.
    """
    return _highest_scoring_shard(key, _candidate_shards(get_shard_weights(shards)))


def reassign_shard(
    key: Column, shard: Column, old: ShardSpec, new: ShardSpec
) -> Column:
    """Compute `rendezvous_shard(key, new)` incrementally from the key's `shard` under `old`.

    That shard already outscored all others, so unless its weight decreased it only needs comparing
    with shards whose weight increased. Adding a shard thus costs two hashes per key, regardless of
    the shard count.
    """
    old, new = get_shard_weights(old), get_shard_weights(new)
    increased = {
        shard_id: weight
        for shard_id, weight in new.items()
        if weight > old.get(shard_id, 0)
    }
    decreased = [
        shard_id for shard_id, weight in old.items() if weight > new.get(shard_id, 0)
    ]
    # Spark map lookups are linear scans, so only list weights that differ from the most common one.
    default_weight = float(mode(new.values()))
    overrides = _candidate_shards(
        {
            shard_id: weight
            for shard_id, weight in new.items()
            if weight != default_weight
        }
    )
    weight = F.coalesce(F.map_from_entries(overrides)[shard], F.lit(default_weight))
    current = F.struct(shard.cast("int").alias("shard"), weight.alias("weight"))
    best_shard = (
        _highest_scoring_shard(
            key, F.array_append(_candidate_shards(increased), current)
        )
        if increased
        else shard
    )
    return (
        F.when(shard.isin(decreased), rendezvous_shard(key, new)).otherwise(best_shard)
        if decreased
        else best_shard
    )


def get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    """Validate a shard spec and return its weights by shard id, omitting zero weights."""
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    return {shard: weight for shard, weight in weights.items() if weight}


def _candidate_shards(weights: Mapping[int, float]) -> Column:
    candidates = [
        {"shard": shard, "weight": weight} for shard, weight in weights.items()
    ]
    return F.from_json(
        F.lit(json.dumps(candidates)), "array<struct<shard: int, weight: double>>"
    )


def _highest_scoring_shard(key: Column, candidates: Column) -> Column:
    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            bits = F.shiftrightunsigned(
                F.xxhash64(key_hash, candidate["shard"]), 64 - _FRACTION_BITS
            )
            # Exponential sample with rate = weight, so its chance of being the minimum is
            # proportional to the weight.
            sample = -F.log((bits + 0.5) / 2.0**_FRACTION_BITS) / candidate["weight"]
            return F.struct((-sample).alias("bid"), candidate["shard"].alias("shard"))

        return F.array_max(F.transform(candidates, score_shard))["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Add a `shard` column based only on `key`. Rows with equal or null keys share a shard."""
    return records.withColumn("shard", rendezvous_shard(F.col(key), shards))


def assign_slots(
    sharded: DataFrame, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a consecutive, 0-based `slot` within each `shard`, in deterministic pseudorandom order.

    Rows are ordered by a hash of the `order` columns, nulls included, so they keep their relative
    order when other rows are added or removed. Rows that tie on all of these columns get adjacent
    slots and are sorted in a single task; otherwise even a skewed shard is numbered in parallel.
    """
    sort_key = F.xxhash64(F.lit(seed), *order)
    return number_in_groups(sharded, "shard", [sort_key], "slot", ties=order)


def plan_rebalance(
    records: DataFrame, old: ShardSpec, new: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move between `old` and `new`, with their `old_shard` and `shard`."""
    shard_cols = {
        "old_shard": rendezvous_shard(F.col(key), old),
        "shard": rendezvous_shard(F.col(key), new),
    }
    return records.withColumns(shard_cols).filter(F.col("old_shard") != F.col("shard"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.parquet(path, partitionBy="shard")
