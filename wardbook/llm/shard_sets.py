"""On-disk shards that can be resharded or reweighted by writing only the records that move.

Adding a shard moves a few records out of every other shard, so deleting them would rewrite all
files. Instead, moved records are written to a new *generation* and the old copies stay in place.
Readers filter out records that the weights of any later generation reassigned, which only requires
scoring the shards that changed. Generations are datasets in a store and are committed together.
"""

from __future__ import annotations

import json
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.errors import MissingInputError
from wardbook.llm.sharding import (
    ShardSpec,
    assign_shards,
    reassign_shard,
    get_shard_weights,
)
from wardbook.operators.frames import union_by_name
from wardbook.sources.datasets import Datasets
from wardbook.sources.folders import BOUND_COLUMNS, Layout
from wardbook.sources.store import Store

_SHARD_LAYOUT = Layout(("shard",), rows_per_range=5_000_000)


class ShardedDataset:
    """A dataset stored under `name` and sharded by rendezvous hashing of a key column.

    Rows with equal or null keys share a shard, duplicate rows are kept, and the text does not
    affect the assignment. An existing `shard` column is overwritten; `id_from` and `id_to` are
    reserved for partition directories and are rejected. Changes are committed when the store's
    `with` block exits, so an interrupted job leaves the old shards intact.
    """

    def __init__(self, store: Store, name: str):
        self._store, self._name = store, name

    def replace(
        self, records: DataFrame, shards: ShardSpec, key: str = "doc_id"
    ) -> None:
        """Overwrite the dataset. Passing its own records compacts it by dropping stale copies."""
        if key == "shard" or set(BOUND_COLUMNS) & set(map(str.lower, records.columns)):
            raise ValueError(
                f"the key cannot be named shard, nor any column {' or '.join(BOUND_COLUMNS)}"
            )
        for generation in self._generations()[1:]:
            self._store.drop(generation)
        self._write(0, assign_shards(records, shards, key), shards, key)

    def reshard(self, shards: ShardSpec) -> int:
        """Apply a new shard spec, writing only the records that move, and return their count."""
        records = self.read()
        generations = self._generations()
        key, old_weights = self._law(generations[-1])
        new_shard = reassign_shard(F.col(key), F.col("shard"), old_weights, shards)
        moved = records.filter(new_shard != F.col("shard")).withColumn(
            "shard", new_shard
        )
        return self._write(len(generations), moved, shards, key)

    def read(self, shard: int | None = None) -> DataFrame:
        """Read all records with their `shard`, or one shard by scanning only its partitions."""
        generations = self._generations()
        tables = Datasets(self._store.spark, self._store)
        if not generations:
            raise MissingInputError(
                f"{self._store.root} holds no shards named {self._name}"
            )
        configs = list(map(self._law, generations))
        dfs = []
        for index, name in enumerate(generations):
            df = (
                tables[name] if shard is None else tables.lookup(name, "shard", [shard])
            )
            for (key, old), (_, new) in pairwise(configs[index:]):
                df = df.filter(
                    reassign_shard(F.col(key), df["shard"], old, new) == df["shard"]
                )
            dfs.append(df)
        return union_by_name(dfs).withMetadata("shard", {})

    def _generation(self, index: int) -> str:
        return f"{self._name}_generation_{index}"

    def _generations(self) -> list[str]:
        names = map(self._generation, range(len(self._store)))
        return [name for name in names if name in self._store]

    def _law(self, generation: str) -> tuple[str, dict[int, float]]:
        """Read a generation's shard key and weights from its schema metadata."""
        metadata = self._store.schema(generation)["shard"].metadata
        return metadata["key"], dict(json.loads(metadata["weights"]))

    def _write(
        self, index: int, sharded: DataFrame, shards: ShardSpec, key: str
    ) -> int:
        metadata = {
            "key": key,
            "weights": json.dumps(list(get_shard_weights(shards).items())),
        }
        # Adaptive query execution splits skewed shards across tasks and coalesces small ones.
        df = sharded.hint("rebalance", "shard").withMetadata("shard", metadata)
        df = df.withColumns(dict.fromkeys(BOUND_COLUMNS, F.col("shard").cast("long")))
        self._store.replace(self._generation(index), df, _SHARD_LAYOUT)
        return self._store.row_count(self._generation(index))
