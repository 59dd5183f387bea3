"""Helpers for running numpy code over Arrow batches of text in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook import workers
from wardbook.workers import MAX_BATCH_BYTES_CONF, Batches


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    cheap: bool = False,
) -> Callable[..., Column]:
    """Wrap a function from Arrow arrays to an Arrow array as a Spark UDF.

    A `cheap` UDF is left deterministic, so Spark may batch it with other UDF calls, but may also
    re-evaluate it in every filter on its result.
    """
    _limit_batch_size(spark)
    workers.distribute_package(spark)
    udf = F.arrow_udf(lambda *arrays: func(*arrays), return_type)
    return udf if cheap else udf.asNondeterministic()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterator], schema: str
) -> DataFrame:
    """Apply `func` to each partition in small batches. It must yield sequences of columns."""
    _limit_batch_size(rows.sparkSession)
    return workers.map_batches(rows, func, schema)


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[range]]]:
    """Re-split batches sorted by `key` at group boundaries; yield each with its group ranges."""

    def concat_with_group_ranges(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[range]]:
        batch = pa.concat_batches(chunks)
        keys = batch[key].to_numpy()
        offsets = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        return batch, list(map(range, offsets, offsets[1:]))

    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield concat_with_group_ranges([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_group_ranges(pending)


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit unless the session already has one.

    The numpy code uses about 30 bytes of memory per byte of text, so Spark's 64 MB default is too
    large. The setting is never restored, because results are evaluated lazily.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, "2m")
