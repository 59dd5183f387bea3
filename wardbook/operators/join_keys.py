"""Prepare the keys matched by a search for an efficient join.

Spark cannot estimate the selectivity of a text search. It would overestimate the number of keys and
shuffle every patient document in full, only to drop most of them in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.session import fits_broadcast, materialize

# Each key sets a few bits in one 64-bit Bloom filter word, giving about 0.5% false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def found_keys(matches: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct `keys` of the matching rows, for joining to a large dataset.

    Unless they are known to fit in a broadcast, the keys are materialized so Spark knows their size.
    It then either broadcasts them or applies a runtime Bloom filter before the other side's shuffle.
    The other side is shuffled in full only if the keys exceed the session's Bloom filter threshold.
    """
    distinct_keys = matches.select(*keys).distinct()
    if fits_broadcast(distinct_keys):
        return distinct_keys
    key_counts = materialize(matches.groupBy(*keys).count(), "found-keys")
    # Spark only builds a runtime Bloom filter from a scan that has a filter predicate.
    return key_counts.filter(F.col("count") > 0).drop("count")


def bloom_filter_condition(
    rows: DataFrame, key: str, max_bytes: int = 8 << 20
) -> Column:
    """Build a Bloom filter predicate from `rows` for a `key` column of the same type.

    It prefilters the large side of a join with `rows` before the shuffle, regardless of Spark's
    runtime filter thresholds. The filter uses at most `max_bytes`, and false positives increase as
    it saturates, so the exact join is still required. If `rows` can be broadcast there is no shuffle
    to reduce, and the predicate is always true. `rows` is scanned more than once.
    """
    if fits_broadcast(rows):
        return F.lit(True)
    num_words = min(rows.count() // _KEYS_PER_WORD + 1, max_bytes // 8)
    word_index = F.pmod(F.xxhash64(key), num_words).cast("int")
    bit_offsets = (
        F.pmod(F.xxhash64(key, F.lit(n)), 64).cast("int") for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    zero_words = rows.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(rows.select(word_index, key_mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    return key_mask.bitwiseAND(F.bitwise_not(F.get(bitset.scalar(), word_index))) == 0
