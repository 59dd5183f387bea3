"""Near-duplicate document clustering with min-max hash LSH and exact Jaccard verification.

Candidate pairs are never materialized. Instead, documents that share an LSH bucket are assigned to
tiles of bounded size, and each tile emits at most one link per document:

1. Exact duplicates (documents with the same words) are represented by their lowest `doc_id`.
2. Each document is compared with the first document of its buckets, and with one block of the
   other documents assigned to it. This resolves a tight cluster of any size in linear time.
3. If a bucket still spans several connected components, its blocks are compared pairwise, skipping
   pairs from the same component. Two documents in a bucket therefore end up in different
   components only if they have been compared.

Most documents share no bucket, so Bloom filters prune their texts and band keys before the joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    select_keyed_texts,
    get_row_key_columns,
    settle,
    with_struct_fields,
    with_lookup,
)
from wardbook.llm.shared_keys import Entries, link_duplicate_keys, get_linked_entries
from wardbook.llm.shingle_sets import SKETCH_SCHEMA, cluster_similar_texts, sketch
from wardbook.llm.words import LOWER_WHITESPACE_TOKEN_TABLE, TokenizedTexts
from wardbook.llm.workers import Batches, make_arrow_udf, map_batches, rebatch_by_group
from wardbook.operators.components import connected_components
from wardbook.operators.join_keys import bloom_filter_condition

# Minimum number of shingles a document contributes when sizing blocks.
_MIN_WEIGHT = 256
# Close duplicates only need comparing with their first document, so small blocks add parallelism.
_CLOSE_BLOCK_DOCUMENTS = 64
# At this many blocks or more, prefiltering a pool is cheaper than comparing all block pairs.
_MIN_BLOCKS_FOR_PREFILTER = 8


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    bands: int = 40,
    rows: int = 6,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the lowest `doc_id` in the connected component, and `kept` flags that
    document. Shingles are the distinct n-grams of `shingle_words` words; a shorter document is a
    single shingle. Text is split on ASCII whitespace and only A-Z is lowercased. Two documents are
    linked if the Jaccard similarity of their shingle sets is at least `min_similarity`. There are
    no false positives. A link with similarity s is missed with probability
    `(1 - s ** rows) ** bands`: by default 5e-6 at 0.8 and 6e-9 at 0.85. `block_shingles` limits
    the work per task and does not affect the result.

    Documents with no words or a null id are never linked and are always kept. Rows that share an id
    are treated as one document with the links of all their texts.
    """
    compute_sketch = partial(
        sketch, shingle_words=shingle_words, bands=bands, rows=rows
    )
    texts = select_keyed_texts(documents)
    sketched = with_struct_fields(
        texts, make_arrow_udf(texts.sparkSession, compute_sketch, SKETCH_SCHEMA)("text")
    )
    sketches = settle(sketched.drop("text"), "sketches")

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = settle(_link_exact_duplicates(valid_sketches), "copies")
    members = settle(
        _find_bucket_members(_drop_exact_duplicates(valid_sketches, exact_duplicates)),
        "bucket-members",
    )
    candidate_ids = settle(
        members.select("doc_id", "version").distinct(), "candidate-ids"
    )
    prefiltered_texts = texts.filter(bloom_filter_condition(candidate_ids, "doc_id"))
    candidates = prefiltered_texts.join(
        candidate_ids, candidate_ids.columns, "left_semi"
    )
    verifier = _LinkVerifier(
        settle(candidates.distinct().drop("version"), "candidate-texts"),
        shingle_words,
        Fraction(min_similarity).limit_denominator(10**6),
        block_shingles,
    )

    initial_components = connected_components(
        verifier.links_within_blocks(members), "doc_id", "linked_id"
    )
    initial_components = settle(
        initial_components.select("node", "component").toDF("doc_id", "linked_id"),
        "close-copies",
    )
    links = initial_components.union(
        verifier.links_across_blocks(members, initial_components)
    )
    components = connected_components(
        links.unionByName(exact_duplicates.drop("digest")), *links.columns
    )
    memberships = (
        sketches.select("doc_id", "version", "n_shingles")
        .distinct()
        .join(components, F.col("doc_id") == F.col("node"), "left")
    )
    return with_lookup(
        documents,
        get_row_key_columns(),
        settle(memberships, "components"),
        _build_membership_struct,
    )


def _build_membership_struct(match: Column) -> Column:
    component = F.coalesce(match["component"], match["doc_id"])
    return F.struct(
        match["n_shingles"].alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(match["doc_id"]).alias("kept"),
    )


def _get_min_per_group(
    rows: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the minimum value for each key that has more than one distinct value.

    The result is materialized so that Spark can split skewed joins against it.
    """
    value_ranges = rows.groupBy(key_col).agg(
        F.min(value_col).alias(output_col), F.max(value_col).alias("highest")
    )
    return settle(
        value_ranges.filter(F.col(output_col) < F.col("highest")).drop("highest"),
        "shared-keys",
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each exact duplicate to the lowest `doc_id` with the same words."""
    digests = sketches.select("doc_id", "digest")
    canonical_ids = _get_min_per_group(digests, "digest", "doc_id", "linked_id")
    return digests.join(canonical_ids, "digest").filter(
        F.col("doc_id") != F.col("linked_id")
    )


def _drop_exact_duplicates(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop `duplicates` from `sketches`. Only Bloom filter hits go through the anti join."""
    may_be_duplicate = bloom_filter_condition(duplicates, "doc_id")
    false_positives = sketches.filter(may_be_duplicate).join(
        duplicates, ["doc_id", "digest"], "left_anti"
    )
    return sketches.filter(~may_be_duplicate).unionByName(false_positives)


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared `bucket`, with the bucket's lowest id as `first`."""
    bucket = F.explode("band_keys").alias("bucket")
    band_keys = sketches.select("doc_id", "version", "n_shingles", bucket)
    shared_buckets = _get_min_per_group(band_keys, "bucket", "doc_id", "first")
    return band_keys.filter(bloom_filter_condition(shared_buckets, "bucket")).join(
        shared_buckets, "bucket"
    )


@dataclass(frozen=True)
class _LinkVerifier:
    """Verifies candidate links between the documents in `texts`, one tile at a time."""

    texts: DataFrame
    shingle_words: int
    similarity: Fraction
    block_shingles: int

    def links_within_blocks(self, members: DataFrame) -> DataFrame:
        weight = _aggregate_weight(
            max(_MIN_WEIGHT, self.block_shingles // _CLOSE_BLOCK_DOCUMENTS)
        )
        pooled = members.groupBy("doc_id").agg(F.min("first").alias("pool"), weight)
        tile_assignments = self._in_blocks(pooled).select(
            F.xxhash64("pool", "block").alias("tile"),
            F.explode(F.array("doc_id", "pool")).alias("doc_id"),
        )
        return self._links(tile_assignments.distinct())

    def links_across_blocks(
        self, members: DataFrame, initial_components: DataFrame
    ) -> DataFrame:
        members = members.join(initial_components, "doc_id", "left")
        members = _filter_unresolved_buckets(
            members.withColumn("component", F.coalesce("linked_id", "doc_id"))
        )
        blocks = self._in_blocks_by_component(members)
        if not blocks.filter(F.col("block") >= _MIN_BLOCKS_FOR_PREFILTER).isEmpty():
            members = _filter_unresolved_buckets(self._without_loners(members))
            blocks = self._in_blocks_by_component(members)

        block_assignments = blocks.select(
            "doc_id", F.struct("pool", "block").alias("own")
        )
        member_blocks = members.join(block_assignments, "doc_id")
        bucket_blocks = member_blocks.groupBy("bucket").agg(
            F.sort_array(F.collect_set("own")).alias("all")
        )
        candidate_blocks = F.array_distinct(F.flatten(F.collect_set("all")))
        block_pairs = (
            member_blocks.join(settle(bucket_blocks, "bucket-blocks"), "bucket")
            .groupBy("doc_id", "own")
            .agg(F.explode(candidate_blocks).alias("other"))
            .filter(
                ~(
                    F.col("own.pool.is_component")
                    & (F.col("own.pool") == F.col("other.pool"))
                )
            )
        )
        tile = F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
        return self._links(block_pairs.select(tile.alias("tile"), "doc_id"))

    def _in_blocks(self, pooled: DataFrame) -> DataFrame:
        """Hash-partition each `pool` into blocks, with the block count set by total `weight`."""
        block_counts = pooled.groupBy("pool").agg(
            F.ceil(F.sum("weight") / self.block_shingles).alias("n")
        )
        large_pools = settle(block_counts.filter(F.col("n") > 1), "large-pools")
        block = F.pmod(F.xxhash64("doc_id"), F.coalesce("n", F.lit(1)))
        return pooled.join(large_pools, "pool", "left").select(
            "doc_id", "pool", block.alias("block")
        )

    def _in_blocks_by_component(self, members: DataFrame) -> DataFrame:
        """Assign dedicated blocks to large components, and pool other documents by `first`."""
        by_document = members.groupBy("doc_id", "component")
        documents = settle(
            by_document.agg(F.min("first").alias("first"), _aggregate_weight()),
            "unsettled",
        )
        component_sizes = documents.groupBy("component").agg(
            F.sum("weight").alias("size")
        )
        large_components = settle(
            component_sizes.filter(F.col("size") > self.block_shingles),
            "large-components",
        )
        is_large = F.col("size").isNotNull()
        pool = F.struct(
            is_large.alias("is_component"),
            F.when(is_large, F.col("component")).otherwise(F.col("first")).alias("id"),
        )
        pooled = documents.join(large_components, "component", "left").withColumn(
            "pool", pool
        )
        return settle(self._in_blocks(pooled), "blocks")

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Filter out documents with too few shared shingles to reach the similarity threshold.

        These documents inflate a bucket only because they have a passage in common.
        """
        shingle_counts = members.groupBy("doc_id").agg(
            F.min("n_shingles").alias("size")
        )
        texts = self.texts.join(shingle_counts, "doc_id", "left_semi")
        build_entries = partial(_build_shingle_entries, size=self.shingle_words)
        links = link_duplicate_keys(
            texts, build_entries, shingle_counts.agg(F.sum("size")).first()[0]
        )
        shared_shingles = get_linked_entries(links).groupBy(
            F.col("holder").alias("doc_id")
        )
        numerator, denominator = self.similarity.as_integer_ratio()
        candidates = shingle_counts.join(
            shared_shingles.agg(F.count_distinct("key").alias("shared")), "doc_id"
        ).filter(denominator * F.col("shared") >= numerator * F.col("size"))
        return members.join(settle(candidates, "hopeful"), "doc_id", "left_semi")

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        tiled_texts = self.texts.join(tile_assignments, "doc_id").repartition("tile")
        sorted_texts = tiled_texts.sortWithinPartitions("tile", "doc_id")
        verify = partial(
            _verify_candidates,
            shingle_words=self.shingle_words,
            similarity=self.similarity,
        )
        return settle(
            map_batches(sorted_texts, verify, "doc_id long, linked_id long"), "links"
        )


def _aggregate_weight(min_weight: int = _MIN_WEIGHT) -> Column:
    return F.greatest(F.max("n_shingles"), F.lit(min_weight)).alias("weight")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one `component`."""
    unresolved_buckets = _get_min_per_group(members, "bucket", "component", "lowest")
    return settle(
        members.join(unresolved_buckets, "bucket", "left_semi"), "unsettled-members"
    )


def _build_shingle_entries(batch: pa.RecordBatch, size: int) -> Entries:
    words = TokenizedTexts.of(batch["text"], LOWER_WHITESPACE_TOKEN_TABLE)
    shingles = words.windows(size, or_whole_text=True)
    doc_ids = batch["doc_id"].to_numpy()[shingles.owners]
    return np.stack(
        [words.hashes(shingles).view(np.int64), doc_ids, np.zeros_like(doc_ids)]
    )


def _verify_candidates(
    batches: Batches, shingle_words: int, similarity: Fraction
) -> Iterator:
    for batch, tiles in rebatch_by_group(batches, "tile"):
        doc_ids = batch["doc_id"].to_numpy()
        root_indices = np.arange(len(batch))
        for tile in tiles:
            if len(tile) > 1:
                rows = slice(tile.start, tile.stop)
                clusters = cluster_similar_texts(
                    batch["text"][rows], shingle_words, similarity
                )
                root_indices[rows] = tile.start + clusters
        is_linked = doc_ids != doc_ids[root_indices]
        yield doc_ids[is_linked], doc_ids[root_indices][is_linked]
