"""Streaming jobs for clinical notes.

None of these jobs uses a watermark. Notes can arrive weeks late and files can be redelivered at
any time, and a late note is still part of the patient's record.

Each run processes the data added to its source since the previous run. Rows of `noteevents` are
keyed by `row_id`, so updates to rows that were already streamed are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardbook.functions.json_text import to_json_text
from wardbook.functions.text import digest
from wardbook.functions.times import MICROS_PER_HOUR, micros_between
from wardbook.model import NOTE
from wardbook.operators.decoding import filter_valid, decode_note_files, refused
from wardbook.operators.intervals import IntervalLookup
from wardbook.plans.loading.deliveries import REJECTED_NOTE_COLUMNS, REJECTED_NOTES
from wardbook.session import materialize, create_scratch_dir
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.layout import write_note_collection
from wardbook.sources.store import Store, open_target
from wardbook.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    delivery_dedup_key,
    follow,
    build_store_writer,
    run_available_now,
    get_state_store_config,
)

_DAILY_STATE_PARTITIONS = 4


def note_document_writer(files_df: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that appends deduplicated notes from a stream of JSON files to `note_docs`.

    The collection itself is the stream's only state. Notes are deduplicated by digest, so only the
    text of new notes is shuffled. Malformed files and invalid notes go to `refused_note_json`.
    """
    digest_cache = _NoteDigestCache()

    def append_batch(batch_df: DataFrame, current_store: Store) -> None:
        dedup_columns = {
            "digest": _note_digest(),
            "place": F.monotonically_increasing_id(),
        }
        notes_df = materialize(
            decode_note_files(batch_df).withColumns(dedup_columns), "note-batch"
        )
        first_seen_df = (
            filter_valid(notes_df).groupBy("digest").agg(F.min("place").alias("place"))
        )
        first_seen_df = materialize(
            first_seen_df.join(digest_cache.of(current_store), "digest", "left_anti"),
            "new-notes",
        )
        new_notes_df = notes_df.join(first_seen_df, "place", "left_semi").select(
            *NOTE.columns, "place"
        )
        new_notes_df = Datasets(store.spark, current_store).as_stored(
            "note_docs", new_notes_df
        )
        write_note_collection(current_store, new_notes_df, "place", append=True)
        digest_cache.extend(first_seen_df.select("digest"), current_store)
        current_store.append(
            REJECTED_NOTES, refused(notes_df).select(*REJECTED_NOTE_COLUMNS)
        )

    return build_store_writer(files_df, store, "note_documents", append_batch)


def _note_digest() -> Column:
    return digest(to_json_text(F.struct(*NOTE.columns)))


class _NoteDigestCache:
    """A cache of the note collection's digests, rebuilt only if another writer changes the notes."""

    def __init__(self) -> None:
        self._folders: list[str] | None = None
        self._path = ""

    def of(self, store: Store) -> DataFrame:
        if "note_docs" not in store:
            store.create("note_docs", NOTE.schema)
        if store.folders("note_docs") != self._folders:
            self._path = create_scratch_dir(store.spark, "note-digests")
            notes_df = Datasets(store.spark, store)["note_docs"]
            self.extend(notes_df.select(_note_digest().alias("digest")), store)
        return store.spark.read.parquet(self._path)

    def extend(self, digests_df: DataFrame, store: Store) -> None:
        """Append the missing digests and mark the cache as in sync with the collection."""
        digests_df.write.parquet(self._path, mode="append")
        self._folders = store.folders("note_docs")


def stream_note_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream `note_json_files` into `note_docs`, skipping duplicates, and return the collection."""
    store = open_target(spark, target)
    files_df = Datasets(spark, source)["note_json_files"]
    stream_df = follow(
        store, "note_documents", files_df, delivery_dedup_key("file_no"), batches
    )
    return Datasets(
        spark, run_available_now(note_document_writer(stream_df, store), store)
    )["note_docs"]


def daily_note_count_writer(
    notes_df: DataFrame, store: Store, late_after_hours: float = 48
) -> DataStreamWriter:
    """Return a writer that keeps `daily_note_counts` up to date.

    Its size scales with days times categories, not with the number of notes.
    """
    delay_micros = micros_between(F.col("charttime"), F.col("storetime"))
    counts_df = (
        notes_df.filter(F.col("chartdate").isNotNull())
        .groupBy("chartdate", "category")
        .agg(
            F.count("*").alias("note_count"),
            F.count_if(F.col("iserror") == 1).alias("error_count"),
            F.count_if(delay_micros > round(late_after_hours * MICROS_PER_HOUR)).alias(
                "late_count"
            ),
        )
    )

    def overwrite_counts(batch_df: DataFrame, current_store: Store) -> None:
        current_store.replace("daily_note_counts", batch_df)

    return build_store_writer(
        counts_df, store, "daily_note_counts", overwrite_counts
    ).outputMode("complete")


def stream_daily_note_counts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_NUM_BATCHES,
    late_after_hours: float = 48,
) -> DataFrame:
    """Stream notes into daily counts of total, error-flagged and late notes per category."""
    store = open_target(spark, target)
    notes_df = Datasets(spark, source)["noteevents"].select(
        "row_id", "chartdate", "category", "iserror", "charttime", "storetime"
    )
    stream_df = follow(store, "daily_note_counts", notes_df, F.col("row_id"), batches)
    writer = daily_note_count_writer(stream_df, store, late_after_hours)
    return run_available_now(
        writer, store, get_state_store_config(_DAILY_STATE_PARTITIONS)
    )["daily_note_counts"]


def icu_stay_note_writer(
    notes_df: DataFrame, store: Store, icustays_df: DataFrame
) -> DataStreamWriter:
    """Return a writer that appends each note and its matching ICU stay to `icu_stay_notes`.

    A stay matches if it belongs to the note's admission and covers its `charttime`. A null
    `outtime` means the stay is ongoing. If several match, the latest `intime` is chosen, then the
    lowest `icustay_id`. The stays are snapshotted when the writer is created.
    """
    stay_priority = F.struct(
        "intime", F.bitwise_not("icustay_id"), "icustay_id", "first_careunit"
    )
    stay_lookup = IntervalLookup(
        icustays_df, "hadm_id", "intime", "outtime", stay_priority
    )

    def append_batch(batch_df: DataFrame, current_store: Store) -> None:
        careunit = F.col("choice.first_careunit").alias("careunit")
        matched_df = stay_lookup.match(batch_df, "row_id", "charttime")
        current_store.append(
            "icu_stay_notes",
            matched_df.select("row_id", "hadm_id", "choice.icustay_id", careunit),
        )

    return build_store_writer(notes_df, store, "icu_stay_notes", append_batch)


def stream_icu_stay_notes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the notes, assigning each to the ICU stay during which it was charted, if any."""
    datasets = Datasets(spark, source)
    store = open_target(spark, target)
    notes_df = datasets["noteevents"].select("row_id", "hadm_id", "charttime")
    stream_df = follow(store, "icu_stay_notes", notes_df, F.col("row_id"), batches)
    return run_available_now(
        icu_stay_note_writer(stream_df, store, datasets["icustays"]), store
    )["icu_stay_notes"]
