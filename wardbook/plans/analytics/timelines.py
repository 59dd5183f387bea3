"""Patient event timelines and readmissions.

`subject_id` can be heavily skewed, for example by a placeholder id shared by all unidentified
patients, so neither report requires a patient's rows to be processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.times import MICROS_PER_DAY, epoch_micros
from wardbook.operators.frames import union_by_name
from wardbook.operators.running import with_running_aggregates, highest, lowest, total
from wardbook.sources.datasets import Datasets, Source

# Tie-break order for events with the same timestamp.
EVENT_TYPES = ["admit", "icu_in", "note", "icu_out", "discharge"]


def patient_journey(spark: SparkSession, source: Source) -> DataFrame:
    """Number each patient's admissions, ICU entries and exits, notes and discharges in time order.

    A note with a null `charttime` falls back to the start of its `chartdate`; other events without
    a timestamp are dropped. `previous_time` is the timestamp of the preceding event.
    """
    datasets = Datasets(spark, source)
    note_time = F.coalesce("charttime", F.col("chartdate").cast("timestamp_ntz"))
    events = union_by_name(
        [
            _to_events(
                datasets["admissions"],
                admit=F.col("admittime"),
                discharge=F.col("dischtime"),
            ),
            _to_events(
                datasets["icustays"], icu_in=F.col("intime"), icu_out=F.col("outtime")
            ),
            _to_events(datasets["noteevents"], note=note_time),
        ]
    )
    return with_running_aggregates(
        events,
        ["subject_id"],
        ["event_time", "rank", "row_id"],
        earlier_events=total(F.lit(1)),
        previous_time=highest(F.col("event_time")),
    ).select(
        "subject_id",
        (F.col("earlier_events") + 1).alias("step"),
        F.get(F.lit(EVENT_TYPES), "rank").alias("event_type"),
        "event_time",
        "hadm_id",
        F.col("row_id").alias("source_row_id"),
        "previous_time",
    )


def _to_events(rows: DataFrame, **event_times: Column) -> DataFrame:
    event_structs = [
        F.struct(
            F.lit(EVENT_TYPES.index(event_type)).alias("rank"),
            event_time.alias("event_time"),
        )
        for event_type, event_time in event_times.items()
    ]
    events = rows.select(
        "subject_id", "hadm_id", "row_id", F.inline(F.array(*event_structs))
    )
    return events.filter(F.col("event_time").isNotNull())


def readmissions_within_30_days(
    spark: SparkSession, source: Source, days: float = 30
) -> DataFrame:
    """Find the next admission after each discharge and flag readmissions within `days` days.

    The next admission is the patient's earliest other admission starting at or after the discharge,
    with ties broken by lowest `hadm_id`. Admission and discharge events are scanned together in
    reverse chronological order, which avoids a quadratic self-join per patient.
    """
    admissions = Datasets(spark, source)["admissions"].select(
        "subject_id",
        "hadm_id",
        epoch_micros(F.col("admittime")).alias("admitted"),
        epoch_micros(F.col("dischtime")).alias("discharged"),
    )
    is_discharge = F.col("is_discharge") == 1
    event_columns = F.posexplode(F.array("admitted", "discharged")).alias(
        "is_discharge", "time"
    )
    events = (
        admissions.select("*", event_columns)
        .filter(F.col("time").isNotNull())
        .withColumns(
            {"latest": F.bitwise_not("time"), "highest_id": F.bitwise_not("hadm_id")}
        )
    )
    with_next_admission = with_running_aggregates(
        events,
        ["subject_id"],
        ["latest", "is_discharge", "highest_id"],
        following=lowest(F.when(~is_discharge, F.struct("admitted", "hadm_id"))),
    )

    # An admission discharged at or before its start can match itself; use its successor instead.
    next_after_discharge = F.max(F.when(is_discharge, F.col("following")))
    next_after_admission = F.max(F.when(~is_discharge, F.col("following")))
    is_self_match = next_after_discharge["hadm_id"] == F.col("hadm_id")
    gap_micros = F.col("next.admitted") - F.col("discharged")
    return (
        with_next_admission.filter(
            is_discharge | (F.col("admitted") >= F.col("discharged"))
        )
        .groupBy("hadm_id", "subject_id", "discharged")
        .agg(
            F.when(is_self_match, next_after_admission)
            .otherwise(next_after_discharge)
            .alias("next")
        )
        .select(
            "hadm_id",
            "subject_id",
            F.col("next.hadm_id").alias("next_hadm_id"),
            (gap_micros / MICROS_PER_DAY).alias("gap_days"),
            F.coalesce(gap_micros <= round(days * MICROS_PER_DAY), F.lit(False)).alias(
                "readmitted"
            ),
        )
    )
