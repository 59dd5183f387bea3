"""Accept or reject each delivered patient record in a single shuffle.

Each record's patient fields, child row counts, duplicate key errors and repaired diagnoses are
co-located by range partitioning on record number. Prefix sums in the same tasks give each record
its row id offsets. The wide admission and stay rows remain in staging and bypass this shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.model import ADMISSIONS, DIAGNOSES, ICU_STAYS, PATIENTS, Table
from wardbook.operators.codes import flag_known_codes, repair_codes
from wardbook.operators.decoding import filter_valid, refused
from wardbook.operators.frames import union_by_name
from wardbook.operators.ranges import RANGE_COLUMN
from wardbook.operators.running import with_prefix_sums
from wardbook.plans.loading.deliveries import PatientDelivery


class RecordLedger:
    """Validation results and output table rows for the well-formed records of a delivery."""

    def __init__(
        self, delivery: PatientDelivery, mapping: DataFrame, dictionary: DataFrame
    ):
        repaired = repair_codes(delivery.rows(DIAGNOSES), mapping)
        diagnoses = flag_known_codes(
            repaired, dictionary, "icd9_code", "known"
        ).selectExpr(
            "record_no",
            "struct(position, hadm_id, seq_num, icd9_code) AS diagnosis",
            "known OR icd9_code IS NULL AS fits",
        )
        patients = delivery.headings().selectExpr("record_no", "struct(*) AS patient")
        duplicates = delivery.repeating_keys().select("record_no", "reason")
        agg_exprs = (
            "collect_list(patient)[0] AS patient",
            "nullif(array_join(sort_array(collect_set(reason)), '; '), '') AS reason",
            "sort_array(collect_list(if(fits, diagnosis, NULL))) AS diagnoses",
            "collect_list(if(fits, NULL, diagnosis)) AS unknown",
        )
        partitioned = delivery.ranges().deal(
            union_by_name([patients, duplicates, diagnoses])
        )
        records = partitioned.groupBy(RANGE_COLUMN, "record_no").agg(
            *map(F.expr, agg_exprs)
        )

        count_exprs = {
            table.name: f"patient.{table.name}" for table in (ADMISSIONS, ICU_STAYS)
        }
        count_exprs |= {PATIENTS.name: "1", DIAGNOSES.name: "size(diagnoses)"}
        valid_counts = {
            name: F.expr(f"if(reason IS NULL, {expr}, 0)")
            for name, expr in count_exprs.items()
        }
        self._records = with_prefix_sums(records, "record_no", **valid_counts)
        self._delivery = delivery

    def refusals(self) -> DataFrame:
        """Return the `record_no` and `reason` of each rejected record."""
        return refused(self._records).select("record_no", "reason")

    def unknown_diagnoses(self) -> DataFrame:
        """Return the diagnoses in accepted records whose code is not in the dictionary."""
        columns = "record_no", "patient.subject_id", F.inline("unknown")
        reason = F.lit("icd9_code is not in d_icd_diagnoses").alias("reason")
        return filter_valid(self._records).select(*columns, reason)

    def rows(self, table: Table) -> DataFrame:
        """Return a table's accepted rows, with 1-based row ids ordered by record and position."""
        records = filter_valid(self._records).withColumnRenamed(table.name, "before")
        if table is PATIENTS:
            rows = records.select("before", F.lit(0).alias("position"), "patient.*")
        elif table is DIAGNOSES:
            exploded = F.posexplode("diagnoses").alias("position", "own")
            rows = records.select("before", "patient.subject_id", exploded).select(
                "*", "own.hadm_id", "own.seq_num", "own.icd9_code"
            )
        else:
            offsets = records.select("record_no", "before")
            rows = self._delivery.rows(table).join(offsets, "record_no")
        return rows.selectExpr("before + position + 1 AS row_id", *table.columns[1:])
