"""Read delivered JSON and CSV files into the raw datasets used by the loaders and validators.

Files of any size, in either format, are split into records in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import ConstraintViolationError
from wardbook.functions.json_values import WRAPPER_KEY
from wardbook.model import TABLES, Table
from wardbook.operators.decoding import decode_csv_records, refused
from wardbook.operators.running import number_rows
from wardbook.session import materialize
from wardbook.sources import csv_records, json_records

_RECORDS_PER_PART = 1_000


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files into the `note_json_files` schema, numbered in path order.

    A file larger than `json_records.MAX_WHOLE_BYTES` is split into consecutively numbered parts
    that preserve record order. If such a file is malformed, it yields a single row with null text.
    """
    files_df = _read_whole_files(spark, path)
    is_large = F.col("length") > json_records.MAX_WHOLE_BYTES
    parts_df = files_df.filter(~is_large).selectExpr(
        "struct(path, 0L AS part) AS part", "content"
    )
    if not files_df.filter(is_large).isEmpty():
        sorted_records = F.sort_array(
            F.collect_list(F.struct("position", "json_text"))
        )["json_text"]
        wrapped_json = F.format_string(
            f'{{"{WRAPPER_KEY}":[%s]}}', F.array_join(sorted_records, ",")
        )
        large_file_parts_df = (
            json_records.read_records(spark, path, is_large)
            .groupBy(
                F.expr(
                    f"struct(path, position div {_RECORDS_PER_PART} AS part) AS part"
                )
            )
            .agg(F.when(F.bool_and("readable"), wrapped_json).alias("content"))
        )
        parts_df = parts_df.unionByName(materialize(large_file_parts_df, "file-parts"))
    numbered_df = parts_df.join(_index_path_values(parts_df, "part", "file_no"), "part")
    return numbered_df.select("file_no", F.col("content").alias("json_text"))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files in any of the four envelope formats into the `patient_json` schema.

    A malformed file yields a single record, which every loader rejects.
    """
    return json_records.read_records(spark, path).selectExpr(
        "record_no",
        "if(readable, to_json(try_parse_json(json_text)), json_text) AS json_text",
    )


def read_unwrapped(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of JSON files into the output schema of `explode_json_files`."""
    return json_records.read_records(spark, path).selectExpr(
        "file_no",
        "position",
        "if(readable, try_parse_json(json_text), NULL) AS sent",
        "if(readable, NULL, json_text) AS json_text",
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into the `patient_json` schema."""
    lines_df = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("json_text"),
        )
        .filter(F.trim("json_text") != "")
    )
    numbered_df = number_rows(
        materialize(lines_df, "lines"), ["path", "block", "line"], "record_no"
    )
    return numbered_df.select("record_no", "json_text")


def read_csv_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the CSV files in a directory into the `csv_records` schema.

    Each file is named after its table (case-insensitive). Files in the same directory form one
    delivery, and deliveries are numbered in path order. `stray_files` lists files with other names.
    """
    folder = F.regexp_replace("path", "[^/]*$", "")
    is_known_table = _table_name().isin(*TABLES)
    files_df = (
        _read_whole_files(spark, path)
        .filter(is_known_table)
        .withColumn("folder", folder)
    )
    records_df = csv_records.read_records(spark, path, is_known_table).withColumn(
        "folder", folder
    )
    return records_df.join(
        _index_path_values(files_df, "folder", "delivery_no"), "folder"
    ).select(
        "delivery_no", _table_name().alias("target_table"), "record_no", "csv_text"
    )


def stray_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files under a CSV delivery directory whose names do not match any table."""
    unmatched_df = _read_whole_files(spark, path).filter(~_table_name().isin(*TABLES))
    return unmatched_df.select(
        "path", F.lit("file is not named <table>.csv").alias("reason")
    )


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files, regardless of name, into a table's schema, failing on any invalid record.

    Fields are mapped by position and parsed strictly; headers are skipped without validation. The
    `ConstraintViolationError` identifies the first invalid record. Keys are not checked across
    rows. Unlike in deliveries, timestamps may have up to six fractional digits, matching the
    stored tables.
    """
    records_df = csv_records.read_records(spark, path).withColumnRenamed(
        "path", "delivery_no"
    )
    records_df = records_df.withColumn("target_table", F.lit(table.name))
    decoded_df = decode_csv_records(records_df, [table], fractions=True)
    decoded_df = materialize(decoded_df.drop("csv_text", "faults"), "csv-table")
    bad_row = (
        refused(decoded_df).drop(table.name).orderBy("delivery_no", "record_no").first()
    )
    if bad_row:
        raise ConstraintViolationError(
            f"{bad_row.delivery_no}, record {bad_row.record_no}: {bad_row.reason}"
        )
    return decoded_df.select(f"{table.name}.*")


def read_code_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object mapping raw codes to corrected ones into the `icd9_code_mapping` schema."""
    code_map = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        F.explode(code_map).alias("raw_code", "icd9_code")
    )


def _table_name() -> Column:
    return F.lower(F.regexp_extract("path", r"(?i)([^/]+)\.csv$", 1))


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "length", F.col("content").cast("string"))


def _index_path_values(
    files_df: DataFrame, column: str, index_column: str
) -> DataFrame:
    """Number the distinct values of a path-derived column without opening any files."""
    index_df = number_rows(files_df.select(column).distinct(), [column], index_column)
    return materialize(index_df, "file-numbers")
