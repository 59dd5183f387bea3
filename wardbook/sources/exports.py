"""Export JSON files and SQL scripts for other systems, in parallel and with bounded file sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.model import TABLES
from wardbook.sources.store import Store

STATEMENTS_PER_SCRIPT = 20_000

# Zero-padding wide enough for any number of scripts, so that their names sort in row order.
_RUN_DIGITS = 20

# Wrap each script in a single transaction, with foreign key checks deferred until commit.
SCRIPT_HEADER = "BEGIN TRANSACTION;\nSET CONSTRAINTS ALL DEFERRED;\n\n"
SCRIPT_FOOTER = "\n\nCOMMIT;"


def write_json(
    store: Store,
    name: str,
    rows: DataFrame,
    columns: Sequence[str],
    unique_key: str,
    array_size: int | None = None,
) -> None:
    """Write the given `columns` of each row as one JSON object per line.

    The output is JSON Lines by default. If `array_size` is set, each file is instead a JSON array
    of roughly that many objects.
    """
    lines_df = rows.select(unique_key, to_json_text(F.struct(*columns))).toDF(
        "position", "line"
    )
    if array_size is None:
        store.replace_text(name, lines_df.select("line"))
        return
    file_count = rows.count() // array_size + 1
    lines_df = lines_df.withColumn(
        "file", F.pmod(F.xxhash64("position"), F.lit(file_count))
    )
    store.replace_text(
        name, _add_header_and_footer(lines_df, "[\n", ",", "\n]"), subfolders=["file"]
    )


def read_json_objects(store: Store, name: str) -> DataFrame:
    """Read each object written by `write_json`, in either format, into a `document` text column."""
    lines_df = store[name].filter(F.col("value").startswith("{"))
    return lines_df.select(F.btrim("value", F.lit(",")).alias("document"))


def write_scripts(
    store: Store,
    name: str,
    statements_df: DataFrame,
    script_size: int = STATEMENTS_PER_SCRIPT,
) -> None:
    """Write rows of `table_name`, `row_id` and `statement` as SQL scripts.

    Each script is one transaction covering a batch of at most `script_size` consecutive row IDs
    from one table. Running the scripts in path order loads parent tables before child tables.
    """
    table_rank = F.array_position(F.lit(list(TABLES)), F.col("table_name"))
    batch_no = F.expr(f"(row_id - 1) div {script_size:d}")
    lines_df = statements_df.select(
        F.concat_ws(
            "-", table_rank, "table_name", F.lpad(batch_no, _RUN_DIGITS, "0")
        ).alias("file"),
        F.col("row_id").alias("position"),
        F.col("statement").alias("line"),
    )
    scripts_df = _add_header_and_footer(lines_df, SCRIPT_HEADER, "", SCRIPT_FOOTER)
    store.replace_text(name, scripts_df, subfolders=["file"])


def _add_header_and_footer(
    lines_df: DataFrame, header: str, separator: str, footer: str
) -> DataFrame:
    """Prepend a header to the first line of each `file` and append a footer to its last line."""
    file_window = Window.partitionBy("file").orderBy("position")
    prefix = F.when(F.lag("position").over(file_window).isNull(), header).otherwise("")
    suffix = F.when(F.lead("position").over(file_window).isNull(), footer).otherwise(
        separator
    )
    return (
        lines_df.withColumn("line", F.concat(prefix, "line", suffix))
        .sortWithinPartitions("file", "position")
        .select("file", "line")
    )
