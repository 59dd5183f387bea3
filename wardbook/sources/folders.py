"""The directory layout of a single write, and scans that enable partition pruning.

    patient_docs/<id>/id_from=10001/id_to=11840/split=x46/part-*.parquet

Scans add a predicate that each ID lies within its partition's bounds. It holds for every row, but
when a query filters on a single ID, Spark propagates that constant and derives a partition filter.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.frames import empty_frame, union_by_name
from wardbook.operators.ranges import LOWEST_ID
from wardbook.sources.files import Location

# Metadata columns that a read schema may request: a row's source file and its partition's bounds.
FILE_COLUMN = "_file"
BOUND_COLUMNS = ("id_from", "id_to")

_SPLIT_COLUMN = "split"
_ROW_GROUPS_PER_RANGE = 20
_PAGES_PER_ROW_GROUP = 10


@dataclass(frozen=True)
class Layout:
    """A layout sorted by `keys` and range-partitioned by the first key, or unsorted without keys.

    Each range is subpartitioned by the string column `split_by`. Bloom filters on the `filtered`
    columns and small pages allow further data skipping, including for lookups by non-leading keys.
    """

    keys: tuple[str, ...] = ()
    filtered: tuple[str, ...] = ()
    split_by: str | None = None
    rows_per_range: int = 200_000

    @property
    def subfolders(self) -> dict[str, str]:
        """The partition columns and their data types."""
        range_columns = dict.fromkeys(BOUND_COLUMNS if self.keys else (), "long")
        return range_columns | ({_SPLIT_COLUMN: "string"} if self.split_by else {})

    def write(self, rows: DataFrame, folder: str) -> int:
        """Write rows and return the observed count. Keyed layouts require the `BOUND_COLUMNS`."""
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        options = {}
        if self.split_by:
            # Encode the value, since partition paths do not distinguish empty strings from null.
            rows = rows.withColumn(
                _SPLIT_COLUMN, F.concat(F.lit("x"), F.hex(self.split_by))
            )
        if self.keys:
            rows = rows.sortWithinPartitions(*self.subfolders, *self.keys)
            options = self._options()
        rows.write.options(**options).parquet(folder, partitionBy=list(self.subfolders))
        return observation.get["rows"]

    def _options(self) -> dict[str, object]:
        rows_per_group = max(
            self.rows_per_range // _ROW_GROUPS_PER_RANGE, _PAGES_PER_ROW_GROUP
        )
        return {
            **{f"parquet.bloom.filter.enabled#{name}": True for name in self.filtered},
            **{
                f"parquet.bloom.filter.expected.ndv#{name}": rows_per_group
                for name in self.filtered
            },
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.page.row.count.limit": rows_per_group // _PAGES_PER_ROW_GROUP,
            "maxRecordsPerFile": 0,
        }


@dataclass(frozen=True)
class WriteEntry:
    """Metadata for one write: its `folder`, its active `paths` and the number of `rows` written.

    The row count is unknown if the directory, or single file, was added to the store externally.
    """

    folder: str
    paths: tuple[str, ...]
    layout: Layout = Layout()
    rows: int | None = None

    def near(
        self, spark: SparkSession, key: str, ids: Collection[int | None]
    ) -> WriteEntry:
        """Prune to the range partitions that may contain the IDs, so the rest are never listed."""
        if self.layout.keys[:1] != (key,):
            return self
        paths = self.paths
        if paths == (self.folder,):
            names = Location(spark, self.folder).names(f"{BOUND_COLUMNS[0]}=*")
            paths = [f"{self.folder}/{name}" for name in names]
        lower_bound_by_path = {
            path: int(re.search(r"-?\d+", path[len(self.folder) :])[0])
            for path in paths
        }
        lower_bounds = sorted(set(lower_bound_by_path.values()))
        matched_bounds = set()
        for value in (LOWEST_ID if value is None else value for value in ids):
            matched_bounds.update(
                lower_bounds[
                    max(bisect_left(lower_bounds, value) - 1, 0) : bisect_right(
                        lower_bounds, value
                    )
                ]
            )
        return replace(
            self,
            paths=tuple(
                path for path in paths if lower_bound_by_path[path] in matched_bounds
            ),
        )


def scan_writes(
    spark: SparkSession,
    writes: Iterable[WriteEntry],
    schema: StructType,
    file_format: str,
) -> DataFrame:
    """Read the columns and nested fields in `schema`, using one scan per layout."""
    managed_paths, dfs = defaultdict(list), []
    for write in writes:
        if not write.folder.endswith(".parquet"):
            managed_paths[write.folder.rpartition("/")[0], write.layout] += write.paths
        elif write.paths:
            # Only externally written datasets can have arbitrary partition columns.
            options = (
                {} if write.paths == (write.folder,) else {"basePath": write.folder}
            )
            dfs.append(
                _scan_paths(
                    spark, list(write.paths), schema, file_format, write.layout, options
                )
            )
    for (base_path, layout), paths in managed_paths.items():
        # Each write has its own root directory, which partition discovery would otherwise reject.
        partition_options = {"basePath": base_path, "ignoreInvalidPartitionPaths": True}
        options = (
            partition_options if layout.subfolders else {"recursiveFileLookup": True}
        )
        if paths:
            dfs.append(_scan_paths(spark, paths, schema, file_format, layout, options))
    return union_by_name(dfs) if dfs else empty_frame(spark, schema)


def _scan_paths(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: str,
    layout: Layout,
    options: dict,
) -> DataFrame:
    read_schema = StructType(
        [
            field
            for field in schema
            if field.name not in (FILE_COLUMN, *layout.subfolders)
        ]
    )
    for name, data_type in layout.subfolders.items():
        read_schema.add(name, data_type)
    df = spark.read.load(paths, file_format, read_schema, **options)
    if FILE_COLUMN in schema.names:
        df = df.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
    if layout.split_by in schema.names:
        df = df.withColumn(
            layout.split_by, F.unhex(F.substr(_SPLIT_COLUMN, F.lit(2))).cast("string")
        )
    if layout.keys and layout.keys[0] in schema.names:
        is_within_bounds = F.col(layout.keys[0]).between(*map(F.col, BOUND_COLUMNS))
        df = df.filter(F.coalesce(is_within_bounds, F.lit(True)))
    columns_to_drop = [name for name in layout.subfolders if name not in schema.names]
    return df.drop(*columns_to_drop) if columns_to_drop else df
