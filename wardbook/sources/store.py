"""A directory of named datasets with atomic commits across all of them.

Every write goes to a new directory. A commit publishes a manifest that lists the current paths:

    root/_current/0000000002.json
    root/patients/<id>/part-*.parquet

A job that fails before committing leaves the store unchanged, and a job can safely replace a
dataset it is reading. Files are never overwritten or deleted. External `<name>.parquet` entries in
the root are also registered as datasets, so any directory of Parquet tables is a valid store.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.errors import MissingInputError
from wardbook.model import SCHEMAS
from wardbook.operators.frames import empty_frame, union_by_name
from wardbook.session import create_scratch_dir
from wardbook.sources.files import Location
from wardbook.sources.folders import Layout, WriteEntry, scan_writes

log = logging.getLogger(__name__)

_TEXT_SCHEMA = StructType().add("value", "string")


class Store(Mapping[str, DataFrame]):
    """A snapshot of the datasets under `root`, keyed by name and taken when the store is opened.

    Changes are visible through this instance immediately, and are committed when the enclosing
    `with` block exits without an error. Only one writer is supported at a time: if two overlap,
    the second to commit fails with `FileExistsError` and its changes are not applied.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._load()

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, self.schema(name))

    def __contains__(self, name: object) -> bool:
        return name in self._datasets

    def __iter__(self) -> Iterator[str]:
        return iter(self._datasets)

    def __len__(self) -> int:
        return len(self._datasets)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not None:
            self._load()
            return
        manifest = {
            "datasets": self._datasets,
            "taken_in": self._taken_in,
            "last_batches": self.last_batches,
        }
        self._state_file(self._version + 1).publish(json.dumps(manifest).encode())
        self._version += 1

    def folders(self, name: str) -> list[str]:
        """Return the paths that contain a dataset's current files."""
        return [f"{self.root}/{folder}" for folder in self._entry(name)["folders"]]

    def writes(self, name: str) -> list[WriteEntry]:
        """Return a dataset's current paths grouped by the write that created them, oldest first."""
        entry = self._entry(name)
        paths_by_folder = defaultdict(list)
        for path in entry["folders"]:
            paths_by_folder[_get_write_folder(path)].append(f"{self.root}/{path}")

        def build_write_entry(folder: str) -> WriteEntry:
            row_count, *layout = entry.get("writes", {}).get(folder, [None])
            layout = Layout(
                *[
                    tuple(value) if isinstance(value, list) else value
                    for value in layout
                ]
            )
            return WriteEntry(
                f"{self.root}/{folder}",
                tuple(paths_by_folder[folder]),
                layout,
                row_count,
            )

        return list(map(build_write_entry, paths_by_folder))

    def copies(self, name: str) -> dict[str, dict]:
        """Return the metadata of a dataset's bucketed copies, keyed by label.

        A copy is invalidated when any dataset listed in its `reads` changes.
        """
        return self._entry(name).setdefault("bucketed", {})

    def coverage(self, name: str) -> dict:
        """Return metadata on what an index dataset covers. It is reset when the dataset changes."""
        return self._entry(name).setdefault("coverage", {})

    def paths_in_use(self) -> list[str]:
        """Return the current paths of all datasets and their bucketed copies."""
        copies = [copy for name in self for copy in self.copies(name).values()]
        copy_paths = [folder for copy in copies for folder in copy["parts"]]
        dataset_paths = [
            path for entry in self._datasets.values() for path in entry["folders"]
        ]
        return [f"{self.root}/{path}" for path in dataset_paths + copy_paths]

    def inventory(self) -> dict[str, bool]:
        """Map every write directory in the store to whether it contains any current files."""
        all_folders = self._plain_entries()
        for entry in set(Location(self.spark, self.root).names("[!_.]*")) - set(
            all_folders
        ):
            write_folders = Location(self.spark, f"{self.root}/{entry}").names(
                "[0-9a-f]" * 32
            )
            all_folders += [f"{entry}/{folder}" for folder in write_folders]
        active_folders = {
            _get_write_folder(path[len(self.root) + 1 :])
            for path in self.paths_in_use()
        }
        return {
            f"{self.root}/{folder}": folder in active_folders
            for folder in sorted(all_folders)
        }

    def schema(self, name: str) -> StructType:
        """Return the schema that a dataset was written with."""
        schema_json = self._entry(name)["schema"]
        if schema_json:
            return StructType.fromJson(schema_json)
        return SCHEMAS.get(name) or self.spark.read.parquet(*self.folders(name)).schema

    def read(
        self, name: str, schema: StructType, writes: Iterable[WriteEntry] | None = None
    ) -> DataFrame:
        """Read the columns and nested fields in `schema`, optionally from only the given `writes`."""
        writes = self.writes(name) if writes is None else writes
        return scan_writes(self.spark, writes, schema, self._entry(name)["format"])

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty dataset with the given schema, replacing any existing one."""
        self._record(name, schema, [])

    def drop(self, name: str) -> None:
        """Remove a dataset from the store if it exists."""
        self._end_copies_of(name)
        self._datasets.pop(name, None)

    def replace(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Replace the contents of a dataset with `rows`."""
        self._write(name, rows, layout, earlier=[])

    def append(
        self, name: str, rows: DataFrame, layout: Layout = Layout()
    ) -> WriteEntry:
        """Append `rows` to a dataset.

        Schemas are merged at any nesting depth; fields missing from either side are read as null.
        """
        incoming_schema = rows.drop(*layout.subfolders).schema.simpleString()
        if name in self and incoming_schema != self.schema(name).simpleString():
            rows = union_by_name(
                [empty_frame(rows.sparkSession, self.schema(name)), rows]
            )
        return self._write(
            name, rows, layout, self.writes(name) if name in self else []
        )

    def retain(self, name: str, writes: Sequence[WriteEntry]) -> None:
        """Restrict a dataset to the paths in `writes`, which must already belong to it."""
        self._record(name, self.schema(name), writes)

    def replace_sifted(self, name: str, rows: DataFrame) -> None:
        """Write valid rows (null `reason`) to `name` and rejects to `refused_<name>` in one pass."""
        folder = self.new_folder(name)
        observation = Observation()
        is_rejected = F.col("reason").isNotNull()
        flagged_df = rows.withColumn("refused", is_rejected).observe(
            observation,
            F.count_if(~is_rejected).alias("false"),
            F.count_if(is_rejected).alias("true"),
        )
        flagged_df.write.partitionBy("refused").parquet(folder)
        for dataset, schema, partition in (
            (name, rows.drop("reason").schema, "false"),
            (f"refused_{name}", rows.schema, "true"),
        ):
            write = WriteEntry(
                folder,
                (f"{folder}/refused={partition}",),
                rows=observation.get[partition],
            )
            self._record(dataset, schema, [write] if write.rows else [])

    def replace_text(
        self, name: str, lines_df: DataFrame, subfolders: Sequence[str] = ()
    ) -> None:
        """Replace a dataset with the text column of `lines_df`, partitioned by `subfolders`."""
        folder = self.new_folder(name)
        lines_df.write.option("maxRecordsPerFile", 0).partitionBy(*subfolders).text(
            folder
        )
        self._record_text(name, folder)

    def replace_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a small report as a single CSV file with a header, and read it back."""
        folder = self.new_folder(name)
        report_df.repartition(1).sortWithinPartitions(*report_df.columns).write.csv(
            folder, header=True
        )
        self._record_text(name, folder)
        return self.spark.read.csv(folder, schema=report_df.schema, header=True)

    def row_count(self, name: str) -> int:
        """Return a dataset's row count from write metadata, falling back to a scan."""
        writes = self.writes(name)
        has_exact_counts = all(
            write.rows is not None and write.paths == (write.folder,)
            for write in writes
        )
        if has_exact_counts and self._entry(name)["format"] == "parquet":
            return sum(write.rows for write in writes)
        return self[name].count()

    def log_row_counts(self, names: Sequence[str]) -> None:
        """Log the row count of each named dataset."""
        for name in names:
            log.info("%s/%s holds %d rows", self.root, name, self.row_count(name))

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a new write to a dataset."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def _write(
        self, name: str, rows: DataFrame, layout: Layout, earlier: list[WriteEntry]
    ) -> WriteEntry:
        folder = self.new_folder(name)
        write = WriteEntry(folder, (folder,), layout, layout.write(rows, folder))
        self._record(name, rows.drop(*layout.subfolders).schema, [*earlier, write])
        return write

    def _record_text(self, name: str, folder: str) -> None:
        log.info("wrote %s", folder)
        self._record(
            name, _TEXT_SCHEMA, [WriteEntry(folder, (folder,), rows=0)], "text"
        )

    def _load(self) -> None:
        versions = Location(self.spark, f"{self.root}/_current").names("*.json")
        self._version = int(versions[-1].removesuffix(".json")) if versions else 0
        manifest = (
            json.loads(self._state_file(self._version).read_text()) if versions else {}
        )
        self._datasets = manifest.get("datasets", {})
        self.last_batches = manifest.get("last_batches", {})
        # Register each external table only once, so that it does not reappear after being dropped.
        self._taken_in = self._plain_entries()
        for entry in self._taken_in:
            name = entry.removesuffix(".parquet")
            if name not in self and entry not in manifest.get("taken_in", ()):
                path = f"{self.root}/{entry}"
                self._record(name, None, [WriteEntry(path, (path,))])

    def _plain_entries(self) -> list[str]:
        return Location(self.spark, self.root).names("*.parquet")

    def _state_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_current/{version:010d}.json")

    def _entry(self, name: str) -> dict:
        if name not in self._datasets:
            raise MissingInputError(f"{self.root} holds no dataset named {name}")
        return self._datasets[name]

    def _end_copies_of(self, name: str) -> None:
        # Jobs modify several datasets concurrently, so iterate over snapshots of the dicts.
        for copies in [
            entry.get("bucketed", {}) for entry in self._datasets.copy().values()
        ]:
            for label, copy in copies.copy().items():
                if name in copy["reads"]:
                    copies.pop(label, None)

    def _record(
        self,
        name: str,
        schema: StructType | None,
        writes: Sequence[WriteEntry],
        file_format: str = "parquet",
    ) -> None:
        self._end_copies_of(name)
        relative_slice = slice(len(self.root) + 1, None)
        self._datasets[name] = {
            "format": file_format,
            "schema": schema.jsonValue() if schema else None,
            "folders": [
                path[relative_slice] for write in writes for path in write.paths
            ],
            "writes": {
                write.folder[relative_slice]: [write.rows, *astuple(write.layout)]
                for write in writes
            },
        }


def _get_write_folder(path: str) -> str:
    """Return the write directory that contains a path given relative to the store root."""
    entry, *segments = path.split("/")
    return entry if entry.endswith(".parquet") else f"{entry}/{segments[0]}"


def open_target(spark: SparkSession, target: str | os.PathLike | None) -> Store:
    """Open a job's output store. Without a target, use a scratch directory for a dry run."""
    return Store(spark, target or create_scratch_dir(spark, "trial"))
