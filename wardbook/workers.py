"""Passing partitions through this package's numpy code, as Arrow batches in Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.session import create_scratch_dir
from wardbook.sources.files import Location

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package = weakref.WeakSet()
_distribution_lock = threading.Lock()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterator], schema: str
) -> DataFrame:
    """Pass each partition through `function`, which yields sequences of columns."""
    distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    # Plans show this name.
    typed.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(typed, schema)


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a file of a unique name to the shared folder, and return its path."""
    path = f"{create_scratch_dir(spark, 'shipped')}/wardbook-{uuid.uuid4().hex}{suffix}"
    Location(spark, path).publish(content)
    return path


def distribute_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package = Path(__file__).parent
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_shared_file(spark, ".zip", content.getvalue())
        )
        _contexts_with_package.add(spark.sparkContext)
