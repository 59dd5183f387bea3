"""Read and write the six tables in a relational database using Spark's JDBC source.

The JDBC driver JAR must be on Spark's classpath. `properties` are passed to the connection
unchanged; use them to supply the username and password.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import TABLES, Table


def read_database(
    spark: SparkSession, url: str, properties: Mapping[str, str], connections: int = 16
) -> dict[str, DataFrame]:
    """Read the six tables as a source for any job, partitioning each read by `row_id` range."""
    properties = {"preferTimestampNTZ": "true", "fetchsize": "10000", **properties}
    return {
        name: _read(spark, url, table, properties, connections)
        for name, table in TABLES.items()
    }


def _read(
    spark: SparkSession,
    url: str,
    table: Table,
    properties: dict[str, str],
    connections: int,
) -> DataFrame:
    bounds_query = (
        f"(SELECT min(row_id) AS low, max(row_id) AS high FROM {table.name}) extent"
    )
    min_row_id, max_row_id = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    df = spark.read.jdbc(
        url,
        table.name,
        column="row_id",
        lowerBound=min_row_id or 0,
        upperBound=(max_row_id or 0) + 1,
        numPartitions=connections,
        properties=properties,
    )
    return df.select(*[F.col(field.name).cast(field.type) for field in table.fields])


def append_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    connections: int = 16,
) -> None:
    """Append any of the six tables present in `tables` to the database, parent tables first.

    Each task commits independently. If a task is retried after committing, the job fails with a
    primary key violation, so no duplicate rows are stored.
    """
    properties = {"batchsize": "10000", "numPartitions": str(connections), **properties}
    for name, table in TABLES.items():
        if name in tables:
            df = tables[name].select(*table.columns)
            df.write.jdbc(url, name, mode="append", properties=properties)
