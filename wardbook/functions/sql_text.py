"""Serialization of rows to standard SQL `INSERT` statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a SQL literal, quoting all types except numbers and booleans."""
    if isinstance(data_type, BooleanType):
        literal = F.when(value, "TRUE").when(~value, "FALSE")
    elif isinstance(data_type, NumericType):
        literal = value.cast("string")
    else:
        quote = F.lit("'")
        literal = F.concat(
            quote, F.replace(value.cast("string"), quote, F.lit("''")), quote
        )
    return F.coalesce(literal, F.lit("NULL"))


def insert_statement(table_name: str, schema: StructType) -> Column:
    """Build an `INSERT` statement for each row from the columns in `schema`."""
    prefix = f"INSERT INTO {table_name} ({', '.join(schema.names)}) VALUES ("
    literals = [sql_literal(F.col(field.name), field.dataType) for field in schema]
    return F.concat(F.lit(prefix), F.concat_ws(", ", *literals), F.lit(");"))
