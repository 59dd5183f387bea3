"""Expressions for arrays and structs. Null arrays are treated as empty unless noted otherwise."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

Conversion = Callable[[Column], Column]


def evaluate_once(value: Column, func: Conversion) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a constant array from one JSON string, avoiding the per-element JVM calls of `lit`."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def coalesce_to_empty(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def length(items: Column | str) -> Column:
    """Return the number of elements in an array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def flattened_size(arrays: Column | str) -> Column:
    """Return the total number of elements in an array of arrays, without copying them."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(arrays, zero, lambda acc, items: acc + length(items)), zero
    )


def flatten_arrays(arrays: Column | str) -> Column:
    """Flatten an array of arrays. The result is null only if the outer array is null."""
    return F.flatten(F.array_compact(arrays))


def convert_leaves(
    value: Column, data_type: DataType, conversions: Mapping[DataType, Conversion]
) -> Column:
    """Recursively convert values of the given types. Null arrays and structs stay null."""
    if isinstance(data_type, ArrayType) and contains_any_type(data_type, conversions):
        element_type = data_type.elementType
        return F.transform(
            value, lambda item: convert_leaves(item, element_type, conversions)
        )
    if isinstance(data_type, StructType) and contains_any_type(data_type, conversions):
        fields = [
            convert_leaves(value[field.name], field.dataType, conversions).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return conversions[data_type](value) if data_type in conversions else value


def contains_any_type(data_type: DataType, target_types: Iterable[DataType]) -> bool:
    """Return whether `data_type` is one of `target_types` or contains one at any depth."""
    if isinstance(data_type, ArrayType):
        return contains_any_type(data_type.elementType, target_types)
    if isinstance(data_type, StructType):
        return any(
            contains_any_type(field.dataType, target_types) for field in data_type
        )
    return data_type in target_types


def prune_type(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a type to the given dotted field paths, keeping their enclosing arrays and structs."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_type(data_type.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise ValueError(f"{data_type.simpleString()} has no field named {name}")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return StructType(
        [
            (
                field
                if "" in subpaths_by_field[field.name]
                else StructField(
                    field.name,
                    prune_type(field.dataType, subpaths_by_field[field.name]),
                )
            )
            for field in data_type
            if field.name in subpaths_by_field
        ]
    )


def canonicalize_array_order(value: Column, data_type: DataType) -> Column:
    """Recursively sort the arrays in `value` so that they compare as multisets."""
    if isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: canonicalize_array_order(item, data_type.elementType)
        )
        return F.sort_array(coalesce_to_empty(items))
    if isinstance(data_type, StructType):
        fields = [
            canonicalize_array_order(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.struct(*fields)
    return value
