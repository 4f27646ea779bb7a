"""Ordering and emptiness of arrays inside rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_structs_nulls_last(arr: Column, fields: list[str]) -> Column:
    """Sort an array of structs ascending by ``fields``, NULLs last in each.

    ``sort_array`` alone puts NULL struct fields first, so each field is
    preceded by its null flag in a sort key that is dropped afterwards.
    """

    def keyed(x: Column) -> Column:
        parts = []
        for i, f in enumerate(fields):
            parts += [x[f].isNull().alias(f"n{i}"), x[f].alias(f"k{i}")]
        return F.struct(*parts, x.alias("v"))

    return F.transform(F.sort_array(F.transform(arr, keyed)), lambda k: k["v"])


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def drop_empty_arrays(value: Column, dtype: T.DataType) -> Column:
    """Turn every empty array at any depth into NULL, so JSON omits its key.

    Walks the declared type, rebuilding structs field by field and array
    elements with ``transform``; all other values pass unchanged.
    """
    if isinstance(dtype, T.StructType):
        rebuilt = F.struct(
            *[drop_empty_arrays(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        )
        return F.when(value.isNotNull(), rebuilt)
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        if isinstance(inner, (T.StructType, T.ArrayType)):
            value = F.transform(value, lambda e: drop_empty_arrays(e, inner))
        return F.when(F.size(value) > 0, value)
    return value
