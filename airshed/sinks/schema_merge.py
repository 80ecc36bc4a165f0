"""Aligning rows with a table's schema, down to the fields of its structs and lists.

The merged schema has the old columns and inner fields in their order, then
the new ones.  What a frame lacks is NULL; where number types differ, the
wider one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, MapType, ShortType, StructField,
    StructType,
)

NUMBERS = (ByteType(), ShortType(), IntegerType(), LongType(), FloatType(), DoubleType())


def merged_type(old: DataType, new: DataType, name: str = "value") -> DataType:
    """The type that holds values of both; all its fields may be NULL."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        both = {f.name: f.dataType for f in old}
        for f in new:
            both[f.name] = merged_type(both[f.name], f.dataType, f"{name}.{f.name}") if f.name in both else f.dataType
        return StructType([StructField(n, t) for n, t in both.items()])
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(merged_type(old.elementType, new.elementType, name))
    if isinstance(old, MapType) and isinstance(new, MapType) and old.keyType == new.keyType:
        return MapType(old.keyType, merged_type(old.valueType, new.valueType, name))
    if old in NUMBERS and new in NUMBERS:
        wider = max(NUMBERS.index(old), NUMBERS.index(new))
        return DoubleType() if {old, new} == {LongType(), FloatType()} else NUMBERS[wider]
    if old != new:
        raise TypeError(f"{name} is {old.simpleString()} in the table and {new.simpleString()} in the new rows")
    return old


def aligned(value: Column, old: DataType, new: DataType) -> Column:
    """A column of type ``old`` as type ``new``, which ``merged_type`` made from it; NULL stays NULL."""
    if isinstance(old, StructType):
        own = {f.name: f.dataType for f in old}
        fields = [(aligned(value.getField(f.name), own[f.name], f.dataType) if f.name in own
                   else F.lit(None).cast(f.dataType)).alias(f.name) for f in new]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(old, ArrayType):
        return F.transform(value, lambda x: aligned(x, old.elementType, new.elementType))
    if isinstance(old, MapType):
        return F.transform_values(value, lambda _, x: aligned(x, old.valueType, new.valueType))
    return value if old == new else value.cast(new)


def merge_into(df: DataFrame, old: StructType) -> DataFrame:
    """``df`` with the columns of a table of schema ``old`` first, then its own new ones."""
    own = {f.name: f.dataType for f in df.schema}
    return df.select(*((aligned(F.col(f"`{f.name}`"), own[f.name], f.dataType) if f.name in own
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in merged_type(old, df.schema)))
