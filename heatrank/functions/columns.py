"""Expressions over columns whose names come from a caller or a file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

WORD_BYTES = 8


def quoted_col(name: str) -> Column:
    """Return a column reference, backtick-quoted so the name can contain special characters."""
    return col("`" + name.replace("`", "``") + "`")


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: one word per column, plus variable-length data."""
    size = lit(WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    return sum(
        (
            _variable_length_bytes(quoted_col(field.name), field.dataType)
            for field in df.schema
        ),
        size,
    )


def _variable_length_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the bytes a value uses beyond its fixed-width slot."""
    if isinstance(dtype, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(dtype, AtomicType | NullType):
        size = lit(0)
    elif isinstance(dtype, StructType):
        field_sizes = (
            _variable_length_bytes(value.getField(field.name), field.dataType)
            for field in dtype
        )
        size = sum(field_sizes, lit(WORD_BYTES * len(dtype)))
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size = array_size(value).cast("bigint") * WORD_BYTES
    else:
        size = octet_length(to_json(value))
    return coalesce(size, lit(0)).cast("bigint")
