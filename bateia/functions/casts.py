"""Type conversions that return null instead of raising or coercing invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, returning null for invalid values.

    Spark's own casts would truncate 1.5 to 1 and accept "1e3", "NaN" or "5d" as prices. Here a string must
    be a plain number, ignoring surrounding spaces, and an integer must be whole and within range.
    """
    if source_type == target_type:
        return value
    if not isinstance(source_type, AtomicType):
        return F.lit(None).cast(target_type)
    converted = value.try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return F.when(value.rlike(_INTEGER_PATTERN), converted)
    if isinstance(source_type, StringType) and isinstance(target_type, FractionalType):
        return F.when(value.rlike(_DECIMAL_PATTERN), converted)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(converted == value, converted)
    return converted
