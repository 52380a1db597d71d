"""List membership predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_isin(column: str, values: Iterable) -> Column:
    """Check whether `column` is in `values`, which may include null. Never returns null."""
    distinct = dict.fromkeys(values)
    is_match = F.col(column).isNotNull() & F.col(column).isin(
        [value for value in distinct if value is not None]
    )
    return is_match | F.col(column).isNull() if None in distinct else is_match
