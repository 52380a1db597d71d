"""Data quality checks that fail a job before it writes invalid output."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class EmptyDatasetError(RuntimeError):
    """Raised when an input is empty, so a load would publish nothing or erase existing data."""


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or adds rows."""


def require_non_empty(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return `df`, or log and raise `EmptyDatasetError` if it is empty. Stops reading at the first row."""
    if df.isEmpty():
        log.error("Dataset %s is empty; nothing will be written", dataset_name)
        raise EmptyDatasetError(f"Dataset {dataset_name} is empty")
    return df
