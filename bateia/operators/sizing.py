"""Partition sizing by row count, so that per-task memory does not grow with the table.

Adaptive execution sizes partitions by compressed bytes. Narrow rows compress so well that a default-sized partition
contains millions of them, all of which are held by each hash table or sort in the task.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from bateia.session import session_settings

ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = "8m"


def estimate_task_count(df: DataFrame, fanout: int = 1) -> int:
    """Estimate the tasks needed for `fanout` times the rows of `df`, with at least one per core. Triggers a count."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-df.count() * fanout // ROWS_PER_TASK),
    )


def use_small_partitions(
    df: DataFrame, fanout: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions for high-cardinality aggregations.

    Assumes nearly `fanout` groups per input row. A task still reads at least one Parquet row group.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
        "spark.sql.shuffle.partitions": str(estimate_task_count(df, fanout)),
    }
    return session_settings(df.sparkSession, settings)
