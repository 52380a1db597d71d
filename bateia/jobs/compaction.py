"""Compact the small files that repeated appends create in a table's partitions."""

import logging
import math
import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bateia.jobs.logs import logged
from bateia.operators.guards import RowCountError
from bateia.operators.skew import MAX_BROADCAST_ROWS, join_null_safe
from bateia.session import checkpoint
from bateia.sources.journal import PublishMode
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2
# Duplicate rows compress extremely well, so a byte target alone would not bound the number of rows per task.
TARGET_FILE_ROWS = 10_000_000
_WHOLE_TABLE_KEY = "_whole_table"


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    target_rows: int = TARGET_FILE_ROWS,
) -> DataFrame:
    """Compact each partition whose average file size is under half of `target_bytes`, if that reduces its file count.

    Output files hold about `target_bytes` or `target_rows`, whichever is reached first. An unpartitioned table is
    treated as one partition. New files are staged and their row counts validated before they replace the old ones.
    An interrupted swap is completed by the next write. Returns each partition's `files_before` and `files_after`.
    """
    keys = list(table.partition_by)
    with logged(f"compaction of {table.name}"):
        table.finish_pending()
        stats_before = stats_after = checkpoint(_get_file_stats(table))
        file_count = F.col("files")
        total_bytes = F.col("bytes")
        fragmented = stats_before.filter(
            (file_count > 1) & (total_bytes / file_count < target_bytes / 2)
        )
        if candidates := fragmented.collect():
            row_counts = (
                _read_partitions(table, candidates)
                .groupBy(*_get_grouping_columns(keys))
                .agg(F.count("*").alias("rows"))
            )
            estimated_files = F.greatest(
                total_bytes / target_bytes, F.col("rows") / target_rows
            )
            estimates = join_null_safe(
                fragmented, row_counts, keys or [_WHOLE_TABLE_KEY], "left"
            ).withColumn("_share", estimated_files)
            compaction_plan = checkpoint(
                estimates.withColumn("_files", F.ceil("_share")).filter(
                    F.col("_files") < file_count
                )
            )
            if partitions := compaction_plan.collect():
                log.info("Rewriting %d partitions", len(partitions))
                _rewrite_partitions(table, partitions, compaction_plan)
                stats_after = checkpoint(_get_file_stats(table))
        before_df = stats_before.withColumnRenamed("files", "files_before")
        after_df = stats_after.withColumnRenamed("files", "files_after")
        return join_null_safe(before_df, after_df, keys or [_WHOLE_TABLE_KEY]).select(
            *keys, "files_before", "files_after"
        )


def _get_grouping_columns(keys: list[str]) -> list[Column | str]:
    return keys or [F.lit(True).alias(_WHOLE_TABLE_KEY)]


def _get_file_stats(table: Table) -> DataFrame:
    by_partition = table.files().groupBy(
        *_get_grouping_columns(list(table.partition_by))
    )
    return by_partition.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _read_partitions(table: Table, partitions: list[Row]) -> DataFrame:
    return table.read().filter(table.in_partitions(partitions))


def _rewrite_partitions(
    table: Table, partitions: list[Row], compaction_plan: DataFrame
) -> None:
    """Rewrite each partition to its target file count, hashing on source file and row index to avoid skew."""
    keys = list(table.partition_by)
    df = _read_partitions(table, partitions)
    n_tasks = math.ceil(sum(partition["_share"] for partition in partitions))
    hashed_df = df.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    if keys:
        file_counts = compaction_plan.select(*keys, "_files")
        hashed_df = join_null_safe(
            hashed_df,
            (
                F.broadcast(file_counts)
                if len(partitions) <= MAX_BROADCAST_ROWS
                else file_counts
            ),
            keys,
        )
        n_tasks = max(n_tasks, table.spark.sparkContext.defaultParallelism)
        # Assign a partition's output files to consecutive tasks so that no two of them share a task.
        task_id = F.pmod(F.xxhash64(*keys), F.lit(n_tasks)) + F.pmod("_place", "_files")
    else:
        task_id = F.col("_place")
    repartitioned_df = hashed_df.repartitionById(
        n_tasks, F.pmod(task_id, F.lit(n_tasks)).cast("int")
    ).select(df.columns)
    mode = PublishMode.REPLACE_PARTITIONS if keys else PublishMode.REPLACE_ALL
    with table.change(
        f"compaction-{uuid.uuid4().hex}", mode, df.schema
    ) as staging_path:
        repartitioned_df.write.parquet(
            staging_path, partitionBy=keys or None, compression="snappy"
        )
        staged_df = table.spark.read.schema(df.schema).parquet(staging_path)
        _require_same_counts(df, staged_df, keys)


def _require_same_counts(old: DataFrame, new: DataFrame, keys: list[str]) -> None:
    deltas = old.select(*keys, F.lit(-1).alias("rows")).union(
        new.select(*keys, F.lit(1))
    )
    if (
        mismatches := deltas.groupBy(*keys)
        .agg(F.sum("rows").alias("gained"))
        .filter("gained != 0")
        .take(5)
    ):
        raise RowCountError(
            f"Compaction would change the row count, so the old files stay: {mismatches}"
        )
