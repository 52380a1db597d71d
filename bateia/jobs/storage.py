"""Measure the savings from columnar storage, Gold aggregation and date partition pruning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.text import quoted
from bateia.operators.periods import Period
from bateia.sources.tables import Table

_REPORT_SCHEMA = (
    "comparison string, baseline string, baseline_rows bigint, baseline_files bigint, baseline_bytes bigint, "
    "candidate string, candidate_rows bigint, candidate_files bigint, candidate_bytes bigint"
)


def build_storage_report(
    bronze: DataFrame, silver: Table, gold: Table, period: Period
) -> DataFrame:
    """Return baseline and candidate row, file and byte counts, with the fraction of bytes saved.

    Compares Bronze as CSV with Bronze as Parquet, Silver with Gold, and a full scan of each layer with a scan
    pruned to `period`. A scan's size is the total size of the files it opens. `bronze` must be read from
    files. Nothing is written: the CSV size is the sum of every row's serialized size.
    """
    spark = bronze.sparkSession
    csv_stats, parquet_stats = _measure_formats(bronze)
    full_silver_stats, pruned_silver_stats = _measure_layer(silver, period.contains())
    full_gold_stats, pruned_gold_stats = _measure_layer(gold, period.contains())
    comparisons = [
        (
            "file_format",
            "Bronze as CSV",
            *csv_stats,
            "Bronze as stored in Parquet",
            *parquet_stats,
        ),
        ("aggregation", "Silver", *full_silver_stats, "Gold", *full_gold_stats),
        (
            "silver_pruning",
            "Silver",
            *full_silver_stats,
            f"Silver, {period}",
            *pruned_silver_stats,
        ),
        (
            "gold_pruning",
            "Gold",
            *full_gold_stats,
            f"Gold, {period}",
            *pruned_gold_stats,
        ),
    ]
    report_df = spark.createDataFrame(comparisons, _REPORT_SCHEMA)
    return report_df.withColumn(
        "bytes_saved", 1 - F.try_divide("candidate_bytes", "baseline_bytes")
    )


def _measure_formats(bronze: DataFrame) -> list[tuple[int, int, int]]:
    """Return (rows, files, bytes) for Bronze as CSV with one header per file, and as currently stored."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    line_bytes = (
        F.octet_length(F.to_csv(F.struct(*map(quoted, bronze.columns)), options)) + 1
    )
    file_stats_df = bronze.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.count("*").alias("rows"), F.sum(line_bytes).alias("csv_bytes")
    )
    totals = file_stats_df.agg(
        F.count("*"), F.sum("rows"), F.sum("csv_bytes"), F.sum("file_size")
    ).first()
    n_files, n_rows, csv_bytes, stored_bytes = (total or 0 for total in totals)
    header_bytes = len(",".join(bronze.columns).encode()) + 1
    return [
        (n_rows, n_files, csv_bytes + n_files * header_bytes),
        (n_rows, n_files, stored_bytes),
    ]


def _measure_layer(
    table: Table, partition_filter: Column
) -> list[tuple[int, int, int]]:
    """Return (rows, files, bytes) for the whole table and for the partitions matching `partition_filter`."""
    n_rows, n_matching_rows = (
        table.read().agg(F.count("*"), F.count_if(partition_filter)).first()
    )
    file_stats = (
        table.files()
        .agg(
            *_aggregate_file_stats(F.lit(True)),
            *_aggregate_file_stats(partition_filter),
        )
        .first()
    )
    return [(n_rows, *file_stats[:2]), (n_matching_rows, *file_stats[2:])]


def _aggregate_file_stats(predicate: Column) -> list[Column]:
    return [
        F.count_if(predicate),
        F.coalesce(F.sum(F.when(predicate, F.col("length"))), F.lit(0)),
    ]
