"""Readers that load uploaded text files as numbered lines, and shared helpers for line parsers.

A parser takes `LINE_SCHEMA` rows and adds `status`, `reason` and the 21 typed fields. Every line is
marked as accepted, rejected (with a reason) or skipped, so none is silently dropped.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bateia.functions.dates import to_utc_ntz
from bateia.operators.skew import join_per_key
from bateia.schemas import LINE_SCHEMA, RECEIVED_AT, SALE_COLUMNS
from bateia.session import session_settings
from bateia.sources.files import Folder

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Unique key of a line, stable across reloads of its file.
LINE_KEY = ("arquivo", "id_linha")

LineParser = Callable[[DataFrame], DataFrame]


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read many files per task.

    By default, Spark launches one listing task per input path and assumes a 4 MB open cost per file when packing
    read tasks. For uploads of a few kilobytes, task startup overhead far exceeds the actual work.
    """
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    return session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
            "spark.sql.files.openCostInBytes": "64k",
        },
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all UTF-8 text files under `path` as numbered lines."""
    return with_line_numbers(
        _with_file_metadata(spark.read.option("recursiveFileLookup", True).text(path))
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from the given files, treating `paths` as literals rather than glob patterns.

    `with_line_numbers` scans its input twice, so cache the result first to read each file only once.
    """
    return _with_file_metadata(
        spark.read.text([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths])
    )


def list_uploads(spark: SparkSession, base_path: str) -> DataFrame:
    """List the files under `base_path` without opening them. Spark skips hidden and zero-byte files.

    Returns each file's `path`, `uri` (as referenced by its lines), `arquivo` (relative to `base_path`), `length`
    and `modified_at`.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base_path)
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, base_path).absolute) + 2))
    return files_df.select(
        "path",
        F.col("_metadata.file_path").alias("uri"),
        F.when(relative_path == "", F.substring_index("path", "/", -1))
        .otherwise(relative_path)
        .alias("arquivo"),
        "length",
        file_arrival_time().alias("modified_at"),
    )


def stream_uploads(
    spark: SparkSession, path: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Stream lines from text files arriving under `path`. Apply `with_line_numbers` to each micro-batch."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that ingests each new file once, even if it arrives with an old modification time."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def file_arrival_time() -> Column:
    """Return the source file's modification time in UTC, used as the row's arrival time."""
    return to_utc_ntz(F.col("_metadata.file_modification_time"))


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based line number per file as `id_linha`, unless the column already exists.

    Spark reads large files in blocks and assigns consecutive row IDs within each block. A first pass computes each
    block's first ID and the number of preceding lines. Only these offsets are shuffled, never the text, and the
    line numbers are independent of the block size.
    """
    if "id_linha" in lines_df.columns:
        return lines_df
    block_keys = ["arquivo", "_block"]
    indexed_df = lines_df.withColumn("_position", F.monotonically_increasing_id())
    running_window = (
        Window.partitionBy("arquivo")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(F.min("_position").alias("_first"), F.count("*").alias("_lines"))
        .withColumn("_before", F.sum("_lines").over(running_window) - F.col("_lines"))
    )
    row_offset = F.col("_position") - F.col("_first")
    line_number = F.when(
        row_offset.between(0, F.col("_lines") - 1), F.col("_before") + row_offset + 1
    ).otherwise(
        F.raise_error(
            "The files were split differently between two reads; run the load again"
        )
    )
    return (
        join_per_key(indexed_df, offsets_df, block_keys, F.col("_lines"))
        .withColumn("id_linha", line_number)
        .select(*LINE_SCHEMA.names)
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return accepted lines as Bronze rows, with their source file and line number."""
    return parsed_df.filter(F.col("status") == ACCEPTED).select(
        "id_linha", *SALE_COLUMNS, RECEIVED_AT, "arquivo"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their source file, line number, raw text and rejection reason."""
    return parsed_df.filter(F.col("status") == REJECTED).select(
        *LINE_SCHEMA.names, "reason"
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so the optimizer cannot inline it into every dependent filter."""
    return F.explode(F.array(expr))


def with_parse_status(
    typed_df: DataFrame, skip_condition: Column, reject_reason: Column
) -> DataFrame:
    """Add `status` and `reason` to lines with the 21 typed fields. `reject_reason` is null for valid lines."""
    flagged_df = typed_df.withColumns(
        {"_skip": skip_condition, "reason": F.when(~skip_condition, reject_reason)}
    )
    status = (
        F.when(F.col("_skip"), SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return flagged_df.select(
        *LINE_SCHEMA.names, status.alias("status"), "reason", *SALE_COLUMNS
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("_block"),
        file_arrival_time().alias(RECEIVED_AT),
        F.col("value").alias("linha"),
    )
