"""Helpers for reading file streams and writing their micro-batches to tables with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bateia.schemas import BRONZE_SCHEMA, RECEIVED_AT, SOURCE_SCHEMA
from bateia.session import session_settings
from bateia.sources.uploads import create_file_stream_reader, file_arrival_time

# Callback that receives a micro-batch and a batch ID that is stable across replays.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without `interval`, the query processes all available data and stops, which suits upload-triggered jobs.
    With an interval such as "5 minutes", it keeps running on a processing-time trigger.
    """

    checkpoint: str
    interval: str | None = None


def read_bronze_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Stream Bronze Parquet files from `path`, oldest first, with at most `files_per_batch` per micro-batch.

    Files may use the original source column names. A missing arrival time defaults to the file's arrival time.
    """
    # Spark's column resolution is case-insensitive but accent-sensitive.
    schema = StructType([*BRONZE_SCHEMA, SOURCE_SCHEMA["Mês"]])
    stream_df = (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )
    coalesced_cols = {
        "mes": F.coalesce("mes", "Mês"),
        RECEIVED_AT: F.coalesce(RECEIVED_AT, file_arrival_time()),
    }
    return stream_df.withColumns(coalesced_cols).drop("Mês")


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each micro-batch of `stream_df`.

    Spark replays the last batch after an interruption, so `write_batch` must use the batch ID as an idempotency key.
    The ID includes the checkpoint's query ID, so two streams can write to the same table without ID collisions.
    """

    def write_with_id(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "Spark did not name the stream that this batch belongs to"
            )
        # Stateful queries disable AQE, but it is safe to re-enable downstream of the stateful operator.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, f"{query_id}-{batch_number}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", schedule.checkpoint
    )
    trigger = (
        {"availableNow": True}
        if schedule.interval is None
        else {"processingTime": schedule.interval}
    )
    return writer.trigger(**trigger).foreachBatch(write_with_id).start()


def parse_batch_number(batch_id: str) -> int:
    """Extract the zero-based batch number from `batch_id`. Numbering continues across restarts."""
    return int(batch_id.rpartition("-")[2])


def await_termination(query: StreamingQuery) -> None:
    """Block until `query` terminates and raise if it failed. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
