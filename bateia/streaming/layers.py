"""Incremental updates to Silver and Gold as files arrive.

No watermark is used: late-arriving sales are always counted, so the results match a single batch run over all
files. The outputs are regular tables that batch jobs can compact and reload between streaming runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bateia.jobs.merges import add_to_layers
from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.session import cached
from bateia.sources.arrivals import with_arrival_partition_columns
from bateia.sources.tables import Table
from bateia.sources.uploads import (
    LINE_KEY,
    LineParser,
    select_accepted_rows,
    with_line_numbers,
    rejected_lines,
)
from bateia.streaming.runner import Schedule, start


def stream_to_gold(
    bronze: DataFrame, silver: Table, gold: Table, lookups: Lookups, schedule: Schedule
) -> StreamingQuery:
    """Append each micro-batch to Silver, then merge its KPIs into the affected Gold dates.

    Gold is updated incrementally rather than recomputed from Silver, so earlier sales are never rescanned.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        add_to_layers(batch_id, to_silver(batch_df, lookups), silver, gold)

    return start(bronze, write_batch, schedule)


def stream_uploads_to_silver(
    lines_df: DataFrame,
    parser: LineParser,
    silver: Table,
    quarantine: Table,
    lookups: Lookups,
    schedule: Schedule,
) -> StreamingQuery:
    """Parse and clean incoming text files directly into Silver, keeping each row's source file and line number."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(parser(with_line_numbers(batch_df))) as parsed_df:
            quarantine.append_once(
                batch_id,
                with_arrival_partition_columns(
                    rejected_lines(parsed_df), quarantine.partition_by
                ),
            )
            silver.append_once(
                batch_id,
                to_silver(select_accepted_rows(parsed_df), lookups, keep=LINE_KEY),
            )

    return start(lines_df, write_batch, schedule)
