"""A merge-on-read customer table, updated by a stream and queryable with plain SQL.

Updating a Parquet table in place would rewrite it on every micro-batch. Instead, each batch appends one delta row
per customer to a change table, and a catalog view merges the deltas at query time. Periodic compaction bounds the
number of rows the view has to merge. Each delta stores the date and time of its latest sale line, so a
late-arriving sale adds to the totals without overwriting a more recent `estado`.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bateia.functions.money import line_cents
from bateia.plans.customers import filter_identified_sales, latest_first_sort_key
from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.schemas import SILVER_SCHEMA
from bateia.sources.catalog import create_view, quote_table_name
from bateia.sources.lakehouse import Lakehouse
from bateia.sources.tables import Table
from bateia.streaming.runner import (
    Schedule,
    parse_batch_number,
    start,
    await_termination,
)

BATCHES_PER_COMPACTION = 16
_NUM_BUCKETS = 8
_CURRENT_ROWS = """
SELECT id_cliente, min(latest).value AS estado, max(last_purchase) AS last_purchase,
    sum(line_count) AS line_count, sum(cents) / 100 AS revenue
FROM {changes} GROUP BY id_cliente"""
_COUNT_BY_STATE = (
    "SELECT estado, count(*) AS total_clientes FROM {customers} GROUP BY estado"
)


@dataclass(frozen=True)
class LiveCustomers:
    """A view (`name`) with one current row per customer, backed by the `changes` table."""

    name: str
    changes: Table

    @classmethod
    def of(cls, lakehouse: Lakehouse) -> "LiveCustomers":
        return cls(f"{lakehouse.database}.live_customers", lakehouse.customer_changes)

    def register(self) -> None:
        """Register the change table and the view in the catalog. The view is empty until the first batch."""
        spark = self.changes.spark
        self.changes.declare(
            _build_customer_deltas(spark.createDataFrame([], SILVER_SCHEMA)).schema
        )
        create_view(
            spark,
            self.name,
            _CURRENT_ROWS.format(changes=quote_table_name(self.changes.name)),
        )

    def read(self) -> DataFrame:
        """Read each customer's `estado`, `last_purchase`, `line_count` and `revenue` from the catalog view."""
        self.register()
        return self.changes.spark.table(quote_table_name(self.name))

    def upsert(self, batch_id: str, sales_df: DataFrame) -> None:
        """Upsert customers from Silver sales, once per `batch_id`. The cost depends only on the batch size."""
        self.changes.append_once(batch_id, _build_customer_deltas(sales_df))

    def fold(self) -> None:
        """Compact the change table to one row per customer without changing the view's results."""
        self.changes.finish_pending()
        self.changes.replace_once(
            f"fold-{uuid.uuid4().hex}", _merged(self.changes.read())
        )


def stream_customers(
    bronze: DataFrame,
    customers: LiveCustomers,
    lookups: Lookups,
    schedule: Schedule,
    batches_per_fold: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Upsert customers from each micro-batch. Batch boundaries, arrival order and restarts do not affect the view."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        customers.upsert(batch_id, to_silver(batch_df, lookups))
        if (parse_batch_number(batch_id) + 1) % batches_per_fold == 0:
            customers.fold()

    customers.register()
    return start(bronze, write_batch, schedule)


def take_delivery(
    bronze: DataFrame,
    customers: LiveCustomers,
    counts_table: Table,
    delivery_id: int,
    lookups: Lookups,
    schedule: Schedule,
) -> None:
    """Process all available data, then append a snapshot of customer counts by state to `counts_table`.

    A snapshot is written even for an empty delivery. The write is idempotent per `delivery_id`, so retry an
    interrupted call with the same ID.
    """
    if schedule.interval is not None:
        raise ValueError(
            "A delivery is logged when its stream has ended, so that cannot keep running"
        )
    await_termination(stream_customers(bronze, customers, lookups, schedule))
    counts_df = counts_table.spark.sql(
        _COUNT_BY_STATE.format(customers=quote_table_name(customers.name))
    )
    counts_table.append_once(
        f"delivery-{delivery_id}",
        counts_df.select(F.lit(delivery_id).alias("delivery"), "*"),
    )


def _build_customer_deltas(sales_df: DataFrame) -> DataFrame:
    deltas_df = filter_identified_sales(sales_df).select(
        "id_cliente",
        latest_first_sort_key("uf_cliente").alias("latest"),
        F.col("data").alias("last_purchase"),
        F.lit(1).alias("line_count"),
        line_cents().alias("cents"),
    )
    return _merged(deltas_df)


def _merged(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("id_cliente").agg(
        F.min("latest").alias("latest"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("line_count").alias("line_count"),
        F.sum("cents").alias("cents"),
        F.pmod(F.hash("id_cliente"), F.lit(_NUM_BUCKETS)).alias("bucket"),
    )
