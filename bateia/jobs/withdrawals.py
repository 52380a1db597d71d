"""Remove bad deliveries from all layers, preserving the data that arrived before or after them.

Silver has no arrival timestamp, and an identical row may have come from a valid delivery. So instead of subtracting
rows, the affected dates and customers are rebuilt from the remaining data. Bronze determines the outstanding work and
is updated last. Every earlier step is idempotent, so a rerun completes an interrupted withdrawal.
"""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import timestamp_ntz_literal
from bateia.functions.lists import null_safe_isin
from bateia.functions.text import quoted
from bateia.jobs.arrival_index import IndexedBronze
from bateia.jobs.layers import replace_dates
from bateia.jobs.logs import logged
from bateia.jobs.marts import add_snapshot_partition
from bateia.operators.periods import Days
from bateia.operators.skew import join_null_safe, look_up
from bateia.plans.customers import build_customer_table, filter_identified_sales
from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.schemas import GOLD_COLUMNS, GOLD_KEYS, RECEIVED_AT
from bateia.session import cached
from bateia.sources.arrivals import filter_by_arrival_range, filter_by_arrival_days
from bateia.sources.lakehouse import AS_SNAPSHOT
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

_LABEL = "withdrawal"
_CUSTOMER_SOURCE_COLUMNS = (
    "id_cliente",
    "id_venda",
    "data",
    "horario",
    "uf_cliente",
    "quantidade",
    "preco_unitario",
)


@dataclass(frozen=True)
class Withdrawal:
    """Counts of the rows withdrawn and the dates and customers affected in one run."""

    rows: int
    dates: int
    customers: int

    def __add__(self, other: "Withdrawal") -> "Withdrawal":
        return Withdrawal(
            self.rows + other.rows,
            self.dates + other.dates,
            self.customers + other.customers,
        )


@dataclass(frozen=True)
class Deliveries:
    """A set of deliveries: their arrival `days`, and filters that select (`only`) or exclude (`without`) their rows."""

    days: Collection[date]
    only: Callable[[DataFrame], DataFrame]
    without: Callable[[DataFrame], DataFrame]

    @classmethod
    def between(
        cls, start: datetime, end: datetime, known_days: Iterable[date | None]
    ) -> "Deliveries":
        """Select the deliveries received in [`start`, `end`). `known_days` are the arrival days that have rows."""
        inclusive_end = end - datetime.resolution
        in_range = F.coalesce(
            F.col(RECEIVED_AT).between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(inclusive_end)
            ),
            F.lit(False),
        )
        days = [
            day
            for day in known_days
            if day and start.date() <= day <= inclusive_end.date()
        ]
        return cls(
            days,
            lambda df: filter_by_arrival_range(df, start, inclusive_end),
            lambda df: df.filter(~in_range),
        )

    @classmethod
    def listed_in(cls, keys_df: DataFrame, days: Collection[date]) -> "Deliveries":
        """Select the rows that match `keys_df` on all its columns. It is broadcast, so the caller must limit its size."""

        def filter_by_keys(join_type: str, df: DataFrame) -> DataFrame:
            return df.join(F.broadcast(keys_df), keys_df.columns, join_type).select(
                *map(quoted, df.columns)
            )

        return cls(
            days,
            partial(filter_by_keys, "left_semi"),
            partial(filter_by_keys, "left_anti"),
        )


def withdraw_arrivals(
    bronze: IndexedBronze,
    silver: Table,
    gold: Table,
    customers: Table,
    quarantine: Table,
    lookups: Lookups,
    start: datetime,
    end: datetime,
) -> Withdrawal:
    """Run `withdraw` on the rows received from `start` (inclusive) to `end` (exclusive)."""
    if end <= start:
        raise ValueError(
            f"The span ends at {end}, which is not after its start at {start}"
        )
    with logged(f"withdrawal of what arrived from {start} until {end}"):
        bronze.table.finish_pending()
        deliveries = Deliveries.between(
            start, end, (day for (day,) in bronze.table.partitions().collect())
        )
        return withdraw(
            deliveries, bronze, silver, gold, customers, quarantine, lookups
        )


def withdraw(
    deliveries: Deliveries,
    bronze: IndexedBronze,
    silver: Table,
    gold: Table,
    customers: Table,
    quarantine: Table,
    lookups: Lookups,
) -> Withdrawal:
    """Move the rows of `deliveries` to `quarantine`, removing them from Bronze, Silver, Gold and the customer table.

    Afterwards the affected dates and customers match a full reload of the remaining rows, and any left without rows
    are deleted. No other date is written, and Bronze reads are limited to the latest arrival day and the arrival days
    of the affected dates. Silver is scanned once for the affected customers, whose sales may fall on any date.
    Tables derived from these four must be rebuilt.
    """
    if customers.partition_by != AS_SNAPSHOT:
        raise ValueError(
            f"{customers.name} must be kept as a snapshot, so that it can be replaced from its own rows"
        )
    bronze.catch_up()
    for table in (silver, gold, customers):
        table.finish_pending()
    arrival_filter = null_safe_isin("arrival_day", deliveries.days)
    withdrawn_df = deliveries.only(bronze.table.read().filter(arrival_filter))
    quarantine.declare(withdrawn_df.schema)
    rows_per_date = dict(
        to_silver(withdrawn_df, lookups).groupBy("data").count().collect()
    )
    n_customers = 0
    if rows_per_date:
        already_quarantined_df = deliveries.only(
            filter_by_arrival_days(
                quarantine.read(withdrawn_df.columns), deliveries.days
            )
        )
        quarantine.append(withdrawn_df.exceptAll(already_quarantined_df))
        affected_dates = Days(rows_per_date)
        replace_dates(
            deliveries.without(bronze.rows_dated(affected_dates)),
            silver,
            gold,
            lookups,
            affected_dates,
        )
        n_customers = _rebuild_customers(withdrawn_df, silver, customers)
        bronze.table.overwrite_in_place(
            _LABEL,
            deliveries.without(bronze.table.read().filter(arrival_filter)),
            arrival_filter,
        )
    bronze.refresh(bronze.days_with(arrival_filter))
    withdrawal = Withdrawal(
        sum(rows_per_date.values()), len(rows_per_date), n_customers
    )
    log.info("%s", withdrawal)
    return withdrawal


def read_gold_with_withdrawal_counts(
    silver: Table, gold: Table, quarantine: Table, lookups: Lookups
) -> DataFrame:
    """Read Gold with each row's counts of remaining (`silver_rows`) and withdrawn (`withdrawn_rows`) source rows."""
    gold_df = gold.read(GOLD_COLUMNS)
    for name, source_df in {
        "silver_rows": silver.read(),
        "withdrawn_rows": to_silver(quarantine.read(), lookups),
    }.items():
        counts_df = source_df.groupBy(*GOLD_KEYS).agg(F.count("*").alias(name))
        gold_df = join_null_safe(gold_df, counts_df, GOLD_KEYS, "left").fillna(
            0, [name]
        )
    return gold_df


def _rebuild_customers(withdrawn_df: DataFrame, silver: Table, customers: Table) -> int:
    with cached(
        filter_identified_sales(withdrawn_df)
        .groupBy("id_cliente")
        .agg(F.count("*").alias("lost"))
    ) as affected_df:
        n_affected = affected_df.count()
        if n_affected and customers.exists():
            sales_df = look_up(
                silver.read(_CUSTOMER_SOURCE_COLUMNS),
                affected_df,
                "id_cliente",
                "lost",
                F.col("lost"),
            )
            rebuilt_df = add_snapshot_partition(
                build_customer_table(sales_df.filter(F.col("lost").isNotNull())),
                customers,
            )
            unaffected_df = customers.read().join(
                affected_df, "id_cliente", "left_anti"
            )
            customers.overwrite_in_place(
                _LABEL, unaffected_df.unionByName(rebuilt_df), F.lit(True)
            )
        return n_affected
