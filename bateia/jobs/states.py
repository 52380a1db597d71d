"""Maintain each customer's state history (SCD Type 2), so customers per state can be reported as of any past day.

A late-arriving sale can split, shift or remove a validity period, and the periods alone do not determine which. A
second table therefore stores the row that sets each customer's state on each date. It is append-only and merged on read.
"""

import logging

from pyspark.sql import DataFrame

from bateia.functions.dates import month_start
from bateia.jobs.logs import logged
from bateia.operators.skew import join_null_safe
from bateia.plans.customers import get_daily_states, build_state_history
from bateia.session import cached
from bateia.sources.tables import Table

log = logging.getLogger(__name__)


def update_state_history(
    sales_df: DataFrame, daily_states: Table, history: Table
) -> None:
    """Update `history` incrementally from a batch of Silver rows; the first batch creates both tables.

    Periods are recomputed only for the batch's customers, and only the months in which a changed period starts are
    rewritten. Batches may arrive out of order, overlap or be replayed: the result matches a single full load.
    """
    with logged(f"update of {history.name}"), cached(
        get_daily_states(sales_df)
    ) as batch_df:
        _append_days(batch_df.withColumn("month", month_start("data")), daily_states)
        customer_ids_df = batch_df.select("id_cliente").distinct()
        periods_df = build_state_history(
            get_daily_states(
                daily_states.read().join(customer_ids_df, "id_cliente", "left_semi")
            )
        )
        with cached(
            periods_df.withColumn("month", month_start("valid_from"))
        ) as new_periods_df:
            _replace_periods(new_periods_df, customer_ids_df, history)


def _append_days(batch_df: DataFrame, daily_states: Table) -> None:
    daily_states.finish_pending()
    if daily_states.exists():
        existing_df = daily_states.read().filter(
            daily_states.in_partitions(batch_df.select("month").distinct().collect())
        )
        batch_df = join_null_safe(batch_df, existing_df, batch_df.columns, "left_anti")
    daily_states.append(batch_df)


def _replace_periods(
    new_periods_df: DataFrame, customer_ids_df: DataFrame, history: Table
) -> None:
    history.finish_pending()
    if not history.exists():
        history.append(new_periods_df)
        return
    existing_df = history.read(new_periods_df.columns)
    old_periods_df = existing_df.join(customer_ids_df, "id_cliente", "left_semi")
    changed_months = (
        old_periods_df.subtract(new_periods_df)
        .union(new_periods_df.subtract(old_periods_df))
        .select("month")
        .distinct()
        .collect()
    )
    log.info("Rewriting the periods that start in %d months", len(changed_months))
    if changed_months:
        history.rewrite(
            existing_df.join(customer_ids_df, "id_cliente", "left_anti").unionByName(
                new_periods_df
            ),
            changed_months,
        )
