"""Jobs that publish derived tables from Bronze or Silver. A rerun overwrites the previous output."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.jobs.logs import logged
from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Period
from bateia.operators.sizing import use_small_partitions
from bateia.plans import star
from bateia.plans.customers import build_customer_table
from bateia.plans.gold import build_version_history
from bateia.plans.identities import first_arrivals
from bateia.quality import consistency
from bateia.quality.rules import SILVER_RULES, count_failures_by_rule, with_failed_rules
from bateia.reports.sketches import build_daily_customer_sketches
from bateia.session import cached
from bateia.sources.arrivals import with_arrival_partition_columns
from bateia.sources.lakehouse import AS_SNAPSHOT, Lakehouse
from bateia.sources.tables import Table

log = logging.getLogger(__name__)


def load_customers(silver: DataFrame, customers: Table) -> None:
    """Write the Gold customer table. With `AS_SNAPSHOT` partitioning, no copy of the previous data is retained."""
    with logged("load of customers"):
        customers.overwrite(
            add_snapshot_partition(build_customer_table(silver), customers)
        )


def add_snapshot_partition(df: DataFrame, table: Table) -> DataFrame:
    """Add the constant snapshot partition column to `df` if `table` uses `AS_SNAPSHOT` partitioning."""
    return df.withColumns(
        {key: F.lit("current") for key in AS_SNAPSHOT if key in table.partition_by}
    )


def load_deduplicated_bronze(bronze: DataFrame, deduplicated: Table) -> None:
    """Write Bronze to a separate table, dropping the duplicates caused by repeated uploads."""
    with logged("removal of redelivered rows"):
        deduplicated.overwrite(
            with_arrival_partition_columns(
                first_arrivals(bronze), deduplicated.partition_by
            )
        )


def load_gold_history(
    silver_with_arrival: DataFrame, history: Table, period: Period | None = None
) -> None:
    """Write every daily version of each Gold row, optionally limited to the sale dates in `period`."""
    with logged("load of Gold's history"):
        history.overwrite(
            build_version_history(silver_with_arrival), period and period.contains()
        )


def load_customer_sketches(
    silver: DataFrame, sketches: Table, period: Period | None = None
) -> None:
    """Write the daily customer sketches, optionally limited to the months that overlap `period`."""
    with logged("load of customer sketches"):
        if period is None:
            sketches.overwrite(build_daily_customer_sketches(silver))
        else:
            months = period.whole_months()
            sketches.overwrite(
                build_daily_customer_sketches(silver.filter(months.contains())),
                months.contains("month"),
            )


def validate_rows(
    silver: DataFrame,
    valid: Table,
    quarantine: Table,
    rules: Mapping[str, str] = SILVER_RULES,
    period: Period | None = None,
) -> dict[str, int]:
    """Write the Silver rows that pass all `rules` to `valid` and the rest to `quarantine`.

    If `period` is given, only its dates are processed. Returns the failure count per rule for the processed dates.
    """
    with logged("validation of rows"):
        checked_df = with_failed_rules(silver, rules)
        period_filter = F.lit(True) if period is None else period.contains()
        quarantine.overwrite(
            checked_df.filter(F.col("failed_rules") != ""), period_filter
        )
        valid.overwrite(
            checked_df.filter(F.col("failed_rules") == "").drop("failed_rules"),
            period_filter,
        )
        failures = dict.fromkeys(sorted(rules), 0) | dict(
            count_failures_by_rule(quarantine.read().filter(period_filter)).collect()
        )
        log.info("Failures per rule: %s", failures)
        return failures


def check_consistency(
    silver: DataFrame,
    conflicts: Table,
    rules: Sequence[tuple[str, str]] = consistency.SILVER_DEPENDENCIES,
) -> dict[tuple[str, str], tuple[int, int]]:
    """Write the keys that violate a functional dependency, and return (tested, violating) key counts per rule."""
    profile_df = consistency.profile_dependencies(silver, rules)
    with logged("check across rows"), use_small_partitions(silver, len(rules)), cached(
        profile_df
    ):
        conflicts.overwrite(consistency.conflicts(profile_df))
        counts_by_rule = {
            row[:2]: row[2:]
            for row in consistency.summarise_violations(profile_df).collect()
        }
        report = {
            tuple(rule): counts_by_rule.get(tuple(rule), (0, 0)) for rule in rules
        }
        for rule, counts in report.items():
            log.info("%s fixes %s: %d keys tested, %d break it", *rule, *counts)
        return report


def publish_star_schema(silver: DataFrame, lakehouse: Lakehouse) -> None:
    """Write the dimension tables, check their hashed keys for collisions, then write the fact table."""
    with logged("publication of the star schema"):
        require_non_empty(silver, "Silver")
        for name, dimension_df in star.build_dimensions(silver).items():
            table = getattr(lakehouse, f"dim_{name}")
            table.overwrite(dimension_df)
            if name in star.HASHED_DIMENSIONS:
                _require_unique(table, f"{name}_key")
        lakehouse.fact_sales.overwrite(star.fact_sales(silver))


def _require_unique(table: Table, key: str) -> None:
    if not table.read().groupBy(key).count().filter("count > 1").isEmpty():
        raise RuntimeError(f"Two rows of {table.name} have the same {key}")
