"""Incremental steps that follow a Silver load: quality check counts and quality-gated publishing to Gold.

Both process only changed dates but match a full run, whichever job wrote to Silver. Rerun them if interrupted.
"""

from pyspark.sql import DataFrame

from bateia.jobs.changed_dates import changed_dates
from bateia.jobs.layers import publish_dates
from bateia.jobs.logs import logged
from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Days
from bateia.quality.checks import preaggregate_for_checks
from bateia.schemas import SILVER_SCHEMA
from bateia.sources.tables import Table


def publish_changed_dates(
    silver: Table, gold: Table, verdicts: Table, max_null_share: float = 0.25
) -> Days:
    """Update Gold and `verdicts` as `publish_gold` would, reading only the dates that changed in either layer.

    Returns those dates. Changing `max_null_share` revalidates all dates, and a run without changes writes nothing.
    Raises if Silver has no files, to avoid wiping Gold.
    """
    with logged("publish the changed dates of Gold"), changed_dates(
        silver, gold, repr(max_null_share)
    ) as changed:
        require_non_empty(silver.files(), silver.name)
        if changed.dates:
            new_verdicts = publish_dates(
                silver, gold, max_null_share, changed.contains()
            )
            verdicts.declare(new_verdicts.schema)
            verdicts.overwrite(
                verdicts.read()
                .filter(~changed.contains())
                .unionByName(new_verdicts)
                .hint("rebalance")
            )
        return changed


def update_check_counts(silver: Table, counts: Table) -> DataFrame:
    """Refresh the pre-aggregated Silver `counts` for changed dates only, and return the full counts table.

    The checks have no date filter, so running them directly on Silver would scan the full history after every load.
    """
    with logged("count of the changed dates for the checks"), changed_dates(
        silver, counts
    ) as changed:
        silver.declare(SILVER_SCHEMA)
        new_counts = preaggregate_for_checks(silver.read().filter(changed.contains()))
        counts.declare(new_counts.schema)
        if changed.dates:
            counts.overwrite(new_counts, changed.contains())
    return counts.read()
