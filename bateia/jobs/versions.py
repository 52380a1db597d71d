"""Snapshot Gold before a load, and roll back the load for selected dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.jobs.logs import logged
from bateia.operators.periods import Period
from bateia.sources.tables import Table

_TOPIC = "rollbacks"


class RolledBackError(RuntimeError):
    """Raised when a previously merged batch has since been partly or fully rolled back."""


def save_version(gold: Table, versions: Table, version: str) -> None:
    """Save a snapshot of Gold. Versions are immutable, so a restarted load cannot overwrite its own restore point."""
    with logged(f"saving of version {version}"):
        gold.finish_pending()
        versions.append_once(version, gold.read().withColumn("version", F.lit(version)))


def read_version(versions: Table, version: str) -> DataFrame:
    """Read the Gold snapshot saved as `version`."""
    if not versions.has_applied(version):
        raise LookupError(f"{versions.name} has no version {version}")
    return versions.read().filter(F.col("version") == version).drop("version")


def roll_back(gold: Table, versions: Table, version: str, period: Period) -> None:
    """Restore the dates in `period` from a snapshot, deleting any that it does not contain. Other dates are unchanged.

    Neither Bronze nor Silver is read. Rerun the rollback if it is interrupted.
    """
    with logged(f"rollback of {period} to version {version}"):
        snapshot_df = read_version(versions, version)
        gold.finish_pending()
        gold.overwrite(snapshot_df, period.contains())
        gold.journal.add_note(
            _TOPIC,
            versions.journal.applied_at(version),
            period.start,
            period.end or date.max,
        )


def record_repair(gold: Table) -> None:
    """Record that Gold is consistent with Silver again, so that earlier rollbacks are ignored."""
    if gold.journal.notes(_TOPIC):
        gold.journal.add_note(_TOPIC)


def require_not_rolled_back(gold: Table, batch_id: str, sales_df: DataFrame) -> None:
    """Raise if the batch is marked as merged into Gold but some of its dates have been rolled back.

    Merging it again would double-count its other dates; skipping it would silently leave the rolled-back ones incomplete.
    """
    merged_at = gold.journal.applied_at(batch_id)
    for entry in reversed(gold.journal.notes(_TOPIC)):
        if not entry.fields:
            return
        saved_at, *period_bounds = entry.fields
        period = Period(*map(date.fromisoformat, period_bounds))
        if (
            int(saved_at) < merged_at <= entry.written_at
            and not sales_df.filter(period.contains()).isEmpty()
        ):
            raise RolledBackError(
                f"Batch {batch_id} was rolled back for {period}. Repair Gold from Silver, or merge the batch's "
                "rows of those dates under a new id"
            )
