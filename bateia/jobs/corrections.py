"""Withdraw file versions that have been superseded by a corrected upload.

A file re-uploaded under the same name with different content is loaded as a new delivery, so sales from both versions
are counted. That is correct for a source that reuses one file name every day. For a source that re-sends files as
corrections, this job withdraws the earlier versions. The manifest lists them with their arrival times, so no uploaded
file is read.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.jobs.arrival_index import IndexedBronze
from bateia.jobs.logs import logged
from bateia.jobs.new_uploads import FILES_PER_BATCH, UploadTables
from bateia.jobs.withdrawals import Deliveries, Withdrawal, withdraw
from bateia.operators.skew import join_per_key
from bateia.plans.lookups import Lookups
from bateia.schemas import RECEIVED_AT
from bateia.session import checkpoint
from bateia.sources.arrivals import collect_arrival_days, filter_by_arrival_days
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

# Columns that identify the file version a stored row came from.
_VERSION_KEY = ["arquivo", RECEIVED_AT]


def find_superseded_versions(manifest: DataFrame) -> DataFrame:
    """Return the `arquivo` and `recebido_em` of every loaded version of a file except the most recently seen.

    Versions are ordered by run number, so a correction takes precedence even if its timestamp is older than the
    original's. If a file reverts to earlier content, that content is the current version.
    """
    current_arrival = F.max(
        F.struct("run_number", "modified_at", "arrived_at")
    ).arrived_at.alias("current")
    multi_version_files = (
        manifest.groupBy("uri")
        .agg(current_arrival, F.count("*").alias("versions"))
        .filter("versions > 1")
    )
    superseded = join_per_key(
        manifest, multi_version_files, ["uri"], F.col("versions")
    ).filter("arrived_at != current")
    return superseded.select("uri", "arrived_at").distinct().toDF(*_VERSION_KEY)


def withdraw_superseded(
    uploads: UploadTables,
    silver: Table,
    gold: Table,
    customers: Table,
    withdrawn: Table,
    lookups: Lookups,
    files_per_batch: int = FILES_PER_BATCH,
) -> Withdrawal:
    """Move the rows of all superseded versions to `withdrawn` and remove them from the layers using `withdraw`.

    Their malformed lines are deleted from quarantine so that a replay cannot restore them. Their content records are
    deleted too, so the same content is loaded again if re-uploaded. Versions are marked as processed last, so the job
    can be rerun after an interruption. A run with no pending versions writes no rows.

    Versions are processed in batches of about `files_per_batch` to bound the broadcast size. A date or customer
    affected by several batches is counted once per batch.
    """
    if uploads.index is None:
        raise ValueError(
            "Rebuilding the dates of a withdrawn file needs the index of Bronze's arrival days"
        )
    bronze = IndexedBronze(uploads.bronze, uploads.index)
    processed_table = uploads.manifest.companion("superseded")
    total = Withdrawal(0, 0, 0)
    with logged(f"withdrawal of superseded uploads from {uploads.bronze.name}"):
        for table in (uploads.manifest, uploads.contents, uploads.quarantine):
            table.finish_pending()
        if not uploads.manifest.exists():
            return total
        superseded = find_superseded_versions(uploads.manifest.read())
        processed_table.declare(superseded.schema)
        pending = checkpoint(
            superseded.join(processed_table.read(), _VERSION_KEY, "left_anti")
        )
        n_versions = pending.count()
        log.info("%d versions of files have been superseded", n_versions)
        n_batches = -(-n_versions // files_per_batch)
        for batch_index in range(n_batches):
            versions = pending.filter(
                F.pmod(F.xxhash64(*_VERSION_KEY), F.lit(n_batches)) == batch_index
            )
            deliveries = Deliveries.listed_in(versions, collect_arrival_days(versions))
            _delete_content_records(uploads.contents, versions)
            _delete_quarantined_lines(uploads.quarantine, deliveries)
            total += withdraw(
                deliveries, bronze, silver, gold, customers, withdrawn, lookups
            )
            processed_table.append(versions.hint("rebalance"))
        return total


def _delete_content_records(contents: Table, versions: DataFrame) -> None:
    """Delete the content records of `versions`.

    Must run first, or a file re-uploaded after an interruption would count as loaded although its rows were removed.
    """
    contents_df = contents.read()
    keys_to_delete = F.broadcast(versions.toDF("uri", "arrived_at"))
    contents.overwrite(
        contents_df.join(keys_to_delete, keys_to_delete.columns, "left_anti")
        .select(contents_df.columns)
        .hint("rebalance")
    )


def _delete_quarantined_lines(quarantine: Table, deliveries: Deliveries) -> None:
    quarantine_df = quarantine.read()
    rows_to_delete = deliveries.only(
        filter_by_arrival_days(quarantine_df, deliveries.days)
    )
    if (
        partitions := rows_to_delete.select(*quarantine.partition_by)
        .distinct()
        .collect()
    ):
        quarantine.rewrite(deliveries.without(quarantine_df), partitions)
