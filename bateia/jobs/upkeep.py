"""Compact a layer without triggering reprocessing in the downstream jobs that track its files."""

from pyspark.sql import DataFrame

from bateia.jobs.changed_dates import keeping_digests, listings_of
from bateia.jobs.changed_files import get_loaded_digests_table, keeping_origins
from bateia.jobs.compaction import compact
from bateia.sources.lakehouse import Lakehouse
from bateia.sources.tables import Table


def compact_layer(lakehouse: Lakehouse, layer: Table) -> DataFrame:
    """Compact Bronze, Silver or Gold, and mark the new files as processed for jobs that had processed the old ones.

    A partition with changes that a job has not processed yet still counts as changed for that job. If compaction is
    interrupted, so does every compacted partition, which causes reprocessing but no data loss.
    """
    layer.rescan()
    if layer == lakehouse.bronze:
        tracking_context = keeping_origins(layer, lakehouse.silver)
    else:
        downstream_listings = map(listings_of, (lakehouse.gold, lakehouse.check_counts))
        tracking_context = keeping_digests(
            layer, [get_loaded_digests_table(lakehouse.silver), *downstream_listings]
        )
    with tracking_context:
        return compact(layer)
