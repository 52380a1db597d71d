"""Snappy Parquet catalog tables, with write operations that can be recovered or retried after a failure.

Tables use a plain Hive-style directory layout, readable by any SQL engine. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bateia.functions.lists import null_safe_isin
from bateia.functions.text import quoted
from bateia.operators.schema import SchemaDriftError, find_drift
from bateia.schemas import column_name
from bateia.session import session_settings
from bateia.sources import catalog
from bateia.sources.files import Folder
from bateia.sources.journal import StagedChange, Journal, PublishMode

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RETIRED = ".retired"
_CLEARED = "_CLEARED"
_SPARK_STAGING = ("_temporary", ".spark-staging")
_MIN_ROWS_PER_FILE = 2_500

_WRITE_SETTINGS = {
    # Adaptive query execution (AQE) is required to split a skewed partition across tasks.
    "spark.sql.adaptive.enabled": "true",
    # Small writes to many partitions are dominated by file-open overhead, so they should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@dataclass(frozen=True)
class Table:
    """An external table defined by its catalog name (`database.table`), location and typed partition columns.

    Every write creates the catalog entry if needed, adds new columns and registers the written partitions.
    Files removed by a write are soft-deleted: they move to the hidden `.retired` directory, where a storage
    lifecycle rule can expire them. The exceptions are partitions rewritten by `overwrite` or `overwrite_in_place`,
    which are replaced in place.
    As in any Hive-style table, an empty string in a partition column is read back as null.
    """

    spark: SparkSession
    name: str
    location: str
    partition_by: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def journal(self) -> Journal:
        return Journal(self._folder)

    def companion(self, suffix: str) -> "Table":
        """Return a sibling table for a job's internal state."""
        return Table(
            self.spark, f"{self.name}_{suffix}", f"{self._folder.path}_{suffix}"
        )

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or add missing columns from `schema` to the existing one. Writes no rows."""
        self.finish_pending()
        self.exists()
        self._fit_catalog(schema)
        self.journal.note_columns(self._stored(self.read().schema))

    def exists(self) -> bool:
        """Return whether the table is readable, registering existing files if it has no catalog entry yet."""
        if self._in_catalog():
            return True
        if not self.journal.columns() and not self._folder.holds_data():
            return False
        self._register_files()
        return True

    def rescan(self) -> None:
        """Sync catalog partitions with storage after partition directories were added or removed externally."""
        self.finish_pending()
        if self.exists():
            catalog.refresh(self.spark, self.name, partitioned=bool(self.partition_by))
            if partition_keys := list(self.partition_by):
                partition_dirs = set(self._folder.paths_at_depth(len(partition_keys)))
                if stale_partitions := [
                    row
                    for row in self._listed(None)
                    if row["_folder"] not in partition_dirs
                ]:
                    catalog.drop_partitions(
                        self.spark, self.name, partition_keys, stale_partitions
                    )

    def read(self, columns: Sequence[str] = ()) -> DataFrame:
        """Read `columns` from the catalog table in the given order, or all columns with partition keys last."""
        self.exists()
        df = self.spark.table(catalog.quote_table_name(self.name))
        return df.select(*map(quoted, columns)) if columns else df

    def partitions(self) -> DataFrame:
        """Return the partition values registered in the catalog, without reading data files."""
        self.exists()
        return catalog.list_partitions(self.spark, self.name, self.partition_by).drop(
            "_folder"
        )

    def files(self) -> DataFrame:
        """List each data file's partition values, `path`, `length` and `modificationTime` without opening it."""
        schema = self._stored(StructType.fromDDL(_FILE_LISTING_SCHEMA))
        if self._folder.holds_data():
            files_df = (
                self.spark.read.format("binaryFile").schema(schema).load(self.location)
            )
        else:
            files_df = self.spark.createDataFrame([], schema)
        return files_df.select(*self.partition_by, "path", "length", "modificationTime")

    def retired_files(self) -> DataFrame:
        """List the `path`, `length` and `modificationTime` of soft-deleted files eligible for expiration."""
        if not self._folder.child(_RETIRED).holds_data():
            return self.spark.createDataFrame([], _FILE_LISTING_SCHEMA).drop("content")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self._folder.child(_RETIRED).path}/*").drop("content")

    def leftovers(self, ignoring: str | None = None) -> list[str]:
        """List hidden directories with soft-deleted or orphaned data, excluding changes labeled `ignoring`."""
        staging_dirs = self.journal.staging_folders()
        folders = [
            folder
            for folder, change_id in staging_dirs.items()
            if change_id.rpartition("-")[0] != ignoring
        ]
        hidden_names = (
            name
            for name in self._folder.names()
            if name.startswith((_RETIRED, *_SPARK_STAGING))
        )
        return [
            folder.path
            for folder in (*folders, *map(self._folder.child, hidden_names))
            if folder.holds_parquet()
        ]

    def in_partitions(self, partitions: Sequence[Row]) -> Column:
        """Build a null-safe partition-pruning predicate that matches `partitions`.

        Uses one IN list per key, which can be pushed down to the catalog, plus a list of key combinations when there
        are multiple keys. The expression stays flat regardless of the number of partitions.
        """
        filters = [
            null_safe_isin(key, [partition[key] for partition in partitions])
            for key in self.partition_by
        ]
        if len(filters) > 1:
            structs = [
                self._key_struct(F.lit(partition[key]) for key in self.partition_by)
                for partition in partitions
            ]
            filters.append(
                self._key_struct(map(F.col, self.partition_by)).isin(structs)
            )
        return reduce(and_, filters, F.lit(bool(partitions)))

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. Not idempotent; use `append_once` if the call may be retried.

        Data is staged first because Spark's native append would also commit files left behind by a killed job.
        """
        self.append_once(f"append-{uuid.uuid4().hex}", df)

    def overwrite(
        self,
        df: DataFrame,
        partition_filter: Column | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the whole table with `df`, or only the partitions matching `partition_filter`.

        Other partitions are untouched, and matching partitions that receive no rows are dropped. Existing data stays
        readable until the new data is complete, and `df` is evaluated once. Retry the call if it is interrupted.
        Set `gathered` to skip the shuffle when each partition's rows are already clustered in a few tasks.
        """
        if not self.partition_by:
            if partition_filter is not None:
                raise ValueError(f"{self.name} has no partitions to select")
            with self.change(
                f"overwrite-{uuid.uuid4().hex}", PublishMode.REPLACE_ALL, df.schema
            ) as staging_path:
                self._save(df, staging_path)
            return
        self.declare(df.schema)
        # Spark generates new file names on every write, so an unchanged first file means the partition got no rows.
        registered = self._listed(partition_filter)
        selected = [partition for partition in registered if partition["_selected"]]
        partition_dirs = [partition["_folder"] for partition in selected]
        files_before = self._folder.first_names(partition_dirs)
        self._save(
            df if partition_filter is None else df.filter(partition_filter),
            self.location,
            "overwrite",
            gathered=gathered,
        )
        files_after = self._folder.first_names(partition_dirs)
        self._retire(
            [
                partition
                for partition, old, new in zip(selected, files_before, files_after)
                if old == new
            ]
        )
        new_dirs = set(self._folder.paths_at_depth(len(self.partition_by))) - {
            row["_folder"] for row in registered
        }
        self._refresh(
            [catalog.parse_partition_values(path) for path in new_dirs if "=" in path]
        )

    def copy_from(
        self, source_df: DataFrame, min_rows_per_file: int = _MIN_ROWS_PER_FILE
    ) -> None:
        """Overwrite the table from a direct file scan, skipping the shuffle if it is already clustered by partition.

        A first pass over the partition columns estimates the output files of an unshuffled write. If they would
        average fewer than `min_rows_per_file` rows, the data is rebalanced as usual.
        """
        # Each task sorts its output, so input splits must be small enough to sort in memory.
        with session_settings(self.spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
            file_keys_df = source_df.select(
                F.spark_partition_id().alias("_task"), *self.partition_by
            )
            (avg_rows_per_file,) = (
                file_keys_df.groupBy(file_keys_df.columns)
                .count()
                .agg(F.avg("count"))
                .first()
            )
            self.overwrite(
                source_df, gathered=(avg_rows_per_file or 0) >= min_rows_per_file
            )

    def overwrite_in_place(
        self, label: str, df: DataFrame, partition_filter: Column | None = None
    ) -> None:
        """Replace the partitions in `df` using dynamic partition overwrite, without retaining their old files.

        Data is staged first under a change ID prefixed with `label`, so `df` may be derived from this table.
        Partitions that match `partition_filter` but received no rows are then soft-deleted.
        """
        with self.change(
            f"{label}-{uuid.uuid4().hex}", PublishMode.OVERWRITE_PARTITIONS, df.schema
        ) as staging_path:
            self._save(df, staging_path)
            written_dirs = set(
                Folder(self.spark, staging_path).paths_at_depth(len(self.partition_by))
            )
        if partition_filter is not None:
            self._retire(
                [
                    row
                    for row in self._listed(partition_filter)
                    if row["_selected"] and row["_folder"] not in written_dirs
                ]
            )

    def overwrite_with_nothing(self) -> None:
        """Truncate the table, hard-deleting its data files where possible."""
        empty_df = self.spark.createDataFrame([], self.read().schema)
        if self.leftovers() or any(
            "=" not in name for name in self._folder.visible_names()
        ):
            # A static overwrite would clear the whole directory, including files this write must not delete.
            self.overwrite(empty_df)
        else:
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.location, "overwrite", list(self.partition_by))
            self._retire(self._listed(None))

    def rewrite(self, df: DataFrame, partitions: Sequence[Row]) -> None:
        """Replace `partitions` with the matching rows of `df`, which may be derived from this table."""
        partition_filter = self.in_partitions(partitions)
        with self.change(
            f"rewrite-{uuid.uuid4().hex}", PublishMode.REPLACE_PARTITIONS, df.schema
        ) as staging_path:
            self._save(df.filter(partition_filter), staging_path)
            # Stage empty directories so that partitions receiving no rows are still cleared.
            staging_dir = Folder(self.spark, staging_path)
            for partition in (
                catalog.list_partitions(self.spark, self.name, self.partition_by)
                .filter(partition_filter)
                .collect()
            ):
                staging_dir.child(partition["_folder"]).create()

    def has_applied(self, change_id: str) -> bool:
        """Recover pending changes from an interrupted run, then return whether `change_id` has been applied."""
        self.finish_pending()
        return self.journal.is_applied(change_id)

    def append_once(self, change_id: str, df: DataFrame) -> None:
        """Append `df` idempotently, skipping the write if `change_id` has already been applied."""
        if not self.has_applied(change_id):
            with self.change(change_id, PublishMode.APPEND, df.schema) as staging_path:
                self._save(df, staging_path)

    def replace_once(self, change_id: str, df: DataFrame) -> None:
        """Replace the partitions present in `df`, once per `change_id`. `df` may be derived from this table."""
        if not self.has_applied(change_id):
            with self.change(
                change_id, PublishMode.REPLACE_PARTITIONS, df.schema
            ) as staging_path:
                self._save(df, staging_path)

    @contextmanager
    def change(
        self, change_id: str, mode: PublishMode, schema: StructType
    ) -> Iterator[str]:
        """Yield a staging path for data in the table's partition layout, and publish it if the block succeeds."""
        if (
            mode in (PublishMode.REPLACE_PARTITIONS, PublishMode.OVERWRITE_PARTITIONS)
            and not self.partition_by
        ):
            raise ValueError(f"{self.name} has no partitions to replace")
        if mode is PublishMode.REPLACE_ALL and not self.partition_by:
            self._require_nothing_else_is_lost()
        self.declare(schema)
        change = self.journal.begin(change_id, mode)
        try:
            yield change.folder.path
        except Exception:
            change.folder.remove()
            raise
        self.journal.mark_ready(change)
        partition_dirs = (
            change.folder.paths_at_depth(len(self.partition_by))
            if self.partition_by
            else []
        )
        self._publish(change)
        self._refresh([catalog.parse_partition_values(path) for path in partition_dirs])
        self.journal.mark_applied(change)
        change.folder.remove()

    def finish_pending(self) -> None:
        """Publish fully staged changes from an interrupted run, so later writes never build on a partial commit."""
        for change in self.journal.pending():
            log.warning(
                "Finishing change %s of %s, left by an earlier run",
                change.id,
                self.name,
            )
            self._publish(change)
            if self._folder.holds_data():
                self._register_files()
            self.journal.mark_applied(change)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def _in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(catalog.quote_table_name(self.name))

    def _stored(self, schema: StructType) -> StructType:
        """Normalize `schema` for the catalog: all columns nullable, partition columns last with declared types."""
        data_fields = [
            StructField(column.name, column.dataType)
            for column in schema
            if column.name not in self.partition_by
        ]
        partition_ddl = ", ".join(
            f"{quoted(key)} {dtype}" for key, dtype in self.partition_by.items()
        )
        return StructType(
            [
                *data_fields,
                *(StructType.fromDDL(partition_ddl) if partition_ddl else ()),
            ]
        )

    def _register_files(self) -> None:
        """Register existing files in the catalog. Only externally written files need a scan to infer the schema."""
        schema = (
            self.journal.columns()
            or self.spark.read.option("mergeSchema", True).parquet(self.location).schema
        )
        self._fit_catalog(schema)
        catalog.refresh(self.spark, self.name, partitioned=bool(self.partition_by))

    def _fit_catalog(self, schema: StructType) -> None:
        """Create the catalog entry or add missing columns to it. Never drops columns or changes their types."""
        schema = self._stored(schema)
        if not self._in_catalog():
            self._folder.create()
            catalog.create_table(
                self.spark, self.name, self.location, schema, tuple(self.partition_by)
            )
            return
        catalog_location = catalog.get_table_location(self.spark, self.name)
        if catalog_location is None or not self._folder.is_at(catalog_location):
            raise ValueError(
                f"The catalog has {self.name} at {catalog_location}, not at {self.location}"
            )
        drift = find_drift(schema, self.read().schema)
        if drift.retyped:
            raise SchemaDriftError(
                f"Columns of {self.name} cannot change their type; {drift}"
            )
        if drift.added:
            log.info("Adding columns to %s: %s", self.name, ", ".join(drift.added))
            new_fields = [
                column for column in schema if column_name(column.name) in drift.added
            ]
            catalog.add_columns(self.spark, self.name, StructType(new_fields))

    def _refresh(self, written_partitions: Collection[Sequence]) -> None:
        """Register newly written partitions and invalidate cached file listings."""
        catalog.add_partitions(
            self.spark, self.name, list(self.partition_by), list(written_partitions)
        )
        catalog.refresh(self.spark, self.name, partitioned=False)

    def _listed(self, partition_filter: Column | None) -> list[Row]:
        """Collect catalog partitions with their `_folder` and a `_selected` flag for `partition_filter` matches."""
        partitions_df = catalog.list_partitions(
            self.spark, self.name, self.partition_by
        )
        return partitions_df.withColumn(
            "_selected", F.lit(True) if partition_filter is None else partition_filter
        ).collect()

    def _key_struct(self, values: Iterable[Column]) -> Column:
        """Build a struct from `values` using the partition columns' names and declared types."""
        return F.struct(
            *(
                col.cast(dtype).alias(key)
                for col, (key, dtype) in zip(values, self.partition_by.items())
            )
        )

    def _retire(self, partitions: Sequence[Row]) -> None:
        """Soft-delete partitions: move them to a directory hidden from readers and drop them from the catalog."""
        if partitions:
            retired_dir = self._folder.child(f"{_RETIRED}/{uuid.uuid4().hex}")
            log.info(
                "%d partitions leave %s; their files are kept in %s",
                len(partitions),
                self.name,
                retired_dir.path,
            )
            self._folder.move_into(
                retired_dir, [partition["_folder"] for partition in partitions]
            )
            catalog.drop_partitions(
                self.spark, self.name, list(self.partition_by), partitions
            )

    def _require_nothing_else_is_lost(self) -> None:
        """Raise if the table directory contains unrelated files, which an unpartitioned overwrite would remove."""
        if unrelated_files := [
            name
            for name in self._folder.visible_names()
            if not name.startswith("part-")
        ]:
            raise ValueError(
                f"{self.location} holds files that are not part of {self.name}: {unrelated_files[:5]}"
            )

    def _publish(self, change: StagedChange) -> None:
        """Move replaced files out and staged files in. A marker file stops a retry from treating new files as old."""
        if change.mode is PublishMode.OVERWRITE_PARTITIONS:
            if change.folder.holds_data():
                schema = self._stored(
                    self.spark.read.parquet(change.folder.path).schema
                )
                staged_df = self.spark.read.schema(schema).parquet(change.folder.path)
                self._save(staged_df, self.location, "overwrite", gathered=True)
            return
        if change.mode is not PublishMode.APPEND and not change.folder.has(_CLEARED):
            if change.mode is PublishMode.REPLACE_ALL:
                replaced_paths = self._folder.visible_names()
            else:
                replaced_paths = change.folder.paths_at_depth(len(self.partition_by))
            self._folder.move_into(
                self._folder.child(f"{_RETIRED}/{uuid.uuid4().hex}"), replaced_paths
            )
            change.folder.touch(_CLEARED)
        change.folder.move_contents_into(self._folder)

    def _save(
        self, df: DataFrame, path: str, mode: str = "error", *, gathered: bool = False
    ) -> None:
        """Write `df` as Parquet, rebalancing by the partition keys to avoid small files.

        Set `gathered` to skip the shuffle for data that is already clustered by partition, such as staged files.
        """
        partition_keys = list(self.partition_by)
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            df = (
                df.hint("rebalance", *partition_keys)
                if partition_keys and not gathered
                else df
            )
            # For path-based writes, this option forces dynamic partition overwrite regardless of the session config.
            writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                path, partitionBy=partition_keys or None, compression="snappy"
            )


def write_layer(
    df: DataFrame,
    path: str,
    partition_keys: Sequence[str],
    database: str,
    table_name: str,
) -> Table:
    """Append `df` to the Snappy Parquet table at `path`, creating or updating its catalog entry."""
    dtypes = dict(df.dtypes)
    target = Table(
        df.sparkSession,
        f"{database}.{table_name}",
        path,
        {key: dtypes[key] for key in partition_keys},
    )
    target.append(df)
    return target
