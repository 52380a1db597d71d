"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import string
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.llm.frames import (
    join_by_key,
    select_rows_by_key,
    row_key,
    get_shuffle_partitions,
    materialize,
    text_or_empty,
)
from bateia.session import new_scratch_path, session_settings
from bateia.sources.files import Folder

# Required for Spark to use the sort order of buckets that contain a single sorted file.
SORTED_SCAN_CONFIG = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
MAX_RUNS = 16
_LAYOUT_PREFIX = "buckets-"
_ENTRY_SCHEMA = "digest BINARY, keep_id BIGINT"
_MERGED, _COMPLETE = "-merged", "_COMPLETE"


def text_digest() -> Column:
    """Return the SHA-256 digest of `text` after lowercasing ASCII letters only."""
    return F.unhex(
        F.sha2(
            F.translate(
                text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
            ),
            256,
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index of previously seen texts, stored at `path` and bucketed and sorted by digest.

    The index has one row per distinct text, with the id of the document to keep. New digests in a batch are found with
    a sort-merge anti-join and appended as a sorted run with one file per bucket. Runs are read in their stored order,
    so only the batch is shuffled or sorted. The first batch containing a text takes precedence, and within a batch
    the largest `doc_id` is kept. Adding rows is idempotent, so an interrupted job is safe to rerun. Concurrent writers
    are not supported.

    `buckets` only applies when the index is created, and defaults to the number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def add(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index `docs` and return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each input row.

        Rows are split into `batches` batches by descending id, and each is written before the next starts. Batching
        does not affect the result. `group_size` is the number of rows in `docs` with the same digest. Null text is
        treated as empty, and null ids have the lowest priority. Among identical rows, at most one is marked `kept`.
        Only `doc_id` and `text` are read. Empty input returns no rows.
        """
        doc_digests, groups = self._add(docs, batches)
        return join_by_key(doc_digests, groups, "digest", "group_size").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"),
            "digest",
        )

    def drop_duplicates(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index `docs` as in `add` and return the deduplicated rows with their original columns.

        Null and empty texts count as duplicates of each other, as do identical rows. Empty input returns no rows.
        """
        _, groups = self._add(docs, batches)
        return select_rows_by_key(docs, groups.filter(F.col("kept_row").isNotNull()))

    def entries(self) -> DataFrame:
        """Return the `digest` and `keep_id` of every indexed text."""
        return self._entries_of(self._runs())

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of `batch` whose `digest` is not indexed. Evaluate the result under `SORTED_SCAN_CONFIG`."""
        for run in self._runs():
            batch = batch.join(self._read(run).hint("merge"), "digest", "left_anti")
        return batch

    def compact(self) -> None:
        """Merge all runs into one and move the old runs to `.retired`. Triggered automatically above `MAX_RUNS`."""
        if len(old_runs := self._runs()) > 1:
            self._folder().child(
                self._append(self._entries_of(old_runs), _MERGED)
            ).touch(_COMPLETE)
            self._folder().move_into(self._folder().child(".retired"), old_runs)

    def _add(self, docs: DataFrame, batches: int) -> tuple[DataFrame, DataFrame]:
        """Index `docs` and return its per-row digests and one summary row per digest, without shuffling the text."""
        if len(self._runs()) > MAX_RUNS:
            self.compact()
        columns = [
            F.col("doc_id").cast("long"),
            row_key().alias("key"),
            text_digest().alias("digest"),
        ]
        doc_digests = materialize(
            docs.select(*columns, F.monotonically_increasing_id().alias("row"))
        )
        max_row = F.max(F.struct("doc_id", "key", "row")).alias("last")
        groups = materialize(
            doc_digests.groupBy("digest").agg(max_row, F.count("*").alias("group_size"))
        )
        with session_settings(self.spark, SORTED_SCAN_CONFIG):
            runs = [
                self._append(
                    self.unseen(
                        batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
                    )
                )
                for batch in _split_by_id_desc(doc_digests, batches)
            ]
            # Rescan older runs only when needed to look up `keep_id` for previously indexed digests.
            if self._entries_of(runs).count() < groups.count():
                runs = self._runs()
            joined = reduce(
                DataFrame.union,
                (groups.join(self._read(run).hint("merge"), "digest") for run in runs),
            )
            kept_row = F.when(
                F.col("keep_id").eqNullSafe(F.col("last.doc_id")), F.col("last.row")
            ).alias("kept_row")
            return doc_digests.drop("key"), materialize(
                joined.select("digest", "keep_id", "group_size", "last.key", kept_row)
            )

    def _append(self, entries: DataFrame, suffix: str = "") -> str:
        """Stage a sorted file per bucket, then commit the run. Entries are independent, so partial commits are safe."""
        num_buckets = self._bucket_count()
        table_name = f"new_digests_{uuid.uuid4().hex}"
        staging = Folder(self.spark, self.path).child(f".{table_name}")
        writer = (
            entries.repartition(num_buckets, "digest")
            .write.bucketBy(num_buckets, "digest")
            .sortBy("digest")
        )
        writer.saveAsTable(table_name, "parquet", path=staging.absolute)
        self.spark.sql(f"DROP TABLE {table_name}")
        latest_run_id = max(self._folder().visible_names(), default="0").removesuffix(
            _MERGED
        )
        run = f"{int(latest_run_id) + 1:09}{suffix}"
        staging.move_contents_into(self._folder().child(run))
        staging.remove()
        return run

    def _runs(self) -> list[str]:
        """List the active runs. A compacted run is ignored until complete, then supersedes all earlier runs."""
        folder, runs = self._folder(), []
        for run in folder.visible_names():
            if not run.endswith(_MERGED):
                runs.append(run)
            elif folder.child(run).has(_COMPLETE):
                runs = [run]
        return runs

    def _entries_of(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(self._folder().child(run).path for run in runs)
        )

    def _folder(self) -> Folder:
        return Folder(self.spark, self.path).child(
            f"{_LAYOUT_PREFIX}{self._bucket_count()}"
        )

    def _bucket_count(self) -> int:
        """Return the bucket count, which is stored in the directory name so that every session uses the same value."""
        for name in Folder(self.spark, self.path).names():
            if name.startswith(_LAYOUT_PREFIX):
                return int(name.removeprefix(_LAYOUT_PREFIX))
        return self.buckets or get_shuffle_partitions(self.spark)

    def _read(self, run: str) -> DataFrame:
        """Register a run as a table and read it, since Spark keeps bucketing metadata in the session catalog."""
        num_buckets = self._bucket_count()
        folder = self._folder().child(run)
        table_name = (
            f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, folder.absolute).hex}"
        )
        location = folder.absolute.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)


def _split_by_id_desc(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split `df` into `doc_id` ranges with similar row counts, in descending order with nulls last."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        df.agg(F.approx_percentile("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batch_id = sum(
        (
            F.coalesce(F.col("doc_id") <= bound, F.lit(True)).cast("int")
            for bound in bounds or ()
        ),
        F.lit(0),
    )
    return [df.filter(batch_id == i) for i in range(len(bounds or ()) + 1)]
