"""Spark session setup and helpers for checkpointing, caching and scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bateia.sources.files import Folder

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch scope", default=None)

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and catalog config come from spark-submit or `settings`.

    Results do not depend on these settings, so the library also works with an externally created session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if _is_local(spark):
        # Partition discovery runs one task per date directory. In local mode, the overhead outweighs the listing.
        num_cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
        )
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which every executor can reach and which outlives them.

    A single-machine session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bateia-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the active scratch scope, or under the checkpoint directory if there is none."""
    return (
        f"{_SCRATCH_SCOPE.get() or get_checkpoint_dir(spark)}/bateia-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a new directory that is deleted on exit.

    Data that must outlive the context has to be written to a path allocated before entering it.
    """
    scratch_dir = new_scratch_path(spark)
    token = _SCRATCH_SCOPE.set(scratch_dir)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        Folder(spark, scratch_dir).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that executor loss cannot change the result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context and unpersist on exit."""
    # By default, a cached aggregate keeps all its shuffle partitions regardless of row count.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
