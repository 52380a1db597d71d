"""Command-line interface. Run `python -m bateia <command>`, or pass the same arguments to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, reduce
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from bateia.jobs import (
    compaction,
    erasure,
    labels,
    layers,
    marts,
    merges,
    refills,
    replays,
    states,
    versions,
)
from bateia.jobs.after_load import publish_changed_dates, update_check_counts
from bateia.jobs.arrival_index import IndexedBronze
from bateia.jobs.backfills import backfill_fields
from bateia.jobs.changed_files import load_changed_files
from bateia.jobs.corrections import withdraw_superseded
from bateia.jobs.new_uploads import (
    PARSERS,
    UploadTables,
    as_loaded,
    load_new_files,
    load_upload_folder,
)
from bateia.jobs.upkeep import compact_layer
from bateia.jobs.withdrawals import withdraw_arrivals
from bateia.learning import jobs as learning
from bateia.operators.periods import Period
from bateia.operators.schema import standardise_names
from bateia.plans.customers import get_states_as_of
from bateia.plans.lookups import Lookups
from bateia.plans.silver import DATE_PARTS, to_silver
from bateia.quality import checks
from bateia.quality.bronze import extend_category_lookup
from bateia.quality.consistency import SILVER_DEPENDENCIES
from bateia.reports import customers, sales
from bateia.reports.refresh import refresh_reports
from bateia.session import create_session, session_settings
from bateia.sources.arrivals import collect_arrival_days
from bateia.sources.catalog import register_source
from bateia.sources.json_lines import JsonField
from bateia.sources.lakehouse import Lakehouse
from bateia.sources.uploads import read_uploads, stream_uploads
from bateia.streaming import layers as streaming_layers
from bateia.streaming import monitors
from bateia.streaming.customers import LiveCustomers, stream_customers, take_delivery
from bateia.streaming.runner import Schedule, read_bronze_stream, await_termination

_QUERY_PACKAGES = ("plans", "jobs", "reports", "quality", "learning")


@dataclass(frozen=True)
class Run:
    """Command context: the Spark session, the parsed arguments and the tables they refer to."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, self.args.root, self.args.database)

    @cached_property
    def lookups(self) -> Lookups:
        paths = {"states": self.args.states, "categories": self.args.categories}
        return Lookups(
            **{
                name: self.spark.read.parquet(path)
                for name, path in paths.items()
                if path
            }
        )

    @cached_property
    def source(self) -> str:
        """The catalog name of the Bronze source. Defaults to the table that `ingest` writes to."""
        if self.args.source_path:
            name = self.args.source or f"{self.args.database}.source_vendas"
            return register_source(self.spark, name, self.args.source_path)
        if self.args.source:
            return self.args.source
        self.lake.bronze.exists()
        return self.lake.bronze.name

    @property
    def indexed(self) -> IndexedBronze:
        return IndexedBronze(self.lake.bronze, self.lake.arrival_index)

    @cached_property
    def dated_source(self) -> IndexedBronze | str:
        """The source for date-filtered loads: the lakehouse's indexed Bronze, or an external table's name."""
        if self.args.source or self.args.source_path:
            return self.source
        self.indexed.catch_up()
        return self.indexed

    @property
    def bronze(self) -> DataFrame:
        return standardise_names(self.spark.table(self.source))

    @property
    def bronze_counts(self) -> DataFrame:
        """Pre-aggregated Bronze row counts: the index entries, or a single total if there is no index."""
        if isinstance(self.dated_source, IndexedBronze):
            return self.dated_source.entries()
        return self.bronze.groupBy().count().toDF(checks.LINE_COUNT)

    @property
    def settled_before(self) -> datetime | None:
        minutes = self.args.settle_minutes
        return (
            datetime.now(UTC).replace(tzinfo=None) - timedelta(minutes=minutes)
            if minutes
            else None
        )

    @property
    def period(self) -> Period:
        return Period(self.args.start, self.args.end)

    @property
    def schedule(self) -> Schedule:
        return Schedule(self.args.checkpoint, self.args.interval)


Command = Callable[[Run], DataFrame | dict | None]
_COMMANDS: dict[str, tuple[Command, Sequence[tuple[str, dict]]]] = {}


def _register_command(
    name: str, *options: tuple[str, dict]
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(name: str, **kwargs) -> tuple[str, dict]:
    return name, kwargs


_PERIOD_OPTIONS = [
    _option(name, type=date.fromisoformat, required=True)
    for name in ("--start", "--end")
]
_FORMAT_OPTION = _option("format", choices=sorted(PARSERS))
_SETTLE_OPTION = _option(
    "--settle-minutes",
    type=float,
    help="leave files that were modified this recently for a later run",
)
_CHANGED_ONLY_OPTION = _option(
    "--changed-only",
    action="store_true",
    help="open only what has changed since the last run",
)
_BATCH_OPTIONS = [
    _option("path", help="Parquet files"),
    _option("--batch-id", required=True, help="applied only once"),
]
_STREAM_OPTIONS = [
    _option("path", help="the folder that files arrive in"),
    _option(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    ),
    _option("--interval", help='keep running at this pace, such as "5 minutes"'),
]


@_register_command(
    "ingest",
    _FORMAT_OPTION,
    _option("path", help="uploaded text files"),
    _SETTLE_OPTION,
)
def _ingest(run: Run):
    """Load newly uploaded files into Bronze and quarantine malformed lines."""
    folders = {run.args.format: run.args.path}
    return {
        "new files": load_new_files(
            folders, UploadTables.of(run.lake), settled_before=run.settled_before
        )
    }


@_register_command(
    "ingest-all",
    _option("path", help="holds the folders csv and json"),
    _option("--run-number", type=int),
    _SETTLE_OPTION,
)
def _ingest_all(run: Run):
    """Load new CSV and JSON files in one run."""
    tables = UploadTables.of(run.lake)
    run_number = run.args.run_number
    return {
        "new files": load_upload_folder(
            run.args.path, tables, run_number, settled_before=run.settled_before
        )
    }


@_register_command("replay")
def _replay(run: Run):
    """Replay repairable upload lines from quarantine into Bronze."""
    tables = (
        run.lake.rejected_lines,
        run.lake.bronze,
        run.lake.replayed_lines,
        run.lake.arrival_index,
    )
    return {"recovered": replays.replay_quarantine(*tables)}


@_register_command(
    "backfill-json",
    _option("path", help="JSON files that have been loaded"),
    _option(
        "--field",
        nargs=3,
        action="append",
        metavar=("COLUMN", "KEY.KEY", "TYPE"),
        default=[],
    ),
    _option(
        "--other-name",
        nargs="+",
        action="append",
        metavar=("COLUMN", "KEY"),
        default=[],
    ),
)
def _backfill_json(run: Run):
    """Backfill the given JSON fields into existing Bronze rows. Defaults to the known new fields."""
    fields = {
        name: JsonField(path.split("."), DataType.fromDDL(ddl))
        for name, path, ddl in run.args.field
    }
    aliases = {name: keys for name, *keys in run.args.other_name}
    lines = as_loaded(read_uploads(run.spark, run.args.path), run.lake.uploaded_files)
    fill_counts = backfill_fields(
        lines, run.lake.bronze, *((fields, aliases) if fields or aliases else ())
    )
    if aliases.keys() & DATE_PARTS:
        run.indexed.refresh(collect_arrival_days(lines))
    return fill_counts


@_register_command(
    "index",
    _option("--rebuild", action="store_true", help="count all arrival days again"),
)
def _index(run: Run):
    """Update and show the Bronze arrival index."""
    bronze = run.indexed
    if run.args.rebuild:
        bronze.refresh(day for (day,) in bronze.table.partitions().collect())
    bronze.catch_up()
    return bronze.entries().orderBy("data", "arrival_day")


@_register_command("repair-index")
def _repair_index(run: Run):
    """Reindex the arrival days whose files were changed by any writer, and show the incorrect entries."""
    return run.indexed.repair().orderBy("data", "arrival_day")


@_register_command(
    "etl",
    _option(
        "--gate", action="store_true", help="stop before Gold if a quality check fails"
    ),
)
def _etl(run: Run):
    """Build Silver and Gold from all of Bronze."""
    gate_kwargs = (
        {"limits": checks.Limits(), "today": run.args.today} if run.args.gate else {}
    )
    layers.run_etl(
        run.args.job_name,
        run.source,
        run.lake.silver,
        run.lake.gold,
        run.lookups,
        **gate_kwargs,
    )


@_register_command(
    "load-silver",
    _option(
        "--strict", action="store_true", help="fail if the source's layout has changed"
    ),
    _CHANGED_ONLY_OPTION,
)
def _load_silver(run: Run):
    """Build Silver from all of Bronze, or update it incrementally from changed files."""
    if not run.args.changed_only:
        return layers.load_silver(
            run.source, run.lake.silver, run.lookups, strict=run.args.strict
        )
    if run.args.source or run.args.source_path:
        raise ValueError(
            "--changed-only follows the files of the lakehouse's own Bronze, so it takes no other source"
        )
    return asdict(
        load_changed_files(
            run.lake.bronze, run.lake.silver, run.lookups, strict=run.args.strict
        )
    )


@_register_command(
    "publish-gold",
    _option("--max-null-share", type=float, default=0.25),
    _CHANGED_ONLY_OPTION,
)
def _publish_gold(run: Run):
    """Build Gold from the Silver dates that pass the quality rules, and show the rejected dates."""
    publish = publish_changed_dates if run.args.changed_only else layers.publish_gold
    publish(run.lake.silver, run.lake.gold, run.lake.verdicts, run.args.max_null_share)
    return run.lake.verdicts.read().filter("NOT published").orderBy("data")


@_register_command(
    "daily",
    _option(
        "--by-arrival",
        action="store_true",
        help="take what arrived that day, late sales too",
    ),
)
def _daily(run: Run):
    """Load the day before --today into Silver and Gold."""
    if run.args.by_arrival:
        layers.load_arrivals(
            run.source, run.lake.silver, run.lake.gold, run.lookups, run.args.today
        )
    else:
        layers.load_previous_day(
            run.dated_source,
            run.lake.silver,
            run.lake.gold,
            run.lookups,
            run.args.today,
        )


@_register_command("reload", *_PERIOD_OPTIONS)
def _reload(run: Run):
    """Rebuild a range of dates in Silver and Gold."""
    layers.reload_dates(
        run.dated_source, run.lake.silver, run.lake.gold, run.lookups, run.period
    )


@_register_command(
    "reload-late",
    _option(
        "--arrived-since",
        type=date.fromisoformat,
        help="compare only dates with newer rows",
    ),
)
def _reload_late(run: Run):
    """Rebuild the dates with late-arriving rows that the daily load missed."""
    run.indexed.catch_up()
    late = layers.reload_late_dates(
        run.indexed, run.lake.silver, run.lake.gold, run.lookups, run.args.arrived_since
    )
    return {"dates": len(late.dates)}


@_register_command("repair-gold")
def _repair_gold(run: Run):
    """Rebuild the dates on which Gold differs from Silver."""
    layers.repair_gold(run.lake.silver, run.lake.gold)


@_register_command("complete-categories")
def _complete_categories(run: Run):
    """Extend the category lookup from the sales data. Save it with --output to use as --categories."""
    return extend_category_lookup(run.bronze, run.lookups.categories)


@_register_command("refill-categories")
def _refill_categories(run: Run):
    """Backfill missing categories in Silver and Gold from --categories."""
    refills.refill_categories(run.lake.silver, run.lake.gold, run.lookups.categories)


@_register_command("append-silver", *_BATCH_OPTIONS)
def _append_silver(run: Run):
    """Append a Bronze batch to Silver, evolving the schema to include new source columns."""
    batch = run.spark.read.parquet(run.args.path)
    layers.append_with_new_columns(
        run.args.batch_id, batch, run.lake.silver, run.lookups
    )


@_register_command("merge-gold", *_BATCH_OPTIONS)
def _merge_gold(run: Run):
    """Merge the KPIs of a Bronze batch into Gold."""
    batch = to_silver(run.spark.read.parquet(run.args.path), run.lookups)
    merges.merge_into_gold(run.lake.gold, run.args.batch_id, batch)


@_register_command("save-version", _option("version"))
def _save_version(run: Run):
    """Save a versioned snapshot of Gold."""
    versions.save_version(run.lake.gold, run.lake.gold_versions, run.args.version)


@_register_command("rollback", _option("version"), *_PERIOD_OPTIONS)
def _rollback(run: Run):
    """Restore a date range in Gold from a saved version."""
    versions.roll_back(
        run.lake.gold, run.lake.gold_versions, run.args.version, run.period
    )


@_register_command(
    "compact", _option("table", choices=["bronze", "silver", "gold", "manifest"])
)
def _compact(run: Run):
    """Compact the small files of a layer or the upload manifest, and show the partitions that changed."""
    uploads = UploadTables.of(run.lake)
    table_name = run.args.table
    if table_name == "manifest":
        file_counts = compaction.compact(uploads.manifest).union(
            compaction.compact(uploads.contents)
        )
    else:
        file_counts = compact_layer(run.lake, getattr(run.lake, table_name))
    return file_counts.filter("files_before != files_after")


@_register_command("customers")
def _customers(run: Run):
    """Build the Gold customer table from Silver."""
    marts.load_customers(run.lake.silver.read(), run.lake.customers)


@_register_command(
    "state-history",
    _option(
        "--batch", metavar="PATH", help="Bronze files to add, in place of all of Silver"
    ),
)
def _state_history(run: Run):
    """Build or update the history of each customer's state."""
    lines = (
        to_silver(run.spark.read.parquet(run.args.batch), run.lookups)
        if run.args.batch
        else run.lake.silver.read()
    )
    states.update_state_history(lines, run.lake.customer_days, run.lake.state_history)


@_register_command(
    "standardize", _option("--columns", nargs="+", default=labels.LABEL_COLUMNS)
)
def _standardize(run: Run):
    """Write a copy of Silver with standardized labels, and show the replaced spellings."""
    lake = run.lake
    labels.standardize_labels(
        lake.silver.read(),
        lake.standardized_lines,
        lake.replaced_spellings,
        run.args.columns,
    )
    return lake.replaced_spellings.read().orderBy("line_count", ascending=False)


@_register_command(
    "erase", _option("--retention-days", type=int, default=erasure.RETENTION_DAYS)
)
def _erase(run: Run):
    """Erase the personal data of expired customers from the lakehouse's Bronze, Silver and customer table."""
    tables = (run.lake.bronze, run.lake.silver, run.lake.customers)
    return asdict(
        erasure.erase_expired(
            *tables, run.lookups, run.args.today, run.args.retention_days
        )
    )


@_register_command(
    "withdraw",
    *(
        _option(name, type=datetime.fromisoformat, required=True)
        for name in ("--since", "--until")
    ),
)
def _withdraw(run: Run):
    """Remove rows that arrived in a UTC time range (end exclusive) from all layers and the customer table."""
    tables = (
        run.indexed,
        run.lake.silver,
        run.lake.gold,
        run.lake.customers,
        run.lake.withdrawn_rows,
    )
    return asdict(
        withdraw_arrivals(*tables, run.lookups, run.args.since, run.args.until)
    )


@_register_command("withdraw-superseded")
def _withdraw_superseded(run: Run):
    """Remove superseded versions of files re-uploaded with different content from all layers."""
    tables = (
        UploadTables.of(run.lake),
        run.lake.silver,
        run.lake.gold,
        run.lake.customers,
        run.lake.withdrawn_rows,
    )
    return asdict(withdraw_superseded(*tables, run.lookups))


@_register_command("validate")
def _validate(run: Run):
    """Split Silver into valid and quarantined lines, and show the failures per rule."""
    return marts.validate_rows(
        run.lake.silver.read(), run.lake.valid_lines, run.lake.quarantined_lines
    )


@_register_command(
    "consistency",
    _option(
        "--rule",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="may be repeated",
    ),
)
def _consistency(run: Run):
    """Save the Silver keys with conflicting values, and show how many violate each rule."""
    report = marts.check_consistency(
        run.lake.silver.read(), run.lake.conflicts, run.args.rule or SILVER_DEPENDENCIES
    )
    return {
        " fixes ".join(rule): f"{failed} of {tested} keys break it"
        for rule, (tested, failed) in report.items()
    }


@_register_command("star-schema")
def _star_schema(run: Run):
    """Publish Silver as fact and dimension tables."""
    marts.publish_star_schema(run.lake.silver.read(), run.lake)


@_register_command("stream-uploads", _FORMAT_OPTION, *_STREAM_OPTIONS)
def _stream_uploads(run: Run):
    """Stream incoming text files into Silver."""
    lines = stream_uploads(run.spark, run.args.path)
    targets = (run.lake.silver, run.lake.rejected_lines)
    parse = PARSERS[run.args.format]
    await_termination(
        streaming_layers.stream_uploads_to_silver(
            lines, parse, *targets, run.lookups, run.schedule
        )
    )


@_register_command(
    "stream",
    _option("target", choices=["gold", "customers", "channels", "quality", "hourly"]),
    *_STREAM_OPTIONS,
)
def _stream(run: Run):
    """Update a table from a stream of incoming Bronze files."""
    lake = run.lake
    stream = read_bronze_stream(run.spark, run.args.path)
    job, *job_args = {
        "gold": (streaming_layers.stream_to_gold, lake.silver, lake.gold, run.lookups),
        "customers": (stream_customers, LiveCustomers.of(lake), run.lookups),
        "channels": (monitors.stream_channel_kpis, lake.channel_kpis),
        "quality": (
            monitors.stream_quality_monitor,
            lake.delivery_quality,
            run.lookups,
        ),
        "hourly": (
            monitors.stream_hourly_totals,
            lake.hourly_revenue,
            lake.uncounted_lines,
            run.lookups,
        ),
    }[run.args.target]
    await_termination(job(stream, *job_args, run.schedule))


@_register_command("fold-customers")
def _fold_customers(run: Run):
    """Merge the rows written by the customer stream for each customer, and show the result."""
    live_customers = LiveCustomers.of(run.lake)
    live_customers.fold()
    return live_customers.read()


@_register_command(
    "take-delivery",
    *_STREAM_OPTIONS[:2],
    _option("--delivery", type=int, required=True, help="logged only once"),
)
def _take_delivery(run: Run):
    """Stream available Bronze files into the live customer table, then log and show customer counts by state."""
    stream = read_bronze_stream(run.spark, run.args.path)
    counts = run.lake.customer_counts
    delivery = run.args.delivery
    take_delivery(
        stream,
        LiveCustomers.of(run.lake),
        counts,
        delivery,
        run.lookups,
        Schedule(run.args.checkpoint),
    )
    return (
        counts.read()
        .filter(f"delivery = {delivery}")
        .orderBy("total_clientes", ascending=False)
    )


@_register_command("retired-files")
def _retired_files(run: Run):
    """List the files that the tables no longer reference. Nothing reads them, so they can be expired."""
    return reduce(
        DataFrame.union, (table.retired_files() for table in run.lake.tables())
    )


@_register_command("top-products", _option("--count", type=int, default=10))
def _top_products(run: Run):
    """Report this month's best-selling products."""
    return sales.top_products(run.lake.gold.read(), run.args.today, run.args.count)


@_register_command("revenue-by-region", *_PERIOD_OPTIONS)
def _revenue_by_region(run: Run):
    """Report daily revenue and unique customers per region."""
    return sales.revenue_by_region(run.lake.silver.read(), run.period)


@_register_command("ticket-by-channel", _option("--days", type=int, default=30))
def _ticket_by_channel(run: Run):
    """Report each channel's recent revenue per sale."""
    return sales.ticket_by_channel(
        run.lake.silver.read(), run.args.today, run.args.days
    )


@_register_command("refresh-reports", *_PERIOD_OPTIONS)
def _refresh_reports(run: Run):
    """Run the three sales reports and the freshness check together. The period applies to revenue by region."""
    return refresh_reports(run.lake.silver, run.lake.gold, run.args.today, run.period)


@_register_command(
    "customers-by-state",
    _option("--on", type=date.fromisoformat, help="a past day, read from the history"),
)
def _customers_by_state(run: Run):
    """Report the number of customers in each state."""
    if run.args.on:
        return customers.count_by_state(
            get_states_as_of(run.lake.state_history.read(), run.args.on)
        )
    return customers.count_by_state(run.lake.customers.read())


@_register_command(
    "check",
    _option(
        "name", choices=["freshness", "categories", "states", "counts", "gold", "gate"]
    ),
    _CHANGED_ONLY_OPTION,
)
def _check(run: Run):
    """Run a quality check on the stored layers. `gate` runs the checks together and fails if any of them fails."""
    today = run.args.today
    changed_only = run.args.changed_only
    if changed_only and run.args.name == "gold":
        raise ValueError(
            "The check of Gold has to read all dates; run it without --changed-only"
        )
    silver = (
        update_check_counts(run.lake.silver, run.lake.check_counts)
        if changed_only
        else run.lake.silver.read()
    )
    weight = checks.LINE_COUNT if changed_only else None

    def read_bronze() -> DataFrame:
        return run.bronze_counts if changed_only else run.bronze

    return {
        "freshness": lambda: checks.freshness(silver, today, weight),
        "categories": lambda: checks.null_categories(silver, weight),
        "states": lambda: checks.invalid_states(silver, weight),
        "counts": lambda: checks.count_layer_rows(
            {"bronze": read_bronze(), "silver": silver}, weight
        ),
        "gold": lambda: checks.reconcile_gold_with_silver(silver, run.lake.gold.read())
        .filter("NOT in_sync")
        .orderBy("data"),
        "gate": lambda: checks.run_quality_gate(
            read_bronze(), silver, today, stop_on_failure=True, weight=weight
        ),
    }[run.args.name]()


@_register_command(
    "train",
    _option(
        "model",
        choices=[
            "segments",
            "categories",
            "demand",
            "repeat-purchase",
            "recommendations",
        ],
    ),
    *_PERIOD_OPTIONS,
    _option(
        "--horizon",
        type=int,
        help="days to look ahead: 14 for demand and 60 for repeat-purchase",
    ),
)
def _train(run: Run):
    """Train a model on the sales of a period, save the results and show the evaluation metrics."""
    lake, model_name = run.lake, run.args.model
    model_path = lake.path(f"models/{model_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}")
    if model_name == "categories":
        return learning.suggest_categories(
            run.bronze, run.lookups.categories, lake.category_suggestions, model_path
        )
    silver = lake.silver.read()
    if model_name == "segments":
        learning.load_features(silver, run.period, lake.customer_features)
        return learning.segment_customers(
            lake.customer_features.read(), lake.customer_segments, lake.segment_model
        )
    if model_name == "demand":
        products = silver.filter(run.period.contains()).select("produto").dropna()
        return learning.forecast_products(
            silver, products, run.period, run.args.horizon or 14, lake.demand_forecast
        )
    if model_name == "repeat-purchase":
        horizon = run.args.horizon or 60
        return learning.score_repeat_purchases(
            silver, run.period, horizon, lake.repeat_scores, model_path
        )
    return learning.recommend_to_customers(silver, run.period, lake.recommendations)


@_register_command("sql", _option("statement"))
def _sql(run: Run):
    """Run a Spark SQL statement on the lakehouse's tables. Identifiers may be double-quoted."""
    for table in run.lake.tables():
        table.exists()
    if run.lake.customer_changes.exists():
        LiveCustomers.of(run.lake).register()
    with session_settings(
        run.spark, {"spark.sql.ansi.doubleQuotedIdentifiers": "true"}
    ):
        return run.spark.sql(run.args.statement)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    modules = [
        import_module(f"bateia.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--job-name",
        default="bateia",
        help="the name in logs and in the cluster manager",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    output_parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder instead",
    )

    table_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    table_parser.add_argument(
        "--root", required=True, help="the folder of the lakehouse"
    )
    table_parser.add_argument(
        "--database", default="vendas", help="its catalog database"
    )
    table_parser.add_argument(
        "--source",
        metavar="TABLE",
        help="the catalog name of Bronze, if it is not the lakehouse's",
    )
    table_parser.add_argument(
        "--source-path", metavar="PATH", help="Parquet files to register as Bronze"
    )
    table_parser.add_argument(
        "--states", metavar="PATH", help="a Parquet table of state names and codes"
    )
    table_parser.add_argument(
        "--categories",
        metavar="PATH",
        help="a Parquet table of product names and categories",
    )
    table_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    parser = argparse.ArgumentParser(
        prog="bateia", description="Refine raw sales into Silver and Gold tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[table_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)

    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        parents=[output_parser],
        help="Run a ready-made query on a folder of source tables.",
        epilog="\n".join(
            f"{name}: {function.__doc__}" for name, function in sorted(queries.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=sorted(queries), metavar="name")
    query_parser.add_argument("folder")
    query_parser.set_defaults(
        run=lambda run: queries[run.args.name](run.spark, run.args.folder)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors propagate so that a scheduler sees a non-zero exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bateia").setLevel(logging.INFO)
    result = args.run(Run(create_session(args.job_name), args))
    if isinstance(result, dict):
        print("\n".join(f"{name}: {value}" for name, value in result.items()))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
