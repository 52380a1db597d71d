"""Lakehouse table definitions, sharing one root directory and one catalog database."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bateia.session import new_scratch_path
from bateia.sources.catalog import create_database, register_source
from bateia.sources.tables import Table

BY_DATE = {"data": "date"}
BY_MONTH = {"month": "date"}
BY_ARRIVAL_DAY = {"arrival_day": "date"}
BY_ARRIVAL_MONTH = {"arrival_month": "date"}
# A single partition for all rows. Spark replaces it only after the new files are complete and retains no old version.
AS_SNAPSHOT = {"snapshot": "string"}


@dataclass(frozen=True)
class _TableDescriptor:
    """A descriptor that resolves a table definition to a `Table` in the `Lakehouse` it is accessed on."""

    name: str
    partition_by: Mapping[str, str] | None = None

    def __get__(self, lakehouse: "Lakehouse", owner: type) -> Table:
        return lakehouse.table(self.name, self.partition_by)


@dataclass(frozen=True)
class Lakehouse:
    """Names and locations of job output tables. Jobs accept individual tables, so any can be overridden."""

    spark: SparkSession
    root: str
    database: str

    bronze = _TableDescriptor("bronze_vendas", BY_ARRIVAL_DAY)
    arrival_index = _TableDescriptor("bronze_arrival_index", BY_ARRIVAL_MONTH)
    withdrawn_rows = _TableDescriptor("bronze_withdrawn", BY_ARRIVAL_DAY)
    rejected_lines = _TableDescriptor("bronze_rejected_lines", BY_ARRIVAL_MONTH)
    replayed_lines = _TableDescriptor("bronze_replayed_lines", BY_ARRIVAL_MONTH)
    uploaded_files = _TableDescriptor("bronze_uploaded_files")
    first_arrivals = _TableDescriptor("bronze_first_arrivals", BY_ARRIVAL_MONTH)
    product_categories = _TableDescriptor("product_categories")

    silver = _TableDescriptor("silver_vendas", BY_DATE)
    valid_lines = _TableDescriptor("silver_valid", BY_DATE)
    quarantined_lines = _TableDescriptor("silver_quarantine", BY_DATE)
    standardized_lines = _TableDescriptor("silver_standardized", BY_DATE)
    replaced_spellings = _TableDescriptor("silver_replaced_spellings")
    check_counts = _TableDescriptor("silver_check_counts", BY_DATE)
    conflicts = _TableDescriptor("silver_conflicts")
    customer_days = _TableDescriptor("silver_customer_days", BY_MONTH)

    gold = _TableDescriptor("gold_vendas_kpi", BY_DATE)
    verdicts = _TableDescriptor("gold_verdicts")
    gold_versions = _TableDescriptor("gold_versions", {"version": "string"})
    gold_history = _TableDescriptor("gold_history", BY_DATE)
    customers = _TableDescriptor("gold_clientes", AS_SNAPSHOT)
    state_history = _TableDescriptor("gold_customer_states", BY_MONTH)
    customer_sketches = _TableDescriptor("gold_customer_sketches", BY_MONTH)

    fact_sales = _TableDescriptor("fact_sales", BY_DATE)
    dim_date = _TableDescriptor("dim_date")
    dim_customer = _TableDescriptor("dim_customer")
    dim_product = _TableDescriptor("dim_product")
    dim_channel = _TableDescriptor("dim_channel")
    dim_profile = _TableDescriptor("dim_profile")

    customer_changes = _TableDescriptor("live_customer_changes", {"bucket": "int"})
    customer_counts = _TableDescriptor("live_customer_counts")
    channel_kpis = _TableDescriptor("live_channel_kpis", BY_MONTH)
    delivery_quality = _TableDescriptor("live_delivery_quality", BY_MONTH)
    hourly_revenue = _TableDescriptor("live_hourly_revenue", BY_MONTH)
    uncounted_lines = _TableDescriptor("live_uncounted_lines", BY_ARRIVAL_MONTH)

    customer_features = _TableDescriptor("customer_features")
    customer_segments = _TableDescriptor("customer_segments")
    segment_model = _TableDescriptor("segment_model")
    category_suggestions = _TableDescriptor("category_suggestions")
    demand_forecast = _TableDescriptor("demand_forecast")
    repeat_scores = _TableDescriptor("repeat_purchase_scores")
    recommendations = _TableDescriptor("recommendations")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch storage, isolated from previous runs."""
        root = new_scratch_path(spark)
        lakehouse = cls(spark, root, root.rpartition("/")[2].replace("-", "_"))
        create_database(spark, lakehouse.database, lakehouse.path("database"))
        return lakehouse

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, partition_by: Mapping[str, str] | None = None) -> Table:
        return Table(
            self.spark, f"{self.database}.{name}", self.path(name), partition_by or {}
        )

    def tables(self) -> list[Table]:
        """Return all declared tables, including those that have not been written yet."""
        return [
            getattr(self, name)
            for name, attr in vars(Lakehouse).items()
            if isinstance(attr, _TableDescriptor)
        ]

    def register_source(self, name: str, path: str) -> str:
        """Register external Parquet files as a table in this database and return its qualified name."""
        return register_source(self.spark, f"{self.database}.{name}", path)
