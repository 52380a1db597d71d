"""Access to the folder of source tables used by the built-in queries.

Each package has a `queries` module whose functions take a session and a source folder, and run one job
or report over the full dataset.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bateia.operators.periods import Period
from bateia.operators.schema import standardise_names
from bateia.plans.gold import compute_daily_kpis
from bateia.plans.lookups import Lookups
from bateia.plans.silver import filter_bronze_by_sale_date, to_silver
from bateia.schemas import LINE_SCHEMA, RECEIVED_AT

# Default first and last business dates for the built-in queries.
FIRST_DAY = date(2023, 1, 1)
TODAY = date(2024, 3, 21)


@dataclass(frozen=True)
class SalesData:
    """The Parquet tables at `<folder>/<name>.parquet`, with Silver and Gold derived lazily from them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def bronze_path(self) -> str:
        return self.path("vendas_bronze")

    @cached_property
    def bronze(self) -> DataFrame:
        """Raw sale lines."""
        return standardise_names(self.spark.read.parquet(self.bronze_path))

    @cached_property
    def drifted(self) -> DataFrame:
        """Raw sale lines with source schema drift."""
        return self.spark.read.parquet(self.path("vendas_drift"))

    @cached_property
    def csv_lines(self) -> DataFrame:
        """The lines of uploaded CSV files."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path("vendas_csv"))

    @cached_property
    def json_lines(self) -> DataFrame:
        """The lines of uploaded JSON files."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path("vendas_json"))

    @cached_property
    def states(self) -> DataFrame:
        return self.spark.read.schema("nome string, sigla string").parquet(
            self.path("estados")
        )

    @cached_property
    def categories(self) -> DataFrame:
        return self.spark.read.schema("produto string, categoria string").parquet(
            self.path("produtos_categorias")
        )

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.states, self.categories)

    @cached_property
    def silver(self) -> DataFrame:
        return to_silver(self.bronze, self.lookups)

    def silver_in(self, period: Period) -> DataFrame:
        """Return the Silver rows in `period`, using Parquet predicate pushdown to skip the rest of Bronze."""
        return to_silver(filter_bronze_by_sale_date(self.bronze, period), self.lookups)

    @cached_property
    def silver_with_arrival(self) -> DataFrame:
        return to_silver(self.bronze, self.lookups, keep=[RECEIVED_AT])

    @cached_property
    def gold(self) -> DataFrame:
        return compute_daily_kpis(self.silver)
