"""Run the batch jobs on a folder of source tables, writing to a scratch lakehouse. Each query returns its output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.dataset import TODAY, SalesData
from bateia.functions.dates import month_start
from bateia.jobs import backfills, erasure, labels, layers, marts, replays, withdrawals
from bateia.jobs.refills import refill_categories
from bateia.jobs.storage import build_storage_report
from bateia.operators.periods import Period
from bateia.plans.gold import get_gold_as_of
from bateia.plans.star import revenue_by_month_category_and_channel
from bateia.quality.bronze import extend_category_lookup
from bateia.quality.checks import count_layer_rows
from bateia.schemas import GOLD_COLUMNS, RECEIVED_AT, SALE_COLUMNS, SILVER_COLUMNS
from bateia.sources.arrivals import with_arrival_partition_columns
from bateia.sources.lakehouse import Lakehouse
from bateia.sources.tables import write_layer
from bateia.sources.uploads import LineParser


def bronze_to_gold_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main ETL job to write Silver and Gold, and return Gold."""
    data, lakehouse, source = _set_up_lakehouse(spark, folder)
    layers.run_etl(
        "bronze_to_gold_etl", source, lakehouse.silver, lakehouse.gold, data.lookups
    )
    return lakehouse.gold.read(GOLD_COLUMNS)


def bronze_to_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first of the two chained jobs and return Silver."""
    data, lakehouse, source = _set_up_lakehouse(spark, folder)
    layers.load_silver(source, lakehouse.silver, data.lookups)
    return lakehouse.silver.read(SILVER_COLUMNS)


def silver_to_gold_gated_load(
    spark: SparkSession, folder: str, max_null_share: float = 0.25
) -> DataFrame:
    """Run both chained jobs and return the quality gate result for each date."""
    data, lakehouse, source = _set_up_lakehouse(spark, folder)
    gate_results = lakehouse.verdicts
    layers.load_silver(source, lakehouse.silver, data.lookups)
    layers.publish_gold(lakehouse.silver, lakehouse.gold, gate_results, max_null_share)
    return gate_results.read()


def reconcile_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver and return the Bronze and Silver row counts."""
    data, lakehouse, source = _set_up_lakehouse(spark, folder)
    layers.load_silver(source, lakehouse.silver, data.lookups)
    return count_layer_rows(
        {"bronze": spark.table(source), "silver": lakehouse.silver.read()}
    )


def evolve_silver_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver from Bronze, append a batch whose drifted schema adds columns, and return Silver."""
    data, lakehouse, source = _set_up_lakehouse(spark, folder)
    silver = lakehouse.silver
    layers.load_silver(source, silver, data.lookups)
    layers.append_with_new_columns("changed layout", data.drifted, silver, data.lookups)
    return silver.read(
        [
            *SILVER_COLUMNS,
            *(name for name in silver.read().columns if name not in SILVER_COLUMNS),
        ]
    )


def standardize_silver_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver with canonical spellings of channel, origin, payment method, product, category and location."""
    lakehouse = Lakehouse.scratch(spark)
    standardized = lakehouse.standardized_lines
    labels.standardize_labels(
        SalesData(spark, folder).silver, standardized, lakehouse.replaced_spellings
    )
    return standardized.read(SILVER_COLUMNS)


def erase_expired_customers(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    retention_days: int = erasure.RETENTION_DAYS,
) -> DataFrame:
    """Erase the personal data of customers past the retention period from the stored layers, and return Silver."""
    data = SalesData(spark, folder)
    lakehouse = Lakehouse.scratch(spark)
    bronze = lakehouse.bronze
    silver = lakehouse.silver
    customers = lakehouse.customers
    bronze.copy_from(with_arrival_partition_columns(data.bronze, bronze.partition_by))
    silver.overwrite(data.silver)
    marts.load_customers(silver.read(), customers)
    erasure.erase_expired(
        bronze, silver, customers, data.lookups, today, retention_days
    )
    return silver.read(SILVER_COLUMNS)


def reapply_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the category lookup from the sales, backfill categories in Silver and Gold, and return Gold."""
    data = SalesData(spark, folder)
    lakehouse = Lakehouse.scratch(spark)
    layers.store_layers(data.silver, lakehouse.silver, lakehouse.gold)
    lakehouse.product_categories.overwrite(
        extend_category_lookup(data.bronze, data.categories)
    )
    refill_categories(
        lakehouse.silver, lakehouse.gold, lakehouse.product_categories.read()
    )
    return lakehouse.gold.read(GOLD_COLUMNS)


def gold_customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the Gold customer table."""
    customers = Lakehouse.scratch(spark).customers
    marts.load_customers(SalesData(spark, folder).silver, customers)
    return customers.read().drop(*customers.partition_by)


def drop_redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze without the duplicates caused by repeated uploads."""
    deduplicated = Lakehouse.scratch(spark).first_arrivals
    marts.load_deduplicated_bronze(SalesData(spark, folder).bronze, deduplicated)
    return deduplicated.read().drop(*deduplicated.partition_by)


def gold_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every daily version of each Gold row."""
    history = Lakehouse.scratch(spark).gold_history
    marts.load_gold_history(SalesData(spark, folder).silver_with_arrival, history)
    return history.read([*GOLD_COLUMNS, "valid_from", "valid_to"])


def gold_as_of_day(
    spark: SparkSession, folder: str, day: date = Period.previous_month(TODAY).end
) -> DataFrame:
    """Return Gold as of the end of `day`, read from its version history."""
    return get_gold_as_of(gold_version_history(spark, folder), day)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver rows that fail validation, with the rules they fail."""
    lakehouse = Lakehouse.scratch(spark)
    quarantine = lakehouse.quarantined_lines
    marts.validate_rows(
        SalesData(spark, folder).silver, lakehouse.valid_lines, quarantine
    )
    return quarantine.read([*SILVER_COLUMNS, "failed_rules"])


def check_cross_row_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale ids with multiple dates, customers or channels, and the states with multiple regions."""
    conflicts = Lakehouse.scratch(spark).conflicts
    marts.check_consistency(SalesData(spark, folder).silver, conflicts)
    return conflicts.read()


def bi_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact and dimension tables, and return a dashboard query that joins them."""
    lakehouse = Lakehouse.scratch(spark)
    marts.publish_star_schema(SalesData(spark, folder).silver, lakehouse)
    tables = (
        lakehouse.fact_sales,
        lakehouse.dim_date,
        lakehouse.dim_product,
        lakehouse.dim_channel,
    )
    return revenue_by_month_category_and_channel(*(table.read() for table in tables))


def layer_storage_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Write the layers and report the savings from Parquet, Gold aggregation and partition pruning to last month."""
    data = SalesData(spark, folder)
    lakehouse = Lakehouse.scratch(spark)
    layers.store_layers(data.silver, lakehouse.silver, lakehouse.gold)
    return build_storage_report(
        data.bronze, lakehouse.silver, lakehouse.gold, Period.previous_month(today)
    )


def bronze_by_catalog_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read all of Bronze through the catalog."""
    _, _, source = _set_up_lakehouse(spark, folder)
    return spark.table(source)


def silver_by_month_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver partitioned by month and state with the generic layer writer, and read it back."""
    lakehouse = Lakehouse.scratch(spark)
    name = "silver_by_state"
    silver_df = SalesData(spark, folder).silver.withColumn(
        "sale_month", month_start("data")
    )
    table = write_layer(
        silver_df,
        lakehouse.path(name),
        ["sale_month", "uf_cliente"],
        lakehouse.database,
        name,
    )
    return table.read(silver_df.columns)


def gold_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write Gold and return the date partitions listed in the catalog, including the null partition."""
    gold = Lakehouse.scratch(spark).gold
    gold.append(SalesData(spark, folder).gold)
    return gold.partitions().orderBy(F.asc_nulls_last("data"))


def _set_up_lakehouse(
    spark: SparkSession, folder: str
) -> tuple[SalesData, Lakehouse, str]:
    """Return the source tables, an empty lakehouse, and the catalog name under which Bronze is registered."""
    data = SalesData(spark, folder)
    lakehouse = Lakehouse.scratch(spark)
    return data, lakehouse, lakehouse.register_source("source_vendas", data.bronze_path)
