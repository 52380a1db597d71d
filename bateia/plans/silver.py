"""Bronze-to-Silver transformations that clean rows and enforce a fixed schema without a shuffle.

Rows are never dropped or deduplicated. Values that cannot be cleaned are set to null and counted
by the quality checks.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import date_from_parts, parse_time
from bateia.operators.lookups import Lookup, fill_missing, translate
from bateia.operators.periods import Days, Period
from bateia.operators.schema import (
    SchemaDrift,
    cast_to_field,
    enforce_schema,
    find_drift,
    standardise_names,
)
from bateia.plans.lookups import Lookups
from bateia.schemas import RECEIVED_AT, SALE_SCHEMA, SILVER_SCHEMA
from bateia.sources.lakehouse import BY_ARRIVAL_DAY, BY_ARRIVAL_MONTH
from bateia.sources.uploads import LINE_KEY

log = logging.getLogger(__name__)

DATE_PARTS = ("ano", "mes", "dia")

# Bronze columns that hold ingestion metadata rather than sales data.
_DELIVERY_COLUMNS = (RECEIVED_AT, *LINE_KEY, *BY_ARRIVAL_DAY, *BY_ARRIVAL_MONTH)


def to_silver(
    bronze: DataFrame,
    lookups: Lookups,
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Transform Bronze into the 19 Silver columns, followed by the Bronze columns named in `keep`.

    Schema drift is logged and handled on a best-effort basis, or raises an error if `strict` is set.
    """
    return enforce_schema(
        clean_sales(bronze, lookups, keep=keep, strict=strict), SILVER_SCHEMA, keep=keep
    )


def clean_sales(
    bronze: DataFrame,
    lookups: Lookups,
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Clean Bronze rows without downcasting quantity, age and rating to Silver's 32-bit integers."""
    return (
        conform_bronze(bronze, keep=keep, strict=strict)
        .transform(with_sale_date)
        .transform(with_parsed_time)
        .drop(*(part for part in DATE_PARTS if part not in keep))
        .transform(with_state_codes, lookups.states)
        .transform(with_categories, lookups.categories)
    )


def conform_bronze(
    bronze: DataFrame, *, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the 21 source columns conformed to `SALE_SCHEMA`, followed by the columns in `keep`."""
    if strict:
        bronze = bronze.drop(*(name for name in _DELIVERY_COLUMNS if name not in keep))
    elif drift := detect_source_drift(bronze):
        log.warning("The source changed its layout; %s", drift)
    extra_columns = [name for name in keep if name not in SALE_SCHEMA.names]
    return enforce_schema(bronze, SALE_SCHEMA, keep=extra_columns, strict=strict)


def detect_source_drift(bronze: DataFrame) -> SchemaDrift:
    """Detect added, missing and retyped source columns, ignoring ingestion metadata."""
    return find_drift(bronze.schema, SALE_SCHEMA, ignore=_DELIVERY_COLUMNS)


def filter_bronze_by_sale_date(bronze: DataFrame, period: Period | Days) -> DataFrame:
    """Filter Bronze to sale dates in `period`, with predicate pushdown to the Parquet scan."""
    bronze = standardise_names(bronze)
    parts = [cast_to_field(bronze, SALE_SCHEMA[part]) for part in DATE_PARTS]
    candidates_df = bronze.filter(period.may_contain_parts(*parts))
    return (
        candidates_df.withColumn("_date", date_from_parts(*parts))
        .filter(period.contains("_date"))
        .drop("_date")
    )


def with_sale_date(sales: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add the sale date column `data`, derived from year, month and day."""
    return sales.withColumn(
        "data", date_from_parts(*map(F.col, DATE_PARTS), strict=strict)
    )


def with_parsed_time(sales: DataFrame) -> DataFrame:
    """Parse the `horario` string as a time of day."""
    return sales.withColumn("horario", parse_time(F.col("horario")))


def with_state_codes(
    sales: DataFrame, states: Lookup, *, keep_unmatched: bool = False
) -> DataFrame:
    """Map state names to codes. Unmatched values, including existing codes, become null unless `keep_unmatched`."""
    return translate(sales, "uf_cliente", states, keep_unmatched=keep_unmatched)


def with_categories(sales: DataFrame, categories: Lookup) -> DataFrame:
    """Fill null categories by looking up the product name."""
    return fill_missing(sales, "categoria_produto", "produto", categories)
