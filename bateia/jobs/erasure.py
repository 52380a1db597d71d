"""Erase the personal data (PII) of customers past the retention period, preserving all sales rows.

Expiry is determined from Bronze, so it is erased last: after an interruption, the next run finds the same customers.
Data due for erasure is never written to intermediate storage, including checkpoints.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bateia.functions.dates import timestamp_ntz_literal
from bateia.functions.text import fingerprint
from bateia.jobs.logs import logged
from bateia.jobs.marts import load_customers
from bateia.operators.skew import look_up_sparse
from bateia.plans.customers import filter_identified_sales
from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.schemas import RECEIVED_AT, SILVER_COLUMNS
from bateia.session import cached
from bateia.sources.arrivals import filter_by_arrival_range
from bateia.sources.lakehouse import AS_SNAPSHOT
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 365
PERSONAL_COLUMNS = (
    "id_cliente",
    "nome_cliente",
    "genero_cliente",
    "idade_cliente",
    "cidade_cliente",
)
_LOOKUP_COLUMNS = ("uf_cliente", "categoria_produto")


class LeftoverCopiesError(RuntimeError):
    """Raised when PII was erased from the tables but may remain in leftover files from earlier runs."""


@dataclass(frozen=True)
class ErasureStats:
    """Counts of customers and rows whose PII was erased in one run."""

    customers: int
    bronze_rows: int
    silver_rows: int


def erase_expired(
    bronze: Table,
    silver: Table,
    customers: Table,
    lookups: Lookups,
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> ErasureStats:
    """Null out `PERSONAL_COLUMNS` for expired customers in Bronze and Silver, and rebuild `customers` without them.

    A customer has expired if all their rows were received over `retention_days` before `today`, regardless of sale
    date. Anonymous rows expire based on their own arrival time. Partitions with nothing to erase are not rewritten.

    All three tables use Spark's native overwrite, which retains no old files. The job does not delete leftovers from
    other jobs, such as files replaced by a compaction. If any exist, it erases PII from the tables and then raises
    `LeftoverCopiesError` listing the directories to expire. Downstream tables must be rebuilt separately.
    """
    if retention_days < 0:
        raise ValueError("The retention period cannot be negative")
    if customers.partition_by != AS_SNAPSHOT:
        raise ValueError(
            f"{customers.name} must be kept as a snapshot, or replacing it would leave a copy"
        )
    cutoff = datetime.combine(today - timedelta(days=retention_days), time())
    label = f"erasure-{cutoff:%Y%m%d}"
    with logged(f"erasure of what arrived before {cutoff}"):
        for table in (bronze, silver, customers):
            table.finish_pending()
        is_expired = (F.max(RECEIVED_AT) < timestamp_ntz_literal(cutoff)).alias(
            "_expired"
        )
        customer_expiry = (
            filter_identified_sales(bronze.read())
            .groupBy("id_cliente")
            .agg(is_expired, F.count("*").alias("lines"))
        )
        with cached(customer_expiry):
            n_expired = customer_expiry.filter("_expired").count()
            n_silver_rows = _erase_silver(
                silver, bronze.read(), customer_expiry, lookups, cutoff, label
            )
            if n_expired and n_expired == customer_expiry.count():
                customers.overwrite_with_nothing()
            elif n_expired:
                load_customers(silver.read(), customers)
            stats = ErasureStats(
                n_expired,
                _erase_bronze(bronze, customer_expiry, cutoff, label),
                n_silver_rows,
            )
        log.info("%s", stats)
        if leftover_paths := [
            path
            for table in (bronze, silver, customers)
            for path in table.leftovers(ignoring=label)
        ]:
            raise LeftoverCopiesError(
                f"{stats} is not complete until these folders are expired: {leftover_paths}"
            )
        return stats


def _erase_bronze(
    bronze: Table, customer_expiry: DataFrame, cutoff: datetime, label: str
) -> int:
    def flag_expired_rows(df: DataFrame) -> DataFrame:
        is_expired = F.col("_expired") | (
            _is_anonymous_with_pii()
            & (F.col(RECEIVED_AT) < timestamp_ntz_literal(cutoff))
        )
        return _add_expired_flag(df, customer_expiry).withColumn("_expired", is_expired)

    bronze_df = bronze.read()
    partitions = _count_per_partition(
        flag_expired_rows(_filter_received_before(bronze_df, cutoff)).filter(
            "_expired"
        ),
        bronze,
    )
    if partitions:
        erased_df = _nullify_personal_columns(
            flag_expired_rows(bronze_df.filter(bronze.in_partitions(partitions))),
            F.col("_expired"),
        )
        bronze.overwrite_in_place(label, erased_df.select(bronze_df.columns))
    return sum(partition.lines for partition in partitions)


def _erase_silver(
    silver: Table,
    bronze: DataFrame,
    customer_expiry: DataFrame,
    lookups: Lookups,
    cutoff: datetime,
    label: str,
) -> int:
    silver_df = silver.read()
    keys = list(silver.partition_by)
    with cached(
        _find_expired_anonymous_lines(silver_df, bronze, lookups, cutoff)
    ) as expired_anonymous:
        expired_identified = _add_expired_flag(
            filter_identified_sales(silver_df).select("id_cliente", *keys),
            customer_expiry,
        ).filter("_expired")
        partitions = _count_per_partition(
            expired_identified.select(keys).union(expired_anonymous.select(keys)),
            silver,
        )
        if partitions:
            affected_df = silver_df.filter(silver.in_partitions(partitions))
            erased_df = (
                _nullify_personal_columns(
                    _add_expired_flag(
                        affected_df.filter(~_is_anonymous_with_pii()), customer_expiry
                    ),
                    F.col("_expired"),
                )
                .select(silver_df.columns)
                .union(
                    affected_df.filter(_is_anonymous_with_pii()).exceptAll(
                        expired_anonymous
                    )
                )
                .union(_nullify_personal_columns(expired_anonymous, F.lit(True)))
            )
            silver.overwrite_in_place(label, erased_df)
    return sum(partition.lines for partition in partitions)


def _find_expired_anonymous_lines(
    silver: DataFrame, bronze: DataFrame, lookups: Lookups, cutoff: datetime
) -> DataFrame:
    """Return the Silver rows with PII but no customer ID that arrived before `cutoff`.

    Silver has no arrival timestamp, so rows are matched to Bronze by value, excluding columns that a lookup change
    could alter. If a row was re-sent after the cutoff, one copy is excluded from the result for each re-send.
    """
    evolved_columns = [
        name
        for name in silver.columns
        if name not in SILVER_COLUMNS and name in bronze.columns
    ]
    anonymous_df = bronze.filter(_is_anonymous_with_pii())
    expired_df = to_silver(_filter_received_before(anonymous_df, cutoff), lookups)
    recent_df = to_silver(
        anonymous_df.filter(F.col(RECEIVED_AT) >= timestamp_ntz_literal(cutoff)),
        lookups,
        keep=evolved_columns,
    )
    row_fingerprint = fingerprint(
        *(name for name in SILVER_COLUMNS if name not in _LOOKUP_COLUMNS)
    ).alias("_values")
    matched_df = silver.filter(_is_anonymous_with_pii()).select("*", row_fingerprint)
    matched_df = matched_df.join(
        expired_df.select(row_fingerprint).distinct(), "_values", "left_semi"
    ).select(silver.columns)
    return matched_df.exceptAll(
        silver.limit(0).unionByName(recent_df, allowMissingColumns=True)
    )


def _filter_received_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return filter_by_arrival_range(df, datetime.min, cutoff - datetime.resolution)


def _is_anonymous_with_pii() -> Column:
    pii_values = (F.col(name).cast("string") for name in PERSONAL_COLUMNS)
    return F.col("id_cliente").isNull() & F.coalesce(*pii_values).isNotNull()


def _add_expired_flag(df: DataFrame, customer_expiry: DataFrame) -> DataFrame:
    """Add an `_expired` column that is true for rows of expired customers and null otherwise."""
    return look_up_sparse(
        df, customer_expiry.filter("_expired"), "id_cliente", "_expired", F.col("lines")
    )


def _nullify_personal_columns(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, None).otherwise(F.col(name))
            for name in PERSONAL_COLUMNS
        }
    )


def _count_per_partition(df: DataFrame, table: Table) -> list[Row]:
    if not table.partition_by:
        raise ValueError(
            f"{table.name} must be partitioned, so that only what holds expired rows is rewritten"
        )
    return df.groupBy(*table.partition_by).agg(F.count("*").alias("lines")).collect()
