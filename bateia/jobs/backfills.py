"""Backfill new JSON source fields into the Bronze rows that were loaded without them."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bateia.jobs.logs import logged
from bateia.schemas import RECEIVED_AT, SALE_SCHEMA
from bateia.session import cached
from bateia.sources.arrivals import collect_arrival_days, filter_by_arrival_days
from bateia.sources.json_lines import JsonField, with_json_fields
from bateia.sources.tables import Table
from bateia.sources.uploads import LINE_KEY

log = logging.getLogger(__name__)

# Fields that the JSON source has added so far, and its aliases for existing columns.
NEW_FIELDS = {
    "cupom": JsonField(["Cupom"], StringType()),
    "presente": JsonField(["Presente"], BooleanType()),
    "entrega_prazo_dias": JsonField(["Entrega", "prazo_dias"], LongType()),
    "entrega_avisos": JsonField(["Entrega", "avisos"], ArrayType(StringType())),
}
FIELD_ALIASES = {"avaliacao": ["Nota"]}
_LINE_JOIN_KEYS = [*LINE_KEY, RECEIVED_AT]


def backfill_fields(
    lines: DataFrame,
    bronze: Table,
    new_fields: Mapping[str, JsonField] = NEW_FIELDS,
    aliases: Mapping[str, Sequence[str]] = FIELD_ALIASES,
) -> dict[str, int]:
    """Fill nulls in Bronze from the original uploaded `lines`. Returns the number of values filled per column.

    `new_fields` are added to the catalog table's schema, and existing columns are looked up by their `aliases`. Non-null
    values are preserved and no rows are added or dropped. Only partitions with values to fill are rewritten, from a
    complete staged copy, so the job is idempotent and safe to rerun if interrupted.
    """
    fields = {name: [field] for name, field in new_fields.items()}
    for name, keys in aliases.items():
        fields[name] = [JsonField([key], SALE_SCHEMA[name].dataType) for key in keys]
    with logged(f"backfill of {', '.join(fields)} in {bronze.name}"):
        bronze.finish_pending()
        new_columns = (
            StructField(name, field.kind) for name, field in new_fields.items()
        )
        bronze.declare(
            StructType([*bronze.read().drop(*new_fields).schema, *new_columns])
        )
        parsed = with_json_fields(lines, fields).dropna(how="all", subset=list(fields))
        with cached(
            parsed.select(
                *_LINE_JOIN_KEYS, F.struct(*fields).alias("_sent")
            ).dropDuplicates(_LINE_JOIN_KEYS)
        ) as updates:
            existing = filter_by_arrival_days(
                bronze.read(), collect_arrival_days(updates)
            )
            count_exprs = (
                F.count_if(F.isnull(name) & F.col("_sent")[name].isNotNull()).alias(
                    name
                )
                for name in fields
            )
            partition_counts = (
                existing.join(updates, _LINE_JOIN_KEYS)
                .groupBy(*bronze.partition_by)
                .agg(*count_exprs)
                .collect()
            )
            if affected_partitions := [
                row for row in partition_counts if any(row[name] for name in fields)
            ]:
                joined = existing.filter(
                    bronze.in_partitions(affected_partitions)
                ).join(updates, _LINE_JOIN_KEYS, "left")
                filled = joined.withColumns(
                    {name: F.coalesce(name, F.col("_sent")[name]) for name in fields}
                )
                bronze.overwrite_in_place("backfill", filled.select(existing.columns))
        fill_counts = {
            name: sum(row[name] for row in partition_counts) for name in fields
        }
        log.info("Values gained: %s", fill_counts)
        return fill_counts
