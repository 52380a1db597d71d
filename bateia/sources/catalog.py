"""Catalog operations used by `Table`. Table names have the form `table` or `database.table`."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bateia.functions.text import quoted
from bateia.sources.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {_location_clause(spark, location) if location else ''}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table if missing. Without `schema`, infer schema and partitioning from its files."""
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    columns = f"({schema.toDDL()})" if schema is not None else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    location_clause = _location_clause(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} {columns} USING parquet {partition_clause} {location_clause}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view. Spark raises an error if a table with the same name exists."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {query}")


def register_source(spark: SparkSession, name: str, path: str) -> str:
    """Register or refresh an external table over existing Parquet files and return its name."""
    create_table(spark, name, path)
    metadata = _describe_table(spark, name)
    if not Folder(spark, path).is_at(metadata.get("Location", "nowhere")):
        raise ValueError(
            f"The catalog has {name} at {metadata.get('Location')}, not at {path}"
        )
    refresh(spark, name, partitioned="# Partition Information" in metadata)
    return name


def add_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    spark.sql(f"ALTER TABLE {quote_table_name(name)} ADD COLUMNS ({columns.toDDL()})")


def get_table_location(spark: SparkSession, name: str) -> str | None:
    return _describe_table(spark, name).get("Location")


def refresh(spark: SparkSession, name: str, *, partitioned: bool) -> None:
    """Recover partitions missing from the catalog and invalidate cached file listings."""
    if partitioned:
        spark.catalog.recoverPartitions(quote_table_name(name))
    spark.catalog.refreshTable(quote_table_name(name))


def list_partitions(
    spark: SparkSession, name: str, partition_by: Mapping[str, str]
) -> DataFrame:
    """Return each registered partition's typed values, with its path relative to the table in `_folder`."""
    partition_map = F.str_to_map("partition", F.lit("/"), F.lit("="))
    partition_cols = []
    for key, data_type in partition_by.items():
        decoded_value = F.url_decode(
            F.replace(partition_map[key], F.lit("+"), F.lit("%2B"))
        )
        partition_cols.append(
            F.nullif(decoded_value, F.lit(_NULL_PARTITION)).cast(data_type).alias(key)
        )
    return spark.sql(f"SHOW PARTITIONS {quote_table_name(name)}").select(
        *partition_cols, F.col("partition").alias("_folder")
    )


def add_partitions(
    spark: SparkSession, name: str, keys: Sequence[str], partitions: Sequence[Sequence]
) -> None:
    """Register partitions given their values for `keys`. Unlike `refresh`, this avoids directory listing."""
    if partitions:
        specs = " ".join(_partition_spec(keys, values) for values in partitions)
        spark.sql(f"ALTER TABLE {quote_table_name(name)} ADD IF NOT EXISTS {specs}")


def drop_partitions(
    spark: SparkSession, name: str, keys: Sequence[str], partitions: Sequence[Row]
) -> None:
    """Drop partitions from the catalog. Data files of external tables are not deleted."""
    specs = ", ".join(
        _partition_spec(keys, [partition[key] for key in keys])
        for partition in partitions
    )
    spark.sql(f"ALTER TABLE {quote_table_name(name)} DROP IF EXISTS {specs}")


def parse_partition_values(path: str) -> list[str | None]:
    """Parse partition values as strings from a relative path such as `year=2024/state=SP`."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return [None if value == _NULL_PARTITION else value for value in values]


def _partition_spec(keys: Sequence[str], values: Sequence) -> str:
    literals = (
        "NULL" if value is None else _sql_string_literal(value) for value in values
    )
    return f"PARTITION ({', '.join(f'{quoted(key)} = {value}' for key, value in zip(keys, literals, strict=True))})"


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(name)}"
        ).collect()
    }


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with a fully qualified path.

    The catalog resolves relative paths against the warehouse directory rather than the working directory.
    """
    return f"LOCATION {_sql_string_literal(Folder(spark, path).absolute)}"


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
