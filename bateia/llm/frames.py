"""DataFrame helpers shared by several operators. All of them execute in the JVM, without Python UDFs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.operators.skew import HOT_KEYS, join_per_key
from bateia.session import new_scratch_path, session_settings

MAX_ID = 2**63 - 1
# Each read or write task buffers one Parquet row group in memory.
ROW_GROUP_BYTES = 16 * 2**20


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new shared directory and read it back, so recomputation after executor loss cannot change it."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        parquet_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size.row.check.min": 1,
        }
        df.write.options(**parquet_options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_col = make_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def row_key() -> Column:
    """Return a compact document key: the id plus a text hash to distinguish rows that share an id."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.hash(F.col("text").cast("string"), F.isnull("doc_id")).alias("version"),
    )


def join_by_key(
    df: DataFrame, lookup: DataFrame, join_key: str, weight_col: str
) -> DataFrame:
    """Inner join to `lookup`, which has one row per key. Only its hottest keys, by `weight_col`, are broadcast."""
    return join_per_key(
        df, lookup, [join_key], F.col(weight_col), max_broadcast_rows=HOT_KEYS
    )


def attach_findings(docs: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Left join the array `column` from `findings` (one row per `key`) onto `docs`, defaulting to an empty array."""
    join_key = make_unique_column_name(docs, "key")
    lookup = findings.select(F.col("key").alias(join_key), column)
    joined = (
        docs.withColumn(join_key, row_key())
        .drop(column)
        .join(lookup, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumn(
        column, F.coalesce(column, F.array().cast(lookup.schema[column].dataType))
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per `key` in `keys`. Rows are deduplicated map-side, and the text is shuffled once."""
    key_cols = {
        field: make_unique_column_name(docs, field) for field in ("id", "version")
    }
    deduped = docs.withColumns(
        {name: row_key()[field] for field, name in key_cols.items()}
    ).dropDuplicates([*key_cols.values()])
    selected_keys = keys.select(
        *(F.col("key")[field].alias(name) for field, name in key_cols.items())
    )
    return deduped.join(selected_keys, [*key_cols.values()], "left_semi").drop(
        *key_cols.values()
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
