"""Bronze audits that profile raw sales and measure data loss during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from bateia.functions.dates import month_start, parse_time
from bateia.functions.money import revenue, to_cents
from bateia.functions.text import fold, has_text, quoted
from bateia.operators.lookups import Lookup, to_dataframe, look_up
from bateia.operators.ranking import exact_median
from bateia.operators.schema import cast_to_field, standardise_names
from bateia.operators.skew import join_per_key
from bateia.plans.silver import DATE_PARTS, detect_source_drift, with_sale_date
from bateia.schemas import RECEIVED_AT, SALE_COLUMNS, SALE_SCHEMA


def profile_columns(df: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency, and maximum length or range.

    All columns are profiled in one scan and one shuffle of their distinct values.
    """
    column_types = {name: _widest_type(df.schema[name].dataType) for name in columns}
    structs = [
        F.struct(
            F.lit(index).alias("place"),
            *(
                (F.col(quoted(name)) if dtype == column_type else F.lit(None))
                .cast(dtype)
                .alias(f"as_{dtype}")
                for dtype in ("bigint", "double", "string")
            ),
        )
        for index, (name, column_type) in enumerate(column_types.items())
    ]
    counts_df = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("place", "as_bigint", "as_double", "as_string")
        .count()
    )

    number = F.coalesce("as_double", F.col("as_bigint").cast("double"))
    text = F.col("as_string")
    count = F.col("count")
    is_not_null = number.isNotNull() | text.isNotNull()
    # Add a placeholder row per column so that every column is profiled even when the table is empty.
    seed_df = df.sparkSession.range(len(column_types), numPartitions=1).select(
        F.col("id").cast("int").alias("place")
    )
    profile_df = (
        counts_df.unionByName(
            seed_df.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("place")
        .agg(
            F.sum(F.when(is_not_null, 0).otherwise(count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.sum(F.when(text == "", count).otherwise(0)).alias("empty_count"),
            F.max(F.length(text)).alias("max_length"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    is_string = F.get(F.lit(list(column_types.values())), "place") == "string"
    return profile_df.withColumn(
        "empty_count", F.when(is_string, F.col("empty_count"))
    ).select(
        F.get(F.lit(list(column_types)), "place").alias("column_name"),
        *profile_df.columns[1:],
    )


def _widest_type(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        return "bigint"
    return "double" if isinstance(dtype, FractionalType) else "string"


def summarise_date_time_issues(bronze: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by arrival month, date status and time status.

    Date status is `invalid` (null after cleaning), `guessed` (a part was missing), `future` (after arrival) or `ok`.
    Time status is `missing`, `invalid` or `ok`.
    """
    sales = with_sale_date(bronze).withColumn(
        "quantidade", F.col("quantidade").try_cast("int")
    )
    year, month, day = map(F.col, DATE_PARTS)
    date_status = (
        F.when(F.col("data").isNull(), "invalid")
        .when(year.isNull() | month.isNull() | day.isNull(), "guessed")
        .when(F.col("data") > F.to_date(RECEIVED_AT), "future")
        .otherwise("ok")
    )
    raw_time = F.col("horario")
    time_status = (
        F.when(raw_time.isNull(), "missing")
        .when(parse_time(raw_time).isNull(), "invalid")
        .otherwise("ok")
    )
    return sales.groupBy(
        month_start(F.to_date(RECEIVED_AT)).alias("arrival_month"),
        date_status.alias("date_status"),
        time_status.alias("time_status"),
    ).agg(F.count("*").alias("line_count"), revenue().alias("revenue"))


def find_unmapped_states(bronze: DataFrame, states: Lookup) -> DataFrame:
    """Find state values with no exact lookup match, and suggest a code by ignoring case, accents and spaces."""
    lookup_df = to_dataframe(bronze.sparkSession, states)
    spellings_df = lookup_df.select(
        F.explode(F.array(fold("key"), fold("value"))).alias("spelling"), "value"
    )
    counts_df = (
        bronze.filter(F.col("uf_cliente").isNotNull())
        .groupBy(F.col("uf_cliente").alias("raw_value"))
        .agg(F.count("*").alias("line_count"))
    )
    unmapped_df = look_up(counts_df, "raw_value", states, "code").filter(
        F.col("code").isNull()
    )
    suggested_df = look_up(
        unmapped_df.withColumn("folded", fold("raw_value")),
        "folded",
        spellings_df,
        "suggested_uf",
    )
    return suggested_df.select("raw_value", "line_count", "suggested_uf")


def find_category_gaps(bronze: DataFrame, categories: Lookup) -> DataFrame:
    """Compare each product's most frequent category with the lookup and flag it as `missing`, `conflict` or `ok`."""
    category = F.col("categoria_produto")
    row_count = F.col("count")
    top_category = F.min(
        F.when(
            category != "",
            F.struct((-row_count).alias("fewer"), category.alias("name")),
        )
    )
    products_df = (
        bronze.filter(F.col("produto").isNotNull())
        .groupBy("produto", "categoria_produto")
        .count()
        .groupBy("produto")
        .agg(
            F.sum(row_count).alias("line_count"),
            F.sum(F.when(category.isNull(), row_count).otherwise(0)).alias("null_rows"),
            top_category["name"].alias("usual_category"),
            F.coalesce(-top_category["fewer"], F.lit(0)).alias("usual_rows"),
        )
    )
    expected = F.col("lookup_category")
    status = (
        F.when(expected.isNull(), "missing")
        .when(F.col("usual_category") != expected, "conflict")
        .otherwise("ok")
    )
    return look_up(products_df, "produto", categories, "lookup_category").withColumn(
        "status", status
    )


def extend_category_lookup(bronze: DataFrame, categories: Lookup) -> DataFrame:
    """Return the lookup (`produto`, `categoria`) plus entries inferred from sales. Existing entries are unchanged.

    A missing product is added if more than half of its categorised rows share a category already in the lookup.
    """
    lookup_df = to_dataframe(bronze.sparkSession, categories)
    known_categories_df = lookup_df.select(F.col("value").alias("key"), "value")
    has_majority = 2 * F.col("usual_rows") > F.col("line_count") - F.col("null_rows")
    gaps_df = find_category_gaps(bronze, categories).filter(
        (F.col("status") == "missing") & has_text("produto") & has_majority
    )
    inferred_df = (
        look_up(gaps_df, "usual_category", known_categories_df, "categoria")
        .select("produto", "categoria")
        .dropna()
    )
    return inferred_df.union(lookup_df)


def find_price_outliers(bronze: DataFrame, factor: float = 3) -> DataFrame:
    """Return rows priced more than `factor` times above or below the median of the product's positive prices."""
    columns = ["id_venda", "id_produto", "produto", "preco_unitario", RECEIVED_AT]
    # Compare in cents so that floating-point error does not flag a price exactly at the threshold.
    prices_df = bronze.select(*columns, to_cents("preco_unitario").alias("cents"))
    cents, median = F.col("cents"), F.col("median")
    medians_df = exact_median(
        prices_df.filter(F.col("id_produto").isNotNull() & (cents > 0)),
        ["id_produto"],
        "cents",
    )
    return (
        join_per_key(prices_df, medians_df, ["id_produto"], F.col("value_count"))
        .filter((cents > median * factor) | (cents * factor < median))
        .select(*columns, (median / 100).alias("median_price"))
    )


def measure_drift_impact(bronze: DataFrame) -> DataFrame:
    """Report each `added`, `retyped` or `missing` source column with the number of values lost in Silver."""
    bronze = standardise_names(bronze)
    drift = detect_source_drift(bronze)
    dtypes = dict(bronze.dtypes)

    def build_finding(name: str, change: str, delivered_count, lost_count):
        declared_type = (
            SALE_SCHEMA[name].dataType.simpleString() if name in SALE_COLUMNS else None
        )
        labels = {
            "column_name": name,
            "change": change,
            "declared_type": declared_type,
            "found_type": dtypes.get(name),
        }
        label_columns = (
            F.lit(value).cast("string").alias(label) for label, value in labels.items()
        )
        return F.struct(
            *label_columns,
            delivered_count.alias("delivered_values"),
            lost_count.alias("lost_values"),
        )

    zero_count = F.count(F.lit(None))
    findings = [
        build_finding(name, "missing", zero_count, zero_count) for name in drift.missing
    ]
    for name in drift.added:
        findings.append(
            build_finding(name, "added", F.count(quoted(name)), F.count(quoted(name)))
        )
    for name in drift.retyped:
        castable_count = F.count(cast_to_field(bronze, SALE_SCHEMA[name]))
        findings.append(
            build_finding(
                name, "retyped", F.count(name), F.count(name) - castable_count
            )
        )
    if not findings:
        return (
            bronze.agg(build_finding("", "", zero_count, zero_count).alias("finding"))
            .select("finding.*")
            .limit(0)
        )
    return bronze.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
