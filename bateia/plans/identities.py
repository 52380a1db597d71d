"""Sale line deduplication, and entity resolution for renamed products and customers with multiple accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.text import has_text
from bateia.operators.components import link_by_shared_values
from bateia.operators.lookups import Lookup, look_up
from bateia.operators.skew import join_per_key, with_group_aggregates
from bateia.plans.customers import filter_identified_sales
from bateia.schemas import RECEIVED_AT, SALE_COLUMNS
from bateia.session import checkpoint


def first_arrivals(bronze: DataFrame) -> DataFrame:
    """Deduplicate on the 21 source columns, keeping the earliest arrival time and the row count as `copies`."""
    return bronze.groupBy(*SALE_COLUMNS).agg(
        F.min(RECEIVED_AT).alias(RECEIVED_AT), F.count("*").alias("copies")
    )


def resolve_product_aliases(bronze: DataFrame, categories: Lookup) -> DataFrame:
    """Group the (product id, name) pairs that are transitively linked by a shared id or name.

    `group_id` is the minimum id in the group. `group_category` is the minimum lookup category across
    the group's names, so a renamed product inherits the category of its old name.
    """
    pairs = checkpoint(
        bronze.filter(F.col("id_produto").isNotNull() & has_text("produto"))
        .groupBy("id_produto", "produto")
        .agg(F.count("*").alias("line_count"))
    )
    linked = link_by_shared_values(pairs, "id_produto", ["produto"])
    products = (
        look_up(pairs, "produto", categories, "category")
        .groupBy("id_produto")
        .agg(F.min("category").alias("category"), F.count("*").alias("names"))
        .join(linked, "id_produto", "left")
        .withColumn("group_id", F.coalesce("group_id", "id_produto"))
    )
    products = with_group_aggregates(
        products, ["group_id"], {"group_category": F.min("category")}
    )
    return join_per_key(pairs, products, ["id_produto"], F.col("names")).select(
        "id_produto", "produto", "line_count", "group_id", "group_category"
    )


def resolve_customer_identities(bronze: DataFrame) -> DataFrame:
    """Map each account to a `person_id`, the person's minimum account id, with their account count as `accounts`.

    Accounts are linked transitively by sale lines with the same name and city, ignoring case and leading or
    trailing spaces. Lines missing a name or city are excluded from matching.
    """
    name, city = (
        F.lower(F.trim(column)) for column in ("nome_cliente", "cidade_cliente")
    )
    profiles = checkpoint(
        filter_identified_sales(bronze)
        .select("id_cliente", name.alias("name"), city.alias("city"))
        .distinct()
    )
    linked = link_by_shared_values(
        profiles.filter(has_text("name") & has_text("city")),
        "id_cliente",
        ["name", "city"],
    )
    identities = (
        profiles.select("id_cliente")
        .distinct()
        .join(linked, "id_cliente", "left")
        .select("id_cliente", F.coalesce("group_id", "id_cliente").alias("person_id"))
    )
    return with_group_aggregates(identities, ["person_id"], {"accounts": F.count("*")})
