"""Row-level validation rules for Silver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each rule name to the SQL predicate that valid rows must satisfy. A null result counts as a failure.
SILVER_RULES = {
    "avaliacao": "avaliacao IS NULL OR avaliacao BETWEEN 1 AND 5",
    "categoria_produto": "categoria_produto IS NOT NULL",
    "data": "data IS NOT NULL",
    "id_venda": "id_venda IS NOT NULL",
    "idade_cliente": "idade_cliente IS NULL OR idade_cliente BETWEEN 0 AND 120",
    "preco_unitario": "preco_unitario > 0",
    "quantidade": "quantidade > 0",
    "uf_cliente": "uf_cliente IS NOT NULL",
}


def with_failed_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add `failed_rules`: the sorted, comma-separated names of the failed rules, or an empty string if all pass."""
    if any("," in name or not name for name in rules):
        raise ValueError("A rule needs a name without commas")
    failed_rules = (
        F.when(~F.expr(rules[name]).eqNullSafe(True), name) for name in sorted(rules)
    )
    return df.withColumn("failed_rules", F.concat_ws(",", *failed_rules))


def count_failures_by_rule(invalid_df: DataFrame) -> DataFrame:
    """Count the rows in `invalid_df` that fail each rule, omitting rules with no failures."""
    failures_df = invalid_df.select(
        F.explode(F.split("failed_rules", ",")).alias("rule")
    )
    return failures_df.groupBy("rule").agg(F.count("*").alias("failures"))
