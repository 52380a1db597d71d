"""Standardize each label to a canonical spelling, so that reports group "Site", "SITE" and "site " together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.text import fold, has_text
from bateia.jobs.logs import logged
from bateia.operators.skew import look_up
from bateia.session import checkpoint
from bateia.sources.tables import Table

LABEL_COLUMNS = (
    "canal_venda",
    "origem_venda",
    "metodo_pagamento",
    "produto",
    "categoria_produto",
    "cidade_cliente",
    "regiao_cliente",
)
# Each column needs its own broadcast, so the threshold is lower than for a single join.
MAX_BROADCAST_SPELLINGS = 50_000


def standardize_labels(
    silver: DataFrame,
    standardized: Table,
    replacements: Table,
    columns: Sequence[str] = LABEL_COLUMNS,
) -> None:
    """Write a copy of Silver with canonical spellings in `columns`, and a table of the replaced spellings.

    Silver is read twice, once to count and once to write, and is not modified. A rerun overwrites both output tables.
    """
    with logged("standardisation of labels"):
        spellings = checkpoint(find_canonical_spellings(silver, columns))
        replacements.overwrite(
            spellings.filter(~F.col("spelling").eqNullSafe(F.col("replacement")))
        )
        standardized.overwrite(apply_canonical_spellings(silver, spellings, columns))


def find_canonical_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the canonical `replacement` and the `line_count` for each `column_name` and `spelling`.

    Spellings are variants if they differ only in case, accents and leading or trailing spaces. The most frequent
    variant is canonical, with ties broken by ascending code point order. Blank text maps to null.
    """
    dtypes = dict(df.dtypes)
    if not columns or any(dtypes.get(name) != "string" for name in columns):
        raise ValueError(f"Name one or more text columns, not {list(columns)}")
    unpivoted = df.unpivot(
        [], list(dict.fromkeys(columns)), "column_name", "spelling"
    ).dropna()
    counts = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("line_count")
    )
    variant_window = Window.partitionBy(
        "column_name", has_text("spelling"), fold("spelling")
    )
    canonical = F.min(F.struct(-F.col("line_count"), "spelling")).over(variant_window)[
        "spelling"
    ]
    return counts.select(
        "column_name",
        "spelling",
        F.when(has_text("spelling"), canonical).alias("replacement"),
        "line_count",
    )


def apply_canonical_spellings(
    df: DataFrame,
    spellings: DataFrame,
    columns: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_SPELLINGS,
) -> DataFrame:
    """Apply the replacements from `find_canonical_spellings` to `df`. Unmapped spellings are left unchanged."""
    result = df
    for name in columns:
        column_mapping = spellings.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name),
            F.struct("replacement").alias("_entry"),
            "line_count",
        )
        result = look_up(
            result,
            column_mapping,
            name,
            "_entry",
            F.col("line_count"),
            max_broadcast_rows=max_broadcast_rows,
        )
        canonical = F.when(F.col("_entry").isNull(), F.col(name)).otherwise(
            F.col("_entry.replacement")
        )
        result = result.withColumn(name, canonical).drop("_entry")
    return result.select(df.columns)
