"""Schema enforcement and schema drift detection."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bateia.functions.casts import safe_cast
from bateia.functions.text import quoted
from bateia.schemas import column_name


class SchemaDriftError(ValueError):
    """Raised when a DataFrame's columns or types do not match the expected schema."""


@dataclass(frozen=True)
class SchemaDrift:
    """Differences from the expected schema. `retyped` maps a column to its (expected, actual) types."""

    added: tuple[str, ...]
    missing: tuple[str, ...]
    retyped: Mapping[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.added or self.missing or self.retyped)

    def __str__(self) -> str:
        retyped = [
            f"{name} ({expected} to {actual})"
            for name, (expected, actual) in self.retyped.items()
        ]
        changes = {"added": self.added, "missing": self.missing, "retyped": retyped}
        return (
            "; ".join(
                f"{kind}: {', '.join(names)}"
                for kind, names in changes.items()
                if names
            )
            or "no drift"
        )


def find_drift(
    actual: StructType, expected: StructType, *, ignore: Collection[str] = ()
) -> SchemaDrift:
    """Compare two schemas by column name, ignoring column order, case and accents."""
    actual_types, expected_types = (
        {column_name(field.name): field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    return SchemaDrift(
        added=tuple(
            name
            for name in actual_types
            if name not in expected_types and name not in ignore
        ),
        missing=tuple(
            name
            for name in expected_types
            if name not in actual_types and name not in ignore
        ),
        retyped={
            name: (t, actual_types[name])
            for name, t in expected_types.items()
            if actual_types.get(name, t) != t
        },
    )


def standardise_names(df: DataFrame) -> DataFrame:
    """Rename source columns to their standard names, such as ID_venda to id_venda and Mês to mes."""
    names = [column_name(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise SchemaDriftError(
            f"Column names differ only in case or accents: {df.columns}"
        )
    return df if names == df.columns else df.toDF(*names)


def enforce_schema(
    df: DataFrame, schema: StructType, *, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select and cast the columns of `schema` in schema order, followed by the columns in `keep`.

    Other columns are dropped. Missing columns and values that fail to cast become null, so no rows are
    lost. With `strict`, any schema drift raises `SchemaDriftError` instead.
    """
    df = standardise_names(df)
    if strict and (drift := find_drift(df.schema, schema, ignore=keep)):
        raise SchemaDriftError(f"The source changed its layout; {drift}")
    actual_types = {field.name: field.dataType for field in df.schema}
    columns = (
        (
            field.name
            if actual_types.get(field.name) == field.dataType
            else cast_to_field(df, field).alias(field.name)
        )
        for field in schema
    )
    return df.select(*columns, *map(quoted, keep))


def cast_to_field(df: DataFrame, field: StructField) -> Column:
    """Cast the column named by `field` to the field's type, or return a typed null if the column is missing."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    return safe_cast(F.col(field.name), df.schema[field.name].dataType, field.dataType)
