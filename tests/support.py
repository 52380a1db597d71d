"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.schemas import BRONZE_SCHEMA, LINE_SCHEMA
from bateia.sources.tables import Table

SOURCE_TABLES = (
    "vendas_bronze",
    "vendas_csv",
    "vendas_json",
    "vendas_drift",
    "estados",
    "produtos_categorias",
)

# Synthetic sale record. This customer and all other people in the tests are fictional.
_DEFAULT_SALE = {
    "id_venda": 1,
    "ano": 2024,
    "mes": 1,
    "dia": 15,
    "horario": "10:00:00",
    "canal_venda": "Site",
    "origem_venda": "Busca",
    "id_produto": 7,
    "produto": "Notebook",
    "categoria_produto": "Eletrônicos",
    "preco_unitario": 100.0,
    "quantidade": 1,
    "metodo_pagamento": "Boleto",
    "id_cliente": 10,
    "nome_cliente": "Ana Teste",
    "genero_cliente": "Feminino",
    "idade_cliente": 30,
    "cidade_cliente": "Santos",
    "uf_cliente": "São Paulo",
    "regiao_cliente": "Sudeste",
    "avaliacao": 5,
    "recebido_em": datetime(2024, 1, 15, 11),
}


def sale(on: date | None = None, **changes) -> dict:
    """Build a Bronze row from valid defaults, applying the optional sale date `on` and any overrides in `changes`."""
    date_parts = {} if on is None else {"ano": on.year, "mes": on.month, "dia": on.day}
    return {**_DEFAULT_SALE, **date_parts, **changes}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(struct.names, row)) for row in rows), struct), struct
    )


def make_bronze_df(spark: SparkSession, *sales: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(sales, BRONZE_SCHEMA), BRONZE_SCHEMA)


def make_silver_df(spark: SparkSession, *sales: dict, keep=()) -> DataFrame:
    return to_silver(make_bronze_df(spark, *sales), Lookups(), keep=keep)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file: str = "upload"
) -> DataFrame:
    received_at = datetime(2024, 1, 15, 11)
    rows = (
        dict(zip(LINE_SCHEMA.names, (line_id, file, received_at, line)))
        for line_id, line in enumerate(lines, 1)
    )
    return spark.createDataFrame(make_arrow_table(rows, LINE_SCHEMA), LINE_SCHEMA)


def collect_rows(
    result: DataFrame | pa.Table, *columns: str, ordered: bool = False
) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last unless `ordered` is set. Timestamps become naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    rows = list(zip(*values))
    return rows if ordered else sorted(rows, key=_sort_key)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str | Path, sql: str, *, ordered: bool = False
) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(
        collect_rows(result_df, ordered=ordered),
        collect_rows(expected, ordered=ordered),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_data_files(table: Table) -> dict[str, set[str]]:
    """Map each non-empty partition directory to its data file names."""
    files = {}
    for path in Path(table.location).glob("[!._]*/part-*"):
        files.setdefault(path.parent.name, set()).add(path.name)
    return files


def corrupt_partitions_except(table: Table, *partitions: str) -> None:
    """Corrupt data files outside `partitions`, preserving size and mtime so listings are unchanged but reads fail."""
    for path in Path(table.location).glob("[!._]*/part-*"):
        if path.parent.name not in partitions:
            original_stat = path.stat()
            path.write_bytes(b"?" * original_stat.st_size)
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def forget(table: Table) -> Table:
    """Drop the catalog entry but keep the files, simulating a new session without a shared catalog."""
    table.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    return table


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def inject_failure(
    monkeypatch, target_class: type, method_name: str, when=lambda *args: True
) -> None:
    """Patch `method_name` so the first call matching `when` raises `Stopped` instead of running."""
    original = getattr(target_class, method_name)

    def fail_once(*args, **kwargs):
        if when(*args):
            monkeypatch.setattr(target_class, method_name, original)
            raise Stopped(method_name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method_name, fail_once)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.10g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
