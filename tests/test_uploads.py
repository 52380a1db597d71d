"""Tests for parsing and loading uploaded text files. Malformed lines are synthetic test data."""

import json
import os

import pytest
from bateia.schemas import SALE_COLUMNS, SOURCE_SCHEMA
from bateia.session import session_settings
from bateia.sources.tables import Table
from bateia.sources.uploads import read_uploads
from tests.support import make_lines_df, get_physical_plan, collect_rows, sale

HEADER = ",".join(SOURCE_SCHEMA.names)


def make_csv_line(**fields) -> str:
    return ",".join(str(fields.get(name, "")) for name in SALE_COLUMNS)


def make_json_line(**overrides) -> str:
    row = sale(**overrides)
    return json.dumps(
        {key: row[name] for key, name in zip(SOURCE_SCHEMA.names, SALE_COLUMNS)}
    )


def verdicts(spark, parse, lines) -> dict:
    parsed_rows = collect_rows(
        parse(make_lines_df(spark, lines)), "linha", "status", "reason"
    )
    return {line: reason or status for line, status, reason in parsed_rows}


def test_line_numbering_does_not_shuffle_text(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a\nb\n")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        read_uploads(spark, str(tmp_path))
    )


@pytest.mark.parametrize("block_bytes", ["300", "128m"])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, block_bytes):
    lines = [f"linha {number} ç" if number % 7 else "" for number in range(1, 301)]
    (tmp_path / "one.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "two.csv").write_text("só\n", encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = collect_rows(
            read_uploads(spark, str(tmp_path)), "arquivo", "id_linha", "linha"
        )
    assert [row[1:] for row in rows] == [(1, "só"), *enumerate(lines, 1)]
