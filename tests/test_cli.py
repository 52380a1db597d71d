"""End-to-end CLI tests, from file ingestion to reports."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from bateia.cli import main
from bateia.quality.checks import QualityGateError
from bateia.schemas import BRONZE_SCHEMA, SALE_COLUMNS, SOURCE_SCHEMA
from tests.support import make_arrow_table, forget, collect_rows, sale


@pytest.fixture
def run(spark, lake, capsys):
    """Provide a CLI runner that simulates a new process with no shared catalog and returns its stdout."""

    def run_command(*args) -> str:
        for table in (lake.bronze, lake.silver, lake.gold, lake.gold_versions):
            forget(table)
        main(
            [
                *map(str, args),
                "--root",
                lake.root,
                "--database",
                lake.database,
                "--today",
                "2024-01-16",
            ]
        )
        return capsys.readouterr().out

    spark.sql(f"CREATE DATABASE {lake.database}")
    return run_command


def upload(path, *sales) -> None:
    path.parent.mkdir(exist_ok=True)
    lines = [
        ",".join(SOURCE_SCHEMA.names),
        *(",".join(str(row[name]) for name in SALE_COLUMNS) for row in sales),
    ]
    path.write_text("\n".join(lines), encoding="utf-8")


def test_ingest_etl_reload_and_rollback_end_to_end(run, lake, tmp_path):
    upload_dir = tmp_path / "uploads"
    period_args = ["--start", "2024-01-15", "--end", "2024-01-15"]
    upload(upload_dir / "first.csv", sale(categoria_produto=""))
    run("ingest", "csv", upload_dir)
    run("etl", "--gate")
    run("save-version", "before")
    assert "|Notebook|Eletrônicos" in run("top-products")

    upload(upload_dir / "second.csv", sale(id_venda=2, quantidade=2, uf_cliente="SP"))
    run("ingest", "csv", upload_dir)
    run("reload", *period_args)
    assert "|Site       |150.0" in run("ticket-by-channel")
    assert "|300.0" in run(
        "sql", f'SELECT sum(faturamento_total) FROM "{lake.database}"."gold_vendas_kpi"'
    )
    with pytest.raises(QualityGateError, match="invalid_states"):
        run("check", "gate")

    run("rollback", "before", *period_args)
    run("check", "gold", "--output", tmp_path / "stale")
    assert collect_rows(
        pq.read_table(tmp_path / "stale"), "silver_units", "gold_units"
    ) == [(3, 1)]


def test_loads_from_explicit_source_and_lookup_paths(run, odd_tables):
    path_args = [
        "--source-path",
        f"{odd_tables}/vendas_bronze.parquet",
        "--states",
        f"{odd_tables}/estados.parquet",
    ]
    run("load-silver", *path_args)
    assert "|TER" in run("check", "states")
    run("customers")
    assert "|PR" in run("customers-by-state")


def test_compacts_streamed_customers_and_lists_retired_files(run, lake, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table([sale(), sale()], BRONZE_SCHEMA),
        tmp_path / "landing" / "sales.parquet",
    )
    run(
        "stream",
        "customers",
        tmp_path / "landing",
        "--checkpoint",
        tmp_path / "progress",
    )
    assert "|200.0" in run("fold-customers")
    assert "live_customer_changes/.retired/" in run("retired-files")
    lake.spark.sql(f"DROP VIEW {lake.database}.live_customers")
    assert "|SP" in run("sql", f"SELECT estado FROM {lake.database}.live_customers")
    assert "|SP" in run(
        "take-delivery",
        tmp_path / "landing",
        "--checkpoint",
        tmp_path / "progress",
        "--delivery",
        1,
    )


def test_runs_predefined_query(spark, odd_tables, capsys):
    main(["query", "source_row_counts", odd_tables])
    assert "|drift" in capsys.readouterr().out


def test_replay_standardize_report_and_erase(run, lake, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload(
        upload_dir / "sales.csv",
        sale(),
        sale(id_venda=2),
        sale(id_venda=3, preco_unitario="9,50", canal_venda="site"),
    )
    run("ingest", "csv", upload_dir)
    assert "recovered: 1" in run("replay")
    assert collect_rows(lake.rejected_lines.read()) == []
    run("etl")
    assert "|canal_venda|site" in run("standardize")
    assert "|209.5" in run(
        "refresh-reports", "--start", "2024-01-01", "--end", "2024-01-31"
    )
    run("state-history")
    assert "|SP" in run("customers-by-state", "--on", "2024-01-15")
    assert "|SP" not in run("customers-by-state", "--on", "2024-01-14")
    assert "customers: 0" in run("erase")


def test_ingest_backfill_check_and_withdraw_with_csv_and_json_uploads(
    run, lake, tmp_path
):
    upload_dir = tmp_path / "uploads"
    (upload_dir / "json").mkdir(parents=True)
    (upload_dir / "json" / "a").write_text(
        '{"ID_venda":1,"Ano":2024,"Mês":1,"d":15,"Canal_venda":"App","Cupom":"DEZ"}'
    )
    upload(upload_dir / "csv" / "a", sale())
    for file_format, hour in (("csv", 11), ("json", 12)):
        os.utime(
            upload_dir / file_format / "a",
            (datetime(2024, 1, 15, hour, tzinfo=UTC).timestamp(),) * 2,
        )
    assert "new files: 2" in run("ingest-all", upload_dir)
    schema_args = ["--field", "cupom", "Cupom", "string", "--other-name", "dia", "d"]
    assert "cupom: 1" in run("backfill-json", upload_dir / "json", *schema_args)
    assert "|2024-01-15|2024-01-15 |2" in run("index")
    run("daily")
    assert "dates: 0" in run("reload-late")
    assert "id_venda fixes canal_venda: 1 of 1" in run("consistency")
    assert "rows: 1" in run(
        "withdraw", "--since", "2024-01-15T12:00", "--until", "2024-01-16"
    )
    assert collect_rows(lake.silver.read(), "canal_venda") == [("Site",)]


def test_corrected_file_supersedes_previous_version(run, lake, tmp_path):
    csv_path = tmp_path / "uploads" / "sales.csv"
    for hour, units in ((11, 70), (12, 7)):
        upload(csv_path, sale(quantidade=units))
        os.utime(csv_path, (datetime(2024, 1, 15, hour, tzinfo=UTC).timestamp(),) * 2)
        run("ingest", "csv", csv_path.parent)
    assert "|2           |1" in run("compact", "manifest")
    assert "rows: 1" in run("withdraw-superseded")
    assert collect_rows(lake.gold.read(), "total_itens_vendidos") == [(7,)]
    assert "new files: 0" in run("ingest", "csv", csv_path.parent)

    pq.write_table(
        make_arrow_table([sale()], BRONZE_SCHEMA),
        f"{lake.bronze.location}/arrival_day=2024-01-15/other.parquet",
    )
    assert "|2024-01-15|2024-01-15 |1            |2" in run("repair-index")


def test_changed_dates_are_checked_and_published(run, lake, tmp_path):
    upload(tmp_path / "uploads" / "sales.csv", sale(), sale())
    assert "new files: 0" in run(
        "ingest", "csv", tmp_path / "uploads", "--settle-minutes", 30
    )
    run("ingest", "csv", tmp_path / "uploads")
    with pytest.raises(QualityGateError, match="row_count_difference is 2"):
        run("check", "gate", "--changed-only")
    assert "new_files: 1" in run("load-silver", "--changed-only", "--strict")
    assert "|previous_day_rows   |2" in run("check", "gate", "--changed-only")
    assert "|bronze|2" in run(
        "check", "counts", "--changed-only", "--source-path", lake.bronze.location
    )
    run("publish-gold", "--changed-only")
    assert collect_rows(lake.gold.read(), "total_itens_vendidos") == [(2,)]
