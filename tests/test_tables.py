"""Tests for table write modes and recovery from interrupted writes."""

import os
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Row
from pyspark.sql import functions as F

from bateia.jobs.queries import bronze_to_gold_etl
from bateia.operators.schema import SchemaDriftError
from bateia.session import session_settings
from bateia.sources import catalog
from bateia.sources.files import Folder
from bateia.sources.journal import Journal
from bateia.sources.lakehouse import BY_DATE
from bateia.sources.tables import Table, write_layer
from tests.support import (
    Stopped,
    list_data_files,
    forget,
    make_df,
    collect_rows,
    inject_failure,
)

ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))
NULL_PARTITION_FOLDER = "data=__HIVE_DEFAULT_PARTITION__"


@pytest.fixture
def table(lake) -> Table:
    return lake.table("numbers", BY_DATE)


@pytest.fixture
def numbers(spark):
    return lambda *rows: make_df(spark, "number int, data date", rows)


def test_append_preserves_existing_files_and_registers_partitions(spark, lake, numbers):
    table = write_layer(
        numbers((1, ONE), (2, None)), lake.path("t"), ["data"], lake.database, "t"
    )
    files_before = list_data_files(table)
    write_layer(
        numbers((1, ONE), (3, TWO)), lake.path("t"), ["data"], lake.database, "t"
    )

    assert collect_rows(spark.table(f"{lake.database}.t")) == [
        (1, ONE),
        (1, ONE),
        (2, None),
        (3, TWO),
    ]
    assert collect_rows(table.partitions()) == [(ONE,), (TWO,), (None,)]
    assert all(
        names <= list_data_files(table)[folder]
        for folder, names in files_before.items()
    )
    for path in Path(table.location).glob("*/part-*"):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_selective_overwrite_preserves_other_partitions(
    spark, table, numbers, session_mode
):
    table.overwrite(numbers((1, ONE), (2, TWO), (3, THREE), (4, None)))
    files_before = list_data_files(table)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.overwrite(numbers((20, TWO), (99, ONE)), F.col("data") >= TWO)
        assert (
            spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
            == session_mode
        )

    expected = [(1, ONE), (4, None), (20, TWO)]
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(table.location))
        == expected
    )
    assert collect_rows(table.partitions()) == [(ONE,), (TWO,), (None,)]
    assert all(
        list_data_files(table)[folder] == files_before[folder]
        for folder in ("data=2024-01-01", NULL_PARTITION_FOLDER)
    )
    retired_files = Path(table.location).glob(".retired/*/data=2024-01-03/part-*")
    assert {path.name for path in retired_files} == files_before["data=2024-01-03"]


def test_next_run_completes_interrupted_partition_drop(table, numbers, monkeypatch):
    table.overwrite(numbers((1, ONE), (2, TWO)))
    inject_failure(monkeypatch, catalog, "drop_partitions")
    with pytest.raises(Stopped):
        table.overwrite(numbers((1, ONE)))
    table.overwrite(numbers((1, ONE)))
    assert collect_rows(table.partitions()) == [(ONE,)] and collect_rows(
        table.read()
    ) == [(1, ONE)]


def test_full_overwrite_drops_null_partition(table, numbers):
    table.overwrite(numbers((1, ONE), (4, None)))
    table.overwrite(numbers((2, TWO)))
    assert (
        collect_rows(table.read()) == collect_rows(forget(table).read()) == [(2, TWO)]
    )


def test_all_null_partition_column_preserves_type(table, numbers):
    table.overwrite(numbers((1, None)))
    assert forget(table).read().dtypes == [("number", "int"), ("data", "date")]


def test_empty_table_is_readable(table, numbers):
    table.overwrite(numbers())
    assert (
        table.read().isEmpty()
        and table.files().isEmpty()
        and forget(table).read().isEmpty()
    )


def test_schema_includes_columns_from_externally_written_files(table, numbers):
    numbers((1, ONE)).write.partitionBy("data").parquet(table.location)
    table.append(numbers((2, TWO)).withColumnRenamed("number", "other"))
    assert collect_rows(forget(table).read()) == [(1, None, ONE), (None, 2, TWO)]


def test_handles_special_characters_in_partition_values_and_locations(spark, lake):
    values = ["São Paulo", "a/b=c", "50% + 1", "d'água", None]
    table = replace(lake, root=f"{lake.root}/com espaço").table(
        "places", {"place": "string", "year": "int"}
    )
    df = make_df(
        spark,
        "number int, place string, year int",
        [(1, value, 2024) for value in values],
    )
    table.overwrite(df)
    assert set(collect_rows(table.partitions())) == {(value, 2024) for value in values}
    assert (
        table.read()
        .filter(table.in_partitions(table.partitions().collect()[:2]))
        .count()
        == 2
    )
    table.overwrite(df.filter("place = 'a/b=c'"))
    assert collect_rows(forget(table).read()) == [(1, "a/b=c", 2024)]


def test_relative_location_resolves_against_working_directory(lake, numbers):
    table = replace(lake, root=os.path.relpath(lake.root)).table("numbers", BY_DATE)
    table.overwrite(numbers((1, ONE)))
    table.append(numbers((2, TWO)))
    assert (
        collect_rows(table.read())
        == collect_rows(lake.table("numbers", BY_DATE).read())
        == [(1, ONE), (2, TWO)]
    )


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(
    spark, table, numbers
):
    table.append(numbers((1, ONE)))
    table.append(numbers((2, ONE)).withColumn("cupom", F.lit("DEZ")))
    table.append(numbers((3, TWO)))
    expected = [(1, None, ONE), (2, "DEZ", ONE), (3, None, TWO)]
    assert collect_rows(table.read()) == collect_rows(forget(table).read()) == expected


def test_append_rejects_column_type_change(table, numbers):
    table.append(numbers((1, ONE)))
    with pytest.raises(SchemaDriftError, match="number"):
        table.append(numbers((2, ONE)).withColumn("number", F.lit("2")))
    assert collect_rows(table.read()) == [(1, ONE)]


def test_append_rejects_table_registered_at_different_location(table, numbers):
    table.append(numbers((1, ONE)))
    with pytest.raises(ValueError, match="The catalog has"):
        replace(table, location=f"{table.location}_elsewhere").append(numbers((2, ONE)))


def test_overwrite_rejects_directory_with_unrelated_files(lake, numbers):
    table = lake.table("plain")
    table.overwrite(numbers((1, ONE)))
    table.overwrite(numbers((2, ONE)))
    Path(table.location, "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        table.overwrite(numbers((3, ONE)))
    assert Path(table.location, "notes.txt").exists()


def test_register_source_discovers_partitions(spark, lake, numbers):
    for row in ((1, ONE), (2, TWO)):
        numbers(row).write.mode("append").partitionBy("data").parquet(lake.path("raw"))
        table_name = catalog.register_source(
            spark, f"{lake.database}.raw", lake.path("raw")
        )
    assert collect_rows(spark.table(table_name)) == [(1, ONE), (2, TWO)]
    with pytest.raises(ValueError, match="The catalog has"):
        catalog.register_source(spark, table_name, lake.path("other"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(60_000, numPartitions=8).select(
        "id", F.sha1(F.col("id").cast("string")), F.lit(ONE)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.overwrite(df.toDF("id", "text", "data"))
    assert len(list_data_files(table)["data=2024-01-01"]) >= 4


def test_task_retry_does_not_duplicate_rows(spark, lake):
    @F.udf("bigint")
    def fail_on_first_attempt(number):
        if number == 30_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor loss")
        return number

    table = lake.table("retried")
    table.append_once(
        "batch",
        spark.range(60_000, numPartitions=3).select(
            fail_on_first_attempt("id").alias("number")
        ),
    )
    assert table.read().agg(F.count("*"), F.count_distinct("number")).first() == (
        60_000,
        60_000,
    )


def test_append_does_not_commit_orphaned_task_output(table, numbers):
    # Hadoop's output committer stages completed task output here until the job commits.
    orphaned_task_path = (
        f"{table.location}/_temporary/0/task_202401010000_0001_m_000000"
    )
    numbers((99, ONE)).write.partitionBy("data").parquet(orphaned_task_path)
    table.append(numbers((1, ONE)))
    assert collect_rows(table.read()) == [(1, ONE)]


FAILURE_POINTS = [
    (Journal, "mark_ready"),
    (Table, "_publish"),
    (Table, "_refresh"),
    (Journal, "mark_applied"),
    (Folder, "remove"),
]


@pytest.mark.parametrize(
    ("owner", "step"), FAILURE_POINTS, ids=[step for _, step in FAILURE_POINTS]
)
def test_writes_apply_exactly_once_after_failure_at_any_step(
    table, numbers, monkeypatch, owner, step
):
    def append():
        table.append_once("lote 1/2.a", numbers((2, ONE), (3, TWO)))

    def add_ten():
        table.finish_pending()
        table.replace_once(
            "ten",
            table.read()
            .filter(F.col("data") == ONE)
            .withColumn("number", F.col("number") + 10),
        )

    table.append(numbers((1, ONE)))
    for apply_change in (append, add_ten):
        inject_failure(monkeypatch, owner, step)
        with pytest.raises(Stopped):
            apply_change()
        forget(table)
        apply_change()
        apply_change()
    assert collect_rows(table.read()) == [(3, TWO), (11, ONE), (12, ONE)]


def test_recovery_completes_partially_published_append(table, numbers, monkeypatch):
    inject_failure(
        monkeypatch,
        Folder,
        "_move",
        lambda folder, source, target: source.getName() == "data=2024-01-02",
    )
    with pytest.raises(Stopped):
        table.append_once("batch", numbers((1, ONE), (2, TWO)))
    assert list(list_data_files(table)) == ["data=2024-01-01"]
    forget(table).append(numbers((3, THREE)))
    assert collect_rows(table.read()) == [(1, ONE), (2, TWO), (3, THREE)]


def test_recovery_restores_partition_missing_after_interrupted_replace(
    table, numbers, monkeypatch
):
    table.append(numbers((1, ONE)))
    inject_failure(monkeypatch, Table, "_publish")
    with pytest.raises(Stopped):
        table.replace_once("change", table.read().withColumn("note", F.lit("new")))
    # Simulate a crash after the old partition directory is removed but before the new one is moved in.
    shutil.rmtree(Path(table.location, "data=2024-01-01"))
    assert forget(table).has_applied("change")
    assert collect_rows(table.read()) == [(1, "new", ONE)]


def test_recovery_from_partial_replace_preserves_published_files(
    table, numbers, monkeypatch
):
    table.append(numbers((1, ONE), (2, TWO)))

    def is_second_staged_folder(folder, source, target) -> bool:
        return "staged" in source.toString() and source.getName() == "data=2024-01-02"

    inject_failure(monkeypatch, Folder, "_move", is_second_staged_folder)
    with pytest.raises(Stopped):
        table.replace_once("change", numbers((10, ONE), (20, TWO)))
    assert forget(table).has_applied("change")
    assert collect_rows(table.read()) == [(10, ONE), (20, TWO)]
    assert collect_rows(
        table.spark.read.parquet(
            *(path for path, in collect_rows(table.retired_files(), "path"))
        )
    ) == [(1,), (2,)]


def test_failed_overwrite_leaves_unpartitioned_table_unchanged(lake, numbers):
    table = lake.table("plain")
    table.overwrite(numbers((1, ONE)))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            numbers((2, ONE)).filter(F.raise_error("made-up failure").isNull())
        )
    assert collect_rows(table.read()) == [(1, ONE)]
    table.overwrite(table.read().withColumn("number", F.col("number") + 1))
    assert (
        collect_rows(table.read()) == collect_rows(forget(table).read()) == [(2, ONE)]
    )


def test_writes_register_partitions_without_full_partition_discovery(
    spark, table, numbers, monkeypatch
):
    table.append(numbers((1, ONE)))
    inject_failure(monkeypatch, type(spark.catalog), "recoverPartitions")
    table.append(numbers((2, TWO)))
    table.replace_once("change", numbers((3, TWO), (4, None)))
    table.overwrite(numbers((5, THREE)), F.col("data") == THREE)
    assert collect_rows(table.read()) == [(1, ONE), (3, TWO), (4, None), (5, THREE)]


def test_overwrite_evaluates_input_once(spark, table, numbers):
    table.overwrite(numbers((1, ONE), (2, TWO)))
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def count_calls(day):
        call_count.add(1)
        return day

    table.overwrite(
        numbers((1, ONE), (3, THREE)).withColumn("data", count_calls("data"))
    )
    assert call_count.value == 2 and collect_rows(table.partitions()) == [
        (ONE,),
        (THREE,),
    ]
    table.overwrite(numbers((1, ONE)).repartition(2).filter("number > 1"))
    assert table.read().isEmpty() and table.partitions().isEmpty()


def test_overwrite_with_empty_result_truncates_table(spark, lake):
    source = lake.table("source")
    table = lake.table("by_parity", {"parity": "int"})
    source.overwrite(spark.range(4).selectExpr("id", "int(id % 2) AS parity"))
    table.overwrite(source.read())
    table.overwrite(source.read().filter("id > 9"))
    assert collect_rows(table.read()) == [] and collect_rows(table.partitions()) == []


@pytest.mark.parametrize("n_absent", [0, 1500])
def test_composite_key_filter_prunes_unlisted_partitions(spark, tmp_path, n_absent):
    rows = [
        (1, 1, "SP"),
        (2, 1, "RJ"),
        (3, 2, "SP"),
        (4, 2, "RJ"),
        (5, None, "SP"),
        (6, 1, None),
        (7, None, None),
    ]
    df = make_df(spark, "id int, month int, state string", rows)
    table = write_layer(
        df, str(tmp_path / "table"), ["month", "state"], f"two_keys_{n_absent}", "sales"
    )
    partitions = [(1, "SP"), (2, "RJ"), (None, "SP"), (1, None)] + [
        (100 + month, "MG") for month in range(n_absent)
    ]
    predicate = table.in_partitions(
        [Row(month=month, state=state) for month, state in partitions]
    )

    assert collect_rows(table.read().filter(predicate).select("id")) == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_rows(table.read().filter(~predicate).select("id")) == [
        (2,),
        (3,),
        (7,),
    ]
    assert table.read().filter(table.in_partitions([])).isEmpty()

    # Corrupt files in unlisted partitions so the read fails unless they are pruned.
    for folder in ("month=1/state=RJ", "month=2/state=SP"):
        for file in (tmp_path / "table" / folder).glob("*.parquet"):
            file.write_bytes(b"spoiled")
    assert collect_rows(table.read().filter(predicate).select("id")) == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]


def test_ml_model_trains_and_predicts_in_same_session_after_etl(spark, odd_tables):
    bronze_to_gold_etl(spark, odd_tables)
    train_df = spark.range(20).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("int(id > 9) AS label")
    )
    predictions_df = LogisticRegression(maxIter=5).fit(train_df).transform(train_df)
    assert predictions_df.filter("prediction = label").count() == 20


def test_overwrite_in_place_retains_old_files_only_for_emptied_partitions(
    table, numbers
):
    table.append(numbers((1, ONE), (2, ONE), (3, TWO), (4, THREE)))
    predicate = F.col("data") < THREE
    table.overwrite_in_place("fix", table.read().filter("number = 1"), predicate)
    assert collect_rows(table.read()) == [(1, ONE), (4, THREE)] and collect_rows(
        table.partitions()
    ) == [(ONE,), (THREE,)]
    assert [
        Path(path).parent.name
        for (path,) in collect_rows(table.retired_files(), "path")
    ] == ["data=2024-01-02"]
