"""Tests that lookups and table copies avoid shuffling rows unnecessarily."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bateia.operators import skew
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("max_broadcast_rows", [5, 100])
def test_sparse_lookup_matches_left_join_and_joins_few_rows(
    spark, monkeypatch, max_broadcast_rows
):
    df = spark.range(2000).select(
        "id", F.nullif(F.col("id") % 1000, F.lit(1)).alias("key")
    )
    lookup_df = make_df(
        spark, "key bigint, value int", [(key, key + 1) for key in range(0, 1000, 50)]
    )
    joined_counts, original_look_up = [], skew.look_up
    monkeypatch.setattr(
        skew,
        "look_up",
        lambda left_df, *args, **kwargs: joined_counts.append(left_df.count())
        or original_look_up(left_df, *args, **kwargs),
    )
    result_df = skew.look_up_sparse(
        df,
        lookup_df,
        "key",
        "value",
        F.col("value"),
        max_broadcast_rows=max_broadcast_rows,
    )
    assert collect_rows(result_df, "id", "key", "value") == collect_rows(
        df.join(lookup_df, "key", "left"), "id", "key", "value"
    )
    assert sum(joined_counts) < 400


@pytest.mark.parametrize(
    ("part", "files"), [("int(id / 200)", 4), ("int(id % 20)", 20)]
)
def test_copy_shuffles_only_when_source_is_not_clustered_by_partition_column(
    spark, lake, part, files
):
    table = lake.table("copy", {"part": "int"})
    df = spark.range(400, numPartitions=4).withColumn("part", F.expr(part))
    table.copy_from(df, min_rows_per_file=50)
    assert collect_rows(table.read()) == collect_rows(df)
    assert len(list(Path(table.location).rglob("part-*.parquet"))) == files
