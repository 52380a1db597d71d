"""Tests for standardizing labels to a canonical spelling."""

import pytest

from bateia.jobs.labels import (
    apply_canonical_spellings,
    standardize_labels,
    find_canonical_spellings,
)
from tests.support import make_df, get_physical_plan, collect_rows, sale, make_silver_df

CITIES = {
    "São Paulo": "São Paulo",
    "SAO PAULO ": "São Paulo",
    "São Paulo": "São Paulo",
    "São  Paulo": "São  Paulo",
    "São Paulo\t": "São Paulo\t",
    "iguaçu": "Iguacu",
    "Iguacu": "Iguacu",
    "": None,
    "  ": None,
    None: None,
}


@pytest.mark.parametrize("max_broadcast_rows", [100, 1])
def test_applies_most_frequent_spelling_with_broadcast_or_shuffle_join(
    spark, max_broadcast_rows
):
    cities = ["São Paulo", *CITIES]
    df = make_df(spark, "line int, city string", enumerate(cities))
    result_df = apply_canonical_spellings(
        df, find_canonical_spellings(df, ["city"]), ["city"], max_broadcast_rows
    )
    assert collect_rows(result_df) == [
        (line, CITIES[city]) for line, city in enumerate(cities)
    ]
    assert ("SortMergeJoin" in get_physical_plan(result_df)) == (
        max_broadcast_rows == 1
    )
    assert collect_rows(
        apply_canonical_spellings(
            result_df, find_canonical_spellings(result_df, ["city"]), ["city"]
        )
    ) == collect_rows(result_df)


def test_standardize_labels_is_idempotent(spark, lake):
    channels = ["Site", "Site", "Site", "SITE", "SITE", ""]
    silver_df = make_silver_df(
        spark,
        *(sale(canal_venda=channel, origem_venda=channel) for channel in channels)
    )
    for _ in range(2):
        standardize_labels(
            silver_df, lake.standardized_lines, lake.replaced_spellings, ["canal_venda"]
        )
    stored_rows = collect_rows(
        lake.standardized_lines.read(), "canal_venda", "origem_venda"
    )
    assert stored_rows == [*[("Site", "SITE")] * 2, *[("Site", "Site")] * 3, (None, "")]
    assert collect_rows(lake.replaced_spellings.read()) == [
        ("canal_venda", "", None, 1),
        ("canal_venda", "SITE", "Site", 2),
    ]


def test_rejects_non_string_column(spark):
    with pytest.raises(ValueError, match="text columns"):
        find_canonical_spellings(make_silver_df(spark, sale()), ["quantidade"])
