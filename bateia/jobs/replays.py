"""Reprocess quarantined upload lines whose errors can be repaired unambiguously.

Two errors qualify: a CSV price with a decimal comma, and a quoted JSON integer. A repaired line must still pass all
of its parser's validation rules. No values are trimmed or inferred.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.jobs.arrival_index import IndexedBronze
from bateia.jobs.ingest import add_new_lines
from bateia.jobs.logs import logged
from bateia.operators.guards import RowCountError
from bateia.schemas import RECEIVED_AT, SALE_COLUMNS
from bateia.session import cached
from bateia.sources.arrivals import collect_arrival_days, filter_by_arrival_days
from bateia.sources.csv_lines import parse_csv, with_decimal_point
from bateia.sources.json_lines import NOT_AN_OBJECT, WRONG_TYPE, parse_json
from bateia.sources.tables import Table
from bateia.sources.uploads import LINE_KEY, SKIPPED, select_accepted_rows

log = logging.getLogger(__name__)

_LINE_JOIN_KEYS = [*LINE_KEY, RECEIVED_AT]


def replay_quarantine(
    quarantine: Table, bronze: Table, replayed: Table, index: Table | None = None
) -> int:
    """Move repairable lines from `quarantine` to Bronze, and return the number recovered.

    `replayed` retains their original text and rejection reason. The uploads are not read. A line is removed from
    quarantine last, after checking that it is in Bronze exactly once, so a rerun or restart causes no data loss or
    duplicates. Bronze's arrival-day `index` is refreshed if provided.
    """
    with logged(f"replay of {quarantine.name}"):
        quarantine.finish_pending()
        if not quarantine.exists():
            return 0
        quarantined_df = quarantine.read()
        with cached(repair_rejected_lines(quarantined_df)) as repaired_df:
            n_recovered = repaired_df.count()
            arrival_days = collect_arrival_days(repaired_df)
            log.info("Recovering %d lines", n_recovered)
            if n_recovered:
                recoverable_df = quarantined_df.join(
                    repaired_df, _LINE_JOIN_KEYS, "left_semi"
                )
                add_new_lines(recoverable_df.select(quarantined_df.columns), replayed)
                add_new_lines(repaired_df, bronze)
                _require_exactly_once(
                    repaired_df,
                    filter_by_arrival_days(bronze.read(), arrival_days).join(
                        repaired_df, _LINE_JOIN_KEYS, "left_semi"
                    ),
                )
                if index is not None:
                    IndexedBronze(bronze, index).refresh(arrival_days)
                partitions = (
                    recoverable_df.select(*quarantine.partition_by).distinct().collect()
                )
                quarantine.rewrite(
                    quarantined_df.join(
                        repaired_df, _LINE_JOIN_KEYS, "left_anti"
                    ).select(quarantined_df.columns),
                    partitions,
                )
        return n_recovered


def repair_rejected_lines(rejected_df: DataFrame) -> DataFrame:
    """Repair and reparse rejected CSV and JSON lines, and return the accepted ones as Bronze rows."""
    csv_df = rejected_df.filter(~_is_json()).withColumn(
        "linha", with_decimal_point(F.col("linha"))
    )
    return select_accepted_rows(
        parse_csv(csv_df).union(
            parse_json(rejected_df.filter(_is_json()), quoted_integers=True)
        )
    )


def get_replay_outcomes(quarantine: Table, bronze: Table, replayed: Table) -> DataFrame:
    """Return every line ever rejected, with its source format, a `recovered` flag and its Bronze row if recovered."""
    source_format = F.when(_is_json(), "json").otherwise("csv").alias("source_format")
    outcomes_df = quarantine.read().select(
        source_format, *_LINE_JOIN_KEYS, F.lit(False).alias("recovered")
    )
    sales_df = bronze.read([*_LINE_JOIN_KEYS, *SALE_COLUMNS])
    if replayed.exists():
        sales_df = (
            replayed.read()
            .select(source_format, *_LINE_JOIN_KEYS, F.lit(True).alias("recovered"))
            .join(sales_df, _LINE_JOIN_KEYS)
        )
    else:
        sales_df = sales_df.limit(0)
    outcomes_df = outcomes_df.unionByName(sales_df, allowMissingColumns=True)
    return outcomes_df.select(
        "source_format", "id_linha", "recovered", *SALE_COLUMNS, RECEIVED_AT
    )


def require_lines_reconciled(
    parsed_df: DataFrame, bronze: Table, quarantine: Table
) -> None:
    """Raise unless each parsed line is accounted for exactly once: skipped, in Bronze or in quarantine."""
    skipped_df = parsed_df.filter(F.col("status") == SKIPPED).select(_LINE_JOIN_KEYS)
    _require_exactly_once(
        parsed_df,
        skipped_df.union(bronze.read(_LINE_JOIN_KEYS)).union(
            quarantine.read(_LINE_JOIN_KEYS)
        ),
    )


def _is_json() -> Column:
    """Return a predicate that identifies JSON lines by rejection reason, since the two parsers share no reasons."""
    return (F.col("reason") == NOT_AN_OBJECT) | F.col("reason").startswith(WRONG_TYPE)


def _require_exactly_once(expected_df: DataFrame, actual_df: DataFrame) -> None:
    tagged_df = expected_df.select(*_LINE_JOIN_KEYS, F.lit(True).alias("wanted")).union(
        actual_df.select(*_LINE_JOIN_KEYS, F.lit(False))
    )
    counts_df = tagged_df.groupBy(*_LINE_JOIN_KEYS).agg(
        F.max("wanted").alias("wanted"), F.count_if(~F.col("wanted")).alias("places")
    )
    if (
        mismatches := counts_df.filter(F.col("wanted") & (F.col("places") != 1))
        .select(*LINE_KEY, "places")
        .take(5)
    ):
        raise RowCountError(f"Some lines are lost or doubled: {mismatches}")
