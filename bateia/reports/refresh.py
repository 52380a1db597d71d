"""BI refresh that builds the date-filtered reports using only the stored Silver and Gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.periods import Period
from bateia.quality.checks import freshness
from bateia.reports import sales
from bateia.sources.tables import Table


def refresh_reports(
    silver: Table, gold: Table, today: date, period: Period
) -> DataFrame:
    """Union the top products, revenue by region in `period`, average order value by channel and freshness reports.

    The `report` column identifies each row's report, and columns specific to other reports are null. Tables are
    read by catalog name, and partition pruning limits each report to the dates it needs.
    """
    silver_df = silver.read()
    reports = {
        "top_products_this_month": sales.top_products(gold.read(), today),
        "daily_revenue_by_region": sales.revenue_by_region(silver_df, period),
        "average_ticket_by_channel": sales.ticket_by_channel(silver_df, today),
        "check_freshness": freshness(silver_df, today),
    }
    combined_df, *remaining_dfs = (
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    )
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
