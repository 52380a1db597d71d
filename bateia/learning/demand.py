"""Forecast daily demand as a smoothed per-product level times a weekly seasonality shared by all products.

Most products' sales are too sparse to estimate their own seasonality. The level is a weighted sum, so
all products are fitted in a single aggregation.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.operators.periods import Period
from bateia.session import checkpoint

FORECAST_COLUMNS = ("forecast_units", "last_week_units", "mean_units")

# The level averages two estimates: a short half-life tracks trends and a long one stabilises low-volume products.
_HALF_LIVES_IN_DAYS = (21, 180)


def forecast_demand(
    silver: DataFrame, products: DataFrame, history: Period, horizon: int = 14
) -> DataFrame:
    """Forecast daily units for each `produto` in `products` over the `horizon` days after `history`.

    The output also includes the actual units, which the forecast does not use, and two baselines: the same weekday
    in the last week of history (seasonal naive), and the daily mean over the full history.
    """
    forecast_period = Period(
        history.end + timedelta(days=1), history.end + timedelta(days=horizon)
    )
    daily_sales = checkpoint(
        silver.filter(
            Period(history.start, forecast_period.end).contains()
            & (F.col("quantidade") > 0)
        )
        .groupBy("produto", "data")
        .agg(F.sum("quantidade").alias("units"))
    )
    training_sales = daily_sales.filter(history.contains())
    age_days = F.datediff(F.lit(history.end), "data")
    units = F.col("units")
    weighted_means = [
        _exponential_weighted_mean(units, age_days, half_life, history.days)
        for half_life in _HALF_LIVES_IN_DAYS
    ]
    levels = training_sales.groupBy("produto").agg(
        (sum(weighted_means) / len(weighted_means)).alias("level"),
        (F.sum(units) / history.days).alias("mean_units"),
        F.array(
            *(
                F.sum(F.when((age_days < 7) & (F.weekday("data") == day), units))
                for day in range(7)
            )
        ).alias("last_week"),
    )
    return (
        products.select("produto")
        .distinct()
        .join(levels, "produto", "left")
        .withColumn("data", forecast_period.each_day())
        .join(
            daily_sales.filter(forecast_period.contains()), ["produto", "data"], "left"
        )
        .select(
            "produto",
            "data",
            F.col("units").alias("actual_units"),
            F.round(F.col("level") * _weekday_factor(training_sales), 6).alias(
                "forecast_units"
            ),
            F.get("last_week", F.weekday("data")).alias("last_week_units"),
            "mean_units",
        )
        .fillna(0)
    )


def sum_squared_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and each baseline."""
    errors = (
        F.sum((F.col(name) - F.col("actual_units")) ** 2).alias(name)
        for name in FORECAST_COLUMNS
    )
    return forecast.agg(*errors).first().asDict()


def _exponential_weighted_mean(
    units: Column, age_days: Column, half_life: int, history_days: int
) -> Column:
    """Build an aggregate expression for the exponentially weighted mean of daily units.

    Days without sales count as zero. The window starts at the first sale, but spans at least two half-lives
    (or the full history, if shorter).
    """
    decay = 0.5 ** (1 / half_life)
    window_days = F.greatest(
        F.max(age_days) + 1, F.lit(min(2 * half_life, history_days))
    )
    return (
        F.sum(units * F.pow(decay, age_days))
        * (1 - decay)
        / (1 - F.pow(decay, window_days))
    )


def _weekday_factor(daily_sales: DataFrame) -> Column:
    """Return the seasonal index for each date's weekday. Medians make it robust to sales spikes and outages."""
    totals = daily_sales.groupBy("data").agg(F.sum("units").alias("units"))
    medians = dict(totals.groupBy(F.weekday("data")).agg(F.median("units")).collect())
    average = sum(medians.values()) / 7
    factors = [medians.get(day, 0.0) / average if average else 1.0 for day in range(7)]
    return F.get(F.lit(factors), F.weekday("data"))
