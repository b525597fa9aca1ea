"""Forecast daily transaction counts per city, as a reference for expected batch volumes.

All cities share a trend and weekly seasonality, fitted to the bank's daily totals. The curve is scaled
to each city's volume, with a per-city weekday adjustment that is shrunk when the city has little data.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse.functions.times import DAY, date_range, midnight, moment
from cardhouse.operators.joins import join_dimension
from cardhouse.plans.defaults import FORECAST_START
from cardhouse.plans.fraud.holders import get_terminal_cities
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import open_tables
from cardhouse.tables import FACT_TRANSACTIONS

# Transaction count at which a city's own weekday effect gets 50% weight.
WEEKDAY_PRIOR = 1000


def forecast_daily_totals(
    totals: Mapping[date, int],
    training_dates: Sequence[date],
    forecast_dates: Sequence[date],
) -> list[float]:
    """Predict the total for each training and forecast date as a weekday factor times a linear trend."""
    counts = np.array([totals.get(day, 0) for day in training_dates], dtype=float)
    weekdays = np.array([day.weekday() for day in (*training_dates, *forecast_dates)])
    training_weekdays = weekdays[: len(training_dates)]
    weekday_factors = np.array(
        [counts[training_weekdays == weekday].mean() + 1 for weekday in range(7)]
    )
    slope, intercept = np.polyfit(
        np.arange(len(training_dates)), counts / weekday_factors[training_weekdays], 1
    )
    return np.maximum(
        weekday_factors[weekdays] * (intercept + slope * np.arange(len(weekdays))), 0
    ).tolist()


def city_volume_forecast(
    spark: SparkSession,
    location: str,
    start: date = FORECAST_START,
    training_days: int = 50,
    days: int = 7,
) -> DataFrame:
    """Return each city's `forecast` for `days` days from `start`, with the actual count and training mean (`baseline`)."""
    if training_days < 14:
        raise ValueError("a weekly rhythm needs at least two weeks of training")
    tables = open_tables(spark, location)
    calendar = date_range(start - DAY * training_days, start + DAY * (days - 1))
    trans_date = F.col("trans_date")
    transactions = tables.read(FACT_TRANSACTIONS).where(
        (trans_date >= moment(midnight(calendar[0])))
        & (trans_date < moment(midnight(calendar[-1] + DAY)))
    )
    terminal_counts = transactions.groupBy(
        "terminal", trans_date.cast("date").alias("trans_day")
    ).count()
    counts_with_city = join_dimension(
        terminal_counts, get_terminal_cities(tables), "terminal"
    ).where("city IS NOT NULL")
    city_counts = materialize(
        counts_with_city.groupBy("city", "trans_day").agg(
            F.sum("count").alias("actual_count")
        )
    )

    is_training = F.col("trans_day") < start
    totals = dict(
        city_counts.where(is_training)
        .groupBy("trans_day")
        .sum("actual_count")
        .collect()
    )
    predicted_totals = forecast_daily_totals(
        totals, calendar[:training_days], calendar[training_days:]
    )
    city_window = Window.partitionBy("city")
    weekday_window = Window.partitionBy("city", F.dayofweek("trans_day"))
    actual, expected = (
        F.sum(F.when(is_training, F.col(name))) for name in ("actual_count", "curve")
    )
    city_scale = actual.over(city_window) / expected.over(city_window)
    weekday_adjustment = (actual.over(weekday_window) + WEEKDAY_PRIOR) / (
        city_scale * expected.over(weekday_window) + WEEKDAY_PRIOR
    )
    return (
        city_counts.where(is_training)
        .select("city")
        .distinct()
        .select("city", F.posexplode(F.lit(predicted_totals)).alias("offset", "curve"))
        .withColumn("trans_day", F.date_add(F.lit(calendar[0]), F.col("offset")))
        .join(city_counts, ["city", "trans_day"], "left")
        .fillna({"actual_count": 0})
        .withColumns(
            {
                "baseline": actual.over(city_window) / training_days,
                "forecast": F.col("curve") * city_scale * weekday_adjustment,
            }
        )
        .where(~is_training)
        .select(
            F.col("city").alias("terminal_city"),
            "trans_day",
            "actual_count",
            "baseline",
            "forecast",
        )
    )
