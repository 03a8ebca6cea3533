"""Forecast daily transaction volume per channel.

All channels share one multiplicative calendar model: a growth trend, weekday seasonality and a
month-end payday effect. It is fitted to the daily totals of the full history, which are far less
noisy than any single channel. Each channel then gets its own level. Both fits use exponential decay
to give recent days more weight.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    date_add,
    datediff,
    dayofmonth,
    exp,
    expr,
    lit,
    posexplode,
    weekday,
    zip_with,
)

from tallyhouse.functions import measures
from tallyhouse.jobs import job
from tallyhouse.plans.datasets import read_clean_rows
from tallyhouse.scratch import materialize
from tallyhouse.sources.outputs import Outputs

FORECAST_START_DATE = date(2024, 9, 1)

_BASELINE_DAYS = 28
_CURVE_HALF_LIFE_DAYS = 365
_LEVEL_HALF_LIFE_DAYS = 56
_FIRST_PAY_DAY = 25


def forecast_volume(
    clean: DataFrame, start: date = FORECAST_START_DATE, horizon_days: int = 30
) -> DataFrame:
    """Compute each channel's daily ``forecast`` from ``start`` onwards, using only earlier rows.

    Also returns the ``actual`` count and a constant ``baseline``: the mean of the last four weeks.
    """
    day = datediff("transaction_date", lit(start)).alias("day")
    daily_counts = materialize(clean.groupBy("channel", day).agg(measures.row_count()))
    history = daily_counts.where("day < 0")
    weighted_count = f"n * pow(0.5, -day / {_LEVEL_HALF_LIFE_DAYS})"
    forecast_factors = lit(_compute_forecast_factors(history, start, horizon_days))
    return (
        history.groupBy("channel")
        .agg(
            expr(f"sum({weighted_count}) AS level"),
            expr(
                f"sum(IF(day >= -{_BASELINE_DAYS}, n, 0)) / {_BASELINE_DAYS} AS baseline"
            ),
        )
        .select("*", posexplode(forecast_factors).alias("day", "factor"))
        .join(daily_counts, ["channel", "day"], "left")
        .select(
            "channel",
            date_add(lit(start), "day").alias("transaction_date"),
            expr("coalesce(n, 0) AS actual"),
            expr("level * factor AS forecast"),
            "baseline",
        )
    )


def _compute_forecast_factors(
    history: DataFrame, start: date, horizon_days: int
) -> list[float]:
    """Return each forecast day's calendar factor divided by the weighted sum of past factors.

    Past days use the same decay weights as the channel level.
    """
    coefficients = lit(_fit_calendar_effects(history, start))
    terms = zip_with(
        _build_calendar_features(start),
        coefficients,
        lambda feature, coef: feature * coef,
    )
    log_factor = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    log_weight = expr(f"ln(2) * least(day, 0) / {_LEVEL_HALF_LIFE_DAYS}")
    first_day = history.agg(F.min("day")).first()[0] or -1
    factor_sums = dict(
        history.sparkSession.range(first_day, horizon_days)
        .selectExpr("int(id) AS day")
        .groupBy(expr("greatest(day, -1)"))
        .agg(F.sum(exp(log_factor + log_weight)))
        .collect()
    )
    return [factor_sums[day] / factor_sums[-1] for day in range(horizon_days)]


def _build_calendar_features(start: date) -> Column:
    """Build the features for ``day``: years since ``start``, a payday flag and one-hot weekday."""
    date_col = date_add(lit(start), "day")
    flags = [
        dayofmonth(date_col) >= _FIRST_PAY_DAY,
        *(weekday(date_col) == n for n in range(7)),
    ]
    return array(col("day") / 365, *(flag.cast("double") for flag in flags))


def _fit_calendar_effects(history: DataFrame, start: date) -> list[float]:
    """Fit a ridge regression of log daily totals on the calendar features.

    Only the normal equations are collected to the driver. Missing days count as 0. Each day is
    weighted by its week's volume, so a gap of years after a mistyped date is not fitted as growth.
    """
    daily_totals = expr("map_from_entries(collect_list(struct(day, n))) AS totals")
    weeks = (
        history.groupBy("day")
        .agg(*measures.sums("n"))
        .groupBy(expr("day - pmod(day, 7) AS week"))
        .agg(daily_totals, *measures.sums("n"))
    )
    regression_row = concat(
        lit([1.0]),
        _build_calendar_features(start),
        expr("array(log1p(coalesce(totals[day], 0)))"),
    )
    cross_products = (
        weeks.selectExpr("*", "explode(sequence(week, week + 6)) AS day")
        .select(
            expr(f"n * pow(0.5, -day / {_CURVE_HALF_LIFE_DAYS}) AS weight"),
            regression_row.alias("row"),
        )
        .selectExpr("*", "posexplode(row) AS (i, x)")
        .selectExpr("*", "posexplode(row) AS (j, y)")
        .groupBy("i", "j")
        .agg(expr("coalesce(try_divide(sum(weight * x * y), max(weight)), 0)"))
    )
    # The intercept, the nine features and the target.
    moments = np.zeros((11, 11))
    for i, j, value in cross_products.collect():
        moments[i, j] = value
    penalties = np.diag([1e-9] + [0.5] * 9)
    return np.linalg.solve(moments[:-1, :-1] + penalties, moments[:-1, -1])[1:].tolist()


@job
def daily_volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each channel's daily transactions for September 2024 and record the error."""
    forecast = forecast_volume(read_clean_rows(spark, data_dir))
    errors = forecast.selectExpr(
        "sum(abs(forecast - actual)) AS forecast_error",
        "sum(abs(baseline - actual)) AS baseline_error",
    )
    Outputs(spark, output_dir).table("forecast_error").replace(errors)
    return forecast.drop("baseline")
