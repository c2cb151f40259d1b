"""Daily demand forecast per published product.

A trailing mean: the average daily units a product sold over the last
``history_weeks`` weeks (days without sales count as 0), projected onto each of the
``horizon_days`` days after the end of the data; optionally one mean per weekday.
Demand per product is intermittent: held out four-week backtests
(``forecast_backtest``) showed the pooled 13-week mean ahead of per-weekday means,
whose eight or thirteen samples per weekday are too noisy. Every step is a grouped
aggregate or a per-product generator; the horizon is generated per product with
``sequence``, not by a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_mean_forecast(
    sales: DataFrame,
    end: dt.date,
    horizon_days: int = 28,
    history_weeks: int = 13,
    by_weekday: bool = False,
    products: DataFrame | None = None,
) -> DataFrame:
    """Forecast rows ``sku, forecast_date, weekday, units_forecast``.

    Every ``sku`` of ``products`` is forecast, also one never sold (0 units); without
    ``products``, every one that was sold.
    ``end`` is the last day of history; the history window is the ``7 *
    history_weeks`` days ending there, so every weekday occurs exactly
    ``history_weeks`` times in it. With ``by_weekday`` each weekday gets its own mean.
    """
    start = end - dt.timedelta(days=7 * history_weeks - 1)
    in_window = F.col("col_date").between(F.lit(start), F.lit(end))
    skus = (sales if products is None else products).select("sku").where(F.col("sku").isNotNull()).distinct()
    first = end + dt.timedelta(days=1)
    last = end + dt.timedelta(days=horizon_days)
    horizon = skus.select(
        "sku", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    if by_weekday:
        keys = ["sku", "weekday"]
        means = (
            sales.where(in_window)
            .groupBy("sku", F.dayofweek("col_date").alias("weekday"))
            .agg((F.sum("quantity") / F.lit(float(history_weeks))).alias("units_forecast"))
        )
    else:
        keys = ["sku"]
        means = (
            sales.where(in_window)
            .groupBy("sku")
            .agg((F.sum("quantity") / F.lit(float(7 * history_weeks))).alias("units_forecast"))
        )
    return horizon.join(means, keys, "left").select(
        "sku",
        "forecast_date",
        F.col("weekday").cast("int").alias("weekday"),
        F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast"),
    )


def history_end(sales: DataFrame, last_load_day: dt.date | None) -> dt.date | None:
    """The last sale day not after the last load day (future-dated keys are typos)."""
    dated = sales.where(F.col("col_date").isNotNull())
    if last_load_day is not None:
        dated = dated.where(F.col("col_date") <= F.lit(last_load_day))
    return dated.agg(F.max("col_date")).first()[0]


def forecast_backtest(
    sales: DataFrame,
    end: dt.date,
    horizon_days: int = 28,
    history_weeks: int = 13,
    by_weekday: bool = False,
) -> DataFrame:
    """Held-out error of the trailing-mean forecast per product.

    The forecast is made as of ``horizon_days`` before ``end`` from the sales up to
    then, and compared day by day with the units actually sold in the held-out days
    (0 on days without sales). One row per product: days, mean actual and forecast
    units, mean absolute and root mean squared error, and both errors of always
    forecasting 0. Demand is intermittent, so the absolute error favours forecasting
    0; the squared error shows what the mean forecast gains.
    """
    cutoff = end - dt.timedelta(days=horizon_days)
    forecast = trailing_mean_forecast(
        sales.where(F.col("col_date") <= F.lit(cutoff)), cutoff, horizon_days, history_weeks, by_weekday
    )
    actual = (
        sales.where(F.col("col_date").between(F.lit(cutoff + dt.timedelta(days=1)), F.lit(end)))
        .groupBy("sku", F.col("col_date").alias("forecast_date"))
        .agg(F.sum("quantity").alias("actual"))
    )
    scored = forecast.join(actual, ["sku", "forecast_date"], "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0.0))
    )
    return scored.groupBy("sku").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("actual").alias("mean_actual"),
        F.avg("units_forecast").alias("mean_forecast"),
        F.avg(F.abs(F.col("units_forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("actual"))).alias("mae_zero_forecast"),
        F.sqrt(F.avg(F.pow(F.col("units_forecast") - F.col("actual"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("actual"), 2))).alias("rmse_zero_forecast"),
    )
