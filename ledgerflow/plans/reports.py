"""Report jobs over the published feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import trim_sku
from ledgerflow.operators import baskets, reports
from ledgerflow.operators.cursor import RETURNS_FEED, SALES_FEED, read_cursor_values
from ledgerflow.operators.feeds import feed_rows
from ledgerflow.operators.forecast import forecast_backtest, history_end, trailing_mean_forecast
from ledgerflow.operators.ordering import computed_once, with_dense_key_rank
from ledgerflow.operators.products import product_dimension
from ledgerflow.operators.records import Selection, published, returns_rows
from ledgerflow.plans.feeds import sources
from ledgerflow.sources.schemas import KEY_COLUMNS, RECORD_COLUMNS


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(feed_rows(sources(spark, source_dir), SALES_FEED))


def _returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(feed_rows(sources(spark, source_dir), RETURNS_FEED))


def daily_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales_by_category(_sales(spark, source_dir))


def returns_by_sku_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.returns_by_sku_month(_returns(spark, source_dir))


def net_quantity_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.net_quantity_by_sku(_sales(spark, source_dir), _returns(spark, source_dir))


def customer_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_activity_summary(_sales(spark, source_dir), _returns(spark, source_dir))


def top_customers_by_sales_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_sales_value(_sales(spark, source_dir))


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_store_month(sources(spark, source_dir).pxa)


def approx_return_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of return amounts per category, over every store and product."""
    rows = published(returns_rows(sources(spark, source_dir), Selection()))
    return reports.approx_return_amount_quantiles(rows)


def returns_matched_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return reports.returns_matched_to_sales(published(feed_rows(src, RETURNS_FEED)), src.pxa)


def union_feeds_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both incremental feeds in destination order: sales first, each by key rank.

    One distributed dense rank over ``(feed_rank, key)`` serves both feeds; each
    feed's ranks are then shifted to start at 1 using its smallest rank (a two-row
    aggregate). The feeds are extracted once, before they are ranked.
    """
    src = sources(spark, source_dir)
    cursors = read_cursor_values(src.feed_cursor)
    parts = [
        feed_rows(src, feed, after=cursors[feed]).select(
            *RECORD_COLUMNS, *KEY_COLUMNS, F.lit(rank).alias("feed_rank")
        )
        for rank, feed in ((1, SALES_FEED), (2, RETURNS_FEED))
    ]
    rows = computed_once(parts[0].unionByName(parts[1]))
    ranked = with_dense_key_rank(rows, ["feed_rank", *KEY_COLUMNS], "global_rank")
    first = ranked.groupBy("feed_rank").agg(F.min("global_rank").alias("first_rank"))
    return (
        ranked.join(F.broadcast(first), "feed_rank")
        .select(
            *RECORD_COLUMNS,
            "feed_rank",
            (F.col("global_rank") - F.col("first_rank") + 1).alias("key_rank"),
        )
        .orderBy("feed_rank", "key_rank")
    )


def sku_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units forecast per published product for the four weeks after the data."""
    src = sources(spark, source_dir)
    sales = published(feed_rows(src, SALES_FEED))
    last_load = src.pxa.agg(F.max(F.to_date("loaded_at"))).first()[0]
    end = history_end(sales, last_load)
    if end is None:
        return spark.createDataFrame(
            [], "sku string, forecast_date date, weekday int, units_forecast double"
        )
    products = product_dimension(src.prd, src.prdtype, src.sku_allowlist)
    return trailing_mean_forecast(sales, end, products=products.select(trim_sku(F.col("prdno")).alias("sku")))


def sales_value_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line value per header store and month over every store and product."""
    from ledgerflow.operators.records import sales_rows

    rows = published(sales_rows(sources(spark, source_dir), Selection()), with_store=True)
    return reports.sales_value_by_store_month(rows)


def return_rate_by_sku_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned over sold units per published product and month."""
    return reports.return_rate_by_sku_month(_sales(spark, source_dir), _returns(spark, source_dir))


def sku_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of the daily units forecast per published product: the
    forecast made four weeks before the data ends, against what was then sold."""
    src = sources(spark, source_dir)
    sales = published(feed_rows(src, SALES_FEED))
    last_load = src.pxa.agg(F.max(F.to_date("loaded_at"))).first()[0]
    end = history_end(sales, last_load)
    if end is None:
        return spark.createDataFrame(
            [],
            "sku string, days bigint, mean_actual double, mean_forecast double, mae double, "
            "mae_zero_forecast double, rmse double, rmse_zero_forecast double",
        )
    return forecast_backtest(sales, end)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products sold in the same sale, and how much more often than by chance."""
    src = sources(spark, source_dir)
    return baskets.products_bought_together(src.pxa, src.pxaprd)
