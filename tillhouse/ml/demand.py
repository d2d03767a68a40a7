"""Forecast daily line item counts per store and aisle."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import job
from tillhouse.ml.scorecard import report_score
from tillhouse.models.sales import read_sales, totals_by
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lookback window for a series' level. Weekly seasonality is more stable and uses the full history.
LEVEL_DAYS = 28
# Prior strength: at this many line items, store and chain-wide seasonality have equal weight.
PATTERN_PRIOR_LINES = 2_000

_SERIES_KEY = ("store_name", "aisle")


def forecast_lines(
    sales: DataFrame, start: date, horizon_days: int = 14, half_life_weeks: float = 12
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` for every store and aisle with recent sales.

    Each forecast is the series' level times the store's day-of-week factor, both estimated from
    sales before ``start``. The output also has ``actual_lines`` and ``baseline_lines``, a seasonal
    naive forecast that repeats the last week. The factors use the full history, exponentially
    weighted with a half-life of ``half_life_weeks``.
    """
    day_offset = F.datediff("sale_day", F.lit(start))
    sales_through_horizon = sales.filter(
        F.col("sale_day") < start + timedelta(days=horizon_days)
    )
    daily_totals = totals_by(sales_through_horizon, [*_SERIES_KEY, "sale_day"])
    daily_totals = materialize(
        daily_totals.select(*_SERIES_KEY, day_offset.alias("day_no"), "line_count"),
        "daily",
    )
    history = daily_totals.filter(F.col("day_no") < 0)

    series = (
        history.filter(F.col("day_no") >= -LEVEL_DAYS)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.sum("line_count").alias("recent_lines"),
            _sum_by_weekday(F.when(F.col("day_no") >= -7, F.col("line_count"))).alias(
                "last_week"
            ),
        )
        .join(_compute_store_seasonality(history, half_life_weeks), "store_name")
    )
    level = F.col("recent_lines") / F.col("open_days")
    weekday = F.col("day_no") % 7
    return (
        series.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(daily_totals, [*_SERIES_KEY, "day_no"], "left")
        .select(
            *_SERIES_KEY,
            F.date_add(F.lit(start), "day_no").alias("sale_day"),
            (level * F.get("factors", weekday)).alias("forecast_lines"),
            F.coalesce("line_count", F.lit(0)).alias("actual_lines"),
            F.get("last_week", weekday).alias("baseline_lines"),
        )
    )


def sum_squared_errors(forecasts: DataFrame) -> tuple[float, float]:
    """Return the sum of squared errors for the forecast and for the baseline."""
    errors = (
        F.coalesce(F.sum((F.col(column) - F.col("actual_lines")) ** 2), F.lit(0.0))
        for column in ("forecast_lines", "baseline_lines")
    )
    return tuple(forecasts.agg(*errors).first())


@job
def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = date(2025, 3, 10),
) -> DataFrame:
    """Forecast two weeks of daily line item counts per store and aisle, alongside actuals.

    Records the sum of squared errors in the scorecard, against a seasonal naive baseline.
    """
    forecasts = materialize(
        forecast_lines(read_sales(spark, data_dir), start), "forecasts"
    )
    errors = sum_squared_errors(forecasts)
    report_score(
        warehouse or Warehouse.scratch(spark),
        "demand_forecast",
        "squared_error",
        *errors,
    )
    return forecasts.drop("baseline_lines")


def _compute_store_seasonality(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Return each store's day-of-week ``factors`` (mean 1) and ``open_days`` in the lookback."""
    decay_weight = F.pow(2.0, (F.floor(F.col("day_no") / 7) + 1) / half_life_weeks)
    history = history.withColumn("line_count", F.col("line_count") * decay_weight)
    store_totals = history.groupBy("store_name").agg(
        _sum_by_weekday(F.col("line_count")).alias("own"),
        F.least(F.greatest(-F.min("day_no"), F.lit(7)), F.lit(LEVEL_DAYS)).alias(
            "open_days"
        ),
        F.sum("line_count").alias("lines"),
    )
    (chain_totals,) = history.agg(_sum_by_weekday(F.col("line_count"))).first()
    priors = [
        PATTERN_PRIOR_LINES * (total + 1) / (sum(chain_totals) + 7)
        for total in chain_totals
    ]
    factors = (
        7 * (F.col("own")[weekday] + prior) / (F.col("lines") + PATTERN_PRIOR_LINES)
        for weekday, prior in enumerate(priors)
    )
    return store_totals.select(
        "store_name", "open_days", F.array(*factors).alias("factors")
    )


def _sum_by_weekday(line_count: Column) -> Column:
    """Aggregate into seven day-of-week sums, where index 0 is the forecast's starting weekday."""
    weekday = F.pmod("day_no", F.lit(7))
    return F.array(
        *(
            F.coalesce(F.sum(F.when(weekday == i, line_count)), F.lit(0))
            for i in range(7)
        )
    )
