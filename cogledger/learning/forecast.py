"""Forecast each production counter one snapshot ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogledger.learning.evaluation import EvaluationResult, evaluate
from cogledger.model import MATERIAL_TYPES, STOCK_KEY
from cogledger.operators.counters import readings

# The rate is the median over this many recent intervals. This tracks a growing factory closely but
# is robust to a single corrupt reading, which makes one rate too high and another too low.
_RECENT_INTERVALS = 3


def backtest(latest: DataFrame) -> EvaluationResult:
    """Hold out and forecast the last reading of each counter with at least four readings.

    The forecast extrapolates from the ``previous`` reading at the counter's recent rate. The metrics
    are the median relative errors of the forecast and of a baseline that repeats the previous reading.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*STOCK_KEY).orderBy(F.desc("ig_tick"))
    )
    recent_readings = (
        readings(latest, MATERIAL_TYPES, "INPUT")
        .withColumn("nth", recency_rank)
        .filter(F.col("nth") <= _RECENT_INTERVALS + 2)
        .groupBy(*STOCK_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ig_tick", "amount")), asc=False
            ).alias("newest")
        )
        .filter(F.size("newest") >= 4)
    )
    held_out, *history = (
        F.get("newest", index) for index in range(_RECENT_INTERVALS + 2)
    )
    forecasts = recent_readings.select(
        *STOCK_KEY,
        held_out["ig_tick"].alias("ig_tick"),
        history[0]["amount"].alias("previous"),
        held_out["amount"].alias("actual"),
        _extrapolate(history, held_out["ig_tick"]).alias("forecast"),
    )
    return evaluate(
        forecasts,
        median_error=_median_forecast_error("forecast"),
        median_error_of_previous=_median_forecast_error("previous"),
    )


def _extrapolate(history: list[Column], tick: Column) -> Column:
    """Extrapolate a counter to ``tick``. Readings are ordered newest first; the last may be null."""
    rate_1, rate_2, rate_3 = (
        (later["amount"] - earlier["amount"]) / (later["ig_tick"] - earlier["ig_tick"])
        for later, earlier in zip(history, history[1:])
    )
    median_rate = F.sort_array(
        F.array(rate_1, rate_2, F.coalesce(rate_3, (rate_1 + rate_2) / 2))
    )[1]
    forecast = history[0]["amount"] + median_rate * (tick - history[0]["ig_tick"])
    return F.when(F.abs(forecast) < float("inf"), forecast).otherwise(0.0)


def _median_forecast_error(prediction_col: str) -> Column:
    relative_error = F.abs(F.col(prediction_col) - F.col("actual")) / F.greatest(
        F.abs("actual"), F.lit(1.0)
    )
    return F.percentile_approx(relative_error, 0.5)
