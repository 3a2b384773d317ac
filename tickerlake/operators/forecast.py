"""Forecast of each ticker's volatility, learned from all tickers."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.indicators import VOLATILITY_WINDOW, by_ticker, trailing

VOLATILITY = f"volatility_{VOLATILITY_WINDOW}_session_annualized"
# Sessions over which the size of a ticker's daily moves is averaged, next to its whole history.
MOVE_WINDOWS = (10, 120)
# Least volatility or move that the model tells from none; it works with logarithms.
LEAST = 1e-5


def _log(value: Column) -> Column:
    return F.ln(F.greatest(value, F.lit(LEAST)))


def volatility_forecast(metrics: DataFrame, holdout_from: dt.date) -> DataFrame:
    """Volatility over the next 30 sessions, forecast for every session from ``holdout_from`` on.

    A linear model of logarithms weighs a ticker's present volatility against
    the usual size of its moves, lately and over its whole history. It is
    fitted to the sessions of all tickers whose outcome, too, is dated before
    ``holdout_from``. A forecast reads nothing after its session. With no such
    session to learn from, present volatility is the forecast; with a handful
    of tickers the learned weights are rough.
    """
    history = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sizes of moves are averaged instead of squares, so that one bad price weighs little.
    move = F.least(F.abs("daily_return"), F.lit(1.0))
    ahead = [F.lead(c, VOLATILITY_WINDOW).over(by_ticker()).alias(name)
             for c, name in ((VOLATILITY, "actual_volatility"), ("trade_date", "actual_date"))]
    inputs = {"present": _log(F.col(VOLATILITY)), "ever": _log(F.avg(move).over(history))}
    inputs |= {f"last_{n}": _log(F.coalesce(F.avg(move).over(trailing(n)), F.lit(0.0))) for n in MOVE_WINDOWS}
    rows = metrics.select("ticker", "trade_date", F.col(VOLATILITY).alias("current_volatility"), *ahead,
                          *[c.alias(name) for name, c in inputs.items()]).where("current_volatility is not null")
    rows = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(rows)

    # Prices that never move would teach the model that nothing ever changes.
    moving = (F.col("current_volatility") > LEAST) & (F.col("actual_volatility") > LEAST)
    known = rows.where((F.col("actual_date") < F.lit(holdout_from)) & moving).select(
        "inputs", _log(F.col("actual_volatility")).alias("outcome")).persist(StorageLevel.DISK_ONLY)
    asked = rows.where(F.col("trade_date") >= F.lit(holdout_from))
    if known.isEmpty():
        forecast = asked.withColumn("forecast_volatility", F.col("current_volatility"))
    else:
        # The loss keeps sessions around a bad price from bending the model for all others; the slight penalty keeps
        # the weights defined when inputs move together.
        model = LinearRegression(featuresCol="inputs", labelCol="outcome", predictionCol="log_forecast", loss="huber", maxIter=25, tol=1e-4,
                                 regParam=1e-4).fit(known)
        forecast = model.transform(asked).withColumn("forecast_volatility", F.exp("log_forecast"))
    known.unpersist()
    return forecast.select("ticker", "trade_date", "current_volatility", "forecast_volatility", "actual_volatility")
