"""Forecasting a tag's next 12-hour count from its pane history, by least squares in aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.timekeys import PANE_US

WINDOW_PANES = 72


def linear_forecast(panes: DataFrame, as_of, history_panes: int = 2 * WINDOW_PANES,
                    horizon_panes: int = WINDOW_PANES, pane_us: int = PANE_US) -> DataFrame:
    """``(tag, n_current, trend_per_pane, n_forecast)`` for tags seen in the window ending ``as_of``.

    Over the ``history_panes`` panes before ``as_of`` (empty panes count as 0)
    each tag's per-pane counts are fitted with y = a + b x by least squares.
    Only the sums Σy and Σxy depend on the data; Σx and Σx² are fixed by the
    history length, so the fit is one aggregation.  The forecast is the fitted
    line summed over the next ``horizon_panes`` panes, floored at 0.
    """
    end_us = F.unix_micros(as_of)
    start_us = end_us - F.lit(history_panes * pane_us)
    x = ((F.unix_micros("pane_start") - start_us) / F.lit(pane_us)).cast("long")
    recent = panes.where((F.unix_micros("pane_start") >= start_us) & (F.unix_micros("pane_start") < end_us))
    recent = recent.select("tag", "n", x.alias("x"))
    sums = recent.groupBy("tag").agg(
        F.sum("n").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("n")).cast("double").alias("sxy"),
        F.sum(F.when(F.col("x") >= F.lit(history_panes - horizon_panes), F.col("n")).otherwise(0))
        .cast("long").alias("n_current"))
    m = float(history_panes)
    sx = m * (m - 1) / 2.0
    sxx = (m - 1) * m * (2 * m - 1) / 6.0
    slope = (F.lit(m) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(m * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(m)
    future_x = sum(range(history_panes, history_panes + horizon_panes))
    forecast = intercept * F.lit(float(horizon_panes)) + slope * F.lit(float(future_x))
    return (sums.where(F.col("n_current") > 0)
            .select("tag", "n_current", slope.alias("trend_per_pane"),
                    F.greatest(forecast, F.lit(0.0)).alias("n_forecast")))
