"""Hourly observations reshaped into the series both model families train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.operators.series import (
    SERIES_KEYS, future_frame, series_head, series_tail, to_series,
)

TRAINING_ROWS = 1000


def observation_series(observations: DataFrame) -> DataFrame:
    """One row per observation and measure: ``(station_id, measure, ts, y)``."""
    return to_series(observations, ["station_id"], "ts", ["temp", "hum"])


def training_window(series: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    """The earliest ``n`` hourly observations of each series, gaps left as they are."""
    return (series_head(series, SERIES_KEYS, "ts", n)
            .select(*SERIES_KEYS, "ts", "y", F.col("position").cast("int")))


def latest_window(series: DataFrame, n: int = TRAINING_ROWS) -> DataFrame:
    """The latest ``n`` hourly observations of each series; position 1 is the latest."""
    return (series_tail(series, SERIES_KEYS, "ts", n)
            .select(*SERIES_KEYS, "ts", "y", F.col("position").cast("int")))


def future_hours(window: DataFrame, periods: int = 24) -> DataFrame:
    """The ``periods`` hours after each series' last training hour."""
    return future_frame(window, SERIES_KEYS, "ts", periods)
