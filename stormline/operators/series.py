"""Operators over long time series ``(keys..., ts, y)``.

Series are hourly, so each one is bounded by the length of the observed time
span; windows partitioned by series key therefore stay small however many
series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.functions.expressions import add_hours

SERIES_KEYS = ["station_id", "measure"]


def to_series(df: DataFrame, keys: Sequence[str], ts: str, measures: Sequence[str],
              measure_col: str = "measure", value_col: str = "y") -> DataFrame:
    """Unpivot measure columns into long rows ``(keys, measure, ts, y)``."""
    long = df.unpivot([*keys, ts], list(measures), measure_col, value_col)
    return long.select(*keys, measure_col, ts, value_col)


def series_head(series: DataFrame, keys: Sequence[str], order: str, n: int = 1000,
                position: str = "position") -> DataFrame:
    """The first ``n`` rows of each series by ``order`` ascending, with a 1-based position.

    The filter on ``row_number`` lets Spark apply a per-group limit before the
    window's shuffle output is fully sorted.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (series.withColumn(position, F.row_number().over(w))
            .filter(F.col(position) <= n))


def series_tail(series: DataFrame, keys: Sequence[str], order: str, n: int = 1000,
                position: str = "position") -> DataFrame:
    """The last ``n`` rows of each series; position 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (series.withColumn(position, F.row_number().over(w))
            .filter(F.col(position) <= n))


def sliding_windows(series: DataFrame, keys: Sequence[str], order: str, length: int, stride: int) -> DataFrame:
    """Each row once per window that holds it, with the window's number in ``window``.

    Window k holds rows ``stride * k + 1`` to ``stride * k + length`` of a series, and
    exists if more rows follow.
    """
    whole = Window.partitionBy(*keys)
    before = F.row_number().over(whole.orderBy(order)) - 1
    numbered = series.select("*", before.alias("_before"), F.count(F.lit(1)).over(whole).alias("_n"))
    first = F.greatest(F.lit(0), F.expr(f"(_before - {length} + {stride}) div {stride}"))
    last = F.least(F.expr(f"_before div {stride}"), F.expr(f"(_n - {length} + {stride} - 1) div {stride} - 1"))
    held = F.when(first <= last, F.sequence(first, last))
    return numbered.select(*series.columns, F.explode(held).alias("window"))


def future_frame(series: DataFrame, keys: Sequence[str], ts: str, periods: int,
                 step_col: str = "step") -> DataFrame:
    """The ``periods`` hours after each series' last timestamp, future rows only."""
    last = series.groupBy(*keys).agg(F.max(ts).alias("_last"))
    steps = last.select(*keys, "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias(step_col))
    return steps.select(*keys, F.col(step_col).cast("int").alias(step_col),
                        add_hours("_last", F.col(step_col)).alias(ts))


def hour_spine(df: DataFrame, origin: str, periods: int | str, step_col: str = "step",
               ts_col: str = "ts", include_origin: bool = True) -> DataFrame:
    """Consecutive hours for every input row, starting at ``origin``'s hour.

    With ``include_origin`` step 1 is the origin's own hour, as the forecast
    service labels its replies.  ``periods`` is a constant or a column name.
    """
    from stormline.functions.expressions import hour_floor
    n = F.col(periods) if isinstance(periods, str) else F.lit(periods)
    first = 0 if include_origin else 1
    out = df.withColumn(step_col, F.explode(F.sequence(F.lit(1), n)))
    return out.withColumn(ts_col, add_hours(hour_floor(origin), F.col(step_col) - 1 + first)) \
              .withColumn(step_col, F.col(step_col).cast("int"))
