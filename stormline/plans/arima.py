"""ARIMA models of many series, or of many windows of each, from running sums.

Spark numbers each series' values and keeps running sums of their products with the
values before them.  Whatever the regressions of a window need is the difference between
the sums at two rows, so sliding windows cost no more than the series itself.  Only
those two rows per window go to Python, for the solves in :mod:`stormline.models.arima`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormline.models import arima as solve
from stormline.session import ship_package

MODEL = {"status": "string", "p": "int", "d": "int", "q": "int", "intercept": "double", "ar": "array<double>",
         "ma": "array<double>", "sigma2": "double", "aic": "double", "phi_star": "array<double>",
         "last_values": "array<double>", "last_residuals": "array<double>"}


def _running_sums(series: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Every row with its position ``t``, its series' sums up to it, and its latest values."""
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy("ts")
    past = [f"_y{i}" for i in range(reach + 1)]
    rows = series.select(
        *keys, "ts", F.row_number().over(ordered).cast("long").alias("t"), F.count("y").over(whole).alias("n"),
        F.avg("y").over(whole).alias("centre"), *[F.lag("y", i).over(ordered).alias(name) for i, name in enumerate(past)])
    rows = rows.withColumns({name: F.col(name) - F.col("centre") for name in past})
    latest = F.array(*[F.coalesce(name, F.lit(0.0)) for name in reversed(past)])
    steps, changes = [F.col(name) for name in past[:solve.MAX_D + 2]], []
    for _ in range(solve.MAX_D + 1):
        changes.append(F.when(steps[0] != steps[1], 1.0))
        steps = [a - b for a, b in zip(steps, steps[1:])]
    summed = [*[F.col(past[0]) * F.col(name) for name in past], F.col(past[0]), F.col("t") * F.col(past[0]), *changes]
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = F.array(*[F.coalesce(F.sum(c).over(so_far), F.lit(0.0)) for c in summed])
    return rows.select(*keys, "ts", "t", "n", "centre", sums.alias("sums"), latest.alias("latest"))


def _solve(*columns: pd.Series) -> pd.DataFrame:
    def running(t: int, sums: np.ndarray, latest: np.ndarray) -> solve.RunningSums:
        sums, changes = np.split(sums, [-solve.MAX_D - 1])
        return solve.RunningSums(t, sums[:-2], sums[-2], sums[-1], changes, latest)

    models = [solve.fit(solve.WindowSums(start, running(*ends[:3]), running(*ends[3:])), centre)
              for start, centre, *ends in zip(*columns)]
    return pd.DataFrame([[model.get(name) for name in MODEL] for model in models], columns=list(MODEL), dtype=object)


def fit(series: DataFrame, keys: Sequence[str], length: int, stride: int | None = None) -> DataFrame:
    """One ARIMA model per series (``keys``, ``ts``, ``y``), with what forecasts need.

    With ``stride``, every ``length`` values from each ``stride``-th on are a window with
    a model of its own, numbered from 0 in the column ``window``, if more values follow.
    Without it a series is one window; ``length`` is then the most values a series has,
    and a longer one raises an error.

    Windows of equal values have status ``constant``, those under ``MIN_OBS`` values
    ``too_short`` and no parameters.  Gaps count as consecutive hours.
    """
    ship_package(series.sparkSession)
    reach = solve.reach(length)
    rows = _running_sums(series, keys, reach)
    t, n = F.col("t"), F.col("n")
    if stride is None:
        fits = n <= F.lit(length)
        rows = rows.where(F.when(fits, True).otherwise(F.raise_error(F.lit(f"a series has more than {length} values"))))
        early, end = F.when(t == F.least(F.lit(reach), n), 0), F.when(t == n, 0)
    else:
        early, end = [F.when((t >= at) & ((t - at) % stride == 0), F.expr(f"(t - {at}) div {stride}"))
                      for at in (min(reach, length), length)]
        end = F.when(n > t, end)
    state = F.struct("t", "ts", "centre", "sums", "latest")
    windows = F.filter(F.array(F.struct(early.cast("long").alias("window"), F.lit(False).alias("ends")),
                               F.struct(end.cast("long").alias("window"), F.lit(True).alias("ends"))),
                       lambda w: w["window"].isNotNull())
    marked = rows.select(*keys, state.alias("_state"), F.explode(windows).alias("_w")).select(*keys, "_state", "_w.*")
    pairs = marked.groupBy(*keys, "window").agg(
        F.first(F.when(~F.col("ends"), F.col("_state")), ignorenulls=True).alias("_early"),
        F.first(F.when(F.col("ends"), F.col("_state")), ignorenulls=True).alias("_end")).where("_end IS NOT NULL")
    start = F.col("window") * (stride or 0)
    model = F.pandas_udf(_solve, ", ".join(f"{name} {kind}" for name, kind in MODEL.items()))(
        start, "_end.centre", "_early.t", "_early.sums", "_early.latest", "_end.t", "_end.sums", "_end.latest")
    return pairs.select(*keys, *(["window"] if stride else []), F.lit("arima").alias("family"),
                        (F.col("_end.t") - start).alias("n_obs"), F.col("_end.ts").alias("last_ts"),
                        model.alias("_m")).select("*", "_m.*").drop("_m")


def differencing_order(series: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Each series' differencing order by the augmented Dickey-Fuller test."""
    short = F.col("status") == "too_short"
    return fit(series, keys, length).select(*keys, "n_obs", "d", F.when(short, "too_short").otherwise("ok").alias("status"))
