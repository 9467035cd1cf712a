"""Forecasting over many series: model fitting, forecasts and backtests.

ARIMA models are solved from sums that Spark takes per series
(:mod:`stormline.plans.arima`).  The additive family ships each series, at most
``TRAINING_ROWS`` values, over Arrow to one grouped pandas call
(:mod:`stormline.models.additive`), spread over an explicit number of partitions,
because the series are small in bytes but heavy in CPU and adaptive execution would
otherwise pack them into a few tasks.

Forecasting needs no Python: a model row holds everything the recursion needs,
and the forecasts are evaluated with SQL higher-order functions over arrays, so
reloading a stored model table forecasts without refitting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from stormline.functions.expressions import add_hours, seconds_between
from stormline.models import additive
from stormline.operators.series import SERIES_KEYS, sliding_windows
from stormline.plans import arima
from stormline.plans.series import TRAINING_ROWS
from stormline.session import ship_package

FAMILIES = ("arima", "additive")
Z_975 = 1.959963984540054  # standard normal quantile at 0.975, for 95% intervals

_D = ArrayType(DoubleType())
MODEL_SCHEMA = StructType([
    StructField("station_id", LongType()),
    StructField("measure", StringType()),
    StructField("family", StringType()),
    StructField("status", StringType()),
    StructField("n_obs", LongType()),
    StructField("first_ts", TimestampNTZType()),
    StructField("last_ts", TimestampNTZType()),
    StructField("p", IntegerType()),
    StructField("d", IntegerType()),
    StructField("q", IntegerType()),
    StructField("intercept", DoubleType()),
    StructField("ar", _D),
    StructField("ma", _D),
    StructField("aic", DoubleType()),
    StructField("phi_star", _D),
    StructField("last_values", _D),
    StructField("last_residuals", _D),
    StructField("y_scale", DoubleType()),
    StructField("offset", DoubleType()),
    StructField("slope", DoubleType()),
    StructField("changepoints", _D),
    StructField("deltas", _D),
    StructField("seasonal", _D),
    StructField("sigma2", DoubleType()),
])

ARIMA_COLUMNS = ["station_id", "measure", "status", "n_obs", "last_ts", "p", "d", "q",
                 "intercept", "ar", "ma", "sigma2", "aic"]
ADDITIVE_COLUMNS = ["station_id", "measure", "status", "n_obs", "first_ts", "last_ts", "y_scale",
                    "offset", "slope", "changepoints", "deltas", "seasonal", "sigma2"]
FORECAST_COLUMNS = ["step", "ts", "yhat", "lower", "upper"]

def _hours_since_epoch(ts: pd.Series) -> np.ndarray:
    return ts.astype("datetime64[ns]").astype("int64").to_numpy() / 3.6e12


def _fit_additive(keys: tuple[str, ...], columns: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        row = {key: pdf[key].iloc[0] for key in keys}
        row |= {"first_ts": pdf["ts"].iloc[0], "last_ts": pdf["ts"].iloc[-1]}
        row |= additive.fit_series(_hours_since_epoch(pdf["ts"]), pdf["y"].to_numpy(dtype=float))
        return pd.DataFrame([[row[c] for c in columns]], columns=columns)
    return fit


def additive_fits(window: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One trend-plus-seasonality model per series.

    Series are hashed over enough partitions to keep every core busy.
    """
    spark = window.sparkSession
    ship_package(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism * 4)
    fields = [f for f in MODEL_SCHEMA.fields if f.name in ADDITIVE_COLUMNS and f.name not in SERIES_KEYS]
    schema = StructType([*[window.schema[key] for key in keys], *fields])
    return (window.select(*keys, "ts", "y").repartition(parts, *keys).groupBy(*keys)
            .applyInPandas(_fit_additive(tuple(keys), schema.names), schema))


def fit_models(series: DataFrame, families: tuple[str, ...] = FAMILIES, keys: Sequence[str] = SERIES_KEYS,
               length: int = TRAINING_ROWS, stride: int | None = None) -> DataFrame:
    """One model row per series and family; a series is what shares the columns ``keys``.

    Series have at most ``length`` values.  With ``stride`` they may have any number, and
    each window of ``length`` values, one from every ``stride``-th value on, is fitted by
    itself; ``window`` numbers them (see :func:`~stormline.operators.series.sliding_windows`).
    """
    fields = [f for f in MODEL_SCHEMA.fields if f.name not in [*SERIES_KEYS, "family"]]
    every = [*keys, "window"] if stride else list(keys)
    parts = []
    for family in families:
        if family == "arima":
            models = arima.fit(series, keys, length, stride)
        else:
            models = additive_fits(sliding_windows(series, keys, "ts", length, stride) if stride else series, every)
        parts.append(models.select(*every, F.lit(family).alias("family"), *[
            (F.col(f.name) if f.name in models.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]))
    return reduce(DataFrame.unionByName, parts)


def differencing_order(window: DataFrame) -> DataFrame:
    """Each series' differencing order by the augmented Dickey-Fuller test."""
    return arima.differencing_order(window, SERIES_KEYS, TRAINING_ROWS)


def arima_models(models: DataFrame) -> DataFrame:
    return models.filter(F.col("family") == "arima").select(*ARIMA_COLUMNS)


def additive_models(models: DataFrame) -> DataFrame:
    return models.filter(F.col("family") == "additive").select(*ADDITIVE_COLUMNS)


def _check_periods(periods: int) -> int:
    if periods not in (24, 48, 72):
        raise ValueError(f"periods must be 24, 48 or 72, got {periods}")
    return periods


def _sum(arr: str) -> str:
    return f"aggregate({arr}, 0D, (acc_s, x_s) -> acc_s + x_s)"


def arima_forecast(models: DataFrame, periods: int = 72, z: float = Z_975,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Step-ahead ARIMA forecasts with 95% intervals, computed in the JVM.

    The model is kept in integrated form ``y_t = c + sum phi*_i y_{t-i} +
    sum theta_j e_{t-j}``.  One ``aggregate`` over the steps carries the series
    (history then forecasts, future shocks at zero), the moving-average weights
    ``psi`` and the running ``sum psi_j^2``, so each model row costs
    O(periods * (p + d + q)).  The step-h variance is
    ``sigma2 * sum_{j<h} psi_j^2``.  Series that are too short give no rows.
    """
    periods = _check_periods(periods)
    ok = models.filter(F.col("family") == "arima").filter(F.col("status").isin("ok", "constant"))
    H = periods
    ar_term = _sum("transform(phi_star, (f, i) -> f * acc.hist[size(acc.hist) - 1 - i])")
    ma_term = _sum("transform(ma, (t, j) -> IF(j + 1 >= h, "
                   "t * last_residuals[size(last_residuals) - 1 - (j + 1 - h)], 0D))")
    psi_next = ("IF(h <= size(ma), ma[h - 1], 0D) + "
                + _sum("transform(phi_star, (f, i) -> IF(i + 1 <= h, f * acc.psi[h - 1 - i], 0D))"))
    last_psi_sq = "acc.psi[h - 1] * acc.psi[h - 1]"
    start = ("named_struct('hist', last_values, 'psi', array(1D), 'cum', 0D, "
             "'vars', cast(array() as array<double>))")
    step = (f"(acc, h) -> named_struct("
            f"'hist', concat(acc.hist, array(intercept + {ar_term} + {ma_term})), "
            f"'psi', concat(acc.psi, array({psi_next})), "
            f"'cum', acc.cum + {last_psi_sq}, "
            f"'vars', concat(acc.vars, array(sigma2 * (acc.cum + {last_psi_sq}))))")
    run = F.expr(f"aggregate(sequence(1, {H}), {start}, {step})")
    staged = ok.select(*keys, "last_ts", F.size("last_values").alias("_p"), run.alias("_r"))
    zipped = staged.select(*keys, "last_ts", F.arrays_zip(
        F.slice(F.col("_r.hist"), F.col("_p") + 1, H).alias("yhat"),
        F.col("_r.vars").alias("var")).alias("_z"))
    # The arrays always hold ``periods`` entries; the outer form keeps Spark from
    # re-evaluating them in an inferred non-empty filter.
    exploded = zipped.select(*keys, "last_ts", F.posexplode_outer("_z").alias("_pos", "_v"))
    step_col = (F.col("_pos") + 1).cast("int")
    yhat = F.col("_v.yhat")
    half = F.lit(z) * F.sqrt(F.col("_v.var"))
    out = exploded.select(*keys, step_col.alias("step"),
                          add_hours("last_ts", step_col).alias("ts"),
                          yhat.alias("yhat"), (yhat - half).alias("lower"),
                          (yhat + half).alias("upper"))
    return out.select(*keys, *FORECAST_COLUMNS)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def additive_curve(ts: Column) -> Column:
    """The fitted additive curve at ``ts`` for the model row in scope."""
    span = seconds_between("first_ts", "last_ts")
    t = seconds_between("first_ts", ts) / span
    days = seconds_between(_epoch(), ts) / F.lit(86400.0)
    hinge = F.aggregate(F.zip_with("changepoints", "deltas",
                                   lambda c, d: d * F.greatest(t - c, F.lit(0.0))),
                        F.lit(0.0), lambda a, x: a + x)
    season = F.lit(0.0)
    i = 1
    for period, harmonics in additive.SEASONALITIES:
        for k in range(1, harmonics + 1):
            arg = F.lit(2.0 * math.pi * k / period) * days
            season = season + F.element_at("seasonal", i) * F.sin(arg)
            season = season + F.element_at("seasonal", i + 1) * F.cos(arg)
            i += 2
    return F.col("y_scale") * (F.col("offset") + F.col("slope") * t + hinge + season)


def additive_forecast(models: DataFrame, periods: int = 72,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The fitted curve at the ``periods`` hours after each window; future hours only."""
    periods = _check_periods(periods)
    ok = models.filter(F.col("family") == "additive").filter(F.col("status").isin("ok", "constant"))
    steps = ok.withColumn("step", F.explode_outer(F.sequence(F.lit(1), F.lit(periods))))
    steps = steps.withColumn("step", F.col("step").cast("int"))
    steps = steps.withColumn("ts", add_hours("last_ts", F.col("step")))
    out = steps.select(*keys, "step", "ts", additive_curve(F.col("ts")).alias("yhat"),
                       F.lit(None).cast("double").alias("lower"),
                       F.lit(None).cast("double").alias("upper"))
    return out.select(*keys, *FORECAST_COLUMNS)


def forecast(models: DataFrame, family: str, periods: int = 72,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    if family == "arima":
        return arima_forecast(models, periods, keys=keys)
    if family == "additive":
        return additive_forecast(models, periods, keys)
    raise ValueError(f"unknown model family {family!r}")


def backtest_pairs(models: DataFrame, series: DataFrame, min_obs: int = 1000,
                   periods: int = 72) -> DataFrame:
    """Each forecast step paired with the observation at its hour, where one exists.

    Only series with more than ``min_obs`` observations are backtested, so the
    compared hours lie after the training window.
    """
    lengths = series.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_len"))
    eligible = lengths.filter(F.col("_len") > min_obs).select(*SERIES_KEYS)
    parts = []
    for family in FAMILIES:
        fc = forecast(models, family, periods).withColumn("family", F.lit(family))
        parts.append(fc)
    fc = parts[0].unionByName(parts[1])
    fc = fc.join(eligible, SERIES_KEYS)
    obs = series.select(*SERIES_KEYS, "ts", "y")
    return fc.join(obs, [*SERIES_KEYS, "ts"])


def _errors(pairs: DataFrame, keys: list[str]) -> DataFrame:
    err = F.col("yhat") - F.col("y")
    inside = F.when(F.col("family") == "arima",
                    ((F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper"))).cast("double"))
    out = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(inside).alias("coverage"))
    return out


def forecast_backtest(pairs: DataFrame) -> DataFrame:
    return _errors(pairs, [*SERIES_KEYS, "family"]).select(
        *SERIES_KEYS, "family", "n_compared", "mae", "rmse", "coverage")


def backtest_by_step(pairs: DataFrame) -> DataFrame:
    return _errors(pairs, ["family", "measure", "step"]).select(
        "family", "measure", "step", "n_compared", "mae", "rmse", "coverage")


def family_comparison(backtest: DataFrame) -> DataFrame:
    a = backtest.filter(F.col("family") == "arima").select(*SERIES_KEYS, F.col("mae").alias("arima_mae"))
    b = backtest.filter(F.col("family") == "additive").select(*SERIES_KEYS,
                                                              F.col("mae").alias("additive_mae"))
    j = a.join(b, SERIES_KEYS)
    tol = F.lit(1e-9) * F.greatest(F.abs("arima_mae"), F.abs("additive_mae"))
    winner = (F.when(F.abs(F.col("arima_mae") - F.col("additive_mae")) <= tol, "tie")
              .when(F.col("arima_mae") < F.col("additive_mae"), "arima")
              .otherwise("additive"))
    return j.select(*SERIES_KEYS, "arima_mae", "additive_mae", winner.alias("winner"))


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
