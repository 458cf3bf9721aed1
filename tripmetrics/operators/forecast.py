"""Hourly demand series, model features, baseline forecasts, error metrics and backtests.

Every operator works on all series of a long table ``(keys..., hour, demand)``
at once: the series key (for example ``zone_id``, plus ``fold`` in a backtest)
is the grouping key, so zones and folds run in parallel across the cluster.
A series holds one row per hour, so its size is bounded by the time span, not
by the number of trips; windows partitioned by series key stay small even for
the busiest zone. Horizon forecasts return ``(keys..., model, step, hour, yhat)``
with ``step`` counted from 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.functions.columns import floor_hour, is_weekend_flag, weekday_monday0
from tripmetrics.operators.base import trips_once
from tripmetrics.session import stored_once

REGRESSORS = {"temp_c": "double", "precip_mm": "double", "wind_kmh": "double", "is_event_hour": "int",
              "avg_surge": "double", "is_holiday": "int"}
FEATURES = ["hour_of_day", "weekday", "is_weekend", "month", "week", "demand_lag1", "demand_lag24",
            "demand_lag168", "demand_roll_mean_24", "demand_roll_std_24", "demand_roll_mean_168",
            *REGRESSORS]


# --------------------------------------------------------------------------- series

def zone_hour_series(trips: DataFrame, key: str = "zone_id", deduplicated: bool = False,
                     means: dict[str, str] | None = None) -> DataFrame:
    """Demand per series key and UTC hour, zero-filled over the whole time span of ``trips``.

    ``means`` adds columns: the mean of a trip column over the hour's trips, NULL without values.

    The span runs from the earliest to the latest request hour of all trips
    (rows with a NULL key included). Trips are scanned once: the hourly counts,
    NULL key included, are stored by a reliable checkpoint, the span is read
    from them, and each key's hours are generated by ``explode(sequence(...))``
    on that key's row and left-joined to the counts.
    """
    means = means or {}
    t = trips_once(trips, [key, floor_hour("request_time").alias("hour"), *means.values()], deduplicated=deduplicated)
    all_counts = stored_once(t.groupBy(key, "hour").agg(
        F.count(F.lit(1)).alias("demand"), *[F.avg(c).alias(name) for name, c in means.items()]))
    lo, hi = all_counts.agg(F.min("hour"), F.max("hour")).first()
    counts = all_counts.where(F.col(key).isNotNull())
    if lo is None:
        return counts.select(key, "hour", "demand", *means)
    spine = (
        counts.select(key).distinct()
        .select(key, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    )
    return (
        spine.join(counts, [key, "hour"], "left")
        .select(key, "hour", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"), *means)
    )


# --------------------------------------------------------------------------- features

def build_features(series: DataFrame, keys: Sequence[str] = ("zone_id",), target: str = "demand") -> DataFrame:
    """Calendar fields, lags and rolling statistics of prior rows, per series in time order.

    Lags and windows count rows, so the series should be zero-filled. Rolling
    statistics exclude the current row and stay NULL until the window is full.
    Regressor columns missing from ``series`` become 0. The first 24 rows of
    each series (no lag 1 or lag 24) are dropped. No value depends on a later row.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("hour")
    y = F.col(target)

    def rolling(fn, n):
        frame = w.rowsBetween(-n, -1)
        return F.when(F.count(y).over(frame) == n, fn(y).over(frame))

    out = series.withColumns({
        "hour_of_day": F.hour("hour"),
        "weekday": weekday_monday0("hour"),
        "is_weekend": is_weekend_flag("hour"),
        "month": F.month("hour"),
        "week": F.weekofyear("hour"),
        f"{target}_lag1": F.lag(y, 1).over(w),
        f"{target}_lag24": F.lag(y, 24).over(w),
        f"{target}_lag168": F.lag(y, 168).over(w),
        f"{target}_roll_mean_24": rolling(F.avg, 24),
        f"{target}_roll_std_24": rolling(F.stddev_samp, 24),
        f"{target}_roll_mean_168": rolling(F.avg, 168),
    })
    for name, dtype in REGRESSORS.items():
        out = out.withColumn(name, (F.col(name) if name in series.columns else F.lit(0)).cast(dtype))
    out = out.where(F.col(f"{target}_lag1").isNotNull() & F.col(f"{target}_lag24").isNotNull())
    return out.select(*keys, "hour", target, *[c.replace("demand", target) for c in FEATURES])


# --------------------------------------------------------------------------- baselines

def spread_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition series by key into a fixed number of partitions before per-series Python fits.

    The rows of a series are few (one per hour) but each fit is heavy, so the
    shuffle is tiny and adaptive execution would coalesce it into a single
    partition, running every fit in one worker. A partition count given
    explicitly is kept, and the grouped fit then needs no further shuffle.
    """
    spark = series.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return series.repartition(n, *keys)


def _tail(series: DataFrame, keys: list[str]) -> DataFrame:
    """Series rows with ``__r`` = position from the end (1 = last) and per-series ``__n`` and ``__last``."""
    w = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    return series.withColumns({
        "__r": F.row_number().over(w),
        "__n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        "__last": F.max("hour").over(Window.partitionBy(*keys)),
    })


def _steps(heads: DataFrame, horizon: int) -> DataFrame:
    return heads.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def forecast_naive(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24,
                   seasonal_period: int = 168, target: str = "demand") -> DataFrame:
    """Seasonal naive: step ``s`` repeats the ``r``-th value from the end, ``r = P - ((s - 1) mod P)``.

    A series shorter than ``r`` repeats its last value. Only the last ``P`` rows
    of each series are read after numbering.
    """
    keys = list(keys)
    tail = _tail(series, keys)
    heads = tail.where(F.col("__r") == 1).select(*keys, "__n", "__last")
    p = seasonal_period
    r = F.lit(p) - ((F.col("step") - 1) % F.lit(p))
    wanted = _steps(heads, horizon).withColumn("__want", F.when(F.col("__n") < r, 1).otherwise(r))
    values = tail.where(F.col("__r") <= p).select(*keys, F.col("__r").alias("__want"),
                                                   F.col(target).cast("double").alias("yhat"))
    return (
        wanted.join(values, [*keys, "__want"], "left")
        .select(*keys, F.lit("naive").alias("model"), F.col("step").cast("int").alias("step"),
                (F.col("__last") + F.make_dt_interval(hours=F.col("step"))).alias("hour"), "yhat")
    )


def forecast_rolling(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24, window: int = 168,
                     target: str = "demand") -> DataFrame:
    """Flat forecast equal to the mean of the last ``window`` rows (all rows if fewer)."""
    keys = list(keys)
    tail = _tail(series, keys)
    heads = (
        tail.where(F.col("__r") <= window)
        .groupBy(*keys).agg(F.avg(F.col(target).cast("double")).alias("yhat"), F.max("__last").alias("__last"))
    )
    return _steps(heads, horizon).select(
        *keys, F.lit("rolling_avg").alias("model"), F.col("step").cast("int").alias("step"),
        (F.col("__last") + F.make_dt_interval(hours=F.col("step"))).alias("hour"), "yhat")


# The search for Holt-Winters weights starts on this grid, then moves in steps of at most
# STEP and at last PRECISION.
ETS_GRID = np.linspace(0.0, 1.0, 5)
ETS_STEP = 0.125
ETS_PRECISION = 5e-4
ETS_MIN_ROWS = 48
ETS_FORMS = [(trend, seasonal) for trend in ("add", "mul") for seasonal in ("add", "mul")]


def _holt_winters_sse(y: np.ndarray, m: int, alphas: np.ndarray, betas: np.ndarray, gammas: np.ndarray,
                      trend: str | None, seasonal: str | None):
    """One-step squared error and final states for many weight triples at once (vectorized over the grid).

    An additive trend is added to the level and an additive season to both; multiplicative ones are
    factors. States start from the first two seasons.
    """
    k = alphas.size
    growing, scaled = trend == "mul", seasonal == "mul"
    first, centre = y[:m], (m - 1) / 2.0
    level0, later = first.mean(), y[m:2 * m].mean()
    around = np.arange(m) - centre
    if growing:
        slope0 = (later / level0) ** (1.0 / m)
        line, start = level0 * slope0 ** around, level0 * slope0 ** centre
    else:
        slope0 = (later - level0) / m if trend else 0.0
        line, start = level0 + around * slope0, level0 + centre * slope0
    none = np.ones(m) if scaled else np.zeros(m)
    season = np.tile((first / line if scaled else first - line) if seasonal else none, (k, 1))
    level, slope, sse = np.full(k, start), np.full(k, slope0), np.zeros(k)
    for t in range(m, y.size):
        s_old = season[:, t % m]
        ahead = level * slope if growing else level + slope
        err = y[t] - (ahead * s_old if scaled else ahead + s_old)
        sse += err * err
        new_level = alphas * (y[t] / s_old if scaled else y[t] - s_old) + (1 - alphas) * ahead
        if trend:
            slope = betas * (new_level / level if growing else new_level - level) + (1 - betas) * slope
        if seasonal:
            season[:, t % m] = gammas * (y[t] / new_level if scaled else y[t] - new_level) + (1 - gammas) * s_old
        level = new_level
    return sse, level, slope, season


def holt_winters_weights(y: np.ndarray, m: int, trend: str | None = "add",
                         seasonal: str | None = "add") -> tuple[float, float, float] | None:
    """The level, trend and season weights in [0, 1] with the least one-step squared error.

    From the best point of a coarse grid the search moves to better neighbours, and
    looks closer once there are none. ``None`` if no weights give a finite error.
    """

    def best(levels, trends, seasons):
        grid = [g.ravel() for g in np.meshgrid(levels, trends if trend else [0.0], seasons if seasonal else [0.0])]
        with np.errstate(all="ignore"):  # weights that make a factor 0 or endless are passed over
            sse, *_ = _holt_winters_sse(y, m, *grid, trend, seasonal)
        i = int(np.argmin(np.where(np.isfinite(sse), sse, np.inf)))
        return sse[i], tuple(float(g[i]) for g in grid)

    error, weights = best(ETS_GRID, ETS_GRID, ETS_GRID)
    if not np.isfinite(error):
        return None
    step = ETS_STEP
    while step >= ETS_PRECISION:
        found, near = best(*(np.clip(w + step * np.arange(-2, 3), 0.0, 1.0) for w in weights))
        if found < error * (1 - 1e-9):
            error, weights = found, near
        else:
            step /= 4
    return weights


def holt_winters_forecast(y: np.ndarray, horizon: int, m: int = 24, trend: str | None = "add",
                          seasonal: str | None = "add") -> np.ndarray | None:
    """Holt-Winters forecast with weights minimizing in-sample one-step squared error.

    ``trend`` and ``seasonal`` are ``"add"``, ``"mul"`` or ``None``. Returns ``None`` when the series is
    shorter than two seasons, a multiplicative form meets a value of 0 or less, or the fit is not finite.
    """
    if not {trend, seasonal} <= {"add", "mul", None}:
        raise ValueError("trend and season are 'add', 'mul' or None")
    y = np.asarray(y, dtype=float)
    if y.size < 2 * m or not np.all(np.isfinite(y)) or ("mul" in (trend, seasonal) and y.min() <= 0):
        return None
    weights = holt_winters_weights(y, m, trend, seasonal)
    if weights is None:
        return None
    _, level, slope, season = _holt_winters_sse(y, m, *np.array(weights)[:, None], trend, seasonal)
    steps = np.arange(1, horizon + 1)
    line = level[0] * slope[0] ** steps if trend == "mul" else level[0] + steps * slope[0]
    pattern = season[0, (y.size + steps - 1) % m]
    out = line * pattern if seasonal == "mul" else line + pattern
    return out if np.all(np.isfinite(out)) else None


def forecast_ets(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24,
                 seasonal_periods: int = 24, trend: str | None = "add", seasonal: str | None = "add",
                 target: str = "demand", min_rows: int = ETS_MIN_ROWS, hours_per_step: int = 1) -> DataFrame:
    """Holt-Winters forecast per series, fitted in Python workers with ``applyInPandas``.

    Rows are ``hours_per_step`` apart; ``hour`` is the start of each forecast step.

    The recurrence is sequential in time, so the parallelism is across series
    (and folds). A series is at most one row per hour, which bounds the memory
    of a group. Series shorter than ``min_rows`` or whose fit fails give no rows,
    without stopping the others.
    """
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    out_schema = T.StructType([*key_fields,
                               T.StructField("model", T.StringType()), T.StructField("step", T.IntegerType()),
                               T.StructField("hour", T.TimestampType()), T.StructField("yhat", T.DoubleType())])
    m = seasonal_periods

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        empty = pd.DataFrame({f.name: pd.Series(dtype=object) for f in out_schema.fields})
        if len(pdf) < max(min_rows, 2 * m):
            return empty
        try:
            yhat = holt_winters_forecast(pdf[target].to_numpy(dtype=float), horizon, m, trend, seasonal)
        except (ValueError, FloatingPointError, np.linalg.LinAlgError):
            yhat = None
        if yhat is None:
            return empty
        last = pd.Timestamp(pdf["hour"].iloc[-1])
        res = pd.DataFrame({
            "model": "ets", "step": np.arange(1, horizon + 1, dtype=np.int32),
            "hour": [last + pd.Timedelta(hours=int(s) * hours_per_step) for s in range(1, horizon + 1)], "yhat": yhat,
        })
        for k in keys:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[f.name for f in out_schema.fields]]

    rows = spread_series(series.select(*keys, "hour", F.col(target).cast("double").alias(target)), keys)
    return rows.groupBy(*keys).applyInPandas(fit, out_schema)


def compare_ets_forms(series: DataFrame, keys: Sequence[str] = ("city",), horizon: int = 7, seasonal_periods: int = 7,
                      hours_per_step: int = 24, target: str = "demand") -> DataFrame:
    """Hold-out errors of the four Holt-Winters forms per series; ``is_best`` marks the lowest RMSE.

    The last ``horizon`` rows are held out. A form that cannot be fitted (a multiplicative one on a
    history with zeros, any on less than two seasons) has no row. Of equal errors the first form wins.
    """
    keys = list(keys)
    history, holdout = split_holdout(stored_once(series), keys, horizon)
    forecasts = reduce(DataFrame.unionByName, [
        forecast_ets(history, keys, horizon, seasonal_periods, trend, seasonal, target, 2 * seasonal_periods, hours_per_step)
        .select(*keys, "hour", "yhat", F.lit(trend).alias("trend"), F.lit(seasonal).alias("seasonal"))
        for trend, seasonal in ETS_FORMS])
    errors = (holdout.select(*keys, "hour", F.col(target).alias("actual")).join(forecasts, [*keys, "hour"])
              .groupBy(*keys, "trend", "seasonal").agg(*metric_columns("actual", "yhat")))
    best = F.row_number().over(Window.partitionBy(*keys).orderBy("rmse", "trend", "seasonal")) == 1
    return errors.withColumn("is_best", best)


def forecast_baselines(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24,
                       target: str = "demand") -> DataFrame:
    """Seasonal naive, rolling mean and Holt-Winters forecasts together (ETS only where it fits)."""
    keys = list(keys)
    return (
        forecast_naive(series, keys, horizon, 168, target)
        .unionByName(forecast_rolling(series, keys, horizon, 168, target))
        .unionByName(forecast_ets(series, keys, horizon, 24, "add", "add", target))
    )


# --------------------------------------------------------------------------- evaluation

def metric_columns(actual: str = "actual", predicted: str = "predicted") -> list:
    """MAE, RMSE and MAPE (``100 * mean(|e| / (|actual| + 1e-8))``); all NULL if any pair has a NULL."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    any_null = F.count_if(a.isNull() | p.isNull()) > 0
    return [
        F.when(~any_null, F.avg(F.abs(err))).alias("mae"),
        F.when(~any_null, F.sqrt(F.avg(err * err))).alias("rmse"),
        F.when(~any_null, 100.0 * F.avg(F.abs(err) / (F.abs(a) + F.lit(1e-8)))).alias("mape"),
    ]


def forecast_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """``n``, MAE, RMSE and MAPE of paired actuals and predictions per series."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *metric_columns(actual, predicted))


def split_holdout(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24):
    """(history, holdout): each series' last ``horizon`` rows are held out."""
    keys = list(keys)
    r = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("hour").desc()))
    ranked = series.withColumn("__r", r)
    return ranked.where(F.col("__r") > horizon).drop("__r"), ranked.where(F.col("__r") <= horizon).drop("__r")


def forecast_vs_actual(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = ("zone_id",),
                       target: str = "demand") -> DataFrame:
    """Hold-out actuals beside predictions, paired by series key and hour (not by position).

    Where the forecast has a band (``yhat_lower``, ``yhat_upper``), it comes along with ``in_band``.
    """
    keys = list(keys)
    band = [c for c in ("yhat_lower", "yhat_upper") if c in predicted.columns]
    p = predicted.select(*keys, "hour", F.col("yhat").alias("predicted"), *band)
    paired = (
        actual.select(*keys, "hour", F.col(target).alias("actual"))
        .join(p, [*keys, "hour"], "left")
        .withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))
    )
    return paired.withColumn("in_band", F.col("actual").between(*map(F.col, band))) if len(band) == 2 else paired


def fold_rows(series: DataFrame, keys: Sequence[str] = ("zone_id",), n_splits: int = 5,
              horizon: int = 24) -> DataFrame:
    """Expanding-window folds as data: every row tagged with each fold it trains or tests in.

    Fold ``f`` (from 1) trains on the first ``n // (n_splits + 1) + (f - 1) * horizon``
    rows and tests on the next ``horizon``. Output adds ``fold``, ``role``
    (``train`` or ``test``) and ``n_train``; a row is copied at most ``n_splits`` times.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("hour")
    base = F.floor(F.col("__n") / (n_splits + 1))
    tagged = series.withColumns({
        "__i": F.row_number().over(w) - 1,
        "__n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })
    folds = tagged.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    n_train = base + (F.col("fold") - 1) * horizon
    role = (F.when(F.col("__i") < n_train, "train")
            .when(F.col("__i") < n_train + horizon, "test"))
    return (
        folds.withColumns({"role": role, "n_train": n_train.cast("long")})
        .where(F.col("role").isNotNull())
        .drop("__i", "__n")
        .withColumn("fold", F.col("fold").cast("int"))
    )


Forecaster = Callable[[DataFrame, list, int], DataFrame]


def baseline_forecasters(target: str = "demand") -> dict[str, Forecaster]:
    """The baseline models by name, as functions of (training rows, series keys, horizon)."""
    return {
        "naive": lambda s, k, h: forecast_naive(s, k, h, 168, target),
        "rolling_avg": lambda s, k, h: forecast_rolling(s, k, h, 168, target),
        "ets": lambda s, k, h: forecast_ets(s, k, h, 24, "add", "add", target),
    }


def backtest(series: DataFrame, keys: Sequence[str] = ("zone_id",), models: Sequence[str] = ("naive", "rolling_avg"),
             n_splits: int = 5, horizon: int = 24, target: str = "demand",
             forecasters: dict[str, Forecaster] | None = None) -> DataFrame:
    """Per series, model and fold: ``n_train``, ``n_test`` and MAE, RMSE, MAPE of the fold's forecast.

    Folds become one more series key, so every fold of every series is
    forecast in the same distributed job. ``forecasters`` maps model names to
    functions of (training rows, series keys, horizon) returning
    ``(keys..., hour, yhat)``; the baselines are available by name. A model
    that returns no forecast for a fold (for example Holt-Winters on a short
    history) leaves that fold out.
    """
    keys = list(keys)
    makers = {**baseline_forecasters(target), **(forecasters or {})}
    rows = stored_once(fold_rows(series, keys, n_splits, horizon))
    fkeys = [*keys, "fold"]
    train = rows.where(F.col("role") == "train").select(*fkeys, "hour", target)
    test = rows.where(F.col("role") == "test").select(*fkeys, "hour", F.col(target).alias("actual"), "n_train")
    results = []
    for model in models:
        pred = makers[model](train, fkeys, horizon).select(*fkeys, "hour", F.col("yhat").alias("predicted"))
        paired = test.join(pred, [*fkeys, "hour"], "left" if model in ("naive", "rolling_avg") else "inner")
        results.append(
            paired.groupBy(*fkeys).agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                                       *metric_columns("actual", "predicted"))
            .withColumn("model", F.lit(model))
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*keys, "model", "fold", "n_train", "n_test", "mae", "rmse", "mape")


def time_series_cv(df: DataFrame, target_col: str = "demand", time_col: str = "hour",
                   train_fn: Callable[[DataFrame], object] | None = None,
                   predict_fn: Callable[[object, DataFrame], DataFrame] | None = None,
                   n_splits: int = 5, horizon: int = 24, keys: Sequence[str] = ("zone_id",),
                   models: Sequence[str] = ("naive", "rolling_avg")) -> DataFrame:
    """Expanding-window backtest of every series with the named baselines and, optionally, a callback model.

    ``train_fn`` is called once per fold with that fold's training rows alone
    (``keys..., fold, hour, target``) and returns a model; ``predict_fn(model, future)`` receives the test hours
    (``keys..., fold, hour``) and returns them with ``yhat``. Their rows appear as
    model ``custom``.
    """
    series = df.select(*keys, F.col(time_col).alias("hour"), F.col(target_col).alias(target_col))
    forecasters: dict[str, Forecaster] = {}
    names = list(models)
    if train_fn is not None and predict_fn is not None:
        def custom(train: DataFrame, fkeys: list, h: int) -> DataFrame:
            last = train.groupBy(*fkeys).agg(F.max("hour").alias("__last"))
            future = last.select(*fkeys, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("__s"), "__last").select(
                *fkeys, (F.col("__last") + F.make_dt_interval(hours=F.col("__s"))).alias("hour"))
            parts = []
            for fold in range(1, n_splits + 1):
                own = F.col("fold") == fold
                parts.append(predict_fn(train_fn(train.where(own)), future.where(own)).select(*fkeys, "hour", "yhat"))
            return reduce(DataFrame.unionByName, parts)

        forecasters["custom"] = custom
        names.append("custom")
    out = backtest(series, keys, names, n_splits, horizon, target_col, forecasters)
    return out.withColumnRenamed("hour", time_col) if time_col != "hour" else out


def summarize_metrics(cv_results: DataFrame, keys: Sequence[str] = ("zone_id", "model")) -> DataFrame:
    """Mean and sample deviation of each metric across folds; a NULL fold metric makes its pair NULL."""
    aggs = []
    for m in ("mae", "rmse", "mape"):
        clean = F.count_if(F.col(m).isNull()) == 0
        aggs += [F.when(clean, F.avg(m)).alias(f"{m}_mean"), F.when(clean, F.stddev_samp(m)).alias(f"{m}_std")]
    return cv_results.groupBy(*keys).agg(*aggs)
