"""Trained demand models: boosted trees on the demand features and an additive trend-season model.

The boosted-tree model is fitted over every zone's feature rows at once (the zone
is a label, not a feature); its trees are saved as a table. The additive model is fitted per series in
Python workers, in parallel across series, from a design matrix of trend
hinges and Fourier terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.operators.boosting import TREES, fit_trees, tree_values
from tripmetrics.operators.forecast import FEATURES, Forecaster, build_features, spread_series
from tripmetrics.session import stored_once

# Boosting settings: 500 trees at rate 0.05, depth 5 (at most 32 leaves), 10 rows per
# leaf, 80% row and feature sampling, seed 42.
GBT_PARAMS = dict(maxIter=500, stepSize=0.05, maxDepth=5, minInstancesPerNode=10, subsamplingRate=0.8,
                  featureSubsetStrategy="0.8", seed=42, maxBins=64)


class DemandForecaster:
    """Boosted regression trees on the 17 demand features.

    A feature may be missing (the 168-row lags early in a series, hours without a weather
    reading): missing values have a bin of their own, so a split can tell them from all others.
    The fitted trees are kept as rows of a table. Predictions are clipped at 0.
    """

    def __init__(self, features: Sequence[str] = tuple(FEATURES), target: str = "demand", **params):
        self.features = list(features)
        self.target = target
        self.params = {**GBT_PARAMS, **params}
        self.trees: list[dict] | None = None

    def _fitted(self) -> list[dict]:
        if self.trees is None:
            raise RuntimeError("the forecaster is not fitted")
        return self.trees

    def fit(self, df: DataFrame) -> "DemandForecaster":
        self.trees = fit_trees(df, self.features, self.target, self.params)
        return self

    def forecast(self) -> Column:
        """The clipped prediction from the feature columns."""
        return F.greatest(tree_values(self._fitted(), [F.col(c) for c in self.features]), F.lit(0.0))

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``yhat`` = the clipped prediction."""
        return df.withColumn("yhat", self.forecast())

    def feature_importance(self, spark) -> DataFrame:
        """``(feature, importance)`` sorted descending; normalized gain, 0 for unused features."""
        gains = np.zeros(len(self.features))
        for tree in self._fitted():
            np.add.at(gains, tree["feature"], tree["gain"])
        shares = (gains / (gains.sum() or 1.0)).tolist()
        return spark.createDataFrame(list(zip(self.features, shares)), "feature string, importance double").orderBy(
            F.col("importance").desc(), "feature")

    def save(self, path: str) -> None:
        trees = SparkSession.active().createDataFrame(self._fitted(), TREES)
        trees.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str, features: Sequence[str] = tuple(FEATURES), target: str = "demand") -> "DemandForecaster":
        f = cls(features, target)
        f.trees = [row.asDict() for row in SparkSession.active().read.parquet(path).orderBy("tree").collect()]
        return f


# Stored feature rows per partition.
ROWS_PER_TRAINING_TASK = 50_000


def training_rows(features: DataFrame, keys: Sequence[str] = ("zone_id",)) -> DataFrame:
    """``features`` stored in an order that the data alone decide.

    The approximate quantiles that bound the boosting's bins depend on which rows share a task,
    and in what order. Rows are spread by key and hour over a number of tasks that follows from
    their count, so the same rows give the same model whatever plan produced them.
    """
    features = stored_once(features)
    tasks = features.count() // ROWS_PER_TRAINING_TASK + 1
    return stored_once(features.repartition(tasks, *keys, "hour").sortWithinPartitions(*keys, "hour"))


def forecast_ahead(model: DemandForecaster | FoldForecasters, history: DataFrame, keys: Sequence[str], horizon: int = 24,
                   target: str = "demand") -> DataFrame:
    """The next ``horizon`` hours of every series, each from the history and the forecasts before it.

    Lags and rolling means that reach past the end of the history take the model's own
    forecasts. Only the last week of each series is needed, so a step works on few rows.
    Returns ``(keys..., hour, yhat)``; series too short for lag 24 give no rows.
    """
    keys = list(keys)
    latest = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
    known = stored_once(history.select(*keys, "hour", F.col(target).cast("double").alias(target), F.lit(0).alias("step"))
                        .withColumn("__r", F.row_number().over(latest)).where(F.col("__r") <= 168).drop("__r").repartition(*keys))
    for step in range(1, horizon + 1):
        following = known.groupBy(*keys).agg((F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour")).withColumn(
            target, F.lit(None).cast("double"))
        rows = build_features(known.drop("step").unionByName(following), keys, target).where(F.col(target).isNull())
        ahead = model.predict(rows).select(*keys, "hour", F.col("yhat").alias(target), F.lit(step).alias("step"))
        # Dealt anew, as a union keeps the partitions of both sides and their number would grow with every step.
        known = stored_once(known.unionByName(ahead).repartition(*keys))
    return known.where(F.col("step") > 0).select(*keys, "hour", F.col(target).alias("yhat"))


class FoldForecasters:
    """A fitted model per fold; each row is forecast by its own fold's model."""

    def __init__(self, models: dict[int, DemandForecaster]):
        self.models = models

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("yhat", F.coalesce(*[F.when(F.col("fold") == k, m.forecast()) for k, m in self.models.items()]))


def boosted_forecaster(target: str = "demand", **params) -> Forecaster:
    """Boosted trees as a backtest model: a fit of its own for every fold, on that fold's training rows alone.

    The fits of the folds run side by side; then all folds are forecast together, hour by hour.
    """
    def forecast(train: DataFrame, keys: list, horizon: int) -> DataFrame:
        features = training_rows(build_features(train, keys, target), keys)
        folds = sorted(r["fold"] for r in features.select("fold").distinct().collect())
        if not folds:
            return train.select(*keys, "hour", F.lit(None).cast("double").alias("yhat")).limit(0)
        with ThreadPoolExecutor(len(folds)) as pool:
            fits = pool.map(lambda k: DemandForecaster(target=target, **params).fit(features.where(F.col("fold") == k)), folds)
            models = FoldForecasters(dict(zip(folds, fits)))
        return forecast_ahead(models, train.where(F.col("fold").isin(folds)), keys, horizon, target)

    return forecast


# --------------------------------------------------------------------------- additive model

YEAR_H, WEEK_H, DAY_H = 365.25 * 24, 7 * 24, 24


def _fourier(hours: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        ang = 2 * np.pi * k * hours / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols) if cols else np.empty((hours.size, 0))


def additive_design(hours: np.ndarray, t0: float, span: float, changepoints: np.ndarray,
                    yearly: int, weekly: int, daily: int):
    """Columns: intercept, trend, trend hinges at the changepoints, then Fourier terms.

    Also returns, per column, whether it is a changepoint hinge (for its penalty).
    """
    t = (hours - t0) / span
    hinges = np.maximum(0.0, t[:, None] - changepoints[None, :]) if changepoints.size else np.empty((t.size, 0))
    season = [_fourier(hours, YEAR_H, yearly), _fourier(hours, WEEK_H, weekly), _fourier(hours, DAY_H, daily)]
    x = np.column_stack([np.ones_like(t), t, hinges, *season])
    kinds = np.array([0, 0] + [1] * hinges.shape[1] + [2] * sum(s.shape[1] for s in season))
    return x, kinds


ADDITIVE_MODEL = ("last_hour double, start double, span double, scale double, yearly int, weekly int, daily int, "
                  "changepoints array<double>, coefficients array<double>, lower double, upper double, drift double")


def additive_model(hours: np.ndarray, y: np.ndarray, n_changepoints: int = 25, changepoint_range: float = 0.8,
                   changepoint_prior_scale: float = 0.05, seasonality_prior_scale: float = 10.0, yearly: int = 10,
                   weekly: int = 3, daily: int = 12, interval_width: float = 0.8) -> dict:
    """Penalized least-squares fit of trend plus seasonality, as the values of ``ADDITIVE_MODEL``.

    ``hours`` are hours since the epoch. Changepoints sit evenly in the first
    ``changepoint_range`` of the history; a ridge penalty of ``1 / scale²`` on the scaled
    target stands in for the priors. ``lower`` and ``upper`` are residual quantiles, widened by
    what the fit took up of the noise. ``drift`` is the variance of the trend one hour ahead: the
    trend is taken to bend in future as often, and on average as much, as it did in the history.
    """
    n = y.size
    t0, span = hours[0], max(hours[-1] - hours[0], 1.0)
    scale = max(float(np.max(np.abs(y))), 1.0)
    ys = y / scale
    cut = int(np.floor(changepoint_range * n))
    k = min(n_changepoints, max(cut - 1, 0))
    cps = ((hours[np.linspace(0, cut - 1, k + 1).round().astype(int)[1:]] - t0) / span) if k > 0 else np.array([])
    x, kinds = additive_design(hours, t0, span, cps, yearly, weekly, daily)
    penalty = np.where(kinds == 1, 1.0 / changepoint_prior_scale ** 2,
                       np.where(kinds == 2, 1.0 / seasonality_prior_scale ** 2, 0.0))
    gram = x.T @ x / n
    a = gram + np.diag(penalty / n) + 1e-10 * np.eye(gram.shape[0])
    beta = np.linalg.solve(a, x.T @ ys / n)
    used = min(float(np.trace(np.linalg.solve(a, gram))), 0.9 * n)
    resid = (ys - x @ beta) * scale * np.sqrt(n / (n - used))
    tail = (1 - interval_width) / 2
    bend = np.abs(beta[kinds == 1]).mean() * scale / span if k else 0.0
    lower, upper = np.quantile(resid, [tail, 1 - tail])
    return {"last_hour": hours[-1], "start": t0, "span": span, "scale": scale, "yearly": yearly, "weekly": weekly,
            "daily": daily, "changepoints": cps.tolist(), "coefficients": beta.tolist(), "lower": lower, "upper": upper,
            "drift": k / (changepoint_range * span) * 2 * bend ** 2 / 3}


def additive_values(model: dict, horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hours after a model's history with their forecast and its lower and upper bound.

    Bends of the trend add up: their variance grows with the third power of the time ahead.
    It widens the band of the residuals as a further independent error.
    """
    ahead = np.arange(1, horizon + 1, dtype=float)
    future = model["last_hour"] + ahead
    x, _ = additive_design(future, model["start"], model["span"], np.asarray(model["changepoints"], float),
                           model["yearly"], model["weekly"], model["daily"])
    fit = x @ np.asarray(model["coefficients"], float) * model["scale"]
    # 1.2816 deviations hold 80% of a normal error.
    noise = max((model["upper"] - model["lower"]) / 2 / 1.2816, 1e-12)
    wider = np.sqrt(1 + model["drift"] * ahead ** 3 / noise ** 2)
    return future, fit, fit + model["lower"] * wider, fit + model["upper"] * wider


def fit_additive(hours: np.ndarray, y: np.ndarray, horizon: int = 24, **settings):
    """Fit one series and forecast the next ``horizon`` hours: hours, values, lower and upper bounds."""
    return additive_values(additive_model(hours, y, **settings), horizon)


def _hours_since_epoch(times: pd.Series) -> np.ndarray:
    ts = pd.to_datetime(times)
    if ts.dt.tz is not None:
        ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
    return (ts - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy() / 3600.0


def fit_additive_models(series: DataFrame, keys: Sequence[str] = ("zone_id",), target: str = "demand",
                        yearly: bool = True, weekly: bool = True, daily: bool = True,
                        changepoint_prior_scale: float = 0.05, interval_width: float = 0.8) -> DataFrame:
    """One row of parameters per series: a table that can be stored, and forecast from without the series.

    Each series is fitted in a Python worker (``applyInPandas``); a series is one row per hour, which
    bounds a group's memory.
    """
    keys = list(keys)
    schema = T.StructType([*[series.schema[k] for k in keys], *T._parse_datatype_string(ADDITIVE_MODEL)])
    settings = dict(yearly=10 if yearly else 0, weekly=3 if weekly else 0, daily=12 if daily else 0,
                    changepoint_prior_scale=changepoint_prior_scale, interval_width=interval_width)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        model = additive_model(_hours_since_epoch(pdf["hour"]), pdf[target].to_numpy(dtype=float), **settings)
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, **model}])[schema.names]

    rows = spread_series(series.select(*keys, "hour", F.col(target).cast("double").alias(target)), keys)
    return rows.groupBy(*keys).applyInPandas(fit, schema)


def forecast_from_models(models: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24) -> DataFrame:
    """The next ``horizon`` hours of every fitted series: ``ds, yhat`` (clipped at 0), ``yhat_lower``, ``yhat_upper``."""
    keys = list(keys)
    schema = T.StructType([*[models.schema[k] for k in keys], *T._parse_datatype_string(
        "ds timestamp, yhat double, yhat_lower double, yhat_upper double")])

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model in batch.to_dict("records"):
                hours, values, lower, upper = additive_values(model, horizon)
                yield pd.DataFrame({**{k: [model[k]] * horizon for k in keys},
                                    "ds": pd.Timestamp("1970-01-01") + pd.to_timedelta(hours, unit="h"),
                                    "yhat": np.maximum(values, 0.0), "yhat_lower": lower, "yhat_upper": upper})

    return models.mapInPandas(forecast, schema)


def forecast_additive(series: DataFrame, keys: Sequence[str] = ("zone_id",), horizon: int = 24,
                      target: str = "demand", **settings) -> DataFrame:
    """Fit every series and forecast its next ``horizon`` hours; ``settings`` are those of ``fit_additive_models``."""
    return forecast_from_models(fit_additive_models(series, keys, target, **settings), keys, horizon)
