"""Hourly zone demand forecasting jobs over a folder of tables.

The series is every non-null zone's demand for every UTC hour between the
first and last request hour of all trips, zero-filled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.operators import forecast as FC
from tripmetrics.operators import models as M
from tripmetrics.operators.context import series_with_context
from tripmetrics.session import configure, job_folder
from tripmetrics.sources.tables import Tables

HORIZON = 24


def zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled zone-hour demand series, kept in memory for the several forecasters that read it."""
    trips = Tables(configure(spark), data_dir).trips
    return FC.zone_hour_series(trips, "zone_id").cache()


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every zone-hour: calendar fields, lags and rolling statistics."""
    return FC.build_features(zone_series(spark, data_dir), ["zone_id"])


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive 24-hour forecast per zone (the value one week earlier)."""
    return FC.forecast_naive(zone_series(spark, data_dir), ["zone_id"], HORIZON, 168)


def forecast_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat 24-hour forecast per zone equal to the mean of its last 168 hours."""
    return FC.forecast_rolling(zone_series(spark, data_dir), ["zone_id"], HORIZON, 168)


def forecast_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters 24-hour forecast per zone with additive trend and daily season."""
    return FC.forecast_ets(zone_series(spark, data_dir), ["zone_id"], HORIZON, 24, "add", "add")


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive, rolling-mean and Holt-Winters forecasts together."""
    return FC.forecast_baselines(zone_series(spark, data_dir), ["zone_id"], HORIZON)


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend-plus-seasonality 24-hour forecast per zone with an 80% band."""
    return M.forecast_additive(zone_series(spark, data_dir), ["zone_id"], HORIZON)


def additive_forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's last 24 hours beside the band that its stored additive model forecasts for them.

    The models are fitted on the hours before, saved, read again and only then asked. The
    errors per zone are stored beside them.
    """
    folder = job_folder(configure(spark), "additive")
    history, holdout = FC.split_holdout(zone_series(spark, data_dir), ["zone_id"], HORIZON)
    M.fit_additive_models(history, ["zone_id"]).write.parquet(f"{folder}/models")
    forecast = M.forecast_from_models(spark.read.parquet(f"{folder}/models"), ["zone_id"], HORIZON)
    FC.forecast_vs_actual(holdout, forecast.withColumnRenamed("ds", "hour"), ["zone_id"]).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").where(F.col("predicted").isNotNull())
    FC.forecast_metrics(pairs, "actual", "predicted", ["zone_id"]).write.parquet(f"{folder}/metrics")
    return pairs.select("zone_id", "hour", "actual", F.col("predicted").alias("yhat"), "yhat_lower", "yhat_upper", "in_band")


def compare_ets_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of additive and multiplicative Holt-Winters forms on each city's last seven days."""
    zones = Tables(configure(spark), data_dir).zones.select("zone_id", "city")
    daily = (zone_series(spark, data_dir).join(zones, "zone_id")
             .groupBy("city", F.date_trunc("day", "hour").alias("hour")).agg(F.sum("demand").alias("demand")))
    return FC.compare_ets_forms(daily, ["city"], horizon=7, seasonal_periods=7, hours_per_step=24)


def _holdout_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    history, holdout = FC.split_holdout(zone_series(spark, data_dir), ["zone_id"], HORIZON)
    predicted = FC.forecast_naive(history, ["zone_id"], HORIZON, 168)
    return FC.forecast_vs_actual(holdout, predicted, ["zone_id"])


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out pairs per zone and hour; the per-zone error metrics of the pairs are stored beside them."""
    folder = job_folder(configure(spark), "forecast-vs-actual")
    pairs = _holdout_naive(spark, data_dir).select("zone_id", "hour", "actual", "predicted", "abs_error")
    pairs.write.mode("overwrite").parquet(f"{folder}/pairs")
    stored = spark.read.parquet(f"{folder}/pairs")
    FC.forecast_metrics(stored, "actual", "predicted", ["zone_id"]).write.mode("overwrite").parquet(
        f"{folder}/metrics")
    return stored


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and MAPE per zone of the seasonal-naive forecast."""
    return FC.forecast_metrics(_holdout_naive(spark, data_dir), "actual", "predicted", ["zone_id"])


def time_series_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window backtest of the naive and rolling-mean forecasters per zone."""
    return FC.backtest(zone_series(spark, data_dir), ["zone_id"], ("naive", "rolling_avg"), 5, HORIZON)


def summarize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of backtest errors per zone and forecaster."""
    return FC.summarize_metrics(time_series_cv(spark, data_dir), ["zone_id", "model"])


# --------------------------------------------------------------------------- boosted trees

# Fitted models of this process by the digest of their training rows: reports built on one
# model (scores, importance, reload check) fit it once, and changed tables get a new one.
_FITTED: dict[tuple, M.DemandForecaster] = {}


def fitted_forecaster(features: DataFrame) -> tuple[M.DemandForecaster, DataFrame]:
    """Fit the boosted-tree model on all but each zone's last hours; returns it with those feature rows."""
    history, holdout = FC.split_holdout(features, ["zone_id"], HORIZON)
    history = M.training_rows(history)
    row = F.xxhash64(*history.columns)
    digest = history.agg(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    key = (id(history.sparkSession.sparkContext), *digest)
    if key not in _FITTED:
        _FITTED[key] = M.DemandForecaster().fit(history)
    return _FITTED[key], holdout.cache()


def _plain_forecaster(spark: SparkSession, data_dir: str) -> tuple[M.DemandForecaster, DataFrame]:
    return fitted_forecaster(demand_features(spark, data_dir))


def _keep(spark: SparkSession, model: M.DemandForecaster, job: str) -> None:
    """Store a fitted model and its feature importance in a new folder of the job."""
    folder = job_folder(spark, job)
    model.save(f"{folder}/model")
    model.feature_importance(spark).write.mode("overwrite").parquet(f"{folder}/feature_importance")


def forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each zone's last 24 hours; the fitted model and its feature importance are stored."""
    model, holdout = _plain_forecaster(spark, data_dir)
    _keep(spark, model, "gbt")
    return model.predict(holdout).select("zone_id", "hour", "demand", "yhat")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each demand feature in the fitted boosted-tree model."""
    model, _ = _plain_forecaster(spark, data_dir)
    return model.feature_importance(spark)


def save_and_reload_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, reload it in a new session and score the hold-out hours with both.

    The reloaded model scores features rebuilt by the new session from the
    tables; its scores come back through a stored table in the job folder.
    """
    model, holdout = _plain_forecaster(spark, data_dir)
    folder = job_folder(spark, "gbt-model")
    model.save(f"{folder}/model")
    fresh = configure(spark.newSession())
    reloaded = M.DemandForecaster.load(f"{folder}/model")
    feats = FC.build_features(zone_series(fresh, data_dir), ["zone_id"])
    _, fresh_holdout = FC.split_holdout(feats, ["zone_id"], HORIZON)
    (reloaded.predict(fresh_holdout).select("zone_id", "hour", F.col("yhat").alias("yhat_after"))
     .write.mode("overwrite").parquet(f"{folder}/scores_after"))
    before = model.predict(holdout).select("zone_id", "hour", F.col("yhat").alias("yhat_before"))
    after = spark.read.parquet(f"{folder}/scores_after")
    return before.join(after, ["zone_id", "hour"])


def enriched_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of every zone-hour with its weather, venue events, surge and holidays."""
    tb = Tables(configure(spark), data_dir)
    series = series_with_context(tb.trips, tb.zones, tb.weather, tb.venue_events, tb.holidays)
    return FC.build_features(series, ["zone_id"])


def forecast_gbt_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each zone's last 24 hours by the boosted trees with and without the context regressors."""
    with ThreadPoolExecutor(2) as pool:  # both fits side by side
        fits = [pool.submit(lambda f=features: fitted_forecaster(f(spark, data_dir)))
                for features in (enriched_demand_features, demand_features)]
    (model, holdout), (plain, plain_holdout) = [fit.result() for fit in fits]
    _keep(spark, model, "gbt-context")
    without = plain.predict(plain_holdout).select("zone_id", "hour", F.col("yhat").alias("yhat_plain"))
    return (model.predict(holdout).select("zone_id", "hour", "demand", "yhat").join(without, ["zone_id", "hour"])
            .select("zone_id", "hour", "demand", "yhat", "yhat_plain"))


def forecast_gbt_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees and the baselines over the same five expanding folds, in one error table."""
    return FC.backtest(zone_series(spark, data_dir), ["zone_id"], ("naive", "rolling_avg", "ets", "gbt"), 5, HORIZON,
                       forecasters={"gbt": M.boosted_forecaster()})


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables.

ZONE_SERIES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, zone_id, date_trunc('hour', timezone('UTC', request_time)) AS hour FROM trips),
b AS (SELECT min(date_trunc('hour', timezone('UTC', request_time))) AS lo,
             max(date_trunc('hour', timezone('UTC', request_time))) AS hi FROM trips),
z AS (SELECT DISTINCT zone_id FROM t WHERE zone_id IS NOT NULL),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
c AS (SELECT zone_id, hour, count(*) AS n FROM t WHERE zone_id IS NOT NULL GROUP BY ALL),
s AS (SELECT z.zone_id, h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS demand
      FROM z CROSS JOIN h LEFT JOIN c ON c.zone_id = z.zone_id AND c.hour = h.hour)
"""

DEMAND_FEATURES_SQL = ZONE_SERIES_SQL + """,
f AS (
  SELECT zone_id, hour, demand,
         CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(isodow(hour) - 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN isodow(hour) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CAST(month(hour) AS INTEGER) AS month, CAST(weekofyear(hour) AS INTEGER) AS week,
         lag(demand, 1) OVER w AS demand_lag1, lag(demand, 24) OVER w AS demand_lag24,
         lag(demand, 168) OVER w AS demand_lag168,
         CASE WHEN count(demand) OVER w24 = 24 THEN avg(demand) OVER w24 END AS demand_roll_mean_24,
         CASE WHEN count(demand) OVER w24 = 24 THEN stddev_samp(demand) OVER w24 END AS demand_roll_std_24,
         CASE WHEN count(demand) OVER w168 = 168 THEN avg(demand) OVER w168 END AS demand_roll_mean_168,
         0.0 AS temp_c, 0.0 AS precip_mm, 0.0 AS wind_kmh, 0 AS is_event_hour, 0.0 AS avg_surge, 0 AS is_holiday
  FROM s
  WINDOW w AS (PARTITION BY zone_id ORDER BY hour),
         w24 AS (PARTITION BY zone_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
         w168 AS (PARTITION BY zone_id ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING))
SELECT * FROM f WHERE demand_lag1 IS NOT NULL AND demand_lag24 IS NOT NULL
"""

ENRICHED_DEMAND_FEATURES_SQL = f"""
WITH plain AS ({DEMAND_FEATURES_SQL}),
w AS (SELECT city, date_trunc('hour', timezone('UTC', time)) AS hour, avg(temp_c) AS temp_c, avg(precip_mm) AS precip_mm,
             avg(wind_kmh) AS wind_kmh FROM weather GROUP BY ALL),
g AS (SELECT zone_id, date_trunc('hour', timezone('UTC', request_time)) AS hour, avg(surge_multiplier) AS avg_surge
      FROM (SELECT DISTINCT trip_id, zone_id, request_time, surge_multiplier FROM trips) GROUP BY ALL)
SELECT p.* EXCLUDE (temp_c, precip_mm, wind_kmh, is_event_hour, avg_surge, is_holiday), w.temp_c, w.precip_mm, w.wind_kmh,
       CAST(EXISTS (SELECT 1 FROM venue_events e WHERE e.zone_id = p.zone_id AND timezone('UTC', e.start_time) < p.hour + INTERVAL 1 HOUR
                    AND timezone('UTC', e.end_time) > p.hour) AS INTEGER) AS is_event_hour,
       coalesce(g.avg_surge, 1.0) AS avg_surge,
       CAST(EXISTS (SELECT 1 FROM holidays h WHERE h.country = 'IN' AND h.date = CAST(p.hour AS DATE)) AS INTEGER) AS is_holiday
FROM plain p LEFT JOIN zones z ON z.zone_id = p.zone_id LEFT JOIN w ON w.city = z.city AND w.hour = p.hour
LEFT JOIN g ON g.zone_id = p.zone_id AND g.hour = p.hour
"""

_RANKED = """,
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour DESC) AS rn,
             count(*) OVER (PARTITION BY zone_id) AS n, max(hour) OVER (PARTITION BY zone_id) AS last_hour FROM s),
steps AS (SELECT DISTINCT zone_id, n, last_hour, st.step FROM r, range(1, 25) st(step))
"""

FORECAST_NAIVE_SQL = ZONE_SERIES_SQL + _RANKED + """
SELECT st.zone_id, 'naive' AS model, CAST(st.step AS INTEGER) AS step, st.last_hour + st.step * INTERVAL 1 HOUR AS hour,
       CAST(v.demand AS DOUBLE) AS yhat
FROM steps st JOIN r v ON v.zone_id = st.zone_id
 AND v.rn = CASE WHEN st.n < 168 - ((st.step - 1) % 168) THEN 1 ELSE 168 - ((st.step - 1) % 168) END
"""

FORECAST_ROLLING_SQL = ZONE_SERIES_SQL + _RANKED + """
SELECT st.zone_id, 'rolling_avg' AS model, CAST(st.step AS INTEGER) AS step,
       st.last_hour + st.step * INTERVAL 1 HOUR AS hour, a.yhat
FROM steps st JOIN (SELECT zone_id, avg(demand) AS yhat FROM r WHERE rn <= 168 GROUP BY zone_id) a
  ON a.zone_id = st.zone_id
"""

_HOLDOUT = ZONE_SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour) - 1 AS i,
             count(*) OVER (PARTITION BY zone_id) AS n FROM s),
p AS (SELECT t.zone_id, t.hour, t.demand AS actual, CAST(v.demand AS DOUBLE) AS predicted
      FROM r t LEFT JOIN r v ON v.zone_id = t.zone_id
       AND v.i = CASE WHEN t.n - 24 >= 169 - (t.i - (t.n - 24) + 1) THEN t.i - 168 ELSE t.n - 25 END
      WHERE t.i >= t.n - 24)
"""

FORECAST_VS_ACTUAL_SQL = _HOLDOUT + """
SELECT zone_id, hour, actual, predicted, abs(actual - predicted) AS abs_error FROM p
"""

FORECAST_METRICS_SQL = _HOLDOUT + """
SELECT zone_id, count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       100.0 * avg(abs(actual - predicted) / (abs(actual) + 1e-8)) AS mape
FROM p GROUP BY zone_id
"""

TIME_SERIES_CV_SQL = ZONE_SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY hour) - 1 AS i,
             count(*) OVER (PARTITION BY zone_id) AS n FROM s),
f AS (SELECT r.*, CAST(fold AS INTEGER) AS fold, n // 6 + (fold - 1) * 24 AS n_train FROM r, range(1, 6) x(fold)),
test AS (SELECT *, i - n_train + 1 AS step FROM f WHERE i >= n_train AND i < n_train + 24),
naive AS (SELECT t.zone_id, t.fold, t.n_train, t.demand AS actual, CAST(v.demand AS DOUBLE) AS predicted
          FROM test t LEFT JOIN r v ON v.zone_id = t.zone_id
           AND v.i = CASE WHEN t.n_train >= 169 - t.step THEN t.n_train - 169 + t.step ELSE t.n_train - 1 END),
roll AS (SELECT t.zone_id, t.fold, t.n_train, t.demand AS actual, a.m AS predicted
         FROM test t LEFT JOIN (SELECT f.zone_id, f.fold, avg(f.demand) AS m FROM f
                                WHERE f.i < f.n_train AND f.i >= f.n_train - 168 GROUP BY ALL) a
           ON a.zone_id = t.zone_id AND a.fold = t.fold),
pairs AS (SELECT 'naive' AS model, * FROM naive UNION ALL SELECT 'rolling_avg', * FROM roll)
SELECT zone_id, model, fold, CAST(any_value(n_train) AS BIGINT) AS n_train, count(*) AS n_test,
       avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       100.0 * avg(abs(actual - predicted) / (abs(actual) + 1e-8)) AS mape
FROM pairs GROUP BY zone_id, model, fold
"""

SUMMARIZE_METRICS_SQL = f"""
SELECT zone_id, model, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std, avg(rmse) AS rmse_mean,
       stddev_samp(rmse) AS rmse_std, avg(mape) AS mape_mean, stddev_samp(mape) AS mape_std
FROM ({TIME_SERIES_CV_SQL}) cv GROUP BY zone_id, model
"""
