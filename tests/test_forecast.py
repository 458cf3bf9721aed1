"""Forecast series, features, baselines and backtests; models on planted signals."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripmetrics.operators import forecast as FC
from tripmetrics.operators import models as M
from tripmetrics.plans import forecast_jobs as J

CASES = [
    ("demand_features", J.demand_features, J.DEMAND_FEATURES_SQL, False),
    ("enriched_demand_features", J.enriched_demand_features, J.ENRICHED_DEMAND_FEATURES_SQL, False),
    ("forecast_naive", J.forecast_naive, J.FORECAST_NAIVE_SQL, False),
    ("forecast_rolling", J.forecast_rolling, J.FORECAST_ROLLING_SQL, False),
    ("forecast_vs_actual", J.forecast_vs_actual, J.FORECAST_VS_ACTUAL_SQL, False),
    ("forecast_metrics", J.forecast_metrics, J.FORECAST_METRICS_SQL, False),
    ("time_series_cv", J.time_series_cv, J.TIME_SERIES_CV_SQL, False),
    ("summarize_metrics", J.summarize_metrics, J.SUMMARIZE_METRICS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, job, sql, ordered):
    assert assert_same(job(spark, data_dir), duck, sql, ordered=ordered, digits=8) > 0


def planted(spark, hours=24 * 21, zones=("A", "B"), noise=0.0, seed=0):
    """A made-up series: level + linear trend + a 24-hour pattern per zone."""
    rng = np.random.default_rng(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for z_i, z in enumerate(zones):
        pattern = 5 * np.sin(2 * np.pi * np.arange(24) / 24) + 2 * np.cos(4 * np.pi * np.arange(24) / 24)
        for i in range(hours):
            y = 50 + 10 * z_i + 0.05 * i + pattern[i % 24] + noise * rng.standard_normal()
            rows.append((z, start + dt.timedelta(hours=i), float(y)))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["zone_id", "hour", "demand"]))


def truth(hours, z_i, steps=24):
    pattern = 5 * np.sin(2 * np.pi * np.arange(24) / 24) + 2 * np.cos(4 * np.pi * np.arange(24) / 24)
    i = np.arange(hours, hours + steps)
    return 50 + 10 * z_i + 0.05 * i + pattern[i % 24]


def test_ets_reproduces_noise_free_trend_and_season(spark):
    fc = FC.forecast_ets(planted(spark)).orderBy("zone_id", "step").toPandas()
    for z_i, z in enumerate(["A", "B"]):
        got = fc[fc.zone_id == z].yhat.to_numpy()
        want = truth(24 * 21, z_i)
        assert got.size == 24
        assert np.all(np.abs(got - want) <= 0.01 * np.abs(want))


def test_no_small_change_of_the_smoothing_weights_lowers_the_error():
    rng = np.random.default_rng(3)
    hours = np.arange(24 * 20)
    y = 5 + 2 * np.sin(hours * 2 * np.pi / 24) + rng.normal(0, 0.1, hours.size).cumsum() + rng.normal(0, 0.5, hours.size)
    weights = np.array(FC.holt_winters_weights(y, 24))
    moves = np.stack(np.meshgrid(*[[0, -0.004, 0.004]] * 3), -1).reshape(-1, 3)
    errors, *_ = FC._holt_winters_sse(y, 24, *np.clip(weights + moves, 0, 1).T, "add", "add")
    assert errors[0] <= errors.min() * (1 + 1e-6)


def test_ets_skips_short_series(spark):
    short = planted(spark, hours=40)
    assert FC.forecast_ets(short).count() == 0
    both = FC.forecast_baselines(short)
    assert set(r.model for r in both.select("model").distinct().collect()) == {"naive", "rolling_avg"}


def test_additive_recovers_daily_pattern(spark):
    fc = M.forecast_additive(planted(spark, hours=24 * 28)).orderBy("zone_id", "ds").toPandas()
    for z_i, z in enumerate(["A", "B"]):
        g = fc[fc.zone_id == z]
        got, want = g.yhat.to_numpy(), truth(24 * 28, z_i)
        amplitude = 7.0
        assert np.max(np.abs((got - got.mean()) - (want - want.mean()))) <= 0.1 * amplitude
        assert (g.yhat_lower <= g.yhat_upper).all() and (g.yhat >= 0).all()


def test_features_never_look_ahead(spark):
    s = planted(spark, hours=24 * 10, zones=("A",))
    changed = s.withColumn("demand", F.when(F.col("hour") >= dt.datetime(2024, 1, 8), 999.0)
                           .otherwise(F.col("demand")))
    cutoff = dt.datetime(2024, 1, 8)
    a = FC.build_features(s).where(F.col("hour") < cutoff).drop("demand")
    b = FC.build_features(changed).where(F.col("hour") < cutoff).drop("demand")
    assert a.exceptAll(b).count() == 0 and a.count() == 24 * 7 - 24


def test_small_boosted_model_learns_and_reloads(spark, scratch_dir):
    feats = FC.build_features(planted(spark, hours=24 * 14, noise=0.5))
    history, holdout = FC.split_holdout(feats)
    model = M.DemandForecaster(maxIter=15).fit(history)
    before = model.predict(holdout).select("zone_id", "hour", "demand", F.col("yhat").alias("a"))
    model.save(f"{scratch_dir}/m")
    again = M.DemandForecaster.load(f"{scratch_dir}/m").predict(holdout).select("zone_id", "hour",
                                                                                  F.col("yhat").alias("b"))
    joined = before.join(again, ["zone_id", "hour"]).toPandas()
    assert len(joined) == 48 and (joined.a == joined.b).all() and (joined.a >= 0).all()
    imp = model.feature_importance(spark).toPandas()
    assert len(imp) == 17 and (imp.importance >= 0).all()
    assert imp.set_index("feature").loc["temp_c", "importance"] == 0.0


def test_unfitted_importance_is_an_error(spark):
    with pytest.raises(RuntimeError):
        M.DemandForecaster().feature_importance(spark)


def test_backtest_accepts_a_custom_forecaster(spark):
    series = planted(spark, hours=24 * 12)

    def flat_last(train, keys, horizon):
        """Repeat each fold's last training value."""
        from pyspark.sql import Window

        w = Window.partitionBy(*keys).orderBy(F.col("hour").desc())
        last = train.withColumn("__r", F.row_number().over(w)).where("__r = 1")
        return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
                           "hour", F.col("demand").alias("yhat")).select(
            *keys, (F.col("hour") + F.make_dt_interval(hours=F.col("step"))).alias("hour"), "yhat")

    out = FC.backtest(series, models=("naive", "flat"), forecasters={"flat": flat_last}).toPandas()
    assert set(out.model) == {"naive", "flat"} and len(out) == 2 * 2 * 5
    assert (out.n_test == 24).all()


def test_time_series_cv_with_callbacks(spark):
    series = planted(spark, hours=24 * 12)

    def train(rows):
        """A per-fold mean model."""
        return rows.groupBy("zone_id", "fold").agg(F.avg("demand").alias("yhat"))

    def predict(model, future):
        return future.join(model, ["zone_id", "fold"])

    out = FC.time_series_cv(series, "demand", "hour", train, predict).toPandas()
    assert set(out.model) == {"naive", "rolling_avg", "custom"}
    assert (out[out.model == "custom"].n_test == 24).all() and len(out[out.model == "custom"]) == 10


def test_callbacks_never_see_test_hours(spark):
    """A model that memorises its rows knows none of the hours it is asked for."""
    series = planted(spark, hours=24 * 12)

    def memorise(rows):
        return rows.select("zone_id", "hour", F.col("demand").alias("seen"))

    def recall(model, future):
        return future.join(model, ["zone_id", "hour"], "left").withColumn("yhat", F.coalesce("seen", F.lit(-1000.0)))

    out = FC.time_series_cv(series, "demand", "hour", memorise, recall).toPandas()
    assert (out[out.model == "custom"].mae > 900).all()


def test_additive_model_draws_two_peaks_and_steps():
    import numpy as np

    from tripmetrics.operators.models import fit_additive

    hours = np.arange(24 * 60, dtype=float)
    day = hours % 24
    for pattern in (10 + 8 * (np.exp(-((day - 8) / 1.5) ** 2) + np.exp(-((day - 18) / 1.5) ** 2)), 2 + 8.0 * (day >= 12)):
        _, fit, _, _ = fit_additive(hours, pattern, 24, yearly=0)
        assert np.abs(fit - pattern[:24]).max() < 0.8


def test_boosted_trees_fit_a_short_history(spark):
    from tripmetrics.operators.models import DemandForecaster

    features = FC.build_features(planted(spark, hours=100), ["zone_id"])
    scored = DemandForecaster(maxIter=2).fit(features).predict(features)
    assert scored.where("yhat is null").count() == 0


def mean_error(scored, column):
    return scored.agg(F.avg(F.abs(F.col("demand") - F.col(column)))).first()[0]


def test_boosted_trees_beat_the_rolling_mean(spark):
    features = FC.build_features(planted(spark, hours=24 * 28, noise=1.0))
    history, holdout = FC.split_holdout(features)
    scored = M.DemandForecaster(maxIter=40, stepSize=0.2).fit(M.training_rows(history)).predict(holdout)
    assert mean_error(scored, "yhat") < mean_error(scored, "demand_roll_mean_168")


def test_boosted_trees_tell_missing_values_from_average_ones(spark):
    """Demand is high exactly where the reading is missing, and low at every value around its mean."""
    rows = spark.range(3000).select(
        F.col("id").alias("hour"), F.when(F.col("id") % 5 > 0, F.col("id") % 7).cast("double").alias("reading"),
        F.when(F.col("id") % 5 > 0, 10.0).otherwise(90.0).alias("demand"))
    model = M.DemandForecaster(["reading"], maxIter=20, stepSize=0.5).fit(rows)
    assert mean_error(model.predict(rows), "yhat") < 1
    assert [tuple(r) for r in model.feature_importance(spark).collect()] == [("reading", 1.0)]


def test_trees_do_not_depend_on_how_rows_are_spread(spark, monkeypatch):
    """Boosting inside one task and level by level over many blocks grows the same trees, at no job per tree in one task."""
    from tripmetrics.operators import boosting

    rows = M.training_rows(FC.build_features(planted(spark, hours=24 * 12, noise=1.0)))
    spark.sparkContext.setJobGroup("one task", "")
    one = M.DemandForecaster(maxIter=12).fit(rows).trees
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one task")) < 12
    spark.sparkContext.setJobGroup("blocks", "")
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 5)
    assert M.DemandForecaster(maxIter=12).fit(rows).trees == one and len(one) == 12


@pytest.mark.parametrize("plain_files", [True, False])
def test_trees_over_many_blocks_send_no_rows_at_each_level(spark, monkeypatch, plain_files):
    """Blocks in files are read by the tasks themselves; without plain files they are kept by Spark. The trees are the same."""
    from tripmetrics.operators import boosting

    rows = M.training_rows(FC.build_features(planted(spark, hours=24 * 12, noise=1.0)))
    one = M.DemandForecaster(maxIter=12).fit(rows).trees
    folders, kept, shared, spread = [], [], boosting.shared_folder, boosting.spread_blocks
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 5)
    monkeypatch.setattr(boosting, "shared_folder", lambda s: folders.append(shared(s)) or folders[-1] if plain_files else None)
    monkeypatch.setattr(boosting, "spread_blocks", lambda *a: kept.append(1) or spread(*a))
    assert M.DemandForecaster(maxIter=12).fit(rows).trees == one
    assert (len(folders), len(kept)) == ((1, 0) if plain_files else (0, 1))
    assert not any(os.listdir(f) for f in folders)


def test_steps_ahead_keep_the_number_of_partitions(spark):
    series = planted(spark, hours=24 * 9)
    model = M.DemandForecaster(maxIter=2).fit(FC.build_features(series))
    few, many = (M.forecast_ahead(model, series, ["zone_id"], steps).rdd.getNumPartitions() for steps in (1, 4))
    assert many <= few


def test_rain_that_drives_demand_is_used(spark):
    from tripmetrics.operators.context import series_with_context

    rng = np.random.default_rng(4)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    hours = [start + dt.timedelta(hours=i) for i in range(24 * 15)]
    wet = rng.random(len(hours)) < 0.4
    # Made-up trips: six in every wet hour, one in every dry one.
    trips = spark.createDataFrame([(f"{i}-{k}", h, "Z", 1.0) for i, h in enumerate(hours) for k in range(6 if wet[i] else 1)],
                                  "trip_id string, request_time timestamp, zone_id string, surge_multiplier double")
    zones = spark.createDataFrame([("Z", "A")], "zone_id string, city string")
    weather = spark.createDataFrame([("A", h, 20.0, 8.0 if w else 0.0, 5.0) for h, w in zip(hours, wet)],
                                    "city string, time timestamp, temp_c double, precip_mm double, wind_kmh double")
    events = spark.createDataFrame([], "zone_id string, start_time timestamp, end_time timestamp")
    calendar = spark.createDataFrame([("IN", dt.date(2024, 1, 3))], "country string, date date")
    series = series_with_context(trips, zones, weather, events, calendar)
    errors = []
    for rows in (series, series.select("zone_id", "hour", "demand")):
        history, holdout = FC.split_holdout(FC.build_features(rows))
        errors.append(mean_error(M.DemandForecaster(maxIter=20, stepSize=0.3).fit(M.training_rows(history)).predict(holdout), "yhat"))
    assert errors[0] < 0.5 < errors[1]
    assert series.where("is_holiday = 1").count() == 24


def test_boosted_backtest_never_sees_test_hours(spark):
    series = planted(spark, hours=24 * 8, noise=1.0)
    n, horizon = 24 * 8, 4
    models = {"gbt": M.boosted_forecaster(maxIter=5)}
    plain = FC.backtest(series, models=("rolling_avg", "gbt"), n_splits=2, horizon=horizon, forecasters=models).toPandas()
    assert len(plain) == 2 * 2 * 2 and (plain.n_test == horizon).all()

    rows = FC.fold_rows(series, ["zone_id"], 2, horizon)
    first_test = dt.datetime(2024, 1, 1) + dt.timedelta(hours=n // 3)
    changed = rows.withColumn("demand", F.when(F.col("hour") >= first_test, 9999.0).otherwise(F.col("demand")))
    forecasts = [{tuple(r) for r in models["gbt"](r.where("role = 'train' AND fold = 1").select("zone_id", "fold", "hour", "demand"),
                                                  ["zone_id", "fold"], horizon).collect()} for r in (rows, changed)]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 2 * horizon


WEEK = np.array([0.6, 0.8, 1.0, 1.0, 1.1, 1.4, 1.1])


@pytest.mark.parametrize("trend,seasonal,make", [
    ("add", "mul", lambda t: (100 + 3 * t) * WEEK[t % 7]), ("mul", "mul", lambda t: 100 * 1.01 ** t * WEEK[t % 7]),
    ("mul", "add", lambda t: 100 * 1.01 ** t + 30 * WEEK[t % 7]), ("add", "add", lambda t: 100 + 3 * t + 30 * WEEK[t % 7])])
def test_each_ets_form_continues_its_own_pattern(trend, seasonal, make):
    t = np.arange(84)
    got, want = FC.holt_winters_forecast(make(t), 7, 7, trend, seasonal), make(np.arange(84, 91))
    assert np.mean(np.abs(got - want) / want) < 0.02


def test_ets_forms_are_compared_per_series(spark):
    start = dt.datetime(2024, 1, 1)
    t = np.arange(70)
    made = {"factor": (20 + 3 * t) * WEEK[t % 7], "zeros": np.where(t % 7 == 6, 0.0, 50.0 + t), "short": t[:20] + 1.0}
    rows = spark.createDataFrame([(c, start + dt.timedelta(days=i), float(v)) for c, y in made.items() for i, v in enumerate(y)],
                                 "city string, hour timestamp, demand double")
    got = FC.compare_ets_forms(rows).toPandas()
    forms = {c: set(zip(g.trend, g.seasonal)) for c, g in got.groupby("city")}
    assert forms == {"factor": set(FC.ETS_FORMS), "zeros": {("add", "add")}}
    factor = got[got.city == "factor"].set_index(["trend", "seasonal"])
    assert factor.mape["add", "mul"] < 5 and factor.is_best.sum() == 1 and factor.rmse.idxmin() == factor.is_best.idxmax()


def test_stored_additive_models_forecast_the_same(spark, scratch_dir):
    models = M.fit_additive_models(planted(spark, noise=1.0))
    models.write.parquet(f"{scratch_dir}/models")
    before = {tuple(r) for r in M.forecast_from_models(models).collect()}
    after = {tuple(r) for r in M.forecast_from_models(spark.read.parquet(f"{scratch_dir}/models")).collect()}
    assert before == after and len(after) == 48


def test_the_band_holds_most_hours_and_widens_with_a_bending_trend():
    rng = np.random.default_rng(8)
    hours, held = np.arange(24 * 90, dtype=float), []
    for _ in range(40):
        y = 20 + 6 * np.sin(hours * 2 * np.pi / 24) + rng.normal(0, 2, hours.size)
        _, _, lower, upper = M.fit_additive(hours[:-24], y[:-24])
        held.append(((lower <= y[-24:]) & (y[-24:] <= upper)).mean())
    assert 0.7 <= np.mean(held) <= 0.9
    bending = np.abs((hours % 600) - 300) + rng.normal(0, 2, hours.size)
    _, _, lower, upper = M.fit_additive(hours, bending, 200, yearly=0, changepoint_prior_scale=10.0)
    assert (upper - lower)[-1] > 1.5 * (upper - lower)[0]


def test_a_tree_sums_few_rows(monkeypatch):
    """One pass serves features with few bins, and below the root only the smaller half of each node is summed."""
    from tripmetrics.operators import boosting

    rng = np.random.default_rng(3)
    rows, sizes, summed, count = 4000, np.array([5, 4, 3, 60]), [], np.bincount
    codes = np.stack([rng.integers(1, n, rows) for n in sizes]).astype(np.uint8)
    label = (codes[0] > 2) * 3000 + codes[3] * 10
    block = boosting.Block(codes, (label - 2000).astype(np.int32), rng.integers(0, 2**63, rows).astype(np.uint64))
    monkeypatch.setattr(np, "bincount", lambda cells, *rest: summed.append(cells.size) or count(cells, *rest))
    params = {**M.GBT_PARAMS, "maxIter": 1, "subsamplingRate": 1.0, "featureSubsetStrategy": "1.0"}
    (feature, cut, _, value), = boosting.grow_trees(block, sizes, params)
    assert (feature[0], cut[0]) == (0, 2) and value.size == 32
    assert summed[:4] == [rows] * 4 and max(summed[4:]) <= rows / 2
