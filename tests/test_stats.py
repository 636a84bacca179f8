"""Statistical queries: against brute force, exact quantiles and reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.plans import models, stats
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def joined(spark, tables_dir):
    return models.taxi_weather_joined_from_tables(spark, tables_dir).cache()


def test_quantiles_within_rank_error(joined):
    got = {r.weather_category: r for r in stats.approx_duration_quantiles(joined).collect()}
    data = joined.select("weather_category", "duration_minutes").toPandas()
    for cat, group in data.groupby(data["weather_category"].fillna("<null>")):
        values = np.sort(group["duration_minutes"].to_numpy())
        n = len(values)
        row = got[None if cat == "<null>" else cat]
        assert row.trip_count == n
        for p, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values[max(0, int(np.floor((p - 0.01) * n)) - 1)]
            hi = values[min(n - 1, int(np.ceil((p + 0.01) * n)))]
            exact = values[int(round((n - 1) * p))]
            assert lo <= est <= hi or abs(est - exact) <= 0.05 * abs(exact)


def test_sample_sizes_and_membership(joined):
    sample = stats.sampled_trips_by_category(joined, per_stratum=50, seed=3)
    counts = {r.weather_category: r["count"] for r in joined.groupBy("weather_category").count().collect()}
    got = {r.weather_category: r["count"] for r in sample.groupBy("weather_category").count().collect()}
    assert got == {k: min(v, 50) for k, v in counts.items()}
    assert sample.exceptAll(joined).count() == 0
    assert sample.columns == joined.columns


def _ols(frame, target, terms):
    frame = frame.dropna(subset=[target, *terms])
    x = np.column_stack([np.ones(len(frame))] + [frame[t].to_numpy(float) for t in terms])
    coef, *_ = np.linalg.lstsq(x, frame[target].to_numpy(float), rcond=None)
    return coef, len(frame)


def test_duration_regression_matches_brute_force(joined):
    got = {r.term: r for r in stats.duration_weather_regression(joined).collect()}
    expected, n = _ols(joined.select("duration_minutes", *stats.WEATHER_TERMS).toPandas(), "duration_minutes",
                       stats.WEATHER_TERMS)
    for name, value in zip(["intercept", *stats.WEATHER_TERMS], expected):
        assert got[name].rows_used == n
        assert got[name].coefficient == pytest.approx(value, rel=1e-6, abs=1e-8)


def test_demand_regression_matches_brute_force(spark, tables_dir):
    daily = models.agg_trip_duration_by_weather_from_tables(spark, tables_dir)
    got = {r.term: r for r in stats.daily_demand_regression(daily).collect()}
    frame = daily.select("trip_date", "trip_count", *stats.DEMAND_TERMS[:3]).toPandas()
    frame["weekend"] = [1.0 if d.isoweekday() >= 6 else 0.0 for d in frame["trip_date"]]
    expected, n = _ols(frame, "trip_count", stats.DEMAND_TERMS)
    for name, value in zip(["intercept", *stats.DEMAND_TERMS], expected):
        assert got[name].coefficient == pytest.approx(value, rel=1e-6, abs=1e-8)
        assert got[name].rows_used == n


def test_correlation_matches_sql(joined, duck):
    df = stats.daily_weather_correlation(joined)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, stats.DAILY_WEATHER_CORRELATION_SQL, df.columns),
                     tolerance=1e-9)


def test_bootstrap_interval_brackets_estimate(joined):
    row = stats.rain_effect_bootstrap_ci(joined, replicates=200).first()
    assert row.replicates == 200
    assert row.ci_low <= row.difference <= row.ci_high
    exact = joined.where(F.col("precipitation_sum_mm").isNotNull()).groupBy(
        (F.col("precipitation_sum_mm") > 0).alias("wet")).agg(F.avg("duration_minutes").alias("m")).collect()
    means = {r.wet: r.m for r in exact}
    assert row.difference == pytest.approx(means[True] - means[False])


def test_clusters_cover_all_days(spark, tables_dir):
    from rainfare.sources import tables

    wd = tables.weather_daily(spark, tables_dir)
    rows = stats.weather_day_clusters(wd, k=4).collect()
    out = [r for r in rows if r.cluster_id is not None]
    complete = wd.dropna(subset=["temperature_2m_mean_c", "precipitation_sum_mm", "snowfall_sum_cm",
                                 "wind_speed_10m_max_kmh", "shortwave_radiation_sum_mj"]).select("date").distinct()
    assert sum(r.day_count for r in out) == complete.count()
    assert len(out) == 4
    assert complete.count() < sum(r.day_count for r in rows) == wd.select("date").distinct().count()


def test_prediction_model_beats_the_mean_on_held_out_days(joined):
    rows = {r.model: r for r in stats.duration_prediction_model(joined).collect()}
    assert set(rows) == {"log_linear", "training_mean"}
    model, base = rows["log_linear"], rows["training_mean"]
    assert model.test_rows > 0 and model.train_rows > model.test_rows
    assert model.rmse < base.rmse and model.mae < base.mae
    assert joined.dropna(subset=stats.WEATHER_TERMS).count() < joined.count() == model.train_rows + model.test_rows


def test_matched_effect_equals_sql(joined, duck):
    df = stats.matched_weather_effect(joined)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck, stats.MATCHED_WEATHER_EFFECT_SQL, df.columns), tolerance=1e-6)


def test_demand_forecast_beats_the_last_four_weeks(spark, tables_dir):
    rows = stats.area_demand_forecast_from_tables(spark, tables_dir).collect()
    trips = models.stg_taxi_trips_from_tables(spark, tables_dir).select("pickup_community_area", "trip_start_timestamp").collect()
    hours = Counter((area, start.replace(minute=0)) for area, start in trips)
    assert len(rows) == 168 * len({area for area, _ in trips})
    assert all(r.actual_trips == hours[r.pickup_community_area, r.hour_start] and r.forecast_trips >= 0 for r in rows)
    last = max(start for _, start in trips).date()
    assert {r.hour_start.date() for r in rows} == {last - dt.timedelta(d) for d in range(7)}

    def plain(r):
        return sum(hours[r.pickup_community_area, r.hour_start - dt.timedelta(weeks=w)] for w in range(1, 5)) / 4

    assert sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows) < sum((plain(r) - r.actual_trips) ** 2 for r in rows)
