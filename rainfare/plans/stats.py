"""Statistics of trip duration against weather: quantiles, samples, fits, clusters, intervals.

Every statistic is computed by Spark over the whole input: sketches and
moment aggregates with partial aggregation, so a hot group never lands
whole in one task. Only fixed-size results (a few coefficients, one
covariance matrix) reach the driver, where a 5 x 5 system is solved.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.columns import hundredths, iso_weekday, start_hour, wet_flag
from rainfare.operators.aggregates import DAILY_WEATHER_KEYS
from rainfare.plans import models
from rainfare.session import shared_folder

WEATHER_TERMS = ["precipitation_sum_mm", "snowfall_sum_cm", "temperature_2m_mean_c", "wind_speed_10m_max_kmh"]
DEMAND_TERMS = ["precipitation_sum_mm", "snowfall_sum_cm", "temperature_2m_mean_c", "weekend"]
CORRELATED_METRICS = [
    "temperature_2m_mean_c",
    "precipitation_sum_mm",
    "rain_sum_mm",
    "snowfall_sum_cm",
    "wind_speed_10m_max_kmh",
]


def approx_duration_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of duration per weather category from a mergeable quantile sketch.

    Rank error is about 1 / ``accuracy`` of the group size.
    """
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("weather_category").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q")).select(
        "weather_category",
        "trip_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sampled_trips_by_category(joined: DataFrame, per_stratum: int = 1000, seed: int | None = None) -> DataFrame:
    """A uniform random sample without replacement of up to ``per_stratum`` trips per category.

    Every row gets an independent uniform key and each stratum keeps its
    ``per_stratum`` smallest keys, which makes every subset of that size
    equally likely. ``row_number() <= k`` keeps at most k rows per category
    on each map task before the shuffle, so a large category never moves whole.
    """
    keyed = joined.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    order = Window.partitionBy("weather_category").orderBy("_u")
    picked = keyed.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_stratum)
    return picked.select(*models.JOINED_COLUMNS)


def least_squares(df: DataFrame, target: str, terms: list[str]) -> tuple[list[float], int]:
    """Ordinary least squares of ``target`` on ``terms`` with an intercept.

    One aggregate pass computes the means and the (population) covariances
    of all variables with Spark's numerically stable merging; the slopes
    solve Cov(X) b = Cov(X, y) and the intercept follows from the means.
    Returns ([intercept, *slopes], rows used).
    """
    present = F.lit(True)
    for c in [target, *terms]:
        present = present & F.col(c).isNotNull()
    used = df.where(present)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("my")]
    aggs += [F.avg(t).alias(f"m{i}") for i, t in enumerate(terms)]
    for i, a in enumerate(terms):
        aggs.append(F.covar_pop(a, target).alias(f"cy{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.covar_pop(a, terms[j]).alias(f"c{i}_{j}"))
    row = used.agg(*aggs).first()
    n = int(row["n"])
    k = len(terms)
    if n == 0:
        return [None] * (k + 1), 0
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    cy = np.array([row[f"cy{i}"] for i in range(k)])
    slopes, *_ = np.linalg.lstsq(cov, cy, rcond=None)
    means = np.array([row[f"m{i}"] for i in range(k)])
    intercept = float(row["my"] - means @ slopes)
    return [intercept, *[float(b) for b in slopes]], n


def _coefficients(spark: SparkSession, terms: list[str], values: list, rows: int) -> DataFrame:
    names = ["intercept", *terms]
    return spark.createDataFrame(
        [(name, value, rows) for name, value in zip(names, values)], "term string, coefficient double, rows_used bigint"
    )


def duration_weather_regression(joined: DataFrame) -> DataFrame:
    """Least-squares fit of trip duration on the day's precipitation, snowfall, temperature and wind."""
    values, rows = least_squares(joined, "duration_minutes", WEATHER_TERMS)
    return _coefficients(joined.sparkSession, WEATHER_TERMS, values, rows)


def daily_demand_regression(daily: DataFrame) -> DataFrame:
    """Least-squares fit of the daily trip count on weather and a weekend flag."""
    with_weekend = daily.withColumn(
        "weekend", F.when(iso_weekday("trip_date") >= 6, F.lit(1.0)).otherwise(F.lit(0.0))
    ).withColumn("trip_count", F.col("trip_count").cast("double"))
    values, rows = least_squares(with_weekend, "trip_count", DEMAND_TERMS)
    return _coefficients(daily.sparkSession, DEMAND_TERMS, values, rows)


def daily_weather_correlation(joined: DataFrame) -> DataFrame:
    """Pearson correlation across day groups between mean duration and each weather metric."""
    groups = joined.groupBy(*DAILY_WEATHER_KEYS).agg(F.avg("duration_minutes").alias("_y"))
    aggs = []
    for m in CORRELATED_METRICS:
        present = F.col(m).isNotNull() & F.col("_y").isNotNull()
        x = F.when(present, F.col(m))
        y = F.when(present, F.col("_y"))
        aggs += [
            F.count(x).alias(f"n_{m}"),
            F.corr(x, y).alias(f"r_{m}"),
            F.var_pop(x).alias(f"vx_{m}"),
            F.var_pop(y).alias(f"vy_{m}"),
        ]
    row = groups.agg(*aggs)
    entries = []
    for m in CORRELATED_METRICS:
        defined = (F.col(f"n_{m}") >= 2) & (F.col(f"vx_{m}") > 0) & (F.col(f"vy_{m}") > 0)
        entries.append(F.struct(
            F.lit(m).alias("metric"),
            F.col(f"n_{m}").cast("long").alias("group_count"),
            F.when(defined, F.col(f"r_{m}")).cast("double").alias("correlation"),
        ))
    return row.select(F.inline(F.array(*entries)))


def rain_effect_bootstrap_ci(
    joined: DataFrame, replicates: int = 1000, confidence: float = 0.95, seed: int = 17
) -> DataFrame:
    """Bootstrap interval for mean duration on wet days minus dry days.

    Weather is a property of the day, so trips of one day are not
    independent: days are resampled (a cluster bootstrap), with replacement
    and separately among wet and among dry days. Trips are first reduced to
    one row per day; each replicate draws as many days as each stratum has.
    """
    days = (
        joined.where(F.col("precipitation_sum_mm").isNotNull())
        .groupBy("trip_date", wet_flag().alias("wet"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_minutes").alias("s"))
    )
    order = Window.partitionBy("wet").orderBy("trip_date")
    indexed = days.withColumn("idx", (F.row_number().over(order) - 1).cast("long"))
    strata = indexed.groupBy("wet").agg(
        F.count(F.lit(1)).alias("m"), F.sum("n").alias("trips"), F.sum("s").alias("total")
    )
    draws = (
        strata.select("wet", "m", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep"))
        .select("wet", "m", "rep", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))).alias("_j"))
        .withColumn("idx", F.floor(F.rand(seed) * F.col("m")).cast("long"))
    )
    # Days are few; adaptive execution broadcasts them after measuring the aggregate.
    sample = draws.join(indexed.select("wet", "idx", "n", "s"), ["wet", "idx"])
    per_rep = sample.groupBy("rep").agg(
        (F.sum(F.when(F.col("wet"), F.col("s"))) / F.sum(F.when(F.col("wet"), F.col("n")))).alias("_wm"),
        (F.sum(F.when(~F.col("wet"), F.col("s"))) / F.sum(F.when(~F.col("wet"), F.col("n")))).alias("_dm"),
    ).select((F.col("_wm") - F.col("_dm")).alias("diff"))
    alpha = (1.0 - confidence) / 2.0
    bounds = per_rep.agg(
        F.percentile("diff", alpha).alias("ci_low"),
        F.percentile("diff", 1.0 - alpha).alias("ci_high"),
        F.count("diff").alias("replicates"),
    )
    point = strata.agg(
        F.max(F.when(F.col("wet"), F.col("m"))).alias("wet_days"),
        F.max(F.when(~F.col("wet"), F.col("m"))).alias("dry_days"),
        F.max(F.when(F.col("wet"), F.col("trips"))).alias("wet_trips"),
        F.max(F.when(~F.col("wet"), F.col("trips"))).alias("dry_trips"),
        F.max(F.when(F.col("wet"), F.col("total") / F.col("trips"))).alias("wet_mean"),
        F.max(F.when(~F.col("wet"), F.col("total") / F.col("trips"))).alias("dry_mean"),
    ).first()
    b = bounds.first()
    difference = None
    if point.wet_mean is not None and point.dry_mean is not None:
        difference = point.wet_mean - point.dry_mean
    row = (
        point.wet_days, point.dry_days, point.wet_trips, point.dry_trips, point.wet_mean, point.dry_mean,
        difference, b.ci_low, b.ci_high, b.replicates, confidence,
    )
    return joined.sparkSession.createDataFrame(
        [row],
        "wet_days bigint, dry_days bigint, wet_trips bigint, dry_trips bigint, wet_mean double, "
        "dry_mean double, difference double, ci_low double, ci_high double, replicates bigint, "
        "confidence double",
    )


def _present(name: str) -> Column:
    """The column as a double, null where it is null or NaN."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def weather_day_clusters(weather_daily: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means clusters of weather days on standardised daily metrics, with centres and sizes.

    Uses Spark ML (distributed Lloyd iterations with k-means|| start). Days
    missing any clustered metric belong to no cluster; a row with a null
    ``cluster_id`` reports them, with averages of the metrics they have. A date
    stored twice counts once, with its most recently ingested row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    metrics = [
        "temperature_2m_mean_c",
        "precipitation_sum_mm",
        "snowfall_sum_cm",
        "wind_speed_10m_max_kmh",
        "shortwave_radiation_sum_mj",
    ]
    order = Window.partitionBy("date").orderBy(F.col("ingestion_timestamp").desc_nulls_last())
    days = weather_daily.withColumn("_r", F.row_number().over(order)).where("_r = 1")
    days = days.select("date", *[_present(m).alias(m) for m in metrics])
    complete = days.dropna(subset=metrics)
    incomplete = days.where(reduce(or_, [F.col(m).isNull() for m in metrics]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=metrics, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster_id", k=k, seed=seed),
    ])
    assigned = pipeline.fit(complete).transform(complete).select(F.col("cluster_id").cast("int"), "date", *metrics)
    unassigned = incomplete.select(F.lit(None).cast("int").alias("cluster_id"), "date", *metrics)
    return assigned.unionByName(unassigned).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.round(F.avg(m), 2).alias(m) for m in metrics],
    )


def matched_weather_effect(joined: DataFrame, compared_with: str = "Clear") -> DataFrame:
    """How much longer trips take in each weather category than alike trips on clear days.

    Trips are alike with the same pickup area, dropoff area and start hour. They
    are added up to one row per kind of trip and category first, so no trip is
    ever paired with another, and a busy route costs one row per map task.
    """
    alike = ["pickup_community_area", "dropoff_community_area", "start_hour"]
    counted = (
        joined.where(F.col("weather_category").isNotNull())
        .groupBy("pickup_community_area", "dropoff_community_area", start_hour().alias("start_hour"), "weather_category")
        .agg(F.count(F.lit(1)).alias("trips"), (F.sum(hundredths("duration_minutes")) / 100).alias("minutes"))
    )
    clear = F.col("weather_category") == compared_with
    of_kind = Window.partitionBy(*alike)
    beside = counted.withColumns(
        {
            "clear_trips": F.sum(F.when(clear, F.col("trips"))).over(of_kind),
            "clear_minutes": F.sum(F.when(clear, F.col("minutes"))).over(of_kind),
        }
    ).where(~clear)
    matched = F.col("clear_trips").isNotNull()
    totals = beside.groupBy("weather_category").agg(
        F.sum("trips").alias("trip_count"),
        F.coalesce(F.sum(F.when(matched, F.col("trips"))), F.lit(0)).alias("matched_trips"),
        F.sum(F.when(matched, F.col("minutes"))).alias("_minutes"),
        F.sum(F.when(matched, F.col("trips") * F.col("clear_minutes") / F.col("clear_trips"))).alias("_clear"),
    )
    n = F.when(F.col("matched_trips") > 0, F.col("matched_trips"))
    return totals.select(
        "weather_category",
        "trip_count",
        "matched_trips",
        (F.col("_minutes") / n).alias("avg_minutes"),
        (F.col("_clear") / n).alias("clear_minutes"),
        ((F.col("_minutes") - F.col("_clear")) / n).alias("difference_minutes"),
    )


def area_demand_forecast(staged: DataFrame, staged_weather: DataFrame, recent_weeks: int = 8) -> DataFrame:
    """Trips starting in each pickup area in each hour of the last week: forecast and actual.

    Few areas have many trips in one hour of the week, so an area's own past at
    that hour says little. Its recent number of trips a week is spread over the
    week as all trips of the city are, and scaled by how busy days of that
    weather category are; categories with few days count as average ones.
    """
    hour = F.date_trunc("hour", F.col("trip_start_timestamp")).cast("timestamp_ntz").alias("hour_start")
    counts = staged.groupBy("pickup_community_area", "trip_date", hour).agg(F.count(F.lit(1)).alias("n"))
    shared_folder(staged.sparkSession)
    counts = counts.checkpoint(eager=True)
    last = F.broadcast(counts.agg(F.max("trip_date").alias("last_day"), F.min("trip_date").alias("first_day")))  # one row
    dated = counts.crossJoin(last).withColumn("age", F.datediff("last_day", "trip_date"))
    past, week = dated.where("age >= 7"), dated.where("age < 7")

    of_week = (F.weekday("hour_start") * 24 + F.hour("hour_start")).alias("hour_of_week")
    profile = past.groupBy(of_week).agg(F.sum("n").alias("n"))
    profile = profile.crossJoin(F.broadcast(past.agg(F.sum("n").alias("all")))).select("hour_of_week", (F.col("n") / F.col("all")).alias("part"))
    weeks = F.least(F.lit(float(recent_weeks)), F.greatest(F.lit(1.0), (F.datediff("last_day", "first_day") - 6) / 7))
    recent = past.where(F.col("age") < 7 * (recent_weeks + 1))
    weekly = recent.groupBy("pickup_community_area").agg((F.sum("n") / F.max(weeks)).alias("weekly"))

    kind = staged_weather.groupBy("date").agg(F.min("weather_category").alias("kind"))
    days = past.groupBy(F.col("trip_date").alias("date")).agg(F.sum("n").alias("n"))
    mean = F.broadcast(days.agg(F.avg("n").alias("mean")))
    busy = days.crossJoin(mean).join(kind, "date").groupBy("kind").agg(
        ((F.sum(F.col("n") / F.col("mean")) + 20) / (F.count("n") + 20)).alias("busy")
    )
    hours = F.sequence(F.date_sub("last_day", 6).cast("timestamp_ntz"), F.date_add("last_day", 1).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    # An area has 168 rows; the last hour of the sequence belongs to the next day.
    grid = counts.select("pickup_community_area").distinct().crossJoin(last)
    grid = grid.select("pickup_community_area", F.explode(F.slice(hours, 1, 168)).alias("hour_start"))
    grid = grid.withColumns({"date": F.to_date("hour_start"), "hour_of_week": F.weekday("hour_start") * 24 + F.hour("hour_start")})
    actual = week.select(F.col("pickup_community_area").alias("_area"), F.col("hour_start").alias("_hour"), "n")
    same = grid["pickup_community_area"].eqNullSafe(actual["_area"]) & (grid["hour_start"] == actual["_hour"])
    weekly = weekly.withColumnRenamed("pickup_community_area", "_of")
    out = grid.join(actual, same, "left").join(weekly, F.col("pickup_community_area").eqNullSafe(F.col("_of")), "left")
    out = out.join(profile, "hour_of_week", "left").join(kind, "date", "left").join(busy, "kind", "left")
    expected = F.coalesce("weekly", F.lit(0.0)) * F.coalesce("part", F.lit(0.0)) * F.coalesce("busy", F.lit(1.0))
    return out.select(
        "pickup_community_area",
        "hour_start",
        F.coalesce("n", F.lit(0)).cast("long").alias("actual_trips"),
        expected.alias("forecast_trips"),
    )


#: Trips without any effect that the prediction model starts from.
PRIOR_TRIPS = 3000


def duration_prediction_model(joined: DataFrame, seed: int = 7, test_days: int = 5) -> DataFrame:
    """Train a linear model of the logarithm of duration on weather, start time and pickup area.

    Start hour, weekday and pickup area are categories, with a value for missing.
    Missing weather takes the training mean and is marked by a feature of its own.
    Only trips without a duration are left out. Effects are held back as if
    ``PRIOR_TRIPS`` more trips had shown none, since most categories have few trips.

    The logarithm is learnt because a few very long trips would outweigh all
    others in a squared error; predictions are then scaled to the training mean. One day in ``test_days`` is held out whole, since the
    trips of a day share their weather. Reports the held-out RMSE, MAE and R^2 of
    the model and of a constant baseline, the training mean.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    numbers = list(WEATHER_TERMS)
    kinds = {
        "start_hour": start_hour(), "day_of_week": iso_weekday("trip_date"), "pickup_area": F.col("pickup_community_area"),
    }
    held_out = F.pmod(F.xxhash64("trip_date", F.lit(seed)), F.lit(test_days)) == 0
    data = joined.select(
        "duration_minutes",
        F.log1p("duration_minutes").alias("_log"),
        held_out.alias("_held_out"),
        *[_present(name).alias(name) for name in WEATHER_TERMS],
        *[F.coalesce(kind.cast("string"), F.lit("missing")).alias(name) for name, kind in kinds.items()],
    ).dropna(subset=["duration_minutes"])
    shared_folder(joined.sparkSession)
    data = data.checkpoint(eager=True)
    train, test = data.where(~F.col("_held_out")), data.where("_held_out")
    train_rows, test_rows = train.count(), test.count()
    means = train.agg(*[F.avg(name).alias(name) for name in numbers]).first()

    def filled(trips: DataFrame) -> DataFrame:
        marked = trips.withColumns({f"no_{name}": F.col(name).isNull().cast("double") for name in numbers})
        return marked.fillna({name: means[name] or 0.0 for name in numbers})

    numbered, encoded = [f"_{name}" for name in kinds], [f"_is_{name}" for name in kinds]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(kinds), outputCols=numbered, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbered, outputCols=encoded),
        VectorAssembler(inputCols=[*numbers, *[f"no_{name}" for name in numbers], *encoded], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log", regParam=PRIOR_TRIPS / max(train_rows, 1)),
    ]).fit(filled(train))
    minutes = F.expm1("prediction")
    mean, predicted = model.transform(filled(train)).agg(F.avg("duration_minutes"), F.avg(minutes)).first()
    scored = model.transform(filled(test)).withColumn("prediction", minutes * (mean / predicted))
    baseline = test.withColumn("prediction", F.lit(mean))
    rows = []
    for name, frame in (("log_linear", scored), ("training_mean", baseline)):
        metrics = {
            m: RegressionEvaluator(labelCol="duration_minutes", predictionCol="prediction", metricName=m).evaluate(frame)
            for m in ("rmse", "mae", "r2")
        }
        rows.append((name, train_rows, test_rows, metrics["rmse"], metrics["mae"], metrics["r2"]))
    return joined.sparkSession.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"
    )


# ---- from stored tables -------------------------------------------------------------

_joined = models.taxi_weather_joined_from_tables


def matched_weather_effect_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_weather_effect(_joined(spark, tables_dir))


def area_demand_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = models.stg_taxi_trips_from_tables(spark, tables_dir)
    return area_demand_forecast(staged, models.stg_weather_from_tables(spark, tables_dir))


def approx_duration_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_duration_quantiles(_joined(spark, tables_dir))


def sampled_trips_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_trips_by_category(_joined(spark, tables_dir))


def duration_weather_regression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_weather_regression(_joined(spark, tables_dir))


def daily_demand_regression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_demand_regression(models.agg_trip_duration_by_weather_from_tables(spark, tables_dir))


def daily_weather_correlation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_weather_correlation(_joined(spark, tables_dir))


def rain_effect_bootstrap_ci_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_effect_bootstrap_ci(_joined(spark, tables_dir))


def weather_day_clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rainfare.sources import tables

    return weather_day_clusters(tables.weather_daily(spark, tables_dir))


def duration_prediction_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_prediction_model(_joined(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) used by the tests ------------------------------

DAILY_WEATHER_CORRELATION_SQL = f"""
WITH j AS (SELECT * FROM taxi_weather_joined),
g AS (SELECT {', '.join(DAILY_WEATHER_KEYS)}, avg(duration_minutes) AS y FROM j GROUP BY ALL)
""" + "\nUNION ALL ".join(
    f"""SELECT '{m}' AS metric, count({m}) AS group_count,
       CASE WHEN count({m}) >= 2 AND var_pop({m}) > 0 AND var_pop(y) > 0 THEN corr({m}, y) END AS correlation
FROM g""" if i == 0 else
    f"""SELECT '{m}', count({m}),
       CASE WHEN count({m}) >= 2 AND var_pop({m}) > 0 AND var_pop(y) > 0 THEN corr({m}, y) END FROM g"""
    for i, m in enumerate(CORRELATED_METRICS)
)


MATCHED_WEATHER_EFFECT_SQL = """
WITH j AS (SELECT *, hour(trip_start_timestamp) AS h, pickup_community_area AS p, dropoff_community_area AS d
           FROM taxi_weather_joined WHERE weather_category IS NOT NULL),
c AS (SELECT p, d, h, avg(duration_minutes) AS clear FROM j WHERE weather_category = 'Clear' GROUP BY ALL)
SELECT weather_category, count(*) AS trip_count, count(clear) AS matched_trips,
       avg(CASE WHEN clear IS NOT NULL THEN duration_minutes END) AS avg_minutes, avg(clear) AS clear_minutes,
       avg(CASE WHEN clear IS NOT NULL THEN duration_minutes - clear END) AS difference_minutes
FROM j LEFT JOIN c ON j.p IS NOT DISTINCT FROM c.p AND j.d IS NOT DISTINCT FROM c.d AND j.h = c.h
WHERE weather_category <> 'Clear' GROUP BY 1
"""
