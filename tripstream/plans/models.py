"""Pricing, tipping, arrival-time, demand and anomaly models over trips, and pickup hotspots.

Model fitting reduces the data to small aggregates on executors (sums,
per-group statistics, or Spark ML's distributed optimisers); only fixed-size
results such as a 3x3 system or eight cluster centres reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.randomfn import uniform
from ..operators.trips import distinct_trips, month_bounds, with_duration
from ..session import cut_lineage, run_dir, table
from ..sources import tables
from .trip_reports import MONTH, order_statistics

HOLDOUT_SEED = 7


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trips(spark, table(folder, "trip_records"))


def _holdout(share: float = 0.2) -> F.Column:
    """Repeatable train/test split by hashed trip key."""
    return uniform(HOLDOUT_SEED, "holdout", "trip_id") < share


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of standard-rate fares: intercept + distance + minutes.

    Two passes: column means, then centred cross-products, so the 3x3 normal
    equations solved on the driver are well conditioned.
    """
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["RatecodeID", "fare_amount", "trip_distance", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ).where(
        (F.col("RatecodeID") == 1)
        & (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= 100)
        & F.col("d").between(60, 10800)
    ).select(F.col("trip_distance").alias("x1"), (F.col("d") / 60.0).alias("x2"), F.col("fare_amount").alias("y"))
    m = t.agg(F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my")).first()
    n = int(m["n"])
    if n == 0:
        coef = [None, None, None]
    else:
        c = t.select(
            (F.col("x1") - m["m1"]).alias("a"), (F.col("x2") - m["m2"]).alias("b"), (F.col("y") - m["my"]).alias("e")
        ).agg(
            F.sum(F.col("a") * F.col("a")), F.sum(F.col("a") * F.col("b")), F.sum(F.col("b") * F.col("b")),
            F.sum(F.col("a") * F.col("e")), F.sum(F.col("b") * F.col("e")),
        ).first()
        xtx = np.array([[c[0], c[1]], [c[1], c[2]]], dtype=float)
        xty = np.array([c[3], c[4]], dtype=float)
        b1, b2 = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        coef = [float(m["my"] - b1 * m["m1"] - b2 * m["m2"]), float(b1), float(b2)]
    rows = [("intercept", coef[0], n), ("distance", coef[1], n), ("minutes", coef[2], n)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows long")


def pickup_points(pings: DataFrame) -> DataFrame:
    """One start point per trip: its ``seq = 0`` row (smallest lon, then lat, if repeated)."""
    first = pings.where((F.col("seq") == 0) & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return first.groupBy("trip_id").agg(F.min(F.struct("lon", "lat")).alias("p")).select("trip_id", "p.lon", "p.lat")


def _nearest(centres: list[tuple[float, float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean distance; ties to the lower index)."""
    best_d, best_i = None, None
    for i, (cx, cy) in enumerate(centres):
        d = (F.col("lon") - F.lit(cx)) ** 2 + (F.col("lat") - F.lit(cy)) ** 2
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def kmeans(points: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """Lloyd's algorithm from the points of the ``k`` smallest trip ids.

    Only the ``k`` centres travel to the driver each round.
    """
    points = cut_lineage(points.select("trip_id", "lon", "lat"))
    seeds = points.orderBy("trip_id").limit(k).collect()
    centres = [(float(r["lon"]), float(r["lat"])) for r in seeds]
    k = len(centres)
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster", _nearest(centres))
        means = {r["cluster"]: (float(r["lon"]), float(r["lat"])) for r in assigned.groupBy("cluster").agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")).collect()}
        moved = [means.get(i, centres[i]) for i in range(k)]
        if moved == centres:
            break
        centres = moved
    assigned = points.withColumn("cluster", _nearest(centres))
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    spark = points.sparkSession
    table_ = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)], "cluster int, lon double, lat double")
    return table_.join(counts, "cluster", "left").select(
        "cluster", "lon", "lat", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")
    )


def pickup_hotspots_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Eight pickup hotspots from trip start positions."""
    pings = tables.read_pings(spark, table(folder, "gps_pings"))
    return kmeans(pickup_points(pings), 8)


def tip_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of whether a card trip is tipped; held-out trips with their predicted chance.

    Features: pickup zone (one-hot), pickup hour, distance and fare.  Trips
    are split 80/20 by hashed key; the output is the held-out 20%.
    """
    t = distinct_trips(
        _trips(spark, folder), ["PULocationID", "tpep_pickup_datetime", "trip_distance", "fare_amount", "tip_amount", "payment_type"]
    ).where(
        (F.col("payment_type") == 1)
        & F.col("tip_amount").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("trip_distance").isNotNull()
        & F.col("fare_amount").isNotNull()
    ).select(
        "trip_id",
        F.col("PULocationID").cast("string").alias("zone"),
        F.hour("tpep_pickup_datetime").cast("double").alias("hour"),
        _signed_log(F.col("trip_distance")).alias("distance"),
        "fare_amount",
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        _holdout().alias("test"),
    )
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="zone", outputCol="zone_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["zone_ix"], outputCols=["zone_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["zone_vec", "hour", "distance", "fare_amount"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    # The fitted pipeline is stored in the shared folder and read back: the
    # stored model is what a scoring job would load, and it carries no
    # training summary tied to this session.
    path = run_dir(spark, "tip-model")
    pipe.fit(t.where(~F.col("test"))).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(t.where(F.col("test")))
    return scored.select(
        "trip_id",
        (F.col("label") > 0).alias("tipped"),
        F.get(vector_to_array("probability"), 1).alias("p_tip"),
        (F.col("prediction") > 0).alias("predicted"),
    )


def blended(own: Column, count: Column, wider: Column, prior: int) -> Column:
    """A group's own value and that of a wider group, weighed by ``count`` and ``prior``; the wider one if there is no own."""
    return F.coalesce((own * count + wider * prior) / (count + prior), wider)


def eta_model(spark: SparkSession, folder: str, prior_trips: int = 5) -> DataFrame:
    """Arrival-time estimates from the median duration of similar past trips.

    The estimate starts from the overall median training duration and moves
    towards the median of the trip's pickup zone, then of its zone pair, then of
    its (pair, weekday, hour) group.  A group of ``n`` trips moves it by
    ``n / (n + prior_trips)``, so one trip more or less changes little.
    Medians come from per-duration counts, so no group is gathered into one task.  Output: held-out trips with actual and estimated
    seconds.
    """
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    ).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & (F.col("d") >= 1))
    t = t.select(
        "trip_id", "PULocationID", "DOLocationID",
        F.dayofweek("tpep_pickup_datetime").alias("dow"), F.hour("tpep_pickup_datetime").alias("hour"),
        F.col("d").alias("actual_s"), _holdout().alias("test"),
    )
    train = t.where(~F.col("test"))
    levels = [[], ["PULocationID"], ["PULocationID", "DOLocationID"], ["PULocationID", "DOLocationID", "dow", "hour"]]
    test = t.where(F.col("test"))
    estimate = None
    for i, key in enumerate(levels):
        per_value = train.groupBy(*key, "actual_s").agg(F.count(F.lit(1)).alias("c"))
        medians = order_statistics(per_value, key, "actual_s", "c", {"m": (1, 2)})
        if key:
            test = test.join(medians.select(*key, F.col("m").alias(f"m{i}"), F.col("n_trips").alias(f"n{i}")), key, "left")
            estimate = blended(F.col(f"m{i}"), F.col(f"n{i}"), estimate, prior_trips)
        else:
            overall = medians.first()
            estimate = F.lit(overall["m"] if overall else None).cast("double")
    return test.select("trip_id", "PULocationID", "DOLocationID", "dow", "hour", "actual_s", F.round(estimate).cast("long").alias("estimated_s"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone and hour for the day after the history ends.

    The forecast is the mean pickups of that zone and hour over past days
    with the same weekday (days without pickups count as zero).
    """
    t = distinct_trips(_trips(spark, folder), ["PULocationID", "tpep_pickup_datetime"]).where(
        F.col("PULocationID").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
    )
    lo, hi = month_bounds(MONTH)
    t = t.where((F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi))
    day = F.to_date("tpep_pickup_datetime")
    last = t.agg(F.max(day).alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], "PULocationID int, forecast_date date, hour int, forecast_trips double")
    target = last + dt.timedelta(days=1)
    weekday = target.isoweekday() % 7 + 1
    first = t.agg(F.min(day)).first()[0]
    n_days = sum(1 for i in range((last - first).days + 1) if (first + dt.timedelta(days=i)).isoweekday() % 7 + 1 == weekday)
    every_hour = t.select("PULocationID").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    same = t.where(F.dayofweek("tpep_pickup_datetime") == weekday)
    counts = same.groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return every_hour.join(counts, ["PULocationID", "hour"], "left").select(
        "PULocationID", F.lit(target).alias("forecast_date"), "hour", (F.coalesce("n", F.lit(0)) / F.lit(max(n_days, 1))).alias("forecast_trips")
    )


# The robust z-score that a missing value stands for.
MISSING_SCORE = 3.0


def _signed_log(value: Column) -> Column:
    """A log scale that keeps the sign, so refunds and reversed times stand apart from zero."""
    return F.signum(value) * F.log1p(F.abs(value))


def trip_anomaly_scores(spark: SparkSession, folder: str, accuracy: int = 1000, prior_trips: int = 10) -> DataFrame:
    """Robust per-trip anomaly score from distance, duration, fare, speed and route.

    Each feature (log scale) is compared with its median and median absolute
    deviation, taken from approximate quantile sketches: those of the zone pair
    blended with those of all trips, which count as ``prior_trips`` trips.
    Implied speed is always compared with all trips.  The score is the
    largest absolute robust z-score, and at least 3 divided by the number of
    trips on the route.  Every trip
    is scored; a missing value counts as an anomaly.
    """
    t = with_duration(
        distinct_trips(_trips(spark, folder), ["PULocationID", "DOLocationID", "trip_distance", "fare_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    )
    hours = F.greatest(F.col("d").cast("double"), F.lit(1.0)) / 3600.0
    feats = {
        "distance": _signed_log(F.col("trip_distance")),
        "duration": _signed_log(F.col("d").cast("double")),
        "fare": _signed_log(F.col("fare_amount")),
        "speed": F.when(F.col("d").isNotNull(), _signed_log(F.col("trip_distance") / hours)),
    }
    routed = ["distance", "duration", "fare"]
    x = t.select("trip_id", "PULocationID", "DOLocationID", *[v.alias(k) for k, v in feats.items()])
    overall_med = x.agg(*[F.percentile_approx(k, 0.5, accuracy).alias(k) for k in feats]).first()
    overall_mad = x.agg(*[F.percentile_approx(F.abs(F.col(k) - F.lit(overall_med[k])), 0.5, accuracy).alias(k) for k in feats]).first()
    key = ["PULocationID", "DOLocationID"]
    med = x.groupBy(*key).agg(F.count(F.lit(1)).alias("route_trips"), *[F.percentile_approx(k, 0.5, accuracy).alias(f"{k}_med") for k in routed])
    dev = x.join(med, key, "left").select("*", *[F.abs(F.col(k) - F.col(f"{k}_med")).alias(f"{k}_dev") for k in routed])
    mad = dev.groupBy(*key).agg(*[F.percentile_approx(f"{k}_dev", 0.5, accuracy).alias(f"{k}_mad") for k in routed])
    scored = dev.join(mad, key, "left")

    def z(k):
        if k in routed:
            centre = blended(F.col(f"{k}_med"), F.col("route_trips"), F.lit(overall_med[k]), prior_trips)
            spread = blended(F.col(f"{k}_mad"), F.col("route_trips"), F.lit(overall_mad[k]), prior_trips)
        else:
            centre, spread = F.lit(overall_med[k]), F.lit(overall_mad[k])
        far = F.abs(F.col(k) - centre) / (1.4826 * F.greatest(spread, F.lit(0.05)))
        return F.coalesce(far, F.lit(MISSING_SCORE)).alias(f"z_{k}")

    out = scored.select("trip_id", "PULocationID", "DOLocationID", "route_trips", *[z(k) for k in feats])
    rare = F.coalesce(3.0 / F.col("route_trips"), F.lit(3.0))
    return out.withColumn("score", F.greatest(*[F.col(f"z_{k}") for k in feats], rare))
