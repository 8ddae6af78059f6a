"""Linear models of delay and demand, and clustering of routes, with Spark MLlib.

The model features are 0/1 labels of a trip (distance band, time band,
weekend), so they take at most 3 x 3 x 2 = 18 combinations. Least squares
over all rows equals weighted least squares over those combinations, with
the mean target as response and the row count as weight, so the rows are
first summarised by a grouped aggregate (combined map-side) and the
normal-equation solver sees at most 18 weighted rows, however many trips
or head counts there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.functions.bands import distance_band, is_weekend, time_band
from buslane.operators.reports import route_loads

FEATURES = ("long", "medium", "peak", "midday", "weekend")


def _indicator_columns(df: DataFrame) -> DataFrame:
    return df.select(
        (F.col("distance_band") == "long").cast("double").alias("long"),
        (F.col("distance_band") == "medium").cast("double").alias("medium"),
        (F.col("time_band") == "peak").cast("double").alias("peak"),
        (F.col("time_band") == "midday").cast("double").alias("midday"),
        F.col("is_weekend").cast("double").alias("weekend"),
        "target_sum",
        "rows",
    )


def fit_least_squares(summary: DataFrame, spark) -> DataFrame:
    """feature, coefficient of an unpenalised least-squares fit on summarised rows.

    summary holds the five 0/1 features, target_sum and rows per feature
    combination; the fit weighs each combination's mean target by its rows.
    """
    data = _indicator_columns(summary).select(
        *FEATURES,
        (F.col("target_sum") / F.col("rows")).alias("label"),
        F.col("rows").cast("double").alias("weight"),
    )
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data)
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        solver="normal",
        regParam=0.0,
        standardization=False,
        fitIntercept=True,
    ).fit(assembled)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _labelled_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    return trips.join(routes.select("route_id", "distance_km"), "route_id").select(
        "trip_id",
        "delay_minutes",
        distance_band("distance_km").alias("distance_band"),
        time_band("scheduled_time").alias("time_band"),
        is_weekend("scheduled_time").alias("is_weekend"),
    )


def delay_model(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Least-squares fit of trip delay on distance band, time band and weekend."""
    labelled = _labelled_trips(trips, routes)
    summary = labelled.groupBy("distance_band", "time_band", "is_weekend").agg(
        F.sum("delay_minutes").cast("double").alias("target_sum"), F.count(F.lit(1)).alias("rows")
    )
    return fit_least_squares(summary, trips.sparkSession)


def demand_model(loads: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Least-squares fit of head counts on the trip's time band, weekend and distance band."""
    per_trip = loads.groupBy("trip_id").agg(
        F.sum("passenger_count").alias("s"), F.count(F.lit(1)).alias("n")
    )
    labelled = _labelled_trips(trips, routes).join(per_trip, "trip_id")
    summary = labelled.groupBy("distance_band", "time_band", "is_weekend").agg(
        F.sum("s").cast("double").alias("target_sum"), F.sum("n").alias("rows")
    )
    return fit_least_squares(summary, trips.sparkSession)


def route_profiles(trips: DataFrame, routes: DataFrame, loads: DataFrame) -> DataFrame:
    """Per route with trips: mean delay, mean head count (over load rows) and distance."""
    delays = trips.groupBy("route_id").agg(F.avg("delay_minutes").alias("avg_delay"))
    per_route_loads = route_loads(trips, loads).select(
        "route_id", (F.col("passengers") / F.col("load_rows")).alias("avg_passengers")
    )
    return (
        delays.join(per_route_loads, "route_id", "left")
        .join(routes.select("route_id", "route_name", "distance_km"), "route_id")
        .select(
            "route_id",
            "route_name",
            "avg_delay",
            F.coalesce("avg_passengers", F.lit(0.0)).alias("avg_passengers"),
            F.col("distance_km").cast("double").alias("distance_km"),
        )
    )


def route_clusters(trips, routes, loads, k: int = 4, seed: int = 7) -> DataFrame:
    """Routes grouped by k-means on standardised delay, load and distance profiles."""
    profiles = route_profiles(trips, routes, loads)
    cols = ["avg_delay", "avg_passengers", "distance_km"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("route_id", "route_name", *cols, F.col("cluster").cast("int"))
