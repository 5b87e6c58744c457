"""Delay models and route-level monitoring built on the KPI inputs.

Models use Spark ML pipelines (distributed training over the fact table):
categorical route and carrier are indexed and one-hot encoded, the scheduled
hour and the weekday become numeric features. Each job reports held-out
metrics next to a naive baseline, so a reader can tell whether the model
learns anything. Without legs to learn from, the metrics are NULL.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.delays import delay_or_zero, rounded_ratio, route_label
from punctual.schemas import ON_TIME_MINUTES
from punctual.session import cut_lineage

CATEGORICAL = ["route", "airline"]
NUMERIC = ["sched_hour", "weekday", "day_of_year"]


def leg_features(facts: DataFrame) -> DataFrame:
    """Legs with a scheduled departure: features plus both targets.

    Only legs with a known departure delay are labelled for training.
    """
    return (
        facts.where(F.col("sched_dep_ts").isNotNull() & F.col("dep_delay_min").isNotNull())
        .select(
            route_label().alias("route"),
            "airline",
            F.hour("sched_dep_ts").cast("double").alias("sched_hour"),
            F.dayofweek("flight_date").cast("double").alias("weekday"),
            F.dayofyear("flight_date").cast("double").alias("day_of_year"),
            F.col("dep_delay_min").cast("double").alias("delay"),
            F.when(delay_or_zero() <= ON_TIME_MINUTES, 1.0).otherwise(0.0).alias("on_time"),
            # Deterministic split: a leg's hash decides train or test.
            (F.pmod(F.xxhash64(*[F.col(c) for c in ("flight_date", "airline", "flight_num", "origin", "destination")]), F.lit(5)) == 0).alias("is_test"),
        )
    )


def _features_pipeline(estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler, estimator])


def _predictions(estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with a ``prediction`` of the model fitted to ``train``, NULL if that has no rows."""
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(None).cast("double"))
    return _features_pipeline(estimator).fit(train).transform(test)


def departure_delay_regression(facts: DataFrame) -> DataFrame:
    """Train a linear model of delay minutes; report held-out error against the mean."""
    data = cut_lineage(leg_features(facts))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    estimator = LinearRegression(featuresCol="features", labelCol="delay", regParam=0.1, elasticNetParam=0.0)
    mean_delay = train.agg(F.avg("delay")).first()[0]
    scored = _predictions(estimator, train, test)
    err = F.col("prediction") - F.col("delay")
    base = F.lit(mean_delay).cast("double") - F.col("delay")
    return scored.agg(
        F.lit("linear_regression").alias("model"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
    )


def on_time_classifier(facts: DataFrame) -> DataFrame:
    """Train a logistic model of on-time departure; report held-out accuracy and AUC proxy."""
    data = cut_lineage(leg_features(facts))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    share = train.agg(F.avg("on_time")).first()[0]
    majority = None if share is None else float(share >= 0.5)
    scored = _predictions(LogisticRegression(featuresCol="features", labelCol="on_time", regParam=0.01), train, test)
    return scored.agg(
        F.lit("logistic_regression").alias("model"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("on_time")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority).cast("double") == F.col("on_time")).cast("double")).alias("baseline_accuracy"),
        (F.sum(F.col("prediction") * F.col("on_time")) / F.greatest(F.sum("prediction"), F.lit(1.0))).alias("precision"),
        (F.sum(F.col("prediction") * F.col("on_time")) / F.greatest(F.sum("on_time"), F.lit(1.0))).alias("recall"),
    )


def route_day_anomalies(facts: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Route-days whose mean departure delay is far from the route's usual level.

    A day's mean over n legs has standard error sd / sqrt(n), where sd is the
    spread of the route's leg delays over all days; the day is flagged when
    its mean lies more than ``threshold`` standard errors from the route's
    mean. ``route_legs`` tells how many legs the route's level rests on.
    Everything is sums and counts per route and per route-day.
    """
    d = delay_or_zero().cast("double")
    legs = facts.select(route_label().alias("route"), "flight_date", d.alias("d"))
    daily = legs.groupBy("route", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("d").alias("day_mean")
    )
    usual = legs.groupBy("route").agg(
        F.count(F.lit(1)).alias("route_legs"), F.avg("d").alias("route_mean"), F.stddev_pop("d").alias("route_sd")
    )
    scored = daily.join(usual, "route").withColumn(
        "score",
        F.when(
            F.col("route_sd") > 0,
            (F.col("day_mean") - F.col("route_mean")) / (F.col("route_sd") / F.sqrt(F.col("flights"))),
        ),
    )
    return scored.where(F.abs(F.col("score")) > threshold).select(
        "route",
        "flight_date",
        F.col("flights").cast("int").alias("flights"),
        F.round("day_mean", 2).alias("avg_dep_delay_min"),
        F.round("route_mean", 2).alias("route_avg_dep_delay_min"),
        F.round("score", 2).alias("score"),
        F.when(F.col("score") > 0, "worse").otherwise("better").alias("direction"),
        "route_legs",
    )


def route_delay_forecast(facts: DataFrame, horizon: int = 7, half_life_days: int = 28) -> DataFrame:
    """Forecast each route's daily mean departure delay for the ``horizon`` days after the last date of all facts.

    For each future day, the mean delay of the route's legs on the same weekday,
    over its whole history; a leg's weight halves every ``half_life_days`` days.
    Without such legs, the mean over all of the route's legs.
    """
    last = facts.agg(F.max("flight_date").alias("last_date"))
    weight = F.pow(F.lit(0.5), F.datediff("last_date", "flight_date") / half_life_days)
    daily = (
        facts.groupBy(route_label().alias("route"), "flight_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(delay_or_zero()).alias("s"))
        .join(F.broadcast(last))
        .withColumn("w", weight)
    )
    sums = [F.sum(F.col("n") * F.col("w")), F.sum(F.col("s") * F.col("w")), F.sum("n")]
    by_weekday = daily.groupBy("route", F.dayofweek("flight_date").alias("weekday")).agg(
        *[c.alias(name) for c, name in zip(sums, ("wn", "ws", "wlegs"))]
    )
    overall = daily.groupBy("route", "last_date").agg(*[c.alias(name) for c, name in zip(sums, ("an", "as_", "alegs"))])
    future = overall.select(
        "route", "an", "as_", "alegs",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date"),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    joined = future.join(by_weekday, ["route", "weekday"], "left")
    return joined.select(
        "route",
        "forecast_date",
        F.round(F.coalesce(F.col("ws") / F.col("wn"), F.col("as_") / F.col("an")), 2).alias("forecast_avg_dep_delay_min"),
        F.when(F.col("wn").isNotNull(), "same_weekday").otherwise("all_days").alias("method"),
        F.coalesce("wlegs", "alegs").alias("basis_legs"),
    )
