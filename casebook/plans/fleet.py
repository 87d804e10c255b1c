"""Where cars end up, and how many must stand by.

Trips run between two places: one that starts at the first ends at the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.plans.rides import COMPLETED, requests_table, trip_features

PLACES = ("City", "Airport")


def _other(place: str) -> Column:
    return F.when(F.col(place) == PLACES[0], PLACES[1]).otherwise(PLACES[0])


def _movements(rides: DataFrame, departure: Column, arrival: Column) -> DataFrame:
    """``(place, at, arrivals, requests)``: one row for each request, and one for each car that arrives."""
    asked = F.struct(F.col("pickup_point").alias("place"), departure.alias("at"), F.lit(0).alias("arrivals"), F.lit(1).alias("requests"))
    came = F.struct(_other("pickup_point").alias("place"), arrival.alias("at"), F.lit(1).alias("arrivals"), F.lit(0).alias("requests"))
    arrived = (F.col("status") == COMPLETED) & arrival.isNotNull()
    both = F.when(arrived, F.array(asked, came)).otherwise(F.array(asked))
    return rides.filter(F.col("pickup_point").isin(*PLACES)).select(F.inline(both))


def arrivals_by_hour(features: DataFrame) -> DataFrame:
    """``(place, hour, arrivals, requests, surplus)`` per place and hour of day, over all dates."""
    moved = _movements(features, F.col("request_hour"), F.col("drop_hour"))
    return moved.groupBy("place", F.col("at").alias("hour")).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("requests").alias("requests"), F.sum(F.col("arrivals") - F.col("requests")).alias("surplus")
    )


def cars_on_call(requests: DataFrame) -> DataFrame:
    """``(place, date, requests, arrivals, cars_needed, peak_ts)``: the cars each place must hold ready each day.

    A request takes a car away at once and a completed trip brings one to the
    other place; at equal times cars arrive first. The lowest balance of a day
    that starts with no car tells how many are needed.
    """
    moved = _movements(requests, F.col("request_ts"), F.col("drop_ts"))
    # One row a second, so that a day has at most 86,400 however many rides.
    ticks = moved.groupBy("place", "at").agg(F.sum("arrivals").alias("arrivals"), F.sum("requests").alias("requests"))
    ticks = ticks.withColumn("date", F.to_date("at"))
    balance = F.sum(F.col("arrivals") - F.col("requests")).over(Window.partitionBy("place", "date").orderBy("at"))
    lowest = F.min(F.struct("balance", "at"))
    daily = ticks.withColumn("balance", balance).groupBy("place", "date").agg(
        F.sum("requests").alias("requests"), F.sum("arrivals").alias("arrivals"), lowest.alias("lowest")
    )
    short = F.col("lowest.balance") < 0
    return daily.select(
        "place", "date", "requests", "arrivals",
        F.when(short, -F.col("lowest.balance")).otherwise(0).alias("cars_needed"),
        F.when(short, F.col("lowest.at")).alias("peak_ts"),
    )


def ride_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_hour(trip_features(spark, data_dir))


def standby_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return cars_on_call(requests_table(spark, data_dir))
