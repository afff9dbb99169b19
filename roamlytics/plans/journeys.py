"""Journeys of photo owners: distances, trips away from home, popular routes, and where photos without a place were taken.

Dates, countries and visits are read as in ``plans.travel``.  All jobs order an owner's photos in time
through ``operators.neighbours``, so an owner with a large share of all photos never sits in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import distance_km, epoch_seconds, great_circle_km, parse_taken_at
from roamlytics.operators.neighbours import nearest_in_time, numbered, with_neighbours
from roamlytics.operators.ordered import fold_in_order
from roamlytics.operators.runs import DEFAULT_BUCKET_SECONDS
from roamlytics.plans.travel import DAY, user_home_country, visits
from roamlytics.session import checkpoint_root
from roamlytics.sources import tables
from roamlytics.sources.tables import place_name_countries


def unplaced_photo_countries(photo_df: DataFrame, place_df: DataFrame,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each dated photo without a known place, the country of its owner's placed photo nearest in time.

    Columns: photo_id, owner, taken_at, country and gap_seconds, the time between the two photos.  Ties
    go to the earlier photo, then to the first country.  Both are null for an owner without placed photos.
    """
    dated = (photo_df.select("photo_id", "owner", "place_id", parse_taken_at("date_taken").alias("taken_at"))
             .where(F.col("taken_at").isNotNull()).join(place_name_countries(place_df), "place_id", "left"))
    unplaced = dated.where(F.col("country").isNull()).select("photo_id", "owner", "taken_at")
    placed = dated.where(F.col("country").isNotNull()).select("owner", "taken_at", "country")
    near = nearest_in_time(unplaced, placed, "owner", "taken_at", bucket_seconds)
    gap = F.abs(epoch_seconds("taken_at") - epoch_seconds("near.taken_at"))
    # Copies of a photo are equal rows; only the few unplaced photos are shuffled to drop them.
    return near.select("photo_id", "owner", "taken_at", "near.country", gap.alias("gap_seconds")).distinct()


def located_photos(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Dated photos (photo_id, owner, place_id, taken_at) with the latitude and longitude of their place."""
    located = place_df.select("place_id", "latitude", "longitude").where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    dated = (photo_df.select("photo_id", "owner", "place_id", parse_taken_at("date_taken").alias("taken_at"))
             .where(F.col("taken_at").isNotNull()))
    return dated.join(located, "place_id")


def travel_distances(photo_df: DataFrame, place_df: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per owner: the length of the way from photo to photo, and of its longest leg, in kilometres.

    Copies of a photo or place row lie zero kilometres apart, so they need no removal.
    """
    points = located_photos(photo_df, place_df).select(
        "owner", "taken_at", "photo_id", F.struct("latitude", "longitude").alias("at"))
    ordered = with_neighbours(points, "owner", ["taken_at", "photo_id"], "at", bucket_seconds)
    leg = great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("at.latitude"), F.col("at.longitude"))
    return ordered.groupBy("owner").agg(F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km"),
                                        F.coalesce(F.max(leg), F.lit(0.0)).alias("longest_leg_km"))


def trips_abroad(visit_df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each owner's trips: maximal runs of visits outside the owner's home country.

    Columns: owner, trip (1, 2, ... per owner), started_at, ended_at, days and countries in order of
    first visit.  All visits of a trip have the same last visit home before them, which names the trip;
    so trips before the first and after the last visit home need no special treatment.
    """
    home = user_home_country(visit_df).select("owner", F.col("country").alias("home"))
    order = ["started_at", "country"]
    marked = (visit_df.select("owner", F.col("start_at").alias("started_at"), "country", "end_at").join(home, "owner")
              .withColumn("at_home", F.when(F.col("country") == F.col("home"), F.struct(*order))))
    away = with_neighbours(marked, "owner", order, "at_home", bucket_seconds).where(F.col("at_home").isNull())
    first = F.min(F.struct(*order)).alias("first")
    per_country = away.groupBy("owner", "before", "country").agg(first, F.max("end_at").alias("ended_at"))
    trips = (per_country.groupBy("owner", "before")
             .agg(F.sort_array(F.collect_list("first")).alias("stops"), F.max("ended_at").alias("ended_at"))
             .select("owner", F.col("stops")[0]["started_at"].alias("started_at"), F.col("stops")[0]["country"].alias("first_country"),
                     "ended_at", F.col("stops.country").alias("countries")))
    days = (epoch_seconds("ended_at") - epoch_seconds("started_at")) / DAY
    return numbered(trips, "owner", ["started_at", "first_country"], "trip", bucket_seconds).select(
        "owner", "trip", "started_at", "ended_at", days.alias("days"), "countries")


def popular_routes(visit_df: DataFrame, least_share: float = 0.01, least_countries: int = 3,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Routes that at least two owners and ``least_share`` of all owners took: route, countries, owners.

    A route is a sequence of countries that an owner visited one right after the other; its text joins
    them by ' > '.  Routes grow by one country at a time: a longer one can be popular only where two
    popular ones overlap, so unpopular stretches of a history are left early, and no task holds a history.
    """
    spark = visit_df.sparkSession
    checkpoint_root(spark)
    visit = numbered(visit_df.select("owner", "start_at", "country"), "owner", ["start_at", "country"], "visit", bucket_seconds)
    taken = visit.select("owner", "visit", F.array("country").alias("stops")).checkpoint()
    least = max(2, math.ceil(round(taken.select("owner").distinct().count() * least_share, 6)))
    found = spark.createDataFrame([], "route string, countries int, owners long")
    length = 1
    while True:
        popular = taken.select("stops", "owner").distinct().groupBy("stops").agg(F.count("*").alias("owners")).where(F.col("owners") >= least).checkpoint()
        if popular.isEmpty():
            return found
        if length >= least_countries:
            found = found.unionByName(popular.select(F.array_join("stops", " > ").alias("route"), F.lit(length).alias("countries"), "owners"))
        taken = taken.join(popular, "stops", "left_semi")
        following = taken.select("owner", (F.col("visit") - 1).alias("visit"), F.element_at("stops", -1).alias("next"))
        taken = taken.join(following, ["owner", "visit"]).select("owner", "visit", F.array_append("stops", F.col("next")).alias("stops")).checkpoint()
        length += 1


def stay_opener(radius_km: float):
    """A step for ``fold_in_order``: whether a photo lies too far from the current stay's first one, and so opens the next."""
    def step(stay: dict | None, photo: dict) -> tuple[dict, bool]:
        at = {"latitude": photo["latitude"], "longitude": photo["longitude"]}
        if stay is None or distance_km(*stay.values(), *at.values()) > radius_km:
            return at, True
        return stay, False
    return step


def regional_stays(photo_df: DataFrame, place_df: DataFrame, radius_km: float = 50.0,
                   bucket_seconds: int = 30 * DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each owner's travels as stays within ``radius_km`` of where the stay began, whatever the country.

    Columns: owner, stay (1, 2, ... per owner), place_id of its first photo, start_at, end_at (when the
    next stay starts, or the owner's last photo) and photos.
    """
    located = located_photos(photo_df, place_df)  # copies of a photo are dropped where it is put in order
    order = ["taken_at", "photo_id"]
    opened = fold_in_order(located, "owner", order, stay_opener(radius_km), "struct<latitude:double,longitude:double>", "boolean", bucket_seconds)
    opened = opened.select("owner", *order, F.when(F.col("result"), F.struct(*order, "place_id")).alias("first"))
    stays = (with_neighbours(opened, "owner", order, "first", bucket_seconds)
             .groupBy("owner", F.coalesce("first", "before").alias("first"))
             .agg(F.count("*").alias("photos"), F.max("taken_at").alias("last_at"), F.max("after.taken_at").alias("next_at"))
             .select("owner", "first.*", "photos", F.coalesce("next_at", "last_at").alias("end_at")))
    return numbered(stays, "owner", order, "stay", bucket_seconds).select(
        "owner", "stay", "place_id", F.col("taken_at").alias("start_at"), "end_at", "photos")


# ---- runners over stored tables ---------------------------------------------------------

def run_unplaced_photo_countries(spark: SparkSession, folder: str) -> DataFrame:
    return unplaced_photo_countries(tables.photos(spark, folder), tables.places(spark, folder))


def run_travel_distances(spark: SparkSession, folder: str) -> DataFrame:
    return travel_distances(tables.photos(spark, folder), tables.places(spark, folder))


def run_regional_stays(spark: SparkSession, folder: str) -> DataFrame:
    return regional_stays(tables.photos(spark, folder), tables.places(spark, folder))


def run_popular_routes(spark: SparkSession, folder: str) -> DataFrame:
    return popular_routes(visits(tables.photos(spark, folder), tables.places(spark, folder)))


def run_trips_abroad(spark: SparkSession, folder: str) -> DataFrame:
    return trips_abroad(visits(tables.photos(spark, folder), tables.places(spark, folder)))
