"""Readers of the stored Parquet tables, and the place and photo lookups derived from them.

Each reader takes the folder holding ``<name>.parquet`` and returns the table with its
fixed schema; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import name_country, name_country_raw, parse_taken_at, url_country

PHOTO_COLUMNS = ["photo_id", "owner", "tags", "date_taken", "place_id", "accuracy"]
PLACE_COLUMNS = ["place_id", "woe_id", "latitude", "longitude", "place_name", "place_type_id", "place_url"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
LANDED_COLUMNS = ["feed", "path", "line_no", "line", "landed_at"]


# Fixed schemas of the stored tables; reading with them skips schema inference.
SCHEMAS = {
    "photos": "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int",
    "places": ("place_id string, woe_id string, latitude double, longitude double, place_name string, "
               "place_type_id int, place_url string"),
    "movies": "movie_id string, title string, genres string",
    "ratings": "user_id string, movie_id string, rating string, timestamp bigint",
    "landed_lines": "feed string, path string, line_no bigint, line string, landed_at timestamp_ntz",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``folder``, with its fixed schema if known."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def place_name_countries(place_df: DataFrame, trim: bool = True, unique: bool = True) -> DataFrame:
    """Place ids with their name country; places without one are dropped.

    With ``trim=False`` the country is the raw text after the last comma, leading space
    and all, so ``' France'`` and ``'France'`` are different keys.  With ``unique=False``
    copies of a place row are kept, for callers that collapse copies later anyway.
    """
    country = name_country("place_name") if trim else name_country_raw("place_name")
    lookup = (place_df.select("place_id", country.alias("country"))
              .where(F.col("country").isNotNull() & (F.col("country") != "")))
    return lookup.dropDuplicates(["place_id"]) if unique else lookup


def place_url_countries(place_df: DataFrame) -> DataFrame:
    """One row per place_id with its plus-decoded URL country; places without one are dropped."""
    return (place_df.select("place_id", url_country("place_url").alias("country"))
            .where(F.col("country").isNotNull())
            .dropDuplicates(["place_id"]))


def placed_photos(photo_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Photos with a valid date joined to their place's country (inner join on place_id).

    Columns: photo_id, owner, date_taken, place_id, taken_at, country.  The lookup is
    joined by equality; Spark broadcasts it when its estimated size is under the
    broadcast threshold and otherwise shuffles both sides, with skewed place ids split
    by adaptive execution.
    """
    dated = (photo_df.select("photo_id", "owner", "date_taken", "place_id",
                             parse_taken_at("date_taken").alias("taken_at"))
             .where(F.col("taken_at").isNotNull()))
    return dated.join(lookup, "place_id")
