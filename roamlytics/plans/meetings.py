"""What owners have in common: days at the same place, and countries that the same owners visited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import parse_taken_at
from roamlytics.operators.pairs import BLOCK_ITEMS, pairs_within
from roamlytics.sources import tables
from roamlytics.sources.tables import place_name_countries, placed_photos

# Place types small enough for a meeting: neighbourhoods and towns.
MEETING_PLACE_TYPES = [22, 7]


def travel_companions(photo_df: DataFrame, place_df: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of owners who photographed the same town or neighbourhood on the same day.

    Columns: owner_a, owner_b (a before b), days and places on which they met, first_day and last_day.
    """
    small = place_df.where(F.col("place_type_id").isin(MEETING_PLACE_TYPES)).select("place_id").distinct()
    seen = (photo_df.select("owner", "place_id", F.to_date(parse_taken_at("date_taken")).alias("day"))
            .where(F.col("day").isNotNull()).join(small, "place_id", "left_semi").distinct())
    met = pairs_within(seen, ["place_id", "day"], "owner", block_items)
    return met.groupBy(F.col("a").alias("owner_a"), F.col("b").alias("owner_b")).agg(
        F.count_distinct("day").alias("days"), F.count_distinct("place_id").alias("places"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def country_pair_overlap(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Per pair of countries, how many owners visited both: country_a, country_b (a before b), owners.

    Owners with the same set of countries are counted first, so pairs are formed once per different set,
    whose size the number of countries bounds.
    """
    been = placed_photos(photo_df, place_name_countries(place_df, unique=False)).select("owner", "country").distinct()
    sets = (been.groupBy("owner").agg(F.sort_array(F.collect_list("country")).alias("countries"))
            .groupBy("countries").agg(F.count("*").alias("n")))
    firsts = sets.select("countries", "n", F.posexplode("countries").alias("at", "country_a"))
    pairs = firsts.select("country_a", "n", F.explode(F.slice("countries", F.col("at") + 2, F.size("countries"))).alias("country_b"))
    return pairs.groupBy("country_a", "country_b").agg(F.sum("n").alias("owners"))


# ---- runners over stored tables ---------------------------------------------------------

def run_travel_companions(spark: SparkSession, folder: str) -> DataFrame:
    return travel_companions(tables.photos(spark, folder), tables.places(spark, folder))


def run_country_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return country_pair_overlap(tables.photos(spark, folder), tables.places(spark, folder))
