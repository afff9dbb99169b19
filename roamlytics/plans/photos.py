"""Photo and place tables: countries, quality reports, rankings and stored copies."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlytics.functions import (
    epoch_seconds,
    name_country,
    name_country_raw,
    parse_taken_at,
    strip_ws,
    tag_list,
    url_country,
    url_country_decoded,
    url_country_raw,
)
from roamlytics.operators.topk import top_k_per_group
from roamlytics.session import work_dir
from roamlytics.sources import tables
from roamlytics.sources.tables import PHOTO_COLUMNS, place_name_countries


def unique_photos(photo_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per photo_id (rows sharing a photo_id are copies of one another)."""
    cols = columns or PHOTO_COLUMNS
    return photo_df.select(*cols).distinct()


def photo_countries(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Every photo row (copies included) with a matching place, and the place's name country."""
    return (photo_df.select("photo_id", "owner", "date_taken", "place_id")
            .join(place_name_countries(place_df), "place_id")
            .select("photo_id", "owner", "date_taken", "place_id", "country"))


def place_countries(place_df: DataFrame) -> DataFrame:
    """The three country readings of each place."""
    return (place_df.select("place_id", "place_name", "place_url").dropDuplicates(["place_id"])
            .select("place_id",
                    name_country_raw("place_name").alias("name_country_raw"),
                    name_country("place_name").alias("name_country"),
                    url_country_raw("place_url").alias("url_country_raw"),
                    url_country("place_url").alias("url_country")))


def place_country_conflicts(place_df: DataFrame) -> DataFrame:
    """Places whose trimmed name country and fully decoded URL country differ."""
    p = (place_df.select("place_id", "place_name", "place_url").dropDuplicates(["place_id"])
         .select("place_id", name_country("place_name").alias("name_country"),
                 url_country_decoded("place_url").alias("url_country")))
    return p.where(F.col("name_country").isNotNull() & (F.col("url_country") != "")
                   & (F.col("name_country") != F.col("url_country")))


def unmatched_photos(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Photos whose place_id is missing (null or empty) or unknown to the places table."""
    photos = unique_photos(photo_df, ["photo_id", "owner", "place_id"])
    missing = F.col("place_id").isNull() | (F.col("place_id") == "")
    known = place_df.select("place_id").distinct()
    unknown = photos.where(~missing).join(known, "place_id", "left_anti")
    return (photos.where(missing).withColumn("reason", F.lit("missing"))
            .unionByName(unknown.withColumn("reason", F.lit("unknown")))
            .select("photo_id", "owner", "place_id", "reason"))


def photo_times(photo_df: DataFrame) -> DataFrame:
    """Each photo's date parsed to a zone-less time and epoch seconds (null when invalid)."""
    return (unique_photos(photo_df, ["photo_id", "date_taken"])
            .withColumn("taken_at", parse_taken_at("date_taken"))
            .withColumn("taken_epoch", epoch_seconds("taken_at")))


def invalid_date_report(photo_df: DataFrame) -> DataFrame:
    """Per owner with an unreadable date: distinct photos and how many have an invalid date."""
    p = unique_photos(photo_df, ["photo_id", "owner", "date_taken"])
    invalid = parse_taken_at("date_taken").isNull().cast("long")
    return (p.groupBy("owner").agg(F.count("*").alias("photos"), F.sum(invalid).alias("invalid"))
            .where(F.col("invalid") > 0))


def top_places_per_country(photo_df: DataFrame, place_df: DataFrame, k: int = 5) -> DataFrame:
    """Per country, the k places with the most distinct photos (ties by place_id)."""
    counts = (unique_photos(photo_df, ["photo_id", "place_id"])
              .groupBy("place_id").agg(F.count("*").alias("photos")))
    named = (place_df.select("place_id", "place_name").dropDuplicates(["place_id"])
             .withColumn("country", name_country("place_name")).where(F.col("country").isNotNull()))
    ranked = top_k_per_group(counts.join(named, "place_id"), ["country"],
                             [F.desc("photos"), F.asc("place_id")], k)
    return ranked.select("country", "rank", "place_id", "place_name", "photos")


def place_areas(place_df: DataFrame) -> DataFrame:
    """The areas each place lies in: place_id, area and part_of, the next wider area (null for a country).

    A name such as 'Town, Region, Country' gives the areas 'Town, Region, Country', 'Region, Country' and
    'Country'.  Empty parts of a name are left out; a place without a country lies in no area.
    """
    parts = F.filter(F.transform(F.split("place_name", ","), strip_ws), lambda part: part != "")
    named = place_df.where(name_country("place_name").isNotNull()).select("place_id", parts.alias("parts"))

    def area(first: Column) -> Column:
        return F.array_join(F.slice("parts", first, F.size("parts")), ", ")
    first = F.col("first")
    return (named.select("place_id", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("first"))
            .select("place_id", area(first).alias("area"), F.when(first < F.size("parts"), area(first + 1)).alias("part_of")).distinct())


def area_visitors(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Distinct owners and photos of each area, whatever the photos' dates: area, part_of, owners, photos.

    Photos are counted per place and owner before they meet the areas, so what is repeated for each
    level of an area is one row per place and owner, not one per photo.
    """
    counts = (unique_photos(photo_df, ["photo_id", "owner", "place_id"])
              .groupBy("place_id", "owner").agg(F.count("*").alias("photos")))
    per_owner = (counts.join(place_areas(place_df), "place_id")
                 .groupBy("area", "part_of", "owner").agg(F.sum("photos").alias("photos")))
    return per_owner.groupBy("area", "part_of").agg(F.count("*").alias("owners"), F.sum("photos").alias("photos"))


def top_tags_per_country(photo_df: DataFrame, place_df: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the k tags on the most distinct placed photos (ties by tag)."""
    tagged = (unique_photos(photo_df, ["photo_id", "place_id", "tags"])
              .join(place_name_countries(place_df), "place_id")
              .select("country", F.explode(tag_list("tags")).alias("tag")))
    counts = tagged.groupBy("country", "tag").agg(F.count("*").alias("photos"))
    ranked = top_k_per_group(counts, ["country"], [F.desc("photos"), F.asc("tag")], k)
    return ranked.select("country", "rank", "tag", "photos")


def country_visitors_approx(photo_df: DataFrame, place_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country, an estimate of the distinct owners with a placed photo (any date).

    HyperLogLog++ sketches are built per task and merged, so no task sees all owners of
    a country; ``rsd`` is the relative standard deviation of the estimate.
    """
    return (photo_df.select("owner", "place_id").join(place_name_countries(place_df), "place_id")
            .groupBy("country").agg(F.approx_count_distinct("owner", rsd).alias("visitors")))


def checkin_lines(photo_df: DataFrame) -> DataFrame:
    """Each photo row as ``owner, date_taken, place_id``; a null field is written empty."""
    fields = [F.coalesce(F.col(c), F.lit("")) for c in ("owner", "date_taken", "place_id")]
    return photo_df.select(F.concat_ws(", ", *fields).alias("line"))


def export_checkins(photo_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the check-in lines as a folder of text files and read them back."""
    checkin_lines(photo_df).write.mode("errorifexists").text(out_dir)
    return photo_df.sparkSession.read.schema("line string").option("lineSep", "\n").text(out_dir)


def store_unique_photos(photo_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the deduplicated photo table as Parquet and read it back."""
    unique_photos(photo_df).write.mode("errorifexists").parquet(out_dir)
    return photo_df.sparkSession.read.parquet(out_dir)


PARTITIONED_PHOTO_SCHEMA = T.StructType([
    T.StructField("photo_id", T.StringType()), T.StructField("owner", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("date_taken", T.StringType()),
    T.StructField("place_id", T.StringType()), T.StructField("accuracy", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
])


def store_photos_by_month(photo_df: DataFrame, out_dir: str) -> DataFrame:
    """Write deduplicated photos partitioned by year and month taken, and read them back.

    Photos with an invalid date go to the null partition.  One range shuffle on
    (year, month, photo_id) both brings copies of a photo together for deduplication
    and gives each task a contiguous slice of months, so a task writes few files and a
    busy month is split over several tasks.
    """
    taken = parse_taken_at("date_taken")
    rows = (photo_df.select(*PHOTO_COLUMNS)
            .withColumn("year", F.year(taken)).withColumn("month", F.month(taken))
            .repartitionByRange("year", "month", "photo_id")
            # copies of a photo share year and month, so this is one row per photo_id
            .dropDuplicates(["year", "month", "photo_id"])
            .sortWithinPartitions("year", "month"))
    rows.write.mode("errorifexists").partitionBy("year", "month").parquet(out_dir)
    spark = photo_df.sparkSession
    return spark.read.schema(PARTITIONED_PHOTO_SCHEMA).parquet(out_dir).select(*PARTITIONED_PHOTO_SCHEMA.names)


# ---- runners over stored tables ---------------------------------------------------------

def run_photo_countries(spark: SparkSession, folder: str) -> DataFrame:
    return photo_countries(tables.photos(spark, folder), tables.places(spark, folder))


def run_place_countries(spark: SparkSession, folder: str) -> DataFrame:
    return place_countries(tables.places(spark, folder))


def run_place_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return place_country_conflicts(tables.places(spark, folder))


def run_unmatched_photos(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_photos(tables.photos(spark, folder), tables.places(spark, folder))


def run_photo_times(spark: SparkSession, folder: str) -> DataFrame:
    return photo_times(tables.photos(spark, folder))


def run_invalid_date_report(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_date_report(tables.photos(spark, folder))


def run_area_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return area_visitors(tables.photos(spark, folder), tables.places(spark, folder))


def run_top_places_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_places_per_country(tables.photos(spark, folder), tables.places(spark, folder))


def run_top_tags_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return top_tags_per_country(tables.photos(spark, folder), tables.places(spark, folder))


def run_country_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return country_visitors_approx(tables.photos(spark, folder), tables.places(spark, folder))


def run_checkin_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_checkins(tables.photos(spark, folder), os.path.join(work_dir(spark, "checkin_export"), "lines"))


def run_photo_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return store_unique_photos(tables.photos(spark, folder), os.path.join(work_dir(spark, "photo_dedup"), "photos"))


def run_partitioned_photo_store(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(work_dir(spark, "partitioned_photo_store"), "photos")
    return store_photos_by_month(tables.photos(spark, folder), out)
