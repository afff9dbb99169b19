"""Catalog-table pipelines: place lookup, first visits and the per-owner visit report.

These jobs keep their intermediate results as named catalog objects - a lookup table
rebuilt by overwrite, views stacked on it and a results table - so analysts can query
each stage by name.  Reruns replace the objects and give the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import epoch_seconds, parse_taken_at, url_country, url_country_raw
from roamlytics.operators.runs import tasks_for
from roamlytics.plans.travel import STATS_COLUMNS, stats_of_visits, visits_of_placed
from roamlytics.session import work_dir
from roamlytics.sources import catalog, tables


def place_lookup_rows(place_df: DataFrame, decode_plus: bool = True) -> DataFrame:
    """One row per place_id whose URL has a country part; ``+`` made a space if asked."""
    country = url_country("place_url") if decode_plus else url_country_raw("place_url")
    return (place_df.select("place_id", country.alias("country"))
            .where(F.col("country").isNotNull()).dropDuplicates(["place_id"]))


def build_place_lookup(spark: SparkSession, db: str, place_df: DataFrame, table: str = "place_lookup",
                       decode_plus: bool = True) -> DataFrame:
    """Drop, recreate and overwrite the place lookup table in ``db``."""
    return catalog.overwrite_lookup_table(spark, db, table, place_lookup_rows(place_df, decode_plus))


def first_visits(spark: SparkSession, db: str, photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Earliest valid photo time (epoch seconds) per owner and raw URL country.

    Builds the lookup table, then stacks a lookup view and a first-visit view on it.
    Owners whose joined photos all have invalid dates get a null ``first_seen``.
    """
    build_place_lookup(spark, db, place_df, table="place_lookup_raw", decode_plus=False)
    spark.table(f"{db}.place_lookup_raw").createOrReplaceTempView("place_country_v")
    photo_df.createOrReplaceTempView("photos_v")
    joined = spark.table("photos_v").join(spark.table("place_country_v"), "place_id")
    first = (joined.groupBy("owner", "country")
             .agg(F.min(epoch_seconds(parse_taken_at("date_taken"))).alias("first_seen")))
    first.createOrReplaceTempView("first_visits_v")
    return spark.table("first_visits_v")


def first_visit_counts(first: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` (owner, country) pairs of the first-visit view with their row counts."""
    return (first.groupBy("owner", "country").agg(F.count("*").alias("n"))
            .orderBy("owner", "country").limit(n))


def _days_text(c: str) -> F.Column:
    return F.col(c).cast("decimal(20,1)").cast("string")


def report_lines(stats: DataFrame) -> DataFrame:
    """One line per owner: ``owner Country(n,max,min,avg,total), ...`` by country.

    An owner's line has one entry per country visited, so it is bounded by the number
    of countries.
    """
    item = F.concat(F.col("country"), F.lit("("), F.col("visits").cast("string"), F.lit(","),
                    F.concat_ws(",", *[_days_text(c) for c in STATS_COLUMNS[1:]]), F.lit(")"))
    per_owner = stats.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("country", item.alias("i"))))
                                           .alias("_l"))
    return per_owner.select(F.concat(F.col("owner"), F.lit(" "),
                                     F.array_join(F.col("_l.i"), ", ")).alias("answer"))


def visit_report(spark: SparkSession, db: str, db_location: str, photo_folder: str,
                 place_df: DataFrame) -> DataFrame:
    """The visit report pipeline, from catalog objects to the overwritten results table.

    1. create the database if missing and drop the old tables and views;
    2. declare an external tab-separated photo table over ``photo_folder``;
    3. build the place lookup (plus-decoded URL country) by overwrite;
    4. define the joined view (placed photos with valid dates) and the duration view
       (one row per visit);
    5. overwrite the results table with one report line per owner.
    """
    catalog.create_database(spark, db, db_location)
    catalog.drop_objects(spark, db, tables=("results", "photos_ext", "place_lookup"),
                         views=("photo_place_v", "visit_durations_v"))
    photos = catalog.declare_photo_table(spark, db, "photos_ext", photo_folder)
    lookup = build_place_lookup(spark, db, place_df)
    joined = (photos.select("photo_id", "owner", "place_id", parse_taken_at("date_taken").alias("taken_at"))
              .where(F.col("taken_at").isNotNull()).join(lookup, "place_id"))
    joined.createOrReplaceTempView("photo_place_v")
    visits_of_placed(spark.table("photo_place_v"), tasks=tasks_for(photos)).createOrReplaceTempView("visit_durations_v")
    stats = stats_of_visits(spark.table("visit_durations_v"))
    return catalog.overwrite_text_table(spark, db, "results", report_lines(stats), "answer")


# ---- runners over stored tables ---------------------------------------------------------

def _database(spark: SparkSession, job: str) -> tuple[str, str]:
    location = work_dir(spark, job)
    return f"{job}_{os.path.basename(location)[:12]}", location


def run_place_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    db, location = _database(spark, "place_lookup")
    catalog.create_database(spark, db, location)
    return build_place_lookup(spark, db, tables.places(spark, folder))


def run_first_visits(spark: SparkSession, folder: str) -> DataFrame:
    db, location = _database(spark, "first_visits")
    catalog.create_database(spark, db, location)
    return first_visits(spark, db, tables.photos(spark, folder), tables.places(spark, folder))


def run_first_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return first_visit_counts(run_first_visits(spark, folder))
