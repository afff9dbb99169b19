"""Travel from geotagged photos: country visits and what follows from them.

A photo is placed when its ``place_id`` names a place whose name has a country (the
trimmed text after the last comma) and its ``date_taken`` is a valid date.  Per owner,
placed photos ordered by time then country form visits: maximal runs in one country,
each lasting until the first photo of the next visit, the last until the owner's last
photo.  Copies of photo rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import epoch_seconds, parse_taken_at, year_month
from roamlytics.operators.runs import DEFAULT_BUCKET_SECONDS, detect_runs, tasks_for
from roamlytics.operators.topk import top_k, top_k_per_group
from roamlytics.session import work_dir
from roamlytics.sources import tables
from roamlytics.sources.tables import place_name_countries, placed_photos

DAY = 86400

STATS_COLUMNS = ["visits", "max_days", "min_days", "avg_days", "total_days"]


def visits(photo_df: DataFrame, place_df: DataFrame, trim: bool = True,
           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per visit: owner, country, start_at, end_at, seconds, photos, next_country."""
    # Copies of a place only repeat photo rows, which run detection collapses.
    placed = placed_photos(photo_df, place_name_countries(place_df, trim=trim, unique=False))
    return visits_of_placed(placed, bucket_seconds, tasks_for(photo_df))


def visits_of_placed(placed: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, tasks: int | None = None) -> DataFrame:
    """Visits from placed photos (owner, taken_at, country, photo_id)."""
    runs = detect_runs(placed, key="owner", time="taken_at", state="country", item="photo_id",
                       bucket_seconds=bucket_seconds, tasks=tasks)
    return runs.select("owner", "country", "start_at", "end_at", "seconds",
                       F.col("items").alias("photos"), F.col("next_state").alias("next_country"))


def round_days(seconds: Column) -> Column:
    """Seconds as days rounded half up to one decimal, computed exactly in integers."""
    return F.floor((seconds + 4320) / F.lit(8640)).cast("double") / 10


def round_mean_days(total_seconds: Column, n: Column) -> Column:
    """Mean of ``n`` lengths summing to ``total_seconds``, in days rounded half up to one decimal."""
    return F.floor((total_seconds + n * 4320) / (n * 8640)).cast("double") / 10


def stats_of_visits(visit_df: DataFrame, keys: tuple[str, ...] = ("owner", "country")) -> DataFrame:
    """Per ``keys`` (owner and country): visit count and max, min, average and total days (rounded)."""
    agg = visit_df.groupBy(*keys).agg(
        F.count("*").alias("visits"), F.max("seconds").alias("mx"), F.min("seconds").alias("mn"),
        F.sum("seconds").alias("total"), F.min("start_at").alias("first_start"))
    return agg.select(*keys, "visits",
                      round_days(F.col("mx")).alias("max_days"),
                      round_days(F.col("mn")).alias("min_days"),
                      round_mean_days(F.col("total"), F.col("visits")).alias("avg_days"),
                      round_days(F.col("total")).alias("total_days"),
                      "first_start")


def visit_stats(photo_df: DataFrame, place_df: DataFrame, trim: bool = True) -> DataFrame:
    """Per owner and country: visits and max, min, average and total days."""
    return stats_of_visits(visits(photo_df, place_df, trim=trim)).drop("first_start")


def visit_stats_by_year(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Per owner, country and calendar year a visit started: the visit statistics of that year.

    A visit that runs into the next year counts, whole, in the year it started, so the
    yearly visit counts of an owner and country add up to their overall count.
    """
    dated = visits(photo_df, place_df).withColumn("year", F.year("start_at"))
    return stats_of_visits(dated, ("owner", "country", "year")).drop("first_start")


def visit_summary(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """One row per owner: per-country statistics ordered by the owner's first visit there.

    The list holds one element per visited country, so its size is bounded by the
    number of countries, whatever the owner's photo count.
    """
    stats = stats_of_visits(visits(photo_df, place_df))
    entry = F.struct("first_start", "country", *STATS_COLUMNS)
    return (stats.groupBy("owner").agg(F.sort_array(F.collect_list(entry)).alias("_c"))
            .select("owner", F.transform("_c", lambda x: F.struct(
                x["country"].alias("country"), *[x[c].alias(c) for c in STATS_COLUMNS])).alias("countries")))


def user_timelines(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Each owner's photos as (date_taken, country) pairs, by time, country, then date text.

    One row per owner is the requested shape, so an owner's whole timeline is one array
    in one task; the visit jobs never build it.
    """
    placed = placed_photos(photo_df, place_name_countries(place_df))
    entry = F.struct("taken_at", "country", "date_taken")
    return (placed.groupBy("owner").agg(F.sort_array(F.collect_list(entry)).alias("_t"))
            .select("owner", F.transform("_t", lambda x: F.struct(
                x["date_taken"].alias("date_taken"), x["country"].alias("country"))).alias("timeline")))


def country_stay_totals(visit_df: DataFrame) -> DataFrame:
    """Per country: distinct visitors, visits, total and mean visit days (unrounded)."""
    return (visit_df.groupBy("country")
            .agg(F.count_distinct("owner").alias("visitors"), F.count("*").alias("visits"),
                 F.sum("seconds").alias("_s"))
            .select("country", "visitors", "visits", (F.col("_s") / DAY).alias("total_days"),
                    (F.col("_s") / DAY / F.col("visits")).alias("avg_days")))


def country_return_visitors(visit_df: DataFrame) -> DataFrame:
    """Per country: distinct visitors, those with two or more visits, and their share."""
    per_owner = visit_df.groupBy("country", "owner").agg(F.count("*").alias("_n"))
    return (per_owner.groupBy("country")
            .agg(F.count("*").alias("visitors"), F.count(F.when(F.col("_n") >= 2, 1)).alias("returning"))
            .withColumn("return_share", F.col("returning") / F.col("visitors")))


def country_transitions(visit_df: DataFrame) -> DataFrame:
    """Moves from one visit's country to the next visit's, with counts and distinct owners."""
    return (visit_df.where(F.col("next_country").isNotNull())
            .groupBy(F.col("country").alias("from_country"), F.col("next_country").alias("to_country"))
            .agg(F.count("*").alias("moves"), F.count_distinct("owner").alias("owners")))


def top_travelers(visit_df: DataFrame, k: int = 10) -> DataFrame:
    """The k owners with the most distinct countries, then most visits, then owner."""
    per_owner = visit_df.groupBy("owner").agg(F.count_distinct("country").alias("countries"),
                                              F.count("*").alias("visits"))
    ranked = top_k(per_owner, [F.desc("countries"), F.desc("visits"), F.asc("owner")], k)
    return ranked.select("rank", "owner", "countries", "visits")


def longest_visits(visit_df: DataFrame, k: int = 3) -> DataFrame:
    """Per country, the k longest visits (ties: earlier start, then owner)."""
    ranked = top_k_per_group(visit_df, ["country"],
                             [F.desc("seconds"), F.asc("start_at"), F.asc("owner")], k)
    return ranked.select("country", "rank", "owner", "start_at", "seconds")


def monthly_country_visits(visit_df: DataFrame) -> DataFrame:
    """Visits and distinct visitors per country and month (``yyyy-MM``) the visit started."""
    return (visit_df.groupBy("country", year_month("start_at").alias("month"))
            .agg(F.count("*").alias("visits"), F.count_distinct("owner").alias("visitors")))


def user_home_country(visit_df: DataFrame) -> DataFrame:
    """Per owner, the country with the most visit time (ties: more visits, then country)."""
    per_country = visit_df.groupBy("owner", "country").agg(F.sum("seconds").alias("_s"),
                                                           F.count("*").alias("visits"))
    best = top_k_per_group(per_country, ["owner"], [F.desc("_s"), F.desc("visits"), F.asc("country")], 1)
    return best.select("owner", "country", (F.col("_s") / DAY).alias("total_days"), "visits")


def user_travel_profile(visit_df: DataFrame) -> DataFrame:
    """Per owner: placed photos, countries, visits, first and last photo time and their span."""
    prof = visit_df.groupBy("owner").agg(
        F.sum("photos").alias("photos"), F.count_distinct("country").alias("countries"),
        F.count("*").alias("visits"), F.min("start_at").alias("first_at"), F.max("end_at").alias("last_at"))
    span = (epoch_seconds("last_at") - epoch_seconds("first_at")) / DAY
    return prof.select("owner", "photos", "countries", "visits", "first_at", "last_at", span.alias("span_days"))


def stay_length_quantiles(visit_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: visit count and approximate median and 90th percentile of visit days.

    ``percentile_approx`` keeps a bounded quantile sketch per country and merges the
    sketches across tasks; its rank error is at most ``visits / accuracy``.
    """
    q = F.percentile_approx(F.col("seconds") / DAY, [0.5, 0.9], accuracy)
    return (visit_df.groupBy("country").agg(F.count("*").alias("visits"), q.alias("_q"))
            .select("country", "visits", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days")))


# ---- runners over stored tables ---------------------------------------------------------

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.photos(spark, folder), tables.places(spark, folder)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return visits(*_inputs(spark, folder))


def run_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _visits(spark, folder).select("owner", "country", "start_at", "end_at", "seconds", "photos")


def run_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    return visit_stats(*_inputs(spark, folder))


def run_visit_stats_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    return visit_stats(*_inputs(spark, folder), trim=False)


def run_visit_stats_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return visit_stats_by_year(*_inputs(spark, folder))


def run_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return visit_summary(*_inputs(spark, folder))


def run_user_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return user_timelines(*_inputs(spark, folder))


def run_country_stay_totals(spark: SparkSession, folder: str) -> DataFrame:
    return country_stay_totals(_visits(spark, folder))


def run_country_return_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return country_return_visitors(_visits(spark, folder))


def run_country_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return country_transitions(_visits(spark, folder))


def run_top_travelers(spark: SparkSession, folder: str) -> DataFrame:
    return top_travelers(_visits(spark, folder))


def run_longest_visits(spark: SparkSession, folder: str) -> DataFrame:
    return longest_visits(_visits(spark, folder))


def run_monthly_country_visits(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_country_visits(_visits(spark, folder))


def run_user_home_country(spark: SparkSession, folder: str) -> DataFrame:
    return user_home_country(_visits(spark, folder))


def run_user_travel_profile(spark: SparkSession, folder: str) -> DataFrame:
    return user_travel_profile(_visits(spark, folder))


def run_stay_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stay_length_quantiles(_visits(spark, folder))


# ---- the timeline job with every stage saved --------------------------------------------

TIMELINE_SCHEMA = "owner string, timeline array<struct<date_taken:string,country:string>>"
JOINED_SCHEMA = "owner string, date_taken string, country string"


def timelines_with_stages(photo_df: DataFrame, place_df: DataFrame, out_dir: str) -> DataFrame:
    """The timeline job saving each stage as JSON lines under ``out_dir``.

    Stages: ``raw_photos`` (every photo row as read), ``place_lookup`` (place_id and
    trimmed name country), ``joined`` (owner, date_taken, country), ``by_date`` (joined
    rows ordered by parsed time), ``by_owner`` (ordered by owner, time, country) and
    ``timelines``.  The join is computed once: later stages read the written ``joined``
    stage.  Rows without a valid date come first in the ordered stages and have no place in
    a timeline.  Ordered stages are globally sorted, so reading their files and lines in
    order gives the rows in order.  Returns the timelines as read back.
    """
    spark = photo_df.sparkSession

    def path(stage: str) -> str:
        return f"{out_dir}/{stage}"

    photo_df.write.mode("errorifexists").json(path("raw_photos"))
    lookup = place_name_countries(place_df)
    lookup.write.mode("errorifexists").json(path("place_lookup"))
    photo_df.select("owner", "date_taken", "place_id").join(lookup, "place_id").select(
        "owner", "date_taken", "country").write.mode("errorifexists").json(path("joined"))
    joined = (spark.read.schema(JOINED_SCHEMA).json(path("joined"))
              .withColumn("taken_at", parse_taken_at("date_taken")))
    (joined.orderBy("taken_at", "country", "owner", "date_taken").drop("taken_at")
     .write.mode("errorifexists").json(path("by_date")))
    (joined.orderBy("owner", "taken_at", "country", "date_taken").drop("taken_at")
     .write.mode("errorifexists").json(path("by_owner")))
    entry = F.struct("taken_at", "country", "date_taken")
    (joined.where(F.col("taken_at").isNotNull()).groupBy("owner").agg(F.sort_array(F.collect_list(entry)).alias("_t"))
     .select("owner", F.transform("_t", lambda x: F.struct(
         x["date_taken"].alias("date_taken"), x["country"].alias("country"))).alias("timeline"))
     .write.mode("errorifexists").json(path("timelines")))
    return spark.read.schema(TIMELINE_SCHEMA).json(path("timelines"))


def run_visit_stage_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return timelines_with_stages(*_inputs(spark, folder), work_dir(spark, "visit_stage_outputs"))
