"""Suggested tags for photos, learned from the tags of other photos taken in like circumstances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import parse_taken_at, tag_list
from roamlytics.operators.topk import top_k_per_group
from roamlytics.plans.photos import unique_photos
from roamlytics.session import checkpoint_root
from roamlytics.sources import tables
from roamlytics.sources.tables import place_name_countries

CIRCUMSTANCES = ["country", "year", "place_id", "owner"]


def _usual_tags(learned: DataFrame, by: str, k: int, damping: float) -> DataFrame:
    """Per value of ``by``, its ``k`` most common tags as (minus their share of its photos, tag)."""
    known = learned.where(F.col(by).isNotNull())
    photos = known.groupBy(by).agg(F.count("*").alias("photos"))
    counts = known.select(by, F.explode("tags").alias("tag")).groupBy(by, "tag").agg(F.count("*").alias("n"))
    best = top_k_per_group(counts, [by], [F.desc("n"), F.asc("tag")], k).join(photos, by)
    return best.groupBy(by).agg(F.collect_list(F.struct((-F.col("n") / (F.col("photos") + damping)).alias("order"), "tag")).alias(f"of_{by}"))


def tag_suggestions(photo_df: DataFrame, place_df: DataFrame, held_out: Column | None = None, k: int = 5,
                    damping: float = 5.0) -> DataFrame:
    """``k`` tags for every photo without tags, and for held-out photos: photo_id, held_out, rank, tag.

    The tagged photos for which ``held_out`` is true (by default those whose photo_id ends in 7) are kept
    out of the learning, so that their own tags can judge the suggestions.

    A tag scores the largest share that it has among the learned photos of the same country, year, place
    or owner, or among all of them; ``damping`` lowers the shares of places and owners with few photos.  The
    ``k`` best tags by that score are all among the ``k`` most common ones of some circumstance, so only
    those are joined to a photo, and work and memory per photo stay the same whatever the number of tags.
    """
    checkpoint_root(photo_df.sparkSession)
    held_out = F.col("photo_id").endswith("7") if held_out is None else held_out
    photos = (unique_photos(photo_df, ["photo_id", "owner", "tags", "date_taken", "place_id"])
              .join(place_name_countries(place_df), "place_id", "left")
              .select("photo_id", "owner", "place_id", "country", F.year(parse_taken_at("date_taken")).alias("year"),
                      tag_list("tags").alias("tags"))
              .withColumn("held_out", held_out & (F.size("tags") > 0)).checkpoint())
    learned = photos.where((F.size("tags") > 0) & ~F.col("held_out")).withColumn("everywhere", F.lit(True))
    found = photos.where((F.size("tags") == 0) | F.col("held_out")).drop("tags")
    for by in CIRCUMSTANCES:
        found = found.join(_usual_tags(learned, by, k, damping), by, "left")
    found = found.withColumn("of_everywhere", _usual_tags(learned, "everywhere", k, damping).select("of_everywhere").scalar())
    usual = [F.coalesce(f"of_{by}", F.array()) for by in ("everywhere", *CIRCUMSTANCES)]
    # The best score of a tag comes first, and only the first mention of a tag stays.
    tags = F.slice(F.array_distinct(F.transform(F.array_sort(F.concat(*usual)), lambda t: t["tag"])), 1, k)
    return (found.select("photo_id", "held_out", F.posexplode(tags).alias("rank", "tag"))
            .withColumn("rank", F.col("rank") + 1))


def run_tag_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return tag_suggestions(tables.photos(spark, folder), tables.places(spark, folder))
