"""Movies to recommend to each user, without comparing every user with every movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.functions import decimal_or_null, strip_ws
from roamlytics.operators.numbering import numbered_rows
from roamlytics.plans.models import TEST_FROM_EPOCH
from roamlytics.sources import tables


def _ranked_movies(movie_df: DataFrame, past: DataFrame, damping: float) -> DataFrame:
    """All movies with their position from the best on, by mean rating, damped towards the overall mean."""
    overall = past.agg(F.avg("rating").alias("mean")).select("mean").scalar()
    sums = past.groupBy("movie_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    score = (F.coalesce("total", F.lit(0.0)) + damping * overall) / (F.coalesce("n", F.lit(0)) + damping)
    scored = movie_df.select("movie_id", "title").join(sums, "movie_id", "left").select("movie_id", "title", score.alias("score"))
    return numbered_rows(scored, [F.desc_nulls_last("score"), F.asc("movie_id")])


def movie_recommendations(movie_df: DataFrame, rating_df: DataFrame, k: int = 10, damping: float = 10.0,
                          until_epoch: int = TEST_FROM_EPOCH) -> DataFrame:
    """The ``k`` best movies that each user has not rated yet: user_id, rank (from 1), movie_id, title.

    Only ratings before ``until_epoch`` count, and only users with a readable one get recommendations
    (fewer than ``k`` if they have rated nearly everything).  Movies are ranked once for everybody; what a
    user has not rated are the gaps between the positions of the movies they did rate, so the work per
    user grows with their ratings, never with the catalogue.
    """
    past = (rating_df.where(F.col("timestamp") < until_epoch)
            .select("user_id", strip_ws("movie_id").alias("movie_id"), decimal_or_null("rating").alias("rating"))
            .join(movie_df.select("movie_id"), "movie_id", "left_semi"))
    ranked = _ranked_movies(movie_df, past, damping)
    rated = (past.join(ranked.select("movie_id", "position"), "movie_id")
             .groupBy("user_id", "position").agg(F.count("rating").alias("readable")))
    end = rated.groupBy("user_id").agg(F.sum("readable").alias("readable")).where("readable > 0").select(
        "user_id", ranked.select(F.count("*")).scalar().alias("position"))
    by_position = Window.partitionBy("user_id").orderBy("position")
    gaps = (rated.join(end.select("user_id"), "user_id", "left_semi").select("user_id", "position").unionByName(end)
            .select("user_id", (F.lag("position", 1, -1).over(by_position) + 1).alias("first"), (F.col("position") - 1).alias("last"),
                    (F.row_number().over(by_position) - 1).alias("rated_before"))
            .withColumn("skipped", F.col("first") - F.col("rated_before"))  # unrated movies before this gap
            .where((F.col("first") <= F.col("last")) & (F.col("skipped") < k)))
    stop = F.least(F.col("last"), F.col("first") + (k - 1) - F.col("skipped"))
    chosen = gaps.select("user_id", "first", "skipped", F.explode(F.sequence("first", stop)).alias("position"))
    rank = (F.col("skipped") + F.col("position") - F.col("first") + 1).cast("int")
    return chosen.join(ranked, "position").select("user_id", rank.alias("rank"), "movie_id", "title")


def run_movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return movie_recommendations(tables.movies(spark, folder), tables.ratings(spark, folder))
