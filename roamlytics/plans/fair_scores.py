"""Movie scores that allow for harsh and generous raters and for movies with few ratings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.plans.movies import readable_ratings
from roamlytics.session import checkpoint_root
from roamlytics.sources import tables


def _crossed(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Per movie, how much its raters' offsets change with the movie offsets ``direction`` of ``values``."""
    by_user = (pairs.join(values.select("movie_id", "direction"), "movie_id")
               .groupBy("user_id").agg(F.sum(F.col("n") * F.col("direction")).alias("pull")))
    return pairs.join(by_user, "user_id").groupBy("movie_id").agg(F.sum(F.col("share") * F.col("pull")).alias("crossed"))


def fair_movie_scores(movie_df: DataFrame, rating_df: DataFrame, damping: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """Per movie with a readable rating: movie_id, title, n_ratings and its score.

    A rating is taken as the overall mean plus an offset of its user and one of its movie.  The offsets
    are those with the least sum of squared errors plus ``damping`` times the sum of squared offsets; the
    score is the mean plus the movie's offset, at most ``tolerance`` from the exact solution.

    Given the movies' offsets, each user's follows from their own ratings.  Putting that in leaves linear
    equations for the movies alone, solved by conjugate gradients: a step is two joins and two grouped
    sums over the (user, movie) pairs, and few steps are needed even if groups of users share no movies.
    Only sums over all movies reach the driver.
    """
    checkpoint_root(rating_df.sparkSession)
    counted = readable_ratings(rating_df).join(movie_df.select("movie_id"), "movie_id", "left_semi")
    pairs = counted.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum("value").alias("total")).checkpoint()
    n, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.0
    pairs = pairs.withColumn("excess", F.col("total") - F.col("n") * mean)
    users = pairs.groupBy("user_id").agg((F.sum("n") + damping).alias("weight"), F.sum("excess").alias("user_excess"))
    pairs = (pairs.join(users, "user_id")
             .select("user_id", "movie_id", "n", "excess", "user_excess", (F.col("n") / F.col("weight")).alias("share")).checkpoint())
    # The error of the equations at offsets of zero, and the first direction to go in.
    state = (pairs.groupBy("movie_id")
             .agg(F.sum("n").alias("n_ratings"), F.sum(F.col("excess") - F.col("share") * F.col("user_excess")).alias("error"))
             .withColumns({"offset": F.lit(0.0), "weight": F.col("n_ratings") + damping})
             .withColumn("direction", F.col("error") / F.col("weight")).checkpoint())
    pairs = pairs.select("user_id", "movie_id", "n", "share")
    sizes = (F.sum(F.col("error") * F.col("error") / F.col("weight")), F.sum(F.col("error") * F.col("error")))
    size, squares = state.agg(*sizes).first()
    # No offset is further from its solution than the length of the error over ``damping``; doubles allow no less than the second bound.
    enough = max(damping * tolerance, 1e-13 * math.sqrt(squares or 0.0))
    while math.sqrt(squares or 0.0) > enough:
        change = F.col("weight") * F.col("direction") - F.col("crossed")
        state = state.join(_crossed(pairs, state), "movie_id").withColumn("change", change).drop("crossed").checkpoint()
        step = size / state.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = state.withColumns({"offset": F.col("offset") + step * F.col("direction"), "error": F.col("error") - step * F.col("change")}).drop("change")
        before = size
        size, squares = state.agg(*sizes).first()
        state = state.withColumn("direction", F.col("error") / F.col("weight") + (size / before) * F.col("direction"))
    return state.join(movie_df.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "n_ratings", (F.col("offset") + mean).alias("score"))


def run_fair_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fair_movie_scores(tables.movies(spark, folder), tables.ratings(spark, folder))
