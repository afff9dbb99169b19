"""Movie ratings by genre: averages, histograms, most-rated titles and current ratings.

A movie's genres are the distinct, trimmed, non-empty parts of its pipe-separated list.
A rating counts towards averages when its trimmed text is a decimal number; the
most-rated rankings count every ratings row whatever its text.  Aggregates are taken per
movie first and joined to the genre list afterwards, so each rating row is shuffled once
in partially aggregated form instead of once per genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.functions import decimal_or_null, genre_list, release_year, strip_ws
from roamlytics.operators.latest import latest_number
from roamlytics.operators.topk import top_k_per_group
from roamlytics.sources import tables


def movie_genres(movie_df: DataFrame) -> DataFrame:
    """One row per movie and distinct genre."""
    return movie_df.select("movie_id", F.explode(genre_list("genres")).alias("genre"))


def readable_ratings(rating_df: DataFrame) -> DataFrame:
    """Ratings whose text is a decimal number, with the value as a double."""
    return (rating_df.select("user_id", "movie_id", "timestamp", decimal_or_null("rating").alias("value"))
            .where(F.col("value").isNotNull()))


def _movie_sums(rating_df: DataFrame) -> DataFrame:
    """Per movie_id as stored: count and sum of readable ratings (unknown ids drop at the join)."""
    return (readable_ratings(rating_df).groupBy("movie_id")
            .agg(F.count("*").alias("n"), F.sum("value").alias("total")))


def genre_avg_rating(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Mean of all readable ratings per genre (a rating counts in each genre of its movie)."""
    return (_movie_sums(rating_df).join(movie_genres(movie_df), "movie_id")
            .groupBy("genre").agg((F.sum("total") / F.sum("n")).alias("avg_rating")))


def genre_rating_histogram(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Per genre and rating value: the number of readable ratings with that value."""
    per_movie = (readable_ratings(rating_df).groupBy("movie_id", F.col("value").alias("rating"))
                 .agg(F.count("*").alias("n")))
    return (per_movie.join(movie_genres(movie_df), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("n").alias("n")))


def yearly_genre_avg(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Per genre and UTC calendar year of the rating: count and mean of readable ratings."""
    rated = readable_ratings(rating_df).where(F.col("timestamp").isNotNull())
    # Calendar year from epoch seconds without any zone conversion: days since 1970 -> date.
    # A time whose day number is no 32-bit integer has no year and is left out, as a null time is.
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).try_cast("int")))
    per_movie = (rated.withColumn("year", year).where(F.col("year").isNotNull()).groupBy("movie_id", "year")
                 .agg(F.count("*").alias("n"), F.sum("value").alias("total")))
    return (per_movie.join(movie_genres(movie_df), "movie_id")
            .groupBy("genre", "year")
            .agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")))


def movie_avg_rating(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Per known movie with a readable rating: title, count and mean."""
    return (_movie_sums(rating_df).join(movie_df.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", F.col("n").alias("n_ratings"),
                    (F.col("total") / F.col("n")).alias("avg_rating")))


def release_year_avg(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Per release year read from the title: rated movies, readable ratings and their mean."""
    dated = movie_df.select("movie_id", release_year("title").alias("release_year")).where(
        F.col("release_year").isNotNull())
    return (_movie_sums(rating_df).join(dated, "movie_id")
            .groupBy("release_year")
            .agg(F.count("*").alias("movies"), F.sum("n").alias("n_ratings"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


def movie_rating_counts(rating_df: DataFrame) -> DataFrame:
    """Ratings rows per trimmed movie_id, unknown movies and unreadable ratings included."""
    return rating_df.groupBy(strip_ws("movie_id").alias("movie_id")).agg(F.count("*").alias("n_ratings"))


def genre_movie_counts(movie_df: DataFrame, rating_df: DataFrame) -> DataFrame:
    """Per genre and rated known movie: title and number of ratings rows."""
    counts = movie_rating_counts(rating_df)
    return (counts.join(movie_df.select("movie_id", "title", "genres"), "movie_id")
            .select("movie_id", "title", "n_ratings", F.explode(genre_list("genres")).alias("genre")))


def genre_top_movies(movie_df: DataFrame, rating_df: DataFrame, k: int = 5) -> DataFrame:
    """Per genre, the k most-rated movies (ties by title, then movie_id)."""
    ranked = top_k_per_group(genre_movie_counts(movie_df, rating_df), ["genre"],
                             [F.desc("n_ratings"), F.asc("title"), F.asc("movie_id")], k)
    return ranked.select("genre", "rank", "movie_id", "title", "n_ratings")


def top_movie_lists(top: DataFrame) -> DataFrame:
    """Per-genre rankings as one row per genre with the ordered (title, n_ratings) list."""
    entry = F.struct("rank", "title", "n_ratings")
    return (top.groupBy("genre").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
            .select("genre", F.transform("_l", lambda x: F.struct(
                x["title"].alias("title"), x["n_ratings"].alias("n_ratings"))).alias("top")))


def genre_top_movie_lists(movie_df: DataFrame, rating_df: DataFrame, k: int = 5) -> DataFrame:
    """The per-genre top-k as nested lists; the ranking bounds each list to k entries."""
    return top_movie_lists(genre_top_movies(movie_df, rating_df, k))


def latest_ratings(rating_df: DataFrame) -> DataFrame:
    """The current rating per user and movie: largest timestamp, then greatest value.

    A null timestamp counts as oldest and an unreadable rating as lowest.
    """
    rows = rating_df.select("user_id", "movie_id", "timestamp", decimal_or_null("rating").alias("rating"))
    return latest_number(rows, ["user_id", "movie_id"], "rating", "timestamp")


def popular_movies(rating_df: DataFrame, share: float = 0.005) -> DataFrame:
    """Movies drawing at least ``share`` of all ratings rows, with their counts.

    Counts are exact: a per-movie count is combined map-side, and the total is a scalar
    subquery, so no task holds more than one partial count per movie.
    """
    counts = movie_rating_counts(rating_df)
    total = rating_df.select(F.count("*")).scalar()
    return counts.where(F.col("n_ratings") >= F.lit(share) * total)


# ---- runners over stored tables ---------------------------------------------------------

def _mr(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.movies(spark, folder), tables.ratings(spark, folder)


def run_genre_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    return genre_avg_rating(*_mr(spark, folder))


def run_genre_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_histogram(*_mr(spark, folder))


def run_yearly_genre_avg(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_genre_avg(*_mr(spark, folder))


def run_movie_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    return movie_avg_rating(*_mr(spark, folder))


def run_release_year_avg(spark: SparkSession, folder: str) -> DataFrame:
    return release_year_avg(*_mr(spark, folder))


def run_movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genres(tables.movies(spark, folder))


def run_movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_counts(tables.ratings(spark, folder))


def run_genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    return genre_top_movies(*_mr(spark, folder))


def run_genre_top_movie_lists(spark: SparkSession, folder: str) -> DataFrame:
    return genre_top_movie_lists(*_mr(spark, folder))


def run_ratings_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ratings(tables.ratings(spark, folder))


def run_popular_movies_approx(spark: SparkSession, folder: str) -> DataFrame:
    return popular_movies(tables.ratings(spark, folder))


def run_genre_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genre_movie_counts(*_mr(spark, folder)).select("genre", "movie_id", "title", "n_ratings")
