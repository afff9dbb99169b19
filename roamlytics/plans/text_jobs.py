"""Jobs run on delimited text files, from parsing lines to a written text result.

Each job takes its input paths and an output folder.  Lines are read with a fixed
one-column schema (never inferred), split by the feed's rules, lines with the wrong
field count are dropped, and the result is written as a folder of tab-separated text
files and read back from there.  A path given twice is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.plans import movies, travel
from roamlytics.sources.files import read_lines, read_text_table, write_text_table
from roamlytics.sources.landed import parse_lines

VISIT_STATS_SCHEMA = ("owner string, country string, visits bigint, max_days double, min_days double, "
                      "avg_days double, total_days double")
GENRE_AVG_SCHEMA = "genre string, avg_rating double"
GENRE_TOP_SCHEMA = "genre string, rank int, movie_id string, title string, n_ratings bigint"


def _write_and_read(spark: SparkSession, df: DataFrame, out_dir: str, schema: str) -> DataFrame:
    write_text_table(df, out_dir)
    return read_text_table(spark, out_dir, schema)


def read_photos(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return parse_lines(read_lines(spark, paths), "photos")


def read_places(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return parse_lines(read_lines(spark, paths), "places")


def read_movies(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return parse_lines(read_lines(spark, paths), "movies")


def read_ratings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return parse_lines(read_lines(spark, paths), "ratings")


def visit_stats_from_text(spark: SparkSession, photo_paths: Sequence[str], place_paths: Sequence[str],
                          out_dir: str) -> DataFrame:
    """Visit statistics from tab-separated photo and place files, written as text."""
    stats = travel.visit_stats(read_photos(spark, photo_paths), read_places(spark, place_paths))
    return _write_and_read(spark, stats, out_dir, VISIT_STATS_SCHEMA)


def _movie_rows(spark: SparkSession, movie_paths: Sequence[str]) -> DataFrame:
    # A movie read from several lines keeps one title; its genre set is their union.
    rows = read_movies(spark, movie_paths)
    return rows.groupBy("movie_id").agg(F.max("title").alias("title"),
                                        F.concat_ws("|", F.collect_set("genres")).alias("genres"))


def genre_avg_rating_from_text(spark: SparkSession, movie_paths: Sequence[str], rating_paths: Sequence[str],
                               out_dir: str) -> DataFrame:
    """Average rating per genre from comma-separated movie and rating files, written as text."""
    ratings = read_ratings(spark, rating_paths).select("user_id", "movie_id", F.col("rating_text").alias("rating"),
                                                       "timestamp")
    result = movies.genre_avg_rating(_movie_rows(spark, movie_paths), ratings)
    return _write_and_read(spark, result, out_dir, GENRE_AVG_SCHEMA)


def genre_top_movies_from_text(spark: SparkSession, movie_paths: Sequence[str], rating_paths: Sequence[str],
                               out_dir: str, k: int = 5) -> DataFrame:
    """The k most-rated movies per genre from comma-separated files, written as text."""
    ratings = read_ratings(spark, rating_paths).select("user_id", "movie_id", F.col("rating_text").alias("rating"),
                                                       "timestamp")
    result = movies.genre_top_movies(_movie_rows(spark, movie_paths), ratings, k)
    return _write_and_read(spark, result, out_dir, GENRE_TOP_SCHEMA)
