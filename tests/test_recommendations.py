"""Recommendations are the best unrated movies, and users later liked them."""

import random

from pyspark.sql import functions as F

from roamlytics.functions import decimal_or_null
from roamlytics.plans import recommendations
from roamlytics.plans.models import TEST_FROM_EPOCH
from roamlytics.sources import tables


def test_recommends_the_first_unrated_movies(spark):
    rnd = random.Random(6)
    movies = [(f"m{k:02}", f"Title {k}", None) for k in range(30)]
    ratings = [(f"u{u}", f" m{m:02}" if m % 7 == 0 else f"m{m:02}", rnd.choice(["1.0", "3.5", "5.0", "NA"]), 100)
               for u in range(12) for m in rnd.sample(range(30), 2 * u + 1)]
    ratings += [("all", f"m{k:02}", "4.0", 100) for k in range(28)] + [("unreadable", "m01", "five", 100), ("later", "m01", "5.0", TEST_FROM_EPOCH),
                                                                      ("undated", "m01", "5.0", None), ("unknown", "m99", "5.0", 100)]
    got = {}
    movie_df = spark.createDataFrame(movies, "movie_id string, title string, genres string")
    for r in recommendations.movie_recommendations(movie_df, spark.createDataFrame(ratings + ratings[:5], "user_id string, movie_id string, rating string, timestamp long")).collect():
        got.setdefault(r.user_id, {})[r["rank"]] = r.movie_id
    past = [(u, m.strip(), None if v in ("NA", "five") else float(v)) for u, m, v, t in ratings + ratings[:5] if t == 100 and m != "m99"]
    known = [v for _, _, v in past if v is not None]
    mean = sum(known) / len(known)
    scores = {}
    for m, *_ in movies:
        own = [v for _, n, v in past if n == m and v is not None]
        scores[m] = (sum(own) + 10 * mean) / (len(own) + 10)
    order = sorted(scores, key=lambda m: (-round(scores[m], 12), m))
    users = {u for u, _, v in past if v is not None}
    want = {u: [m for m in order if m not in {n for o, n, _ in past if o == u}][:10] for u in users}
    assert got == {u: dict(enumerate(ms, 1)) for u, ms in want.items()}


def test_recommended_movies_are_liked_later(spark, sf_medium):
    later = (tables.ratings(spark, sf_medium).where(F.col("timestamp") >= TEST_FROM_EPOCH)
             .select(F.trim("movie_id").alias("movie_id"), decimal_or_null("rating").alias("rating")))
    overall = later.agg(F.avg("rating")).first()[0]
    means = later.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    got = recommendations.run_movie_recommendations(spark, sf_medium).join(means, "movie_id").agg(F.avg("mean")).first()[0]
    assert got >= overall + 0.1
