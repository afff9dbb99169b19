"""Approximate jobs stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from roamlytics.plans import movies, photos, travel
from roamlytics.sources import tables
from roamlytics.sources.tables import place_name_countries


def test_country_visitors_within_error(spark, sf_medium):
    p, pl = tables.photos(spark, sf_medium), tables.places(spark, sf_medium)
    approx = {r.country: r.visitors for r in photos.country_visitors_approx(p, pl).collect()}
    exact = {r.country: r.n for r in p.join(place_name_countries(pl), "place_id").groupBy("country")
             .agg(F.count_distinct("owner").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= max(2, 0.05 * n)


def test_stay_quantiles_are_near_rank(spark, sf_medium):
    v = travel.visits(tables.photos(spark, sf_medium), tables.places(spark, sf_medium))
    days = {}
    for r in v.select("country", (F.col("seconds") / 86400).alias("d")).collect():
        days.setdefault(r.country, []).append(r.d)
    for r in travel.stay_length_quantiles(v).collect():
        xs = sorted(days[r.country])
        n = len(xs)
        assert r.visits == n
        slack = max(1, n / 100)
        for value, q in ((r.median_days, 0.5), (r.p90_days, 0.9)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert any(abs(p - target) <= slack for p in positions)


def test_popular_movies_threshold(spark, sf_medium):
    r = tables.ratings(spark, sf_medium)
    n = r.count()
    got = {row.movie_id: row.n_ratings for row in movies.popular_movies(r).collect()}
    exact = {row.movie_id: row.n_ratings for row in movies.movie_rating_counts(r).collect()}
    assert {m for m, c in exact.items() if c >= 0.005 * n} <= got.keys()
    assert all(exact[m] >= 0.0045 * n and abs(c - exact[m]) <= 0.0002 * n for m, c in got.items())
