"""Learned jobs meet their held-out quality on stored tables."""

import math

from pyspark.sql import functions as F

from roamlytics.plans import models
from roamlytics.sources import tables


def test_rating_prediction_beats_movie_means(spark, sf_medium):
    r = tables.ratings(spark, sf_medium)
    pred = models.rating_prediction(r)
    actual = models.test_actuals(r)
    train = models.usable_ratings(r).where(F.col("timestamp") < models.TEST_FROM_EPOCH)
    overall = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mm"))
    j = actual.join(pred, ["user_id", "movie_id"], "left").join(means, "movie_id", "left")
    row = j.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("m"),
                F.avg((F.coalesce("mm", F.lit(overall)) - F.col("rating")) ** 2).alias("b"),
                F.count("prediction").alias("n"), F.count("*").alias("all"),
                F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert row.n == row.all == pred.count()
    assert 0.5 <= row.lo and row.hi <= 5.0
    assert math.sqrt(row.m) <= 0.95 * math.sqrt(row.b)


def test_tag_model_held_out_accuracy(spark, sf_medium):
    p, pl = tables.photos(spark, sf_medium), tables.places(spark, sf_medium)
    out = models.tag_country_model(p, pl)
    labels = models.photo_tags_and_labels(p, pl)
    held = out.where("held_out").join(labels, "photo_id")
    acc = held.agg(F.avg((F.col("country") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.5
    assert out.count() == out.select("photo_id").distinct().count()
    assert out.where(F.col("country").isNull()).count() == 0


PLACE_SCHEMA = ("place_id string, woe_id string, latitude double, longitude double, place_name string, "
                "place_type_id int, place_url string")
PHOTO_SCHEMA = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"


def test_tag_model_on_invented_photos(spark):
    # invented places and photos; "p3" names a place whose country text is empty
    places = spark.createDataFrame([
        ("p1", "1", 0.0, 0.0, "Lyon, France", 7, "/France/Lyon"),
        ("p2", "2", 0.0, 0.0, "Kyoto, Japan", 7, "/Japan/Kyoto"),
        ("p3", "3", 0.0, 0.0, "Nowhere, ", 7, "/Nowhere"),
    ], PLACE_SCHEMA)
    shots = [("1", "wine cheese", "p1"), ("1", "wine cheese", "p1"), ("2", "Wine", "p1"),
             ("3", "temple sushi", "p2"), ("4", "sushi", "p2"), ("5", "fog", "p3"), ("6", "", "p1"),
             ("17", "wine", "p2"), ("8", "sushi", "p9"), ("9", "fog", None), ("10", "unknownword", "p9")]
    photos = spark.createDataFrame([(i, "o", t, "2020-01-01 00:00:00", p, 1) for i, t, p in shots], PHOTO_SCHEMA)
    got = {tuple(r) for r in models.tag_country_model(photos, places).collect()}
    # "17" is held out and scored from wine (France only); "9" learns the empty label from "5";
    # "10" has no seen tag and gets the most common country, ties broken by name
    assert got == {("17", True, "France"), ("8", False, "Japan"), ("9", False, ""), ("10", False, "France")}
