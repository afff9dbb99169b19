"""Physical plans have the intended shape: one photo shuffle for visits, partial top-k,
size-based broadcast choice, and no Python evaluation anywhere in the jobs."""

import re

from roamlytics.operators import runs
from roamlytics.plans import models, movies, photos, travel
from roamlytics.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_visits_shuffle_photos_once(spark, sf_medium):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(travel.run_visits(spark, sf_medium))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    own = [line for line in text.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(own) == 1
    assert "hashpartitioning(k" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_visits_deal_more_photos_to_more_tasks(spark, sf_medium, monkeypatch):
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 1000)
    tasks = tables.photos(spark, sf_medium).count() // 1000
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan_text(travel.run_visits(spark, sf_medium))


def test_top_movies_limit_before_shuffle(spark, sf_medium):
    df = movies.run_genre_top_movies(spark, sf_medium)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_no_python_in_jobs(spark, sf_medium):
    jobs = [travel.run_visit_stats, travel.run_user_timelines, photos.run_top_tags_per_country,
            movies.run_genre_avg_rating, movies.run_ratings_latest]
    for job in jobs:
        text = plan_text(job(spark, sf_medium))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_lookup_join_broadcast_is_size_based(spark, sf_medium):
    df = photos.photo_countries(tables.photos(spark, sf_medium), tables.places(spark, sf_medium))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" not in plan_text(df.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tag_model_reads_its_inputs_once(spark, sf_medium):
    df = models.tag_country_model(tables.photos(spark, sf_medium), tables.places(spark, sf_medium))
    # the tagged photos and tag counts are checkpointed, so no part of the result scans the tables again
    assert "FileScan" not in plan_text(df)


def test_tag_model_shuffles_no_row_per_photo_and_country(spark, sf_medium):
    df = models.tag_country_model(tables.photos(spark, sf_medium), tables.places(spark, sf_medium))
    assert not re.search(r"hashpartitioning\(photo_id#\d+, (label|number)", plan_text(df))


def test_rating_model_reads_ratings_once(spark, sf_medium, monkeypatch):
    ratings = tables.ratings(spark, sf_medium)
    scans, store = [], type(ratings).checkpoint

    def counted(df, *args, **kwargs):
        scans.append(plan_text(df).count("FileScan"))
        return store(df, *args, **kwargs)

    monkeypatch.setattr(type(ratings), "checkpoint", counted)
    df = models.rating_prediction(ratings)
    # only the first stored step reads the table; the fit and the predictions start from stored data
    assert sum(scans) + plan_text(df).count("FileScan") == 1
    assert len(scans) > 3
