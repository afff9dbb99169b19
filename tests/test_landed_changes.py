"""Records that land again with changes, streams that stop in the middle of a batch, and jobs run by name.

All lines are made up for the tests."""

import datetime as dt
import tempfile
import uuid

import pytest

from roamlytics.__main__ import main
from roamlytics.plans import movies
from roamlytics.session import work_dir
from roamlytics.sources import landed as readers

LINES = "feed string, path string, line_no bigint, line string, landed_at timestamp_ntz"
PHOTOS = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"


def day(n):
    return dt.datetime(2012, 1, n)


def place(name):
    return f"p1\t1\t0.0\t0.0\t{name}\t7\t/x"


def photo(number, tags="t", place_id="p1"):
    return f"{number}\tann\t{tags}\t2011-01-0{number} 10:00:00\t{place_id}\t5"


# A place and a movie land again with other values, under a path that sorts before the first one.
BATCHES = [
    [("places", "b", 1, place("Lyon, France"), day(1)), ("photos", "b", 1, photo(1), day(1)),
     ("movies", "b", 1, "1,Zeta,Drama", day(1)), ("ratings", "b", 1, "u1,1,4.0,10", day(1))],
    [("places", "a", 1, place("Kyoto, Japan"), day(2)), ("photos", "a", 1, photo(2), day(2)),
     ("movies", "a", 1, "1,Alpha,Comedy", day(2)), ("ratings", "a", 1, "u2,1,2.0,20", day(2))],
    [("photos", "a", 2, photo(3), day(3)), ("ratings", "a", 2, "u3,1,3.0,30", day(3))],
]


def test_latest_landed_record_wins(spark):
    lines = spark.createDataFrame(sum(BATCHES, []), LINES)
    assert [r.country for r in readers.scan_places(lines).collect()] == ["Japan"]
    assert [r.title for r in readers.scan_movies(lines).collect()] == ["Alpha"]


def test_latest_ratings_without_sorting(spark):
    rows = [("u", "1", "3", 5), ("u", "1", "4", 5), ("u", "1", "5", None), ("u", "2", "1", None), ("u", "2", "2", None),
            ("u", "3", "2", 1), ("u", "3", "bad", 2), (None, None, None, None)]
    got = movies.latest_ratings(spark.createDataFrame(rows, "user_id string, movie_id string, rating string, timestamp long"))
    assert set(map(tuple, got.collect())) == {("u", "1", 4.0, 5), ("u", "2", 2.0, None), ("u", "3", None, 2), (None, None, None, None)}
    assert "SortAggregate" not in got._jdf.queryExecution().toString()


class Stopped(Exception):
    pass


def test_job_run_by_name(spark):
    folder = work_dir(spark, "by_name")
    for name, lines in (("ratings", ["userId,movieId,rating,timestamp", "u1,1,4.0,10", "u2,1,2.0,20"]), ("movies", ['1,"Word, The",Drama'])):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{folder}/{name}")
    main(["genre_top_movies", "--facts", f"{folder}/ratings", f"{folder}/ratings", "--lookup", f"{folder}/movies", "--out", f"{folder}/out"])
    written = spark.read.option("sep", "\t").option("header", True).csv(f"{folder}/out")
    assert [tuple(r) for r in written.collect()] == [("Drama", "1", "1", "Word, The", "4")]
