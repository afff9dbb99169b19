"""Texts come back from written tables and long quoted fields as they were; reruns change nothing."""

import uuid

from pyspark.sql import functions as F

from roamlytics.functions.dates import parse_taken_at
from roamlytics.functions.text import csv_fields
from roamlytics.plans.movies import yearly_genre_avg
from roamlytics.plans.travel import timelines_with_stages
from roamlytics.session import work_dir
from roamlytics.sources import catalog, files

# Made-up texts that delimited files easily change.
TEXTS = [" lead", "trail ", "", None, 'a "quoted" word', '"', "back\\slash", '\\"', "carriage\rreturn", "tab\there"]


def test_text_table_keeps_every_text(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    out = work_dir(spark, "round_trip")
    files.write_text_table(rows, out)
    assert dict(files.read_text_table(spark, out, "id int, text string").collect()) == dict(enumerate(TEXTS))


def test_lookup_table_keeps_every_text(spark):
    db = f"db_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, work_dir(spark, "lookup"))
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "place_id string, country string")
    for _ in range(2):
        got = catalog.overwrite_lookup_table(spark, db, "lookup", rows)
        assert dict(got.collect()) == {str(i): t for i, t in enumerate(TEXTS)}


def test_long_quoted_fields(spark):
    long = "x," * 100_000
    lines = [f'1,"{long}",a', f'1,"{long}', '1,"' + '""' * 100_000 + '",a', "1" + "," * 100_000]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields("line")).collect()]
    assert got[0] == ["1", long, "a"]
    assert got[1] is None
    assert got[2] == ["1", '"' * 100_000, "a"]
    assert len(got[3]) == 100_001


def test_date_with_line_end_is_invalid(spark):
    dates = spark.createDataFrame([("2009-03-07 04:05:09\n",), ("2009-03-07 04:05:09",)], "d string")
    assert [r[0] is None for r in dates.select(parse_taken_at("d")).collect()] == [True, False]


def test_absurd_rating_time_is_left_out(spark):
    movies = spark.createDataFrame([("1", "A", "Drama")], "movie_id string, title string, genres string")
    ratings = spark.createDataFrame([("1", "1", "4.0", 1_000_000_000), ("2", "1", "1.0", 2**62)],
                                    "user_id string, movie_id string, rating string, timestamp long")
    assert [tuple(r) for r in yearly_genre_avg(movies, ratings).collect()] == [("Drama", 2001, 1, 4.0)]


def test_ordered_stages_hold_all_joined_rows(spark, sf_small):
    out = work_dir(spark, "stages")
    timelines_with_stages(*(spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("photos", "places")), out).count()
    kept = {s: spark.read.schema("owner string, date_taken string, country string").json(f"{out}/{s}") for s in ("joined", "by_date", "by_owner")}
    assert kept["joined"].exceptAll(kept["by_date"]).isEmpty() and kept["joined"].exceptAll(kept["by_owner"]).isEmpty()
    owners = [r.owner or "" for r in kept["by_owner"].withColumn("f", F.input_file_name()).collect()]
    assert owners == sorted(owners) and kept["by_date"].where(parse_taken_at("date_taken").isNull()).count() > 0
