"""Landed-line readers: field splitting, rejection reasons and typed values.

All lines here are made up for the tests, including the deliberately malformed ones.
"""

import datetime as dt

from pyspark.sql import functions as F

from roamlytics.functions import csv_fields, decimal_or_null, parse_taken_at
from roamlytics.sources import landed

LANDED = "feed string, path string, line_no bigint, line string, landed_at timestamp_ntz"
T0 = dt.datetime(2011, 1, 1, 12, 0, 0)


def lines_frame(spark, feed, lines):
    rows = [(feed, f"landing/{feed}/dt=2011-01-01/part-0.txt", i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED)


def test_csv_fields(spark):
    cases = [
        ('1,"Birch, The (1999)",Drama', ["1", "Birch, The (1999)", "Drama"]),
        ('2,"""Quoted"" Title",Comedy', ["2", '"Quoted" Title', "Comedy"]),
        ('3,It"s,Drama', ["3", 'It"s', "Drama"]),
        (',,', ["", "", ""]),
        ('4,"unclosed,Drama', None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [c[1] for c in cases]


def test_photo_reader_rejects_and_keeps(spark):
    good = "1\towner\t\t2020-01-01 00:00:00\tp1\t 7 "
    lines = [
        good,
        good + "\r",
        "2\towner\ttag \" quote\t2020-01-01 00:00:00\tp1\tx",
        "3\towner\tcafé\t2020-01-01 00:00:00\tp1",
        "4\towner\ta\t2020-01-01 00:00:00\tp1\t1\textra",
        "",
        "\r",
        landed.PHOTO_HEADER,
        landed.PHOTO_HEADER + "\r",
    ]
    df = lines_frame(spark, "photos", lines)
    kept = landed.scan_photos(df).orderBy("line_no").collect()
    assert [r.line_no for r in kept] == [1, 2, 3]
    assert kept[0].tags == "" and kept[0].accuracy == 7
    assert kept[1].accuracy == 7
    assert kept[2].tags == 'tag " quote' and kept[2].accuracy is None
    reasons = {r.line_no: r.reason for r in landed.quarantine(df, "photos").collect()}
    assert reasons == {4: "field_count", 5: "field_count", 6: "blank", 7: "blank", 8: "header", 9: "header"}


def test_rating_reader_nulls_unreadable_values(spark):
    lines = [landed.RATING_HEADER, "1,10,4.5,100", "1,11, 4.0 ,101", "1,12,4,5,102", "1,13,NA,x", "1,14,five,103",
             '1,15,"3.5",104', "1,16,4.0"]
    df = lines_frame(spark, "ratings", lines)
    got = {r.movie_id: (r.rating, r.timestamp) for r in landed.scan_ratings(df).collect()}
    assert got == {"10": (4.5, 100), "11": (4.0, 101), "13": (None, None), "14": (None, 103), "15": (3.5, 104)}
    reasons = sorted(r.reason for r in landed.quarantine(df, "ratings").collect())
    assert reasons == ["field_count", "field_count", "header"]


def test_place_reader_latest_line_wins_and_country(spark):
    rows = [
        ("places", "a", 1, "p1\t1\t1.5\t2.5\tLyon, France \t7\t/France/Lyon", T0),
        ("places", "b", 1, "p1\t1\tx\t2.5\tKyoto, Japan\t7\t/Japan/Kyoto", T0 + dt.timedelta(days=1)),
        ("places", "a", 2, "p2\t2\t1\t2\tNowhere,  \t7\tnoslash", T0),
    ]
    got = {r.place_id: r for r in landed.scan_places(spark.createDataFrame(rows, LANDED)).collect()}
    assert got["p1"].country == "Japan" and got["p1"].latitude is None
    assert got["p2"].country is None and got["p2"].place_url == "noslash"


def test_movie_reader_keeps_titles_with_commas(spark):
    lines = [landed.MOVIE_HEADER, '7,"Word, The (1987)",Drama|Comedy', '8,Plain (2001),', '9,"bad,Drama']
    got = {r.movie_id: (r.title, r.genres) for r in landed.scan_movies(lines_frame(spark, "movies", lines)).collect()}
    assert got == {"7": ("Word, The (1987)", "Drama|Comedy"), "8": ("Plain (2001)", "")}


def test_dates_and_decimals(spark):
    texts = ["2020-02-30 00:00:00", "0000-01-01 00:00:00", "2020-2-1 3:4:5", "2020-01-01", "", None,
             "2020-01-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_taken_at("t")).collect()]
    assert got == [None, None, dt.datetime(2020, 2, 1, 3, 4, 5), None, None, None, None]
    nums = spark.createDataFrame([(v,) for v in ["4,5", "NA", " 4.0", "+3", ".5", "1e3", "NaN", None]], "v string")
    assert [r[0] for r in nums.select(decimal_or_null("v")).collect()] == [None, None, 4.0, 3.0, 0.5, None, None, None]


def test_quarantine_and_scan_account_for_every_line(spark, odd_dir, sf_medium):
    from roamlytics.sources import tables
    for folder in (odd_dir, sf_medium):
        lines = tables.landed_lines(spark, folder)
        for feed, scan in (("photos", landed.scan_photos), ("ratings", landed.scan_ratings)):
            total = lines.where(F.col("feed") == feed).count()
            assert scan(lines).count() + landed.quarantine(lines, feed).count() == total
