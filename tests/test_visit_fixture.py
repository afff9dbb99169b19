"""Visit statistics on a small hand-worked set of photos and places (all rows invented)."""

from roamlytics.plans import travel

PLACES = [
    ("p1", "1", 0.0, 0.0, "Lyon, Rhone, France", 7, "/France/Rhone/Lyon"),
    ("p2", "2", 0.0, 0.0, "Kyoto, Japan", 7, "/Japan/Kyoto"),
    ("p3", "3", 0.0, 0.0, "Japan", 12, "/Japan"),
    ("p4", "4", 0.0, 0.0, "Austin, Texas, United States", 7, "/United+States/Texas/Austin"),
    ("p4", "4", 0.0, 0.0, "Austin, Texas, United States", 7, "/United+States/Texas/Austin"),
]
PLACE_SCHEMA = ("place_id string, woe_id string, latitude double, longitude double, place_name string, "
                "place_type_id int, place_url string")
PHOTO_SCHEMA = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"

# owner -> list of (date_taken, place_id)
PHOTOS = {
    "a": [("2020-01-01 00:00:00", "p1")],
    "b": [("2020-01-01 00:00:00", "p1"), ("2020-01-03 12:00:00", "p1")],
    "c": [("2020-01-01 00:00:00", "p1"), ("2020-01-02 00:00:00", "p1"), ("2020-01-05 00:00:00", "p2"),
          ("2020-01-07 00:00:00", "p1"), ("2020-01-08 00:00:00", "p1")],
    "d": [("2020-01-01 00:00:00", "p1"), ("2020-01-04 00:00:00", "p4"), ("2020-01-06 00:00:00", "p1")],
    "e": [("2020-01-01 00:00:00", "p2"), ("2020-01-01 00:00:00", "p1"), ("2020-01-02 00:00:00", "p2")],
    "f": [("0000-00-00 00:00:00", "p2"), ("2020-01-01 00:00:00", "p1"), ("2020-1-2 0:0:0", "p1")],
    "g": [("2020-01-01 00:00:00", "p1"), ("2020-01-03 00:00:00", "p2"), ("2020-01-04 00:00:00", "p2"),
          ("2020-13-01 00:00:00", "p2")],
    "h": [("2020-01-01 00:00:00", "p2"), ("2020-01-02 00:00:00", "p3"), ("2020-01-04 00:00:00", "p2")],
    "i": [("2020-01-01 00:00:00", "p1"), ("2020-01-01 03:36:00", "p1")],
    "j": [("0000-00-00 00:00:00", "p1")],
    "k": [("2020-01-01 00:00:00", "p9")],
}

EXPECTED = {
    ("a", "France", 1, 0.0, 0.0, 0.0, 0.0),
    ("b", "France", 1, 2.5, 2.5, 2.5, 2.5),
    ("c", "France", 2, 4.0, 1.0, 2.5, 5.0),
    ("c", "Japan", 1, 2.0, 2.0, 2.0, 2.0),
    ("d", "France", 2, 3.0, 0.0, 1.5, 3.0),
    ("d", "United States", 1, 2.0, 2.0, 2.0, 2.0),
    ("e", "France", 1, 0.0, 0.0, 0.0, 0.0),
    ("e", "Japan", 1, 1.0, 1.0, 1.0, 1.0),
    ("f", "France", 1, 1.0, 1.0, 1.0, 1.0),
    ("g", "France", 1, 2.0, 2.0, 2.0, 2.0),
    ("g", "Japan", 1, 1.0, 1.0, 1.0, 1.0),
    ("h", "Japan", 1, 3.0, 3.0, 3.0, 3.0),
    ("i", "France", 1, 0.2, 0.2, 0.2, 0.2),
}


def fixture_frames(spark, repeat=1):
    rows = []
    n = 0
    for owner, shots in PHOTOS.items():
        for date, place in shots:
            n += 1
            rows.append((f"{owner}{n}", owner, "", date, place, 1))
    return (spark.createDataFrame(rows * repeat, PHOTO_SCHEMA), spark.createDataFrame(PLACES, PLACE_SCHEMA))


def test_visit_stats_fixture(spark):
    photos, places = fixture_frames(spark)
    got = {tuple(r) for r in travel.visit_stats(photos, places).collect()}
    assert got == EXPECTED


def test_copies_change_nothing(spark):
    photos, places = fixture_frames(spark, repeat=3)
    got = {tuple(r) for r in travel.visit_stats(photos, places).collect()}
    assert got == EXPECTED


def test_untrimmed_keys_split_bare_country(spark):
    photos, places = fixture_frames(spark)
    got = {tuple(r) for r in travel.visit_stats(photos, places, trim=False).collect() if r.owner == "h"}
    assert got == {("h", " Japan", 2, 1.0, 0.0, 0.5, 1.0), ("h", "Japan", 1, 2.0, 2.0, 2.0, 2.0)}


def test_results_do_not_depend_on_session_time_zone(spark):
    photos, places = fixture_frames(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {tuple(r) for r in travel.visit_stats(photos, places).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == EXPECTED


def test_summary_orders_countries_by_first_visit(spark):
    photos, places = fixture_frames(spark)
    rows = {r.owner: [c.country for c in r.countries] for r in travel.visit_summary(photos, places).collect()}
    assert rows["d"] == ["France", "United States"]
    assert rows["e"] == ["France", "Japan"]
    assert "j" not in rows and "k" not in rows


def test_yearly_stats_count_a_visit_in_its_start_year(spark):
    # invented photos: a France visit that runs over New Year, then two Japan visits
    shots = [("2019-12-30 00:00:00", "p1"), ("2020-01-02 00:00:00", "p1"), ("2020-01-05 00:00:00", "p2"),
             ("2020-02-01 00:00:00", "p1"), ("2020-02-02 00:00:00", "p2"), ("2021-01-01 00:00:00", "p2")]
    rows = [(f"y{n}", "y", "", date, place, 1) for n, (date, place) in enumerate(shots)]
    photos = spark.createDataFrame(rows, PHOTO_SCHEMA)
    places = spark.createDataFrame(PLACES, PLACE_SCHEMA)
    got = {tuple(r) for r in travel.visit_stats_by_year(photos, places).collect()}
    assert got == {("y", "France", 2019, 1, 6.0, 6.0, 6.0, 6.0),
                   ("y", "Japan", 2020, 2, 334.0, 27.0, 180.5, 361.0),
                   ("y", "France", 2020, 1, 1.0, 1.0, 1.0, 1.0)}


def test_yearly_stats_add_up_to_overall(spark):
    photos, places = fixture_frames(spark, repeat=2)
    yearly = {}
    for r in travel.visit_stats_by_year(photos, places).collect():
        yearly[(r.owner, r.country)] = yearly.get((r.owner, r.country), 0) + r.visits
    assert yearly == {(e[0], e[1]): e[2] for e in EXPECTED}


def test_country_return_visitors_fixture(spark):
    photos, places = fixture_frames(spark, repeat=2)
    got = {tuple(r) for r in travel.country_return_visitors(travel.visits(photos, places)).collect()}
    # France: owners a b c d e f g i, of whom c and d came back; Japan: c e g h; United States: d
    assert got == {("France", 8, 2, 0.25), ("Japan", 4, 0, 0.0), ("United States", 1, 0, 0.0)}
