"""Neighbours, pairs and numbers across buckets and blocks, checked against direct computation."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roamlytics.functions import distance_km, great_circle_km, parse_taken_at
from roamlytics.operators.neighbours import nearest_in_time, numbered, with_neighbours
from roamlytics.operators.ordered import fold_in_order
from roamlytics.operators.numbering import numbered_rows
from roamlytics.operators.pairs import pairs_within
from roamlytics.plans import journeys, sql, travel
from roamlytics.sources import tables
from tests.conftest import duck_rows

START = dt.datetime(2010, 1, 1)
PHOTOS = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"
PLACES = "place_id string, woe_id string, latitude double, longitude double, place_name string, place_type_id int, place_url string"


def observations(seed: int, n: int = 250) -> list[tuple]:
    """(owner, time, value or None, id) with one owner holding half of the rows, and many ties."""
    rnd = random.Random(seed)
    return [("hot" if rnd.random() < 0.5 else rnd.choice("abc"), START + dt.timedelta(seconds=rnd.randint(0, 60) * rnd.choice([1, 7, 100])),
             rnd.choice(["x", "y", None, None]), k) for k in range(n)]


@pytest.mark.parametrize("bucket", [1, 50, 100_000])
def test_neighbours_match_direct_computation(spark, bucket):
    rows = observations(1)
    df = spark.createDataFrame(rows, "owner string, at timestamp_ntz, v string, id int")
    got = {r.id: (r.before, r.after) for r in with_neighbours(df, "owner", ["at", "id"], "v", bucket).collect()}
    for owner, at, _, i in rows:
        own = sorted((a, j, v) for o, a, v, j in rows if o == owner and v is not None)
        before, after = [v for a, j, v in own if (a, j) < (at, i)], [v for a, j, v in own if (a, j) > (at, i)]
        assert got[i] == (before[-1] if before else None, after[0] if after else None)


@pytest.mark.parametrize("bucket", [1, 50, 100_000])
def test_nearest_in_time_matches_direct_computation(spark, bucket):
    rows = observations(2) + [("alone", START, None, 900)]
    df = spark.createDataFrame(rows, "owner string, at timestamp_ntz, v string, id int")
    anchors = df.where("v is not null").select("owner", "at", "v")
    got = nearest_in_time(df.where("v is null").select("id", "owner", "at"), anchors, "owner", "at", bucket).collect()
    assert len(got) == sum(v is None for _, _, v, _ in rows)
    for r in got:
        own = [(abs(a - r.at), a, v) for o, a, v, _ in rows if o == r.owner and v is not None]
        assert (tuple(r.near) if r.near else None) == (min(own)[1:] if own else None)


@pytest.mark.parametrize("bucket", [1, 50, 100_000])
def test_numbers_run_on_across_buckets(spark, bucket):
    df = spark.createDataFrame(observations(3), "owner string, at timestamp_ntz, v string, id int")
    found = defaultdict(list)
    for r in numbered(df, "owner", ["at", "id"], "no", bucket).collect():
        found[r.owner].append((r.no, r.at, r.id))
    for rows in found.values():
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))
        assert sorted(rows) == sorted(rows, key=lambda r: r[1:])


def test_numbered_rows_follow_the_global_order(spark):
    df = spark.range(0, 5000, 1, 7).select(F.xxhash64("id").alias("h"))
    got = [r.h for r in numbered_rows(df, [F.asc("h")]).orderBy("position").collect()]
    assert got == sorted(got)
    assert numbered_rows(df, [F.asc("h")]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (0, 4999, 5000)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_pairs_of_a_hot_group_form_once(spark, block):
    groups = {"hot": [f"o{k}" for k in range(40)], "two": ["o1", "o0"], "one": ["o5"]}
    df = spark.createDataFrame([(g, o) for g, items in groups.items() for o in items], "g string, o string")
    got = sorted(tuple(r) for r in pairs_within(df, ["g"], "o", block).collect())
    assert got == sorted((g, a, b) for g, items in groups.items() for a in items for b in items if a < b)


def test_distances_match_sql(spark, sf_medium, odd_dir):
    for folder in (sf_medium, odd_dir):
        want = {owner: (km, leg) for owner, km, leg in duck_rows(folder, sql.statement("travel_distances"))}
        got = {r.owner: (r.distance_km, r.longest_leg_km) for r in journeys.run_travel_distances(spark, folder).collect()}
        assert set(got) == set(want)
        assert all(got[owner] == pytest.approx(want[owner], rel=1e-9, abs=1e-6) for owner in want)


def test_distance_takes_the_short_way_round(spark):
    places = spark.createDataFrame([("w", None, 0.0, -179.5, "West", 7, None), ("e", None, 0.0, 179.5, "East", 7, None),
                                    ("bad", None, 91.0, 0.0, "Nowhere", 7, None)], PLACES)
    photos = [("1", "a", None, "2010-01-01 00:00:00", "w", 1), ("2", "a", None, "2010-01-03 00:00:00", "e", 1),
              ("2", "a", None, "2010-01-03 00:00:00", "e", 1), ("3", "a", None, "2010-01-02 00:00:00", "bad", 1),
              ("4", "b", None, "2010-01-02 00:00:00", "w", 1)]
    got = {r.owner: (r.distance_km, r.longest_leg_km) for r in journeys.travel_distances(spark.createDataFrame(photos, PHOTOS), places).collect()}
    degree = 6371 * 3.141592653589793 / 180
    assert got["a"] == pytest.approx((degree, degree)) and got["b"] == (0, 0)
    quarter = spark.range(1).select(great_circle_km(F.lit(90.0), F.lit(12.0), F.lit(0.0), F.lit(-77.0))).first()[0]
    assert quarter == pytest.approx(90 * degree)


@pytest.mark.parametrize("bucket", [3600, 86400 * 1000])
def test_trips_at_both_ends_of_a_history(spark, bucket):
    stays = [("Peru", 0, 1), ("Chile", 1, 2), ("France", 2, 50), ("Peru", 50, 51), ("France", 51, 60), ("Spain", 60, 61), ("Italy", 61, 62), ("Spain", 62, 62)]
    rows = [("a", c, START + dt.timedelta(days=s), START + dt.timedelta(days=e), (e - s) * 86400) for c, s, e in stays]
    visits = spark.createDataFrame(rows, "owner string, country string, start_at timestamp_ntz, end_at timestamp_ntz, seconds long")
    got = [(r.trip, r.days, r.countries) for r in journeys.trips_abroad(visits, bucket).orderBy("trip").collect()]
    assert got == [(1, 2.0, ["Peru", "Chile"]), (2, 1.0, ["Peru"]), (3, 2.0, ["Spain", "Italy"])]


@pytest.mark.parametrize("bucket", [20, 86400])
def test_a_function_sees_each_row_after_the_one_before(spark, bucket):
    def change(state, row):  # whether the value changed, whatever lies between
        value = row["v"] or (state or {}).get("v")
        return {"v": value}, (state or {}).get("v") != value

    rows = observations(5) + [("quiet", START + dt.timedelta(seconds=10 * k), "x" if k == 0 else None, 1000 + k) for k in range(30)]
    df = spark.createDataFrame(rows, "owner string, at timestamp_ntz, v string, id int")
    got = {r.id: r.result for r in fold_in_order(df, "owner", ["at", "id"], change, "struct<v:string>", "boolean", bucket).collect()}
    states: dict = {}
    for owner, at, v, i in sorted(rows, key=lambda r: (r[1], r[3])):
        states[owner], result = change(states.get(owner), {"v": v})
        assert got.pop(i) == result
    assert not got


def test_ordered_rows_are_stored_once_and_copies_dropped(spark):
    rows = [("a", START + dt.timedelta(days=k), k) for k in range(5)]
    df = spark.createDataFrame(rows * 3, "owner string, at timestamp_ntz, id int")
    found = fold_in_order(df, "owner", ["at", "id"], lambda state, row: ({"n": 1}, state is None), "struct<n:int>", "boolean")
    assert sorted((r.id, r.result) for r in found.collect()) == [(k, k == 0) for k in range(5)]
    # A state is handed to its bucket as a row, so the ordered rows are shuffled once and not joined.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_ordered_function_finds_the_visits(spark, sf_small):
    def opens(state, row):
        return {"country": row["country"]}, state is None or state["country"] != row["country"]

    placed = tables.placed_photos(tables.photos(spark, sf_small), tables.place_name_countries(tables.places(spark, sf_small)))
    starts = fold_in_order(placed.select("owner", "taken_at", "country", "photo_id").distinct(), "owner", ["taken_at", "country", "photo_id"], opens,
                           "struct<country:string>", "boolean", 30 * 86400).where("result")
    visits = travel.run_visits(spark, sf_small)
    assert sorted(map(tuple, starts.select("owner", "taken_at", "country").collect())) == sorted(
        map(tuple, visits.select("owner", "start_at", "country").collect()))


def test_regional_stays_match_direct_computation(spark, odd_dir):
    places = {r.place_id: r for r in tables.places(spark, odd_dir).where("latitude between -90 and 90 and longitude between -180 and 180").collect()}
    photos = tables.photos(spark, odd_dir).select("owner", parse_taken_at("date_taken").alias("at"), "photo_id", "place_id").distinct()
    want, current = [], None
    for owner, at, _, place_id in sorted(tuple(r) for r in photos.where("at is not null and place_id is not null").collect()):
        if place_id not in places:
            continue
        here = places[place_id].latitude, places[place_id].longitude
        if current is None or want[-1][0] != owner or distance_km(*current, *here) > 50:
            same = bool(want) and want[-1][0] == owner
            if same:
                want[-1][4] = at
            want.append([owner, want[-1][1] + 1 if same else 1, place_id, at, at, 0])
            current = here
        want[-1][4], want[-1][5] = at, want[-1][5] + 1
    assert sorted(map(list, journeys.run_regional_stays(spark, odd_dir).collect())) == want


def test_popular_routes_of_any_length(spark):
    # Made-up histories: three owners share a long way, one goes back and forth, ten more stay at home.
    ways = {"a": "ABCDE", "b": "XABCDE", "c": "ABCDY", "d": "PQPQP", "e": "QPQ", **{f"home{k}": "H" for k in range(10)}}
    rows = [(owner, START + dt.timedelta(days=k), country) for owner, way in ways.items() for k, country in enumerate(way)]
    frame = spark.createDataFrame(rows, "owner string, start_at timestamp_ntz, country string")
    expected = defaultdict(set)
    for owner, way in ways.items():
        for i in range(len(way)):
            for j in range(i + 3, len(way) + 1):
                expected[way[i:j]].add(owner)
    for share, least in ((0.01, 2), (0.2, 3), (0.9, 14)):
        got = {(r.route, r.countries, r.owners) for r in journeys.popular_routes(frame, share, bucket_seconds=86400).collect()}
        assert got == {(" > ".join(way), len(way), len(owners)) for way, owners in expected.items() if len(owners) >= least}
