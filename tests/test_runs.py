"""Run detection checked against a direct in-memory computation, across bucket sizes."""

import datetime as dt
import random

import pytest

from roamlytics.operators.runs import detect_runs


def brute_force_runs(rows):
    """Runs per key from (key, time, state, item) tuples, computed directly."""
    out = []
    keys = sorted({r[0] for r in rows})
    for k in keys:
        pts = {}
        for key, t, s, i in rows:
            if key == k:
                pts.setdefault((t, s), set()).add(i)
        order = sorted(pts)
        starts = [idx for idx, (t, s) in enumerate(order) if idx == 0 or order[idx - 1][1] != s]
        for n, idx in enumerate(starts):
            nxt = starts[n + 1] if n + 1 < len(starts) else None
            t0, s0 = order[idx]
            t1 = order[nxt][0] if nxt is not None else order[-1][0]
            upto = nxt if nxt is not None else len(order)
            items = len(set().union(*[pts[order[j]] for j in range(idx, upto)]))
            out.append((k, s0, t0, t1, int((t1 - t0).total_seconds()), items,
                        order[nxt][1] if nxt is not None else None))
    return sorted(out, key=repr)


def random_rows(seed, n=300):
    rnd = random.Random(seed)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for j in range(n):
        key = rnd.choice(["a", "b", "c"]) if rnd.random() < 0.5 else "hot"
        t = base + dt.timedelta(seconds=rnd.randint(0, 40) * rnd.choice([1, 5, 60]))
        s = rnd.choice(["France", "Japan", "Peru"])
        rows.append((key, t, s, f"p{j}"))
    # copies of some observations
    rows += rows[: n // 10]
    return rows


@pytest.mark.parametrize("bucket", [1, 7, 60, 3600])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_match_brute_force(spark, bucket, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "owner string, taken_at timestamp_ntz, country string, photo_id string")
    got = detect_runs(df, "owner", "taken_at", "country", "photo_id", bucket_seconds=bucket).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == brute_force_runs(rows)


def test_runs_single_observation(spark):
    df = spark.createDataFrame([("a", dt.datetime(2020, 1, 1), "France", "x")],
                               "owner string, taken_at timestamp_ntz, country string, photo_id string")
    (r,) = detect_runs(df, "owner", "taken_at", "country", "photo_id").collect()
    assert (r.seconds, r.items, r.next_state) == (0, 1, None)
