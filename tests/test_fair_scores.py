"""Fair scores equal the exact solution of the whole least-squares problem."""

import numpy as np

from roamlytics.plans import fair_scores

RATINGS = "user_id string, movie_id string, rating string, timestamp long"
MOVIES = "movie_id string, title string, genres string"


def _exact(ratings: list[tuple[str, str, float]]) -> dict[str, float]:
    """Scores from the normal equations of all users and movies together."""
    names = sorted({("u", u) for u, _, _ in ratings} | {("m", m) for _, m, _ in ratings})
    place = {name: k for k, name in enumerate(names)}
    mean = sum(v for *_, v in ratings) / len(ratings)
    left, right = 5.0 * np.eye(len(names)), np.zeros(len(names))
    for user, movie, value in ratings:
        both = [place["u", user], place["m", movie]]
        left[np.ix_(both, both)] += 1
        right[both] += value - mean
    return {name: mean + x for (kind, name), x in zip(names, np.linalg.solve(left, right)) if kind == "m"}


def test_scores_match_exact_solution(spark):
    rng = np.random.default_rng(5)
    # Two groups of users who rate no movie in common, one of them much harsher, and one very active user.
    rated = [(f"u{u}", f"m{(u % 2) * 20 + m}", float(rng.integers(1, 6) + 4 * (u % 2)) / 2)
             for u in range(60) for m in rng.choice(20, rng.integers(1, 20), replace=False)]
    rated += [("u0", f"m{m}", 5.0) for m in range(20)] * 10 + [("once", "m41", 0.5)]
    rows = [(u, m, f" {v}", 1) for u, m, v in rated] + [("u1", "m3", "NA", 1), ("u1", "unknown", "5.0", 1), ("u1", " m3", "5.0", 1), ("u1", "m42", None, 1)]
    movies = spark.createDataFrame([(f"m{k}", f"Title {k}", None) for k in range(43)], MOVIES)
    got = {r.movie_id: r for r in fair_scores.fair_movie_scores(movies, spark.createDataFrame(rows, RATINGS)).collect()}
    want = _exact(rated)
    assert got.keys() == want.keys()
    assert max(abs(got[m].score - want[m]) for m in want) <= 1e-4
    assert all(r.n_ratings == sum(m == k for _, m, _ in rated) and r.title == f"Title {k[1:]}" for k, r in got.items())


def test_no_ratings_give_no_scores(spark):
    movies = spark.createDataFrame([("m1", "Title", None)], MOVIES)
    assert fair_scores.fair_movie_scores(movies, spark.createDataFrame([("u", "m1", "NA", 1)], RATINGS)).isEmpty()
    equal = spark.createDataFrame([("u", "m1", "4.0", 1)] * 3, RATINGS)
    assert [r.score for r in fair_scores.fair_movie_scores(movies, equal).collect()] == [4.0]
