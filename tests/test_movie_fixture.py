"""Genre statistics on a small hand-worked movie set (all rows invented)."""

from roamlytics.plans import movies

MOVIES = [("1", "Alder", "Drama|Comedy"), ("2", "Birch, The", "Drama"), ("3", "Cedar", "Drama"),
          ("4", "Dogwood", "Drama"), ("5", "Elm", "Drama"), ("6", "Fir", "Drama"), ("7", "Ginkgo", "Horror"),
          ("8", "Hazel", " Drama | drama |Drama|"), ("9", "Ivy", None)]
RATINGS = [("u1", "1", "5"), ("u2", "1", "4"), ("u3", "1", "3"), ("u1", "2", "2"), ("u2", "2", "2"),
           ("u1", "3", "1"), ("u1", "4", "1"), ("u1", "5", "1"), ("u1", "6", "5"), ("u9", "99", "5"),
           ("u4", "8", "NA"), ("u5", " 1", "4")]


def frames(spark):
    m = spark.createDataFrame(MOVIES, "movie_id string, title string, genres string")
    r = spark.createDataFrame([(u, mid, v, 1000) for u, mid, v in RATINGS],
                              "user_id string, movie_id string, rating string, timestamp bigint")
    return m, r


def test_genre_average(spark):
    got = {r.genre: r.avg_rating for r in movies.genre_avg_rating(*frames(spark)).collect()}
    assert got == {"Drama": 24 / 9, "Comedy": 4.0}


def test_top_movies_by_count_then_title(spark):
    rows = movies.genre_top_movies(*frames(spark)).orderBy("genre", "rank").collect()
    drama = [(r.title, r.n_ratings) for r in rows if r.genre == "Drama"]
    # the trimmed id ' 1' counts for movie 1; Hazel's unreadable rating still counts here
    assert drama == [("Alder", 4), ("Birch, The", 2), ("Cedar", 1), ("Dogwood", 1), ("Elm", 1)]
    assert [(r.title, r.n_ratings) for r in rows if r.genre == "Comedy"] == [("Alder", 4)]
    assert {r.genre for r in rows} == {"Drama", "Comedy", "drama"}


def test_lists_agree_with_rows(spark):
    rows = movies.genre_top_movies(*frames(spark)).collect()
    lists = {r.genre: [(t.title, t.n_ratings) for t in r.top] for r in movies.genre_top_movie_lists(*frames(spark)).collect()}
    for genre, top in lists.items():
        assert top == [(r.title, r.n_ratings) for r in sorted(rows, key=lambda r: r.rank) if r.genre == genre]


def test_genres_are_trimmed_distinct_and_case_kept(spark):
    got = sorted((r.movie_id, r.genre) for r in movies.movie_genres(frames(spark)[0]).collect() if r.movie_id == "8")
    assert got == [("8", "Drama"), ("8", "drama")]
