"""Suggested tags: the best-scored ones of all, unaffected by held-out tags, and better than common tags."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roamlytics.functions import tag_list
from roamlytics.plans import tag_suggestions
from roamlytics.sources import tables

PHOTOS = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"
PLACES = "place_id string, place_name string"


def test_suggests_the_best_scored_tags(spark):
    rnd = random.Random(4)
    photos = [(str(k), f"o{rnd.randrange(5)}", " ".join(rnd.choices("ABCDEFGHIJKL", k=rnd.randrange(6))), f"200{rnd.randrange(4)}-01-01 00:00:00",
               rnd.choice(["p1", "p2", "p3", "nowhere", None]), 1) for k in range(300)]
    photos += [("1000", "new", None, "not a date", "", 1), ("1007", "new", "only-here", None, None, 1)]
    countries = {"p1": "France", "p2": "France", "p3": "Spain"}
    places = spark.createDataFrame([(p, f"Town, {c}") for p, c in countries.items()] * 2, PLACES)
    learned, counts, sizes = [], defaultdict(Counter), Counter()

    def circumstances(photo):
        _, owner, _, date, place, _ = photo
        found = [("all", 1), ("owner", owner), ("place", place), ("country", countries.get(place)), ("year", date[:4] if date and date[0] == "2" else None)]
        return [c for c in found if c[1] is not None and c != ("place", None)]

    for photo in photos:
        if photo[2] and not photo[0].endswith("7"):
            learned.append(photo)
            for c in circumstances(photo):
                sizes[c] += 1
                counts[c].update(set(photo[2].lower().split()))
    want = {}
    for photo in photos:
        if photo in learned:
            continue
        score = Counter()
        for c in circumstances(photo):
            for tag, n in counts[c].items():
                score[tag] = max(score[tag], n / (sizes[c] + 5.0))
        want[photo[0]] = (bool(photo[2]), sorted(score, key=lambda t: (-score[t], t))[:5])
    got = defaultdict(dict)
    for r in tag_suggestions.tag_suggestions(spark.createDataFrame(photos + photos[:9], PHOTOS), places).collect():
        assert r["rank"] not in got[r.photo_id]
        got[r.photo_id][r["rank"]] = (r.held_out, r.tag)
    assert got == {p: {k: (held, t) for k, t in enumerate(tags, 1)} for p, (held, tags) in want.items()}


def test_suggestions_beat_common_tags(spark, sf_medium):
    photos = tables.photos(spark, sf_medium).select("photo_id", F.explode(tag_list("tags")).alias("tag")).distinct()
    held = photos.where(F.col("photo_id").endswith("7")).cache()
    common = photos.where(~F.col("photo_id").endswith("7")).groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(5)
    suggested = tag_suggestions.run_tag_suggestions(spark, sf_medium)
    assert suggested.join(held, ["photo_id", "tag"]).count() >= 2 * held.join(common, "tag").count() > 0
