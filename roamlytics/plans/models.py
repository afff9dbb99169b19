"""Learning jobs: rating prediction and country-from-tags classification.

Both models are fitted with DataFrame aggregations and applied with joins, so training
and scoring are spread over the cluster and no model object is collected or broadcast;
their size grows with the number of users, movies, tags and countries, never with a
single task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.functions import decimal_or_null, name_country_raw, strip_ws, tag_list
from roamlytics.operators.latest import latest_number
from roamlytics.operators.topk import top_k_per_group
from roamlytics.plans.photos import unique_photos
from roamlytics.session import checkpoint_root
from roamlytics.sources import tables

# 2012-01-01 00:00:00 UTC in epoch seconds: ratings from here on are to be predicted.
TEST_FROM_EPOCH = 1325376000


def usable_ratings(rating_df: DataFrame) -> DataFrame:
    """Ratings with a readable value and a timestamp."""
    return (rating_df.select("user_id", "movie_id", "timestamp", decimal_or_null("rating").alias("rating"))
            .where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull()))


def fit_biases(train: DataFrame, movie_damping: float = 10.0, user_damping: float = 10.0,
               rounds: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Damped global, movie and user offsets: rating ~ mean + movie bias + user bias.

    Biases are fitted by alternating damped means of the residuals (a few rounds of
    coordinate descent); each round is two grouped aggregations and two joins.  Each
    round's offsets (one row per movie or user) are checkpointed to the session's
    checkpoint folder, so a round starts from stored offsets: the plan does not grow
    with the rounds and a lost executor never sends the fit back to the first round.
    """
    checkpoint_root(train.sparkSession)
    mean = train.agg(F.avg("rating").alias("mu")).checkpoint()
    mu = mean.select("mu").scalar()
    movie_bias = train.groupBy("movie_id").agg(F.lit(0.0).alias("bm"))
    user_bias = train.groupBy("user_id").agg(F.lit(0.0).alias("bu"))
    for _ in range(rounds):
        r = train.join(user_bias, "user_id")
        movie_bias = r.groupBy("movie_id").agg(
            (F.sum(F.col("rating") - mu - F.col("bu")) / (F.count("*") + movie_damping)).alias("bm")).checkpoint()
        r = train.join(movie_bias, "movie_id")
        user_bias = r.groupBy("user_id").agg(
            (F.sum(F.col("rating") - mu - F.col("bm")) / (F.count("*") + user_damping)).alias("bu")).checkpoint()
    return mean, movie_bias, user_bias


def rating_prediction(rating_df: DataFrame) -> DataFrame:
    """Predicted rating for every user and movie pair rated from 2012 on, from earlier ratings.

    The prediction is mean + movie bias + user bias fitted on the ratings before 2012
    (unknown users or movies get no offset), clipped to [0.5, 5.0].
    """
    usable = usable_ratings(rating_df)
    checkpoint_root(rating_df.sparkSession)
    usable = usable.checkpoint()  # read and parsed once for all rounds
    train = usable.where(F.col("timestamp") < TEST_FROM_EPOCH)
    test_pairs = (usable.where(F.col("timestamp") >= TEST_FROM_EPOCH)
                  .select("user_id", "movie_id").distinct())
    mean, movie_bias, user_bias = fit_biases(train)
    pred = (test_pairs.join(movie_bias, "movie_id", "left").join(user_bias, "user_id", "left")
            .select("user_id", "movie_id",
                    (mean.select("mu").scalar() + F.coalesce("bm", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0)))
                    .alias("p")))
    return pred.select("user_id", "movie_id", F.least(F.greatest("p", F.lit(0.5)), F.lit(5.0)).alias("prediction"))


def test_actuals(rating_df: DataFrame) -> DataFrame:
    """The value to predict per test pair: its latest usable rating from 2012 on."""
    test = usable_ratings(rating_df).where(F.col("timestamp") >= TEST_FROM_EPOCH)
    return latest_number(test, ["user_id", "movie_id"], "rating", "timestamp").drop("timestamp")


def photo_tags_and_labels(photo_df: DataFrame, place_df: DataFrame) -> DataFrame:
    """Distinct photos with at least one tag: photo_id, tags (array), placed and label.

    ``placed`` tells whether the photo's place_id names a place; ``label`` is then the
    trimmed text after the last comma of the place name (possibly empty), else null.
    """
    countries = (place_df.select("place_id", strip_ws(name_country_raw("place_name")).alias("label"))
                 .dropDuplicates(["place_id"]).withColumn("placed", F.lit(True)))
    photos = (unique_photos(photo_df, ["photo_id", "tags", "place_id"])
              .select("photo_id", "place_id", tag_list("tags").alias("tags"))
              .where(F.size("tags") > 0))
    return (photos.join(countries, "place_id", "left")
            .select("photo_id", "tags", F.coalesce("placed", F.lit(False)).alias("placed"), "label"))


def tag_country_model(photo_df: DataFrame, place_df: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Predict a photo's country from its tags with multinomial naive Bayes.

    Trained on placed photos whose id does not end in 7; predicts for the held-out placed
    photos (id ending in 7) and for tagged photos without a matching place.  The score of
    a country is its log prior plus, per tag of the photo, the smoothed log frequency of
    the tag among that country's tags; only countries in which some tag of the photo was
    seen are candidates, and a photo with no seen tag gets the most common country.

    The tagged photos and the per (tag, country) counts are each read by several parts
    of the fit (priors, vocabulary size, scoring), so both are checkpointed once to the
    session's checkpoint folder rather than deduplicated and counted again per use.

    A common tag occurs in most countries, so a row per photo, tag and country would be many
    times the photos.  Only a row per photo and tag is shuffled, with the tag's countries in a
    list as long as there are countries; it is taken apart where all tags of the photo are.
    """
    checkpoint_root(photo_df.sparkSession)
    data = photo_tags_and_labels(photo_df, place_df).checkpoint()
    held = F.col("photo_id").endswith("7")
    train = data.where(F.col("placed") & ~held)
    targets = data.where(~F.col("placed") | held).select("photo_id", "tags", F.col("placed").alias("held_out"))

    tag_counts = (train.select("label", F.explode("tags").alias("tag"))
                  .groupBy("tag", "label").agg(F.count("*").alias("n"))).checkpoint()
    vocab = tag_counts.select(F.count_distinct("tag")).scalar()
    label_totals = (train.groupBy("label").agg(F.count("*").alias("docs"))
                    .join(tag_counts.groupBy("label").agg(F.sum("n").alias("words")), "label"))
    docs = train.select(F.count("*")).scalar()
    # log P(country) and the smoothed log P(unseen tag | country)
    priors = label_totals.select(
        "label", F.log(F.col("docs") / docs).alias("prior"),
        F.log(F.lit(smoothing) / (F.col("words") + F.lit(smoothing) * vocab)).alias("unseen"),
        F.row_number().over(Window.orderBy("label")).cast("long").alias("number"))
    priors = priors.checkpoint()  # one row per country
    # Per tag its countries' numbers and counts, each pair in one long.
    seen = (tag_counts.join(F.broadcast(priors.select("label", "number")), "label")
            .groupBy("tag").agg(F.sort_array(F.collect_list(F.shiftleft("number", 40) + F.col("n"))).alias("seen")))

    photo_tags = targets.select("photo_id", F.size("tags").alias("k"), F.explode("tags").alias("tag"))
    # A seen tag's gain over an unseen one.
    gain = F.log1p(F.col("pair").bitwiseAND((1 << 40) - 1) / F.lit(smoothing))
    scored = (photo_tags.join(seen, "tag").select("photo_id", "k", "seen").repartition("photo_id")
              .select("photo_id", "k", F.explode("seen").alias("pair"))
              .groupBy("photo_id", F.shiftright("pair", 40).alias("number")).agg(F.sum(gain).alias("gain"), F.first("k").alias("k"))
              .join(F.broadcast(priors), "number")
              .select("photo_id", "label", (F.col("prior") + F.col("k") * F.col("unseen") + F.col("gain"))
                      .alias("score")))
    best = top_k_per_group(scored, ["photo_id"], [F.desc("score"), F.asc("label")], 1).select(
        "photo_id", F.col("label").alias("country"))
    fallback = top_k_per_group(priors.withColumn("_all", F.lit(1)), ["_all"],
                               [F.desc("prior"), F.asc("label")], 1).select(F.col("label").alias("_common"))
    return (targets.join(best, "photo_id", "left")
            .select("photo_id", "held_out", F.coalesce("country", fallback.select("_common").scalar())
                    .alias("country")))


# ---- runners over stored tables ---------------------------------------------------------

def run_rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return rating_prediction(tables.ratings(spark, folder))


def run_tag_country_model(spark: SparkSession, folder: str) -> DataFrame:
    return tag_country_model(tables.photos(spark, folder), tables.places(spark, folder))
