"""Readers of landed text lines.

Landed files arrive as rows of ``landed_lines`` (feed, path, line_no, line, landed_at):
photo and place files are tab-separated with no quoting, movie and rating files are
comma-separated with double-quote enclosing and a header line.  Each reader applies a
fixed schema (never inferred), removes one trailing carriage return, keeps lines with
the right field count and routes the others, with a reason, to a quarantine frame, so
that kept and rejected lines together account for every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlytics.functions import (
    csv_fields,
    decimal_or_null,
    drop_trailing_cr,
    int_or_null,
    long_or_null,
    name_country,
    tab_fields,
)
from roamlytics.operators.latest import latest_per_key

# Header lines of the landed files, as written by the exporting systems.
PHOTO_HEADER = "photo_id\towner\ttags\tdate_taken\tplace_id\taccuracy"
PLACE_HEADER = "place_id\twoe_id\tlatitude\tlongitude\tplace_name\tplace_type_id\tplace_url"
MOVIE_HEADER = "movieId,title,genres"
RATING_HEADER = "userId,movieId,rating,timestamp"

LINE_KEYS = ["path", "line_no", "landed_at"]
# By these columns the greatest of several lines is the one that landed last.
LANDING_ORDER = ["landed_at", "path", "line_no"]


def _split(lines: DataFrame, feed: str) -> DataFrame:
    """Lines with their fields (``_f``) and the reason they are rejected (``_reason``, null if kept)."""
    header, n_fields, csv = _FEEDS[feed]
    df = lines.withColumn("_text", drop_trailing_cr("line"))
    df = df.withColumn("_f", csv_fields("_text") if csv else tab_fields("_text"))
    reason = (F.when(F.col("_text") == "", "blank")
              .when(F.col("_text") == header, "header")
              .when(F.coalesce(F.size("_f"), F.lit(-1)) != n_fields, "field_count"))
    return df.withColumn("_reason", reason)


def _of_feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed).select(*LINE_KEYS, "line")


def line_kinds(lines: DataFrame) -> DataFrame:
    """``lines`` of all feeds with ``kind``: blank, header, accepted or rejected, judged in one pass.

    Place files are exported without a header, so theirs is a line like any other.
    """
    text = drop_trailing_cr("line")
    kind = F.when(text == "", "blank")
    for feed, (header, n_fields, csv) in _FEEDS.items():
        fields = F.size(csv_fields(text) if csv else tab_fields(text))
        if feed != "places":
            kind = kind.when((F.col("feed") == feed) & (text == header), "header")
        kind = kind.when((F.col("feed") == feed) & (fields == n_fields), "accepted")
    return lines.where(F.col("feed").isin(*_FEEDS)).withColumn("kind", kind.otherwise("rejected"))


def quarantine(lines: DataFrame, feed: str) -> DataFrame:
    """Rejected landed lines of a feed: path, line_no, landed_at, the line as stored, reason."""
    df = _split(_of_feed(lines, feed), feed)
    return df.where(F.col("_reason").isNotNull()).select(*LINE_KEYS, "line", F.col("_reason").alias("reason"))


def parse_lines(lines: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Typed records of one feed from a frame with a ``line`` column; rejected lines dropped.

    ``keep`` names columns of ``lines`` carried through (for example the line keys).
    Ratings keep their rating text as ``rating_text`` beside the parsed ``rating``.
    """
    keep = keep or []
    f = F.col("_f")
    kept = _split(lines, feed).where(F.col("_reason").isNull())
    if feed == "photos":
        cols = [f[0].alias("photo_id"), f[1].alias("owner"), f[2].alias("tags"), f[3].alias("date_taken"),
                f[4].alias("place_id"), int_or_null(f[5]).alias("accuracy")]
    elif feed == "places":
        cols = [f[0].alias("place_id"), f[1].alias("woe_id"), decimal_or_null(f[2]).alias("latitude"),
                decimal_or_null(f[3]).alias("longitude"), f[4].alias("place_name"),
                int_or_null(f[5]).alias("place_type_id"), f[6].alias("place_url"),
                name_country(f[4]).alias("country")]
    elif feed == "movies":
        cols = [f[0].alias("movie_id"), f[1].alias("title"), f[2].alias("genres")]
    else:
        cols = [f[0].alias("user_id"), f[1].alias("movie_id"), decimal_or_null(f[2]).alias("rating"),
                long_or_null(f[3]).alias("timestamp"), f[2].alias("rating_text")]
    return kept.select(*keep, *cols)


def scan_photos(lines: DataFrame) -> DataFrame:
    """Typed photo records, one per kept line (a file landed twice gives its rows twice)."""
    return parse_lines(_of_feed(lines, "photos"), "photos", LINE_KEYS)


def scan_places_lines(lines: DataFrame) -> DataFrame:
    """Typed place records, one per kept line, with the trimmed name country."""
    return parse_lines(_of_feed(lines, "places"), "places", LINE_KEYS)


def scan_places(lines: DataFrame) -> DataFrame:
    """One place per place_id: of differing lines the latest landed (then path, line_no) wins."""
    cols = ["place_id", "woe_id", "latitude", "longitude", "place_name", "place_type_id", "place_url", "country"]
    return latest_per_key(scan_places_lines(lines), ["place_id"], LANDING_ORDER, cols)


def scan_movies(lines: DataFrame) -> DataFrame:
    """One movie per movie_id, of differing lines the latest landed; quoted titles keep their commas; headers skipped."""
    rows = parse_lines(_of_feed(lines, "movies"), "movies", LINE_KEYS)
    return latest_per_key(rows, ["movie_id"], LANDING_ORDER, ["movie_id", "title", "genres"])


def scan_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings, one per kept line; an unreadable rating or timestamp becomes null."""
    return parse_lines(_of_feed(lines, "ratings"), "ratings", LINE_KEYS).drop("rating_text")


# feed -> (header line, field count, comma-separated with quotes?)
_FEEDS = {
    "photos": (PHOTO_HEADER, 6, False),
    "places": (PLACE_HEADER, 7, False),
    "movies": (MOVIE_HEADER, 3, True),
    "ratings": (RATING_HEADER, 4, True),
}
