"""Stored visit statistics that follow the landed photo and place files, with a report of what changed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.plans.landing import upsert_photo_table
from roamlytics.plans.travel import STATS_COLUMNS, visit_stats
from roamlytics.session import checkpoint_root, work_dir
from roamlytics.sources import landed, tables
from roamlytics.sources.keyed import update_by_key
from roamlytics.sources.tables import PLACE_COLUMNS

KEY = ["owner", "country"]


def _landed_win(stored: DataFrame, landed_places: DataFrame) -> DataFrame:
    return stored.select(*PLACE_COLUMNS).distinct().join(landed_places, "place_id", "left_anti").unionByName(landed_places)


def _apply(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Statistics after ``changes``."""
    columns = [*KEY, *STATS_COLUMNS]
    return (stored.select(*columns).join(changes, KEY, "left_anti")
            .unionByName(changes.where("change <> 'gone'").select(*columns)))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Owners and countries whose statistics differ, with the new values and the kind of change."""
    both = (old.select(*KEY, F.struct(*STATS_COLUMNS).alias("old"))
            .join(new.select(*KEY, F.struct(*STATS_COLUMNS).alias("new")), KEY, "full"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*KEY, change.alias("change"), "new.*")


def refresh_visit_stats(spark: SparkSession, prefix: str, root: str, photo_df: DataFrame, place_df: DataFrame,
                        lines: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge landed ``lines`` into the stored photos and places, and return how the visit statistics changed.

    The tables ``<prefix>_photos``, ``<prefix>_places`` and ``<prefix>_visit_stats`` lie under ``root``; the
    first run makes them from ``photo_df`` and ``place_df``.  A row of the result gives an owner and country
    whose statistics are new, changed (both with the new values) or gone (with nulls).

    Visits are found anew only for owners whom a landed line can concern: those of a landed photo, of the
    stored photo that it replaces, and of stored photos at a landed place.  The statistics are replaced
    last, so a run that stopped can be repeated with the same lines and reports what it had not stored.
    """
    checkpoint_root(spark)
    photo_table, place_table, stats_table = (f"{prefix}_{name}" for name in ("photos", "places", "visit_stats"))
    is_new = not spark.catalog.tableExists(stats_table)
    stored = photo_df if is_new else spark.table(photo_table)
    old = (visit_stats(photo_df, place_df) if is_new else spark.table(stats_table)).checkpoint()
    photos, places = landed.scan_photos(lines).select("photo_id", "owner"), landed.scan_places(lines).select(*PLACE_COLUMNS).checkpoint()
    concerned = (photos.select("owner")
                 .unionByName(stored.join(photos, "photo_id", "left_semi").select("owner"))
                 .unionByName(stored.join(places, "place_id", "left_semi").select("owner")).distinct().checkpoint())
    photos = upsert_photo_table(spark, photo_table, os.path.join(root, "photos"), photo_df, lines, buckets)
    places = update_by_key(spark, place_table, os.path.join(root, "places"), ["place_id"], place_df, places, _landed_win, buckets)
    new = visit_stats(photos.join(concerned, "owner", "left_semi"), places)
    changes = _differences(old.join(concerned, "owner", "left_semi"), new).checkpoint()
    update_by_key(spark, stats_table, os.path.join(root, "visit_stats"), KEY, old, changes, _apply, buckets)
    return changes


def run_visit_stats_changes(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "visit_stats_changes")
    return refresh_visit_stats(spark, f"run_{os.path.basename(root)[:12]}", root, tables.photos(spark, folder),
                               tables.places(spark, folder), tables.landed_lines(spark, folder))
