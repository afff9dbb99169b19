"""Catalog pipelines can be rerun and end with the same tables."""

import tempfile
import uuid

from roamlytics.plans import report
from roamlytics.sources import catalog, tables


def test_lookup_rebuild_is_stable(spark, sf_small):
    db = f"lookup_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, tempfile.mkdtemp(prefix="db-"))
    places = tables.places(spark, sf_small)
    first = sorted(map(tuple, report.build_place_lookup(spark, db, places).collect()))
    second = sorted(map(tuple, report.build_place_lookup(spark, db, places).collect()))
    assert first == second and len(first) == len({r[0] for r in first})


def test_external_table_drop_keeps_files(spark):
    folder = tempfile.mkdtemp(prefix="ext-")
    # made-up photo lines for the test
    spark.createDataFrame([("1\towner\ttag\t2020-01-01 00:00:00\tp1\t3",), ("2\towner",),
                           ("3\towner\t\t2020-01-01 00:00:00\tp1\t 4",), ("4\towner\t\t\t\t\tx",),
                           ("\t\t\t\t\t",), ("",), ("5\ta \\t b\t\t\t\t+6\textra\r",)],
                          "value string").write.mode("overwrite").text(folder)
    db = f"ext_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, tempfile.mkdtemp(prefix="db-"))
    rows = sorted(map(tuple, catalog.declare_photo_table(spark, db, "photos_ext", folder).collect()))
    assert rows == [("", "", "", "", "", None), ("1", "owner", "tag", "2020-01-01 00:00:00", "p1", 3), ("2", "owner", None, None, None, None),
                    ("3", "owner", "", "2020-01-01 00:00:00", "p1", None), ("4", "owner", "", "", "", None),
                    ("5", "a \\t b", "", "", "", 6)]
    spark.sql(f"DROP TABLE {db}.photos_ext")
    assert spark.read.text(folder).count() == 7


def test_first_visit_views_stack(spark, sf_small):
    db = f"fv_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, db, tempfile.mkdtemp(prefix="db-"))
    first = report.first_visits(spark, db, tables.photos(spark, sf_small), tables.places(spark, sf_small))
    assert spark.table("first_visits_v").count() == first.count()
    counts = report.first_visit_counts(first).collect()
    assert len(counts) == 5 and all(r.n == 1 for r in counts)
    assert [(r.owner, r.country) for r in counts] == sorted((r.owner, r.country) for r in counts)
