"""Catalog objects for table pipelines: databases, external text tables and lookup tables.

Every statement is idempotent (``IF NOT EXISTS`` / ``IF EXISTS`` / ``OVERWRITE``), so a
pipeline of them can be rerun and ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roamlytics.sources.files import TEXT_OPTIONS

PHOTO_TEXTS = ("photo_id", "owner", "tags", "date_taken", "place_id")


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")


def drop_objects(spark: SparkSession, db: str, tables: tuple[str, ...] = (), views: tuple[str, ...] = ()) -> None:
    """Drop old tables and views so the pipeline starts clean."""
    for v in views:
        spark.sql(f"DROP VIEW IF EXISTS {v}")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{t}")


def declare_photo_table(spark: SparkSession, db: str, table: str, folder: str) -> DataFrame:
    """Declare an external photo table over the tab-separated files in ``folder`` and return all of it.

    No quoting and no header handling: every line but an empty one is a row, an empty field is
    empty text, missing trailing fields are null, fields past the sixth are ignored and
    ``accuracy`` is null unless an integer.  Dropping the table leaves the files in place.

    The table holds the lines as they are, because Spark's delimited reader drops lines of only
    tabs and can't tell an empty field from a missing one; the view ``<table>_v`` holds their fields.
    """
    spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
    spark.sql(f"""CREATE TABLE {db}.{table} (line STRING) USING text
                  OPTIONS (lineSep '\n', recursiveFileLookup 'true') LOCATION '{folder}'""")
    texts = ", ".join(f"get(fields, {i}) AS {c}" for i, c in enumerate(PHOTO_TEXTS))
    spark.sql(rf"""CREATE OR REPLACE VIEW {db}.{table}_v AS
                   SELECT {texts}, CASE WHEN get(fields, 5) RLIKE r'^[+-]?[0-9]+\z' THEN try_cast(get(fields, 5) AS INT) END AS accuracy
                   FROM (SELECT split(text, '\t', -1) AS fields
                         FROM (SELECT regexp_replace(line, r'\r\z', '') AS text FROM {db}.{table}) WHERE text <> '')""")
    return spark.table(f"{db}.{table}_v")


def overwrite_lookup_table(spark: SparkSession, db: str, table: str, rows: DataFrame) -> DataFrame:
    """Drop and recreate a tab-separated (place_id, country) table, then overwrite its rows."""
    spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
    spark.catalog.createTable(f"{db}.{table}", source="csv", sep="\t", **TEXT_OPTIONS,
                              schema=StructType.fromDDL("place_id STRING, country STRING"))
    rows.select("place_id", "country").write.insertInto(f"{db}.{table}", overwrite=True)
    return spark.table(f"{db}.{table}")


def overwrite_text_table(spark: SparkSession, db: str, table: str, rows: DataFrame, column: str) -> DataFrame:
    """Create a one-column text table if missing and overwrite its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({column} STRING) USING text")
    rows.select(column).write.insertInto(f"{db}.{table}", overwrite=True)
    return spark.table(f"{db}.{table}")
