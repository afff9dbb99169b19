"""Tables that are updated by key, of which an update writes only the buckets that it touches.

A hash of its key puts each row into a bucket.  The rows lie in a Parquet table partitioned by
bucket and by version, and a view with the table's name shows the current version of each bucket.
An update adds new versions of the buckets that its records fall into, then replaces the view in
one catalog operation: if it stops before that, the view shows the table as it was.  Replaced
versions stay on disk for jobs that still read them; ``replaced_versions`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET, VERSION = "key_bucket", "key_version"
_VERSIONS = "bucket_versions"


def _versions(spark: SparkSession, table: str) -> list[str]:
    """The current version of each bucket; a bucket without rows has an empty one."""
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{_VERSIONS}')").first()["value"].split(",")


def _is_current(versions: Sequence[str]) -> str:
    return f"{VERSION} = element_at(split('{','.join(versions)}', ','), {BUCKET} + 1)"


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*(F.col(k).cast("string") for k in keys)), F.lit(buckets))


def update_by_key(spark: SparkSession, table: str, root: str, keys: Sequence[str], base: DataFrame,
                  changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 64) -> DataFrame:
    """Merge ``changes`` into ``table``, which is made from ``base`` if missing, and return the table.

    ``merge`` takes stored rows and changes and returns the rows to store, at most one per ``keys``.
    It gets all stored rows of each bucket that holds a key of ``changes``.  ``root`` is the folder of
    the table's files.  ``buckets`` counts only when the table is made: choose it so that a usual update
    touches few of them.
    """
    stored, versions, touched = base, [""] * buckets, []
    if spark.catalog.tableExists(table):
        versions = _versions(spark, table)
        of_key = _bucket(keys, len(versions))
        touched = [r[0] for r in changes.select(of_key).distinct().collect()]  # at most one for each bucket
        if not touched:
            return spark.table(table)
        stored = (spark.table(f"{table}_files").where(F.col(BUCKET).isin(touched)).where(_is_current(versions))
                  .drop(BUCKET, VERSION))
    merged = merge(stored, changes)
    version = uuid.uuid4().hex[:16]
    # Rebalancing gives each bucket few files, but splits a bucket that is too large for one task.
    (merged.withColumn(BUCKET, _bucket(keys, len(versions))).withColumn(VERSION, F.lit(version)).hint("rebalance", F.col(BUCKET))
     .write.format("parquet").mode("append").partitionBy(BUCKET, VERSION).option("path", root).saveAsTable(f"{table}_files"))
    written = spark.table(f"{table}_files").where(F.col(VERSION) == version).select(BUCKET).distinct().collect()
    for bucket in touched:
        versions[bucket] = ""
    for row in written:
        versions[row[0]] = version
    columns = ", ".join(f"`{c}`" for c in merged.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{_VERSIONS}' = '{','.join(versions)}') AS "
              f"SELECT {columns} FROM {table}_files WHERE {_is_current(versions)}")
    return spark.table(table)


def replaced_versions(spark: SparkSession, table: str) -> DataFrame:
    """Bucket and version of all stored files that the table no longer shows, for a clean-up job."""
    return (spark.table(f"{table}_files").where(f"NOT ({_is_current(_versions(spark, table))})")
            .select(BUCKET, VERSION).distinct())
