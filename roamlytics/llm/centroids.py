"""Cluster vectors around centroids in exact integer arithmetic, with Spark SQL expressions alone.

Components become integers, so every run and every order of summation gives the same clusters.  The
centroids are literals of the plan: higher-order functions measure a vector against each of them, and
one aggregation of column sums per round moves them.  Only the few centroids ever reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table

LARGEST = 1 << 27  # larger components count as this, so that a squared distance fits a long


def _nearest(centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number, the smaller one if two are as near."""
    def distance(centroid: list[int]) -> Column:
        literal = F.split(F.lit(",".join(map(str, centroid))), ",").cast("array<long>")  # folded into one literal
        squares = F.zip_with("v", literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    sums = [F.expr(f"sum(v[{i}])") for i in range(len(centroids[0]))]
    found = vectors.select("v", _nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*"), *sums).collect()
    new = list(centroids)
    for cluster, n, *totals in found:
        new[cluster] = [total // n for total in totals]
    return new


def clusters(vectors: DataFrame, components: int = 64, scale: int = 64, count: int = 16, rounds: int = 3) -> DataFrame:
    """Assign each vector of ``vectors`` (vec_id, embedding) to one of ``count`` clusters.

    A component x becomes the integer floor(scale * x).  The first centroids are the vectors whose
    ``1:<vec_id>`` has the smallest SHA-256 digests.  Returns a row for each usable vector: vec_id,
    cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster and
    over all; null beyond a long) and centroid_sha256 (digest of the centroid's components, joined by
    commas).  Rows that are null, of another length, or hold a null or non-finite component are left
    out.  Repeated rows count as often as they occur; rows without vec_id come last as first centroids.
    An empty table, or one without a usable vector, gives no rows.
    """
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))

    rows = saved(vectors.where(usable).select("vec_id", F.transform("embedding", whole).alias("v")), "whole-vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.v for r in rows.orderBy(digest.asc_nulls_last(), "v").limit(count).collect()]
    if not centroids:
        return rows.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(rows, centroids)
    nearest = saved(rows.select("vec_id", _nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "clusters")
    inertia = dict(nearest.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return nearest.select("vec_id", "cluster", "distance", of_cluster([inertia.get(k) for k in range(len(centroids))], "long").alias("cluster_inertia"),
                          F.lit(total).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def run_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all stored embeddings."""
    return clusters(read_table(spark, folder, "embeddings"))
