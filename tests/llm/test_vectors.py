"""Nearest vectors and clusters against brute force, on made-up vectors with odd ones."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlytics.llm import centroids, prefix_forest
from roamlytics.llm.prefixes import PrefixSplit

SCHEMA = "vec_id long, embedding array<double>, item long, cluster int, `key.v` string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate((rng.normal(size=(600, 16)), rng.normal(size=16) + rng.normal(size=(200, 16)) * 0.01)) * rng.uniform(0.5, 2, (800, 1))
    rows = [(k, v.tolist(), 1, 2, "x") for k, v in enumerate(x)]
    rows += [(900 + k, rows[40][1], 1, 2, "x") for k in range(60)] + [rows[0], rows[20]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0] * 3]
    rows += [(1000 + 20 * k, v, 1, 2, "x") for k, v in enumerate(odd)] + [(None, rows[1][1], 1, 2, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def usable(vectors) -> dict[int, np.ndarray]:
    return {r.vec_id: np.array(r.embedding) for r in vectors.select("vec_id", "embedding").collect()
            if r.vec_id is not None and r.embedding and len(r.embedding) == 16 and None not in r.embedding
            and np.isfinite(r.embedding).all() and any(r.embedding)}


@pytest.mark.parametrize("piece_rows", [16384, 40])
def test_nearest_vectors_match_brute_force(vectors, monkeypatch, piece_rows):
    monkeypatch.setattr(prefix_forest, "PIECE_ROWS", piece_rows)
    monkeypatch.setattr(prefix_forest, "PIECE_VISITS", 10 * piece_rows)
    known = usable(vectors)
    found: dict[int, list] = {}
    for r in sorted(prefix_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in known if i % 20 == 0}
    hits = 0
    for query, rows in found.items():
        scores = {i: float((v * known[query]).sum()) for i, v in known.items() if i != query}
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert all(r.score == pytest.approx(scores[r.vec_id], rel=1e-12) for r in rows)
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in rows} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_have_fewer_neighbours(spark, vectors):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-1.0, 0.0])]
    near = prefix_forest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in near.orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 3, -1.0)]
    assert prefix_forest.nearest_vectors(vectors.where("false"), F.col("vec_id") == 0).isEmpty()


def test_prefixes_grow_only_where_many_strings_share_them(spark):
    strings = [b"aaaa" + bytes([k]) for k in range(50)] + [b"b%d" % k for k in range(5)] + [b"same"] * 30
    rows = spark.createDataFrame([(s,) for s in strings], "s binary")
    keyed = PrefixSplit(rows, "s", F.lit(1), most=10, first=1, longer=lambda n: 2 * n).keyed(rows)
    sizes = {bytes(r.key): r.n for r in keyed.groupBy("key").agg(F.count("*").alias("n")).collect()}
    assert sizes == {b"b": 5, b"same": 30, **{b"aaaa" + bytes([k]): 1 for k in range(50)}}


def test_clusters_match_integer_arithmetic(spark, vectors):
    rows = [(r.vec_id, np.floor(np.array(r.embedding) * 64).astype(int)) for r in vectors.select("vec_id", "embedding").collect()
            if r.embedding and len(r.embedding) == 16 and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest()))
    centres = x[order[:5]]
    for left in range(2, -1, -1):
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if left:
            centres = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centres)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    least = distance.min(axis=1)
    want = [(i, int(k), int(d), int(least[own == k].sum()), int(least.sum()), digests[k]) for (i, _), k, d in zip(rows, own, least, strict=True)]
    got = centroids.clusters(vectors, components=16, count=5, rounds=2).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert centroids.clusters(vectors.where("false")).isEmpty()


def test_huge_components_do_not_overflow(spark):
    rows = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    assert {r.distance for r in centroids.clusters(rows, components=2, count=1, rounds=0).collect()} == {0, 1 << 56}
