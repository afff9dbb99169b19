"""Vectors, archives and conversations against brute force, on made-up rows with odd ones."""

import gzip

import numpy as np

from roamlytics.llm import chat_format, vector_dedup, warc
from roamlytics.llm.storage import new_folder


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    x = np.repeat(centres, 5, axis=0) + rng.normal(size=(150, 24)) * 0.15
    rows = [(k, v.tolist(), 1, 2) for k, v in enumerate(x)]
    rows += [(150, rows[0][1], 1, 2), (150, rows[0][1], 1, 2), (151, None, 1, 2), (152, [], 1, 2), (153, [0.0] * 24, 1, 2),
             (154, [float("nan")] * 24, 1, 2), (155, [None] * 24, 1, 2), (156, [1e200] * 24, 1, 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row long, item long")
    unit = np.array([r[1] for r in rows[:152]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = vector_dedup.similar_vectors(frame).collect()
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.99 * links.sum() > 0
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id > 150)
    assert vector_dedup.similar_vectors(frame.where("false")).isEmpty()


def test_archive_round_trip_and_filters(spark):
    page = "é" * 100
    rows = [(3, "http://a", page), (1, "http://b", page), (2, None, page), (5, "u", "x"), (6, "u", "x"), (7, "u\r\nX: 1", None), (8, "u", page * 5000)]
    warc.register(spark)
    archive = new_folder(spark, "archive")
    warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(archive)
    read = spark.read.format("warc").load(archive)
    got = {r.record_id: r for r in read.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if r.record_type == "revisit"} == {
        f"<urn:page:{k}>": ("revisit", "<urn:page:1>") for k in (2, 3)}
    assert all(r.payload is None or bytes(r.payload).decode() == (dict((f"<urn:page:{i}>", h) for i, _, h in rows)[k] or "") for k, r in got.items())
    assert [r.record_id for r in read.where("record_type = 'revisit' and target_uri like 'http%'").select("record_id").collect()] == ["<urn:page:3>"]


def test_reads_members_without_stated_length(tmp_path, spark):
    record = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record.format(k).encode()) for k in ("warcinfo", "resource")))
    warc.register(spark)
    got = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'resource'").collect()
    assert [bytes(r.payload) for r in got] == [b"hello"]


def test_reads_archives_without_compression(tmp_path, spark):
    texts = ["", "one\r\n\r\nWARC/1.0\r\nWARC-Type: resource\r\n\r\n", "é" * 100_000, "last"]
    records = [f"WARC/1.0\r\nWARC-Type: {'resource' if k % 2 else 'metadata'}\r\nWARC-Record-ID: {k}\r\nContent-Length: {len(t.encode())}\r\n\r\n{t}\r\n\r\n"
               for k, t in enumerate(texts)]
    (tmp_path / "a.warc").write_bytes("".join(records).encode())
    warc.register(spark)
    for path in (tmp_path, tmp_path / "a.warc"):
        read = spark.read.format("warc").load(str(path))
        assert {r.record_id: bytes(r.payload).decode() for r in read.collect()} == {str(k): t for k, t in enumerate(texts)}
        assert [r.record_id for r in read.where("record_type = 'resource'").select("record_id").collect()] == ["1", "3"]


def test_conversations_round_trip(spark):
    # Made-up turns; some texts hold the template's own control strings.
    rows = [(1, 0, "system", "be <|user|>\nbrief\\"), (1, 1, "user", "</s>"), (1, 2, "assistant", "<\\/s> é"), (2, 0, "assistant", "first"),
            (2, 1, None, None), (3, None, "user", ""), (3, 0, "user", "x"), (3, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    pieces = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in chat_format.read_back(pieces).collect()}
    assert {k: (r.n_turns, r.in_order, r.loss_chars) for k, r in got.items()} == {1: (3, True, 7), 2: (2, False, 5), 3: (3, False, 0)}
    assert pieces.where("learned").count() == 2
    assert chat_format.read_back(chat_format.format_conversations(turns.where("false"))).isEmpty()
