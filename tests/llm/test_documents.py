"""The document operators against brute force, on made-up texts with odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamlytics.llm import credentials, decontaminate, language_id, mixing, passages, set_join, surrogates, words

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "vu") for b in ("ban", "del", "fir", "gos", "hum", "jat", "kel", "lum")]
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row long, size long, copies string, path string, k1 long"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(40):
        words = rng.choices(WORDS, k=120)
        texts.append(" ".join(words))
        near = list(words)
        near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0], texts[0].upper(), None, "", "...", None, "short text", "short text", " ".join(WORDS) * 300]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_texts()
    rows = [(k, t, "xx", f"s{k % 4}" if k % 5 else None, 1, 2, "c", "p", 3) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all today", None, None, 1, 2, "c", "p", 3)], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = set_join.similar_texts(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(r.doc_id), n) for r, n in zip(rows, links, strict=True))
    kept = set_join.drop_similar(docs)
    assert kept.columns == docs.columns
    left = [shingles(r.text) for r in kept.collect()]
    assert not any(a and len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(left) for b in left[:i])
    assert sum(not s for s in left) == 4


def test_recall_of_buckets_split_to_the_last_level(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BUCKET_ROWS", 1)
    draw, rows = np.random.default_rng(3), []
    for k in range(2000):
        values = draw.integers(0, 1 << 32, set_join.POSITIONS, np.uint32)
        near = np.where(draw.random(set_join.POSITIONS) < 0.8, values, values + np.uint32(1))
        if (near == values).mean() >= 0.7:
            rows += [(2 * k, values.tobytes()), (2 * k + 1, near.tobytes())]
    sets = spark.createDataFrame(rows, "item long, signature binary")
    found = set_join._candidates(sets, 0.8, 0.99, 6).select(F.least("a", "b")).distinct().count()
    assert found >= 0.99 * len(rows) / 2


@pytest.mark.parametrize("part_bytes", [decontaminate.BENCHMARK_BYTES, 2000])
def test_leaks_are_found_after_edits(spark, docs, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", part_bytes)
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices(WORDS, k=30))) for k in range(20)] + [(90, None), (91, ""), (92, "short text")]
    rows = []
    for k, text in items[:20]:
        words = text.split()
        if k % 2:
            words[k] = "other"
            del words[25]
        rows.append((k, " ".join(rng.choices(WORDS, k=50)) + ". " + " ".join(words).upper() + "! " + " ".join(rng.choices(WORDS, k=9))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(20)}
    assert {r.edits for r in found if r.doc_id % 2 == 0} == {0} and {r.edits for r in found if r.doc_id % 2} == {2}
    text = dict(rows)[0]
    assert [text[r.start:r.end].lower().strip("! ") for r in found if r.doc_id == 0] == [items[0][1]]
    assert decontaminate.drop_leaking(docs, benchmark).count() == docs.count()
    assert decontaminate.find_leaks(docs, benchmark.where("false")).isEmpty()


def test_language_shares_of_a_mixed_text(spark):
    parts = {"aa": ["kalo", "mire", "sotu"], "bb": ["zwyx", "qyzz", "wzyq"]}
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(words, k=40)), lang) for lang, words in parts.items() for _ in range(20)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("kalo", None)], "text string, lang string"))
    mixed = " ".join(rng.choices(parts["aa"], k=300) + rng.choices(parts["bb"], k=100))
    texts = spark.createDataFrame([(0, mixed), (1, rows[0][0]), (2, None), (3, "12 !?"), (4, "")], "id int, text string")
    got = {r.id: r.f for r in texts.select("id", language_id.identify("text", model).alias("f")).collect()}
    assert got[0].lang_pred == "aa" and {x.lang for x in got[0].languages} == {"aa", "bb"} and abs(got[0].score - 0.75) < 0.05
    assert (got[1].lang_pred, got[1].score) == ("aa", 1.0)
    assert {got[k].lang_pred for k in (2, 3, 4)} == {"und"}
    nothing = language_id.train(texts.select("text", F.lit(None).cast("string").alias("lang")))
    assert texts.select(language_id.identify("text", nothing).alias("f")).where("f.lang_pred <> 'und'").isEmpty()


def test_held_out_accuracy(spark, sf_medium):
    found = language_id.run_predicted_languages(spark, sf_medium).where("held_out")
    right = found.join(spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_masking_keeps_all_other_text(spark):
    # Made-up credentials among other text; the last text holds thousands of them.
    pieces = ["é𝄞 word ", "plain\n", "password=abcdef12 ", "a" * 30 + " ", "token: 0123456789abcdef0123456789ab ", "x" * 700 + " "]
    draw = random.Random(3)
    texts = ["".join(draw.choice(pieces) for _ in range(n)) for n in (0, 1, 5, 60, 60, 400, 6000)] + [None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s] for r in credentials.find_credentials(frame).collect()}
    masked = dict(credentials.mask_credentials(frame).collect())
    assert len(masked) == len(texts) and masked[len(texts) - 1] is None
    for doc_id, text in enumerate(texts[:-1]):
        want, at = "", 0
        for start, end in spans[doc_id]:
            want += text[at:start] + credentials.MASK if start >= at else ""
            at = max(at, end)
        assert masked[doc_id] == want + text[at:]


def test_credentials_and_weak_parts(spark):
    # Made-up credentials.
    texts = ["password=token:abcdefgh", "é AKIA" + "A" * 16 + " SECRET: 'abcdef'", "token=short", None, "",
             "login: bob http://x.example.org/a " + "Zz01234567" * 4, "Zz01234567" * 4, "deadbeef" * 4]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in credentials.find_credentials(frame).collect()}
    assert [got[k].spans for k in range(8)] == ["", "access:2:22,assign:23:38", "", "", "",
                                                "login:0:10,endpoint:11:33,opaque:34:74", "", "hex:0:32"]
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(frame).collect()}
    assert masked[7] == "[SECRET]" and masked[3] is None and masked[6] == texts[6]


def test_mix_meets_targets(docs, spark):
    got = mixing.mix(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.take_mix(docs).count() == sum(r.copies for r in got)
    sizes = spark.createDataFrame([("a", 1), ("b", 100), ("c", 100), (None, 99)], "source string, source_size long")
    assert [r.target for r in mixing.source_targets(sizes).orderBy(F.col("source").asc_nulls_last()).collect()] == pytest.approx(
        [3.0, 297 * 2 / 8, 297 / 8, 297 * 5 / 8])


def test_shared_passages(spark, docs):
    rng = random.Random(4)
    shared = rng.choices(WORDS, k=70)
    rows = [(k, " ".join(rng.choices(WORDS, k=100) + shared + rng.choices(WORDS, k=60))) for k in range(5)]
    rows += [(7, " ".join(rng.choices(WORDS, k=200))), (8, None), (9, "")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(5))
    assert all(abs(r.start_word - 100) <= 3 and abs(r.end_word - 170) <= 3 for r in got)
    assert passages.shared_passages(docs.where("false")).isEmpty()


def test_two_shared_passages_around_different_text(spark):
    rng = random.Random(6)
    rows, want = [], []
    for gap in (20, 40, 60, 80):
        header, footer = rng.choices(WORDS, k=60), rng.choices(WORDS, k=60)
        for _ in range(2):
            want += [(len(rows), 0, 60), (len(rows), 60 + gap, 120 + gap)]
            rows.append((len(rows), " ".join(header + rng.choices(WORDS, k=gap) + footer)))
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start_word").collect()
    assert [r.doc_id for r in got] == [w[0] for w in want]
    assert all(abs(r.start_word - w[1]) <= 3 and abs(r.end_word - w[2]) <= 3 for r, w in zip(got, want, strict=True))


def test_shared_passages_with_edits(spark):
    rng = random.Random(8)
    rows = []
    for k in range(24):  # every second text repeats a passage with a fifth of its words replaced, left out or added
        shared = rng.choices(WORDS, k=100)
        edited = list(shared)
        for at in sorted(rng.sample(range(100), 20), reverse=True):
            edited[at:at + 1] = (["other"], [], ["added", edited[at]])[rng.randrange(3) if k % 2 else 0]
        rows += [(2 * k + i, " ".join(rng.choices(WORDS, k=80) + own + rng.choices(WORDS, k=80))) for i, own in enumerate((shared, edited))]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}


def test_every_copy_of_a_shared_passage(spark):
    rng = random.Random(9)
    shared, others = rng.choices(WORDS, k=60), [rng.choices(WORDS, k=70) for _ in range(4)]
    twice = " ".join(shared + others[0] + shared + others[1])
    rows = [(0, twice), (1, " ".join(others[2] + shared)), (3, " ".join(others[3] * 2))]
    for texts, want in ((rows[:2], [(0, 0), (0, 130), (1, 70)]), (rows[1:2] + rows[2:], [])):
        got = passages.shared_passages(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
        assert sorted((r.doc_id, round(r.start_word, -1)) for r in got) == want


def test_shared_passage_whose_pieces_occur_earlier(spark):
    rng = random.Random(10)
    shared = rng.choices(WORDS, k=60)
    pieces = [" ".join(rng.choices(WORDS, k=40) + shared[2 * k:2 * k + 8] + rng.choices(WORDS, k=40)) for k in range(27)]
    copies = [" ".join(rng.choices(WORDS, k=50) + shared + rng.choices(WORDS, k=50)) for _ in range(2)]
    frame = spark.createDataFrame(list(enumerate(pieces + copies)), "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.n_words // 10) for r in passages.shared_passages(frame).collect()} == {(27, 6), (28, 6)}


def test_shared_passage_whose_long_pieces_occur_earlier_elsewhere(spark):
    rng = random.Random(12)

    def other(n: int) -> list[str]:
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    shared = other(60)
    pieces = [" ".join(other(40) + shared[k:k + 20] + other(40)) for k in range(41)]
    once, again = (" ".join(other(50) + shared + other(50)) for _ in range(2))
    twice = " ".join(other(50) + shared + other(50) + shared)
    for copies, want in (([once, again], [(41, 50), (42, 50)]), ([twice, once], [(41, 50), (41, 160), (42, 50)])):
        frame = spark.createDataFrame(list(enumerate(pieces + copies)), "doc_id long, text string").coalesce(1)
        assert sorted((r.doc_id, r.start_word) for r in passages.shared_passages(frame).collect() if r.n_words == 60) == want


def test_matches_do_not_depend_on_batches():
    rng = np.random.default_rng(11)
    seeds = np.unique(np.stack((rng.integers(0, 40, 900), rng.integers(0, 9, 900), rng.integers(0, 6, 900)), axis=1), axis=0)
    want = []
    for seed in np.unique(seeds[:, 0]):
        own = [tuple(map(int, s[1:])) for s in seeds if s[0] == seed]
        others = [s for s in own if s[0] != own[0][0]]
        want += [(*s, *(own[0] if s in others else others[0])) for s in own[1:] if others]
    for size in (1, 2, 7, 100, 900):
        batches = (pa.RecordBatch.from_pydict({"hash": part[:, 0], "row": part[:, 1], "pos": pa.array(part[:, 2], pa.int32())})
                   for part in (seeds[k:k + size] for k in range(0, len(seeds), size)))
        assert [tuple(r.values()) for b in passages._matches(batches) for r in b.to_pylist()] == want


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up people and numbers.
    texts = ["Mrs. Anna Smith, a.b@x.org, +1 (017) 555-7713", "Mrs. Anna Smith and Mr. Bob; 10.0.0.1 on 2020-01-02", None, "", "nothing"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame, "k").collect()}
    assert [got[k].n_replaced for k in range(5)] == [3, 3, 0, 0, 0] and [got[k].text for k in (2, 3, 4)] == texts[2:]
    name = re.match(r"Mrs\. (\w+ \w+a),", got[0].text)[1]
    assert name in got[1].text and "Smith" not in got[1].text and got[1].text.endswith(" on 2020-01-02")
    values = spark.createDataFrame([(f"{k:09d}",) for k in range(2000)], "value string")
    table = surrogates.surrogate_table(values, "k").collect()
    assert len({r.surrogate for r in table}) == 2000 and not {r.surrogate for r in table} & {r.value for r in table}


def test_personal_data_side_by_side(spark):
    # Made-up people and numbers.
    phone, address, email, name = "+1 (017) 555-7713", "190.137.223.204", "a.b@x.org", "Mr. Bob"
    texts = [phone, address, email, name, f"{phone} {address}", f"{address} {phone}", f"{email} {phone} {address} {name}", f"{phone} 1.2.3.4 {email}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(frame, "k").collect()}
    phone, address, email, name = (got[k].text for k in range(4))
    assert [got[k].text for k in (4, 5, 6)] == [f"{phone} {address}", f"{address} {phone}", f"{email} {phone} {address} {name}"]
    assert got[7].n_replaced == 3 and got[7].text.startswith(phone + " ") and got[7].text.endswith(" " + email)


def test_people_keep_their_surrogates_however_they_are_called(spark):
    # Made-up people.
    texts = ["Mrs. Anna Smith met Mr. J. Smith. Later Anna Smith, then Smith and Smithson left; J. Smith's hat stayed.", "Dr. Martin Luther King and Mr Jean-Pierre O'Brien",
             "Smith without a title", "Mr. Smith"]
    got = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    anna, smith, initial = re.match(r"Mrs\. (\w+a) (\w+) met Mr\. (\w)\. ", got[0]).groups()
    assert got[0] == f"Mrs. {anna} {smith} met Mr. {initial}. {smith}. Later {anna} {smith}, then {smith} and Smithson left; {initial}. {smith}'s hat stayed."
    assert (got[2], got[3]) == (texts[2], f"Mr. {smith}") and initial != "J" and anna != "Anna"
    assert re.fullmatch(r"Dr\. \w{6} \w{6} \w{4} and Mr \w{4}-\w{6} \w'\w{5}", got[1])
    assert not re.search("Martin|Luther|King|Jean|Pierre|Brien", got[1])


def test_many_short_names_get_distinct_surrogates(spark):
    # Made-up people: every name of two Latin letters that begins with a consonant or vowel, and longer ones.
    names = [a + b for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"] + [f"Xy{a}{b}" for a in "abcdefghijklmnopqr" for b in "abcdefghijklmnopqrst"]
    frame = spark.createDataFrame([(k, f"Mr. {name}") for k, name in enumerate(names)], "doc_id long, text string")
    got = {r.text for r in surrogates.replace_personal_data(frame, "k").collect()}
    assert len(got) == len(names) > 1000 and not got & {f"Mr. {name}" for name in names}


def test_other_numbers_stay(spark):
    texts = ["12/05/2020 10:30", "years 2019 2020 2021", "ISBN 978-3-16-148410-0 or 9783161484100", "3.14159265358979 or 0.12345678", "order 20200102123456", "2020-01-02 10:30:00", "1,234,567,890"]
    rows = [(k, t, 5, "x") for k, t in enumerate([*texts, "card 4041 8949 7460 8795, 4041894974608795 or (030) 1234-5678 or 555-123-4567"])]
    got = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int, `meta.url` string"), "k").orderBy("doc_id").collect()
    assert [r.text for r in got[:-1]] == texts and [r.n_replaced for r in got] == [0] * len(texts) + [4]


def test_empty_tables(docs):
    empty = docs.where("false")
    for result in (set_join.similar_texts(empty), set_join.drop_similar(empty), mixing.mix(empty), mixing.take_mix(empty),
                   credentials.find_credentials(empty), credentials.mask_credentials(empty), language_id.keep_identified(empty),
                   surrogates.replace_personal_data(empty, "k")):
        assert result.isEmpty()


def test_words_of_every_script():
    texts = ["naïve “quote”—dash", "你好，世界", "x你y", "ภาษา", None, "é", "カナー 東京2024", "हिन्दी भाषा", "𠀀a\U000E0100😀b"]
    hashes, offsets, firsts = words.word_hashes(pa.array(texts))
    data, bytes_at = words.text_bytes(pa.array(texts))
    expected = [["naïve", "quote", "dash"], list("你好世界"), list("x你y"), list("ภาษา"), [], ["é"], [*"カナー東京", "2024"], ["हिन्दी", "भाषा"], ["𠀀", "a", "b"]]
    assert np.diff(offsets).tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert all(bytes(data[at:]).startswith(w.encode()) for at, w in zip(firsts, flat, strict=True))
    alone = {w: words.word_hashes(pa.array([w]))[0][0] for w in flat}
    assert hashes.tolist() == [alone[w] for w in flat] and len(set(alone.values())) == len(alone)


def test_copies_in_scripts_without_spaces(spark):
    # Made-up texts: random characters of each script, and a copy with other punctuation and one other character.
    draw, rows = random.Random(8), []
    for low, high in ((0x4E00, 0x9000), (0x3041, 0x3090), (0xE01, 0xE2E)):
        text = "".join(chr(draw.randrange(low, high)) for _ in range(600))
        rows += [(len(rows), text), (len(rows) + 1, text[:300] + "。" + chr(low) + text[301:])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_links for r in set_join.similar_texts(frame).collect()] == [1] * 6
    assert {r.doc_id for r in passages.shared_passages(frame).collect()} == set(range(6))
    benchmark = spark.createDataFrame([(1, rows[0][1][100:140]), (2, rows[4][1][400:460])], "item_id long, text string")
    leaks = decontaminate.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end) for r in leaks) == [(0, 1, 100, 140), (1, 1, 100, 140), (4, 2, 400, 460), (5, 2, 401, 461)]


def test_opaque_secret_with_a_late_digit(spark):
    # Made-up secrets: a digit after 60 letters counts, letters alone do not.
    texts = [f"user: anna {'aBcDeF' * 10}7xyz", f"user: anna {'aBcDeF' * 10}"]
    got = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["login:0:10,opaque:11:75", ""]


def test_any_column_name(docs):
    named = docs.where("doc_id < 12").withColumns({"meta.url": F.lit("u"), "copy": F.lit("mine"), "a`b": F.lit(1)})
    for keep in (set_join.drop_similar, credentials.mask_credentials, language_id.keep_identified):
        assert keep(named).columns == named.columns and keep(named).where("`meta.url` = 'u' AND copy = 'mine'").count()
    mixed = mixing.take_mix(named)
    assert mixed.columns == [c for c in named.columns if c != "copy"] + ["copy"] and mixed.where("copy = 1 AND `a``b` = 1").count()
