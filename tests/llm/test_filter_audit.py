"""The filter audit against a direct simulation of every order, on made-up texts with odd rows."""

from itertools import permutations

import pytest

from roamlytics.llm import filter_audit

LONG = " ".join(f"w{k}" for k in range(120))


def fails(text: str) -> set[str]:
    words = [w for w in text.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    return {letter for letter, failed in (
        ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)), ("D", any(c in "#$%&*|" for c in text))) if failed}


@pytest.fixture(scope="module")
def rows():
    texts = [LONG, LONG, LONG + " é#", LONG.upper(), LONG + " same" * 60, "", None, "short", "short", "short text", "Éa", LONG * 40, LONG + "x", LONG[:-1]]
    made = [(k, t, ("en", "de", None, "")[k % 4], 1, "x") for k, t in enumerate(texts * 3)]
    return [*reversed(made), (None, LONG, "en", 1, "x"), made[0]]


@pytest.mark.parametrize("trie_bytes", [32 << 20, 600])
def test_every_order_matches_simulation(spark, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 30)] + [(3, 1, 0), (None, 1, 1)]
    good, toxic = ({k for k, *v in labels if v[i]} for i in (0, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part long, `key.n` string").repartition(5)
    failed = []
    for i, text, lang, *_ in rows:
        again = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, *_ in rows)
        failed.append((i, lang or "", fails(text or "") | ({"E"} if again else set())))
    want = {}
    for part in {p for _, p, _ in failed}:
        first = {letter: 0 for letter in "ABCDE"}
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in failed if p == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in gone)
                left = [(i, f) for i, f in left if letter not in f]
                gone += removed
                first[letter] += len(removed)
                want[part, "".join(order), step] = [len(left), len(removed), redundant, sum(f == {letter} for _, p, f in failed if p == part),
                                                    sum(i in good and i is not None for i, _ in removed), sum(i in toxic and i is not None for i, _ in removed)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(first[order[step - 1]])
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()} == want
    assert filter_audit.filter_interactions(docs.where("false"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).isEmpty()
