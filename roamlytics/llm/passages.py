"""Find passages that documents share, also with small differences, by chaining shared word seeds.

A run of a few words becomes a seed if its first pair of words has the least hash of its pairs.  That
depends on nothing but the run, so documents that share it share the seed, whatever is edited beside it.
Longer seeds, of which every 50 equal words hold one, are added: the more text there is, the likelier a
few words occur in some unrelated document, too, while 20 words lead to one that shares a real passage.
Each occurrence of a seed is matched with the seed's first one, and those in the first one's own document
with the first one elsewhere.  Two documents may share a passage of which every seed occurs earlier in
other ones.  So where a long seed occurs in different surroundings, all runs of 50 words that hold it are
matched in the same way: these are whole passages, whose first occurrence serves as well as any.  No two
documents that share 50 equal words are missed.  For each two documents, matches in the same order form chains that cost
their gaps; a Fenwick tree finds each match's best predecessor.  Chains are then aligned word by
word: they grow outwards over replaced, missing and added words while enough words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.llm.groups import whole_groups
from roamlytics.llm.storage import saved
from roamlytics.llm.words import mix, slices, word_hashes
from roamlytics.sources.tables import read_table

SEED_WORDS = 5
LONG_SEED_WORDS = 20
LONG_SEED_STARTS = 31  # of so many neighbouring runs one is a long seed
RUN_WORDS = LONG_SEED_WORDS + LONG_SEED_STARTS - 1  # so many equal words always hold a long seed
GAP_COST = 0.25
SHIFT = 4  # missing less added words up to which a growing end is followed
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_EDGE = np.full(LONG_SEED_STARTS - 1, 1 << 16, np.uint64)  # stands beside a text; no word has this value
GROWTH = 8  # a chain stops growing where its score has fallen by twice this much below its best


def _words(texts: pa.Array) -> pa.Array:
    """The words of each text, 16 bits each."""
    kept = []
    for part in slices(texts):
        words, offsets, _ = word_hashes(part)
        short = (words >> np.uint64(48)).astype(np.uint16)
        kept += [short[low:high].tobytes() for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.array(kept, pa.binary())


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` neighbours, whichever ``pick`` chooses."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x, reach = pick(x[:-step], x[step:]), reach + step
    return x


class _Runs:
    """Hashes of a text's runs of words, each from two running sums, however long the run is."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.multiply.accumulate(np.full(len(words), _INVERSE)), out=self.sums[1:])
        self.factors = np.multiply.accumulate(np.full(len(words), _FACTOR))

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words that begin at the given places."""
        return mix((self.sums[at + size] - self.sums[at]) * self.factors[at] + np.uint64(size))


def _seeds(texts: pa.Array) -> pa.Array:
    """Seeds (pos, hash, around) of texts given as words.

    For long seeds, around is a hash of all words that a run of ``RUN_WORDS`` words with the seed may hold.
    """
    places, hashes, arounds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    counts = [0]
    for text in texts.to_pylist():
        words = np.frombuffer(text, np.uint16).astype(np.uint64)
        pairs = mix(words[:-1] * _FACTOR + words[1:])
        runs, edge = _Runs(np.concatenate((_EDGE, words, _EDGE))), len(_EDGE)
        found = 0
        if len(words) >= SEED_WORDS:
            starts = len(words) - SEED_WORDS + 1
            at = np.flatnonzero(pairs[:starts] == _sliding(pairs, SEED_WORDS - 1, np.minimum))
            places.append(at)
            hashes.append(runs.hashes(at + edge, SEED_WORDS))
            arounds.append(np.zeros(len(at), np.uint64))
            found = len(at)
        if len(words) >= RUN_WORDS:
            starts = len(words) - LONG_SEED_WORDS + 1
            least = _sliding(pairs[:starts], LONG_SEED_STARTS, np.minimum)
            around = np.pad(least, LONG_SEED_STARTS - 1)  # a run is chosen if it is the least of any neighbourhood
            at = np.flatnonzero(pairs[:starts] == _sliding(around, LONG_SEED_STARTS, np.maximum))
            places.append(at)
            hashes.append(runs.hashes(at + edge, LONG_SEED_WORDS))
            arounds.append(runs.hashes(at, LONG_SEED_WORDS + 2 * edge))
            found += len(at)
        counts.append(found)
    seeds = pa.StructArray.from_arrays([pa.array(np.concatenate(places), pa.int32()), *(pa.array(np.concatenate(h).view(np.int64)) for h in (hashes, arounds))],
                                       ["pos", "hash", "around"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), seeds)


def _runs(texts: pa.Array, seeds: pa.Array) -> pa.Array:
    """All runs (pos, hash) of ``RUN_WORDS`` words that hold one of the long seeds at the given places."""
    places, hashes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [0]
    for text, held in zip(texts.to_pylist(), seeds.to_pylist(), strict=True):
        words = np.frombuffer(text, np.uint16).astype(np.uint64)
        at = np.unique(np.array(held)[:, None] - np.arange(LONG_SEED_STARTS))
        at = at[(at >= 0) & (at <= len(words) - RUN_WORDS)]
        places.append(at)
        hashes.append(_Runs(words).hashes(at, RUN_WORDS))
        counts.append(len(at))
    runs = pa.StructArray.from_arrays([pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))], ["pos", "hash"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of seeds sorted by hash, row and pos, each occurrence with its partner.

    Only what the next batch needs is held back: the place of the current seed's first occurrence, and
    its further ones in that row until another row follows.

    If the seeds have a column around, apart tells which occurrences may share more with others than with
    their partner: those in other surroundings than the first one, and all if the first one's row has several.
    """
    none = np.zeros(0, np.int64)
    hashes = rows = places = arounds = none
    first: tuple[int, int, int, int, bool] | None = None  # of a seed that goes on and is in several rows: hash, row, pos, around, several in that row
    for batch in batches:
        around = np.asarray(batch.column("around")) if "around" in batch.schema.names else np.zeros(batch.num_rows, np.int64)
        hashes, rows, places, arounds = (np.concatenate(pair) for pair in (
            (hashes, np.asarray(batch.column("hash"))), (rows, np.asarray(batch.column("row"))), (places, np.asarray(batch.column("pos"))), (arounds, around)))
        if not len(hashes):
            continue
        new = np.append(True, hashes[1:] != hashes[:-1])
        group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        several = np.append(~new[1:] & (rows[1:] == rows[:-1]), False)
        first_row, first_pos, first_around, several = rows[group], places[group], arounds[group], several[group]
        if first and hashes[0] == first[0]:
            goes_on = group == 0
            first_row[goes_on], first_pos[goes_on], first_around[goes_on], several[goes_on] = first[1:]
        apart = (arounds != 0) & (several | (arounds != first_around))
        elsewhere = rows != first_row
        # The next occurrence in another row, for those in the first one's own row.
        after = np.append(np.where(elsewhere, np.arange(len(new)), len(new)), len(new))
        after = np.minimum.accumulate(after[::-1])[::-1][:-1]
        has_next = (after < len(new)) & (hashes[np.minimum(after, len(new) - 1)] == hashes)
        own = ~elsewhere & has_next & ((places != first_pos) | apart)
        partner = np.where(own, after, 0)
        other, other_pos = np.where(own, rows[partner], first_row), np.where(own, places[partner], first_pos)
        kept = own | elsewhere
        found = {"row": rows[kept], "pos": pa.array(places[kept], pa.int32()), "other": other[kept], "other_pos": pa.array(other_pos[kept], pa.int32())}
        yield pa.RecordBatch.from_pydict(found | ({"apart": apart[kept]} if "around" in batch.schema.names else {}))
        last = group[-1]
        if elsewhere[last:].any():
            first, held = (int(hashes[-1]), int(first_row[-1]), int(first_pos[-1]), int(first_around[-1]), bool(several[-1])), len(new)
        else:
            first, held = None, last
        hashes, rows, places, arounds = hashes[held:], rows[held:], places[held:].astype(np.int64), arounds[held:]


def _chain(a: list[int], b: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """Chains of matches (a ascending, b), each match in one: their places in both texts."""
    rank = {v: k + 1 for k, v in enumerate(sorted(set(b)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)  # best score plus place, over all smaller b
    score, before, done = [0.0] * len(a), [-1] * len(a), 0
    for i in range(len(a)):
        while a[done] < a[i]:  # only matches strictly before this one in both texts
            at, entry = rank[b[done]], (score[done] + GAP_COST * (a[done] + b[done]) / 2, done)
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            done += 1
        at, found = rank[b[i]] - 1, (float("-inf"), -1)
        while at:
            found = max(found, tree[at])
            at -= at & -at
        gain = found[0] - GAP_COST * (a[i] + b[i]) / 2
        score[i] = SEED_WORDS + max(0.0, gain)
        if gain > 0:
            before[i] = found[1]
    free = [True] * len(a)
    for i in sorted(range(len(a)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            yield [a[k] for k in reversed(chain)], [b[k] for k in reversed(chain)]


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets in whole_groups(batches, ["row", "other"]):
        row, other = np.asarray(rows.column("row")), np.asarray(rows.column("other"))
        a, b = rows.column("pos").to_pylist(), rows.column("other_pos").to_pylist()
        found = []
        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if high - low == 1:
                found.append((row[low], other[low], a[low:high], b[low:high]))
                continue
            once = dict.fromkeys(zip(a[low:high], b[low:high], strict=True))  # a short and a long seed may begin at the same place
            found += [(row[low], other[low], *chain) for chain in _chain(*map(list, zip(*once, strict=True)))]
        kinds = {"row": pa.int64(), "other": pa.int64(), "places": pa.list_(pa.int32()), "other_places": pa.list_(pa.int32())}
        yield pa.RecordBatch.from_pydict({n: pa.array([f[k] for f in found], kind) for k, (n, kind) in enumerate(kinds.items())})


def _grown(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words of both each two texts (rows of a and b) go on alike from their start.

    An agreeing word counts 1, a replaced, missing or added one -2; texts grow up to their best score.
    """
    shift = np.arange(-SHIFT, SHIFT + 1, dtype=np.int32)
    best, ends = np.zeros(len(a), np.int32), np.zeros((2, len(a)), np.int64)
    left = np.arange(len(a))
    score = np.tile(np.where(shift < 0, -10_000, -2 * shift).astype(np.int32), (len(a), 1))
    b = np.pad(b, ((0, 0), (SHIFT, SHIFT + 1)), constant_values=-2)
    for k in range(a.shape[1]):
        new = score + np.where(a[:, k, None] == b[:, k:k + len(shift)], np.int32(1), np.int32(-2))
        new[:, :-1] = np.maximum(new[:, :-1], score[:, 1:] - 2)
        score = np.maximum.accumulate(new + 2 * shift, axis=1) - 2 * shift
        at = score.argmax(axis=1)
        top = score[np.arange(len(at)), at]
        better = top > best[left]
        best[left[better]] = top[better]
        ends[0, left[better]], ends[1, left[better]] = k + 1, k + 1 + shift[at[better]]
        going = top >= best[left] - 2 * GROWTH
        if not going.all():
            left, score, a, b = left[going], score[going], a[going], b[going]
        if not len(left):
            break
    return ends[0], ends[1]


def _parts(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, least_alike: float) -> Iterator[tuple[int, int]]:
    """First and last seed of each part of a chain (seeds at x in a, at y in b) in which the texts are alike.

    A chain ends where the words between two neighbouring seeds disagree.  A part that still has too
    few words in common is split at its widest gap, so no part is lost for what lies beside it.
    """
    def differ(k: int) -> bool:
        between, there = a[x[k] + SEED_WORDS:x[k + 1]], b[y[k] + SEED_WORDS:y[k + 1]]
        return len(between) != len(there) or (between == there).mean() < least_alike

    gaps = np.maximum(np.diff(x), np.diff(y)) - SEED_WORDS
    cuts = [k + 1 for k in np.flatnonzero(gaps > GROWTH).tolist() if differ(k)]
    waiting = list(zip([0, *cuts], [*cuts, len(x)], strict=True))
    while waiting:
        low, high = waiting.pop()
        own, there = a[x[low]:x[high - 1] + SEED_WORDS], b[y[low]:y[high - 1] + SEED_WORDS]
        if high - low == 1 or np.isin(own, there).mean() >= least_alike:
            yield low, high - 1
        else:
            middle = low + 1 + int(gaps[low:high - 1].argmax())
            waiting += [(low, middle), (middle, high)]


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in one array, and the n+1 offsets of the texts in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].copy().view(np.uint16), (offsets - offsets[0]) // 2


def _stretch(words: np.ndarray, start: np.ndarray, step: int, low: np.ndarray, high: np.ndarray, reach: int, none: int) -> np.ndarray:
    """The next ``reach`` words from each start on, backwards if ``step`` is -1; ``none`` outside low to high."""
    at = start[:, None] + step * np.arange(reach)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, words[np.where(inside, at, 0)].astype(np.int32), np.int32(none))


def _aligned(reach: int, least_alike: float):
    """Of chains with the words around them in both texts, the passages they grow to."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds = np.asarray(batch.column("places").offsets)
            x, y = (np.asarray(batch.column(c).values).astype(np.int64) for c in ("places", "other_places"))
            (a, a_at), (b, b_at) = _flat(batch.column("words")), _flat(batch.column("other_words"))
            # What to add to a place in a text to get its place among the given words.
            to_a, to_b = a_at[:-1] - np.maximum(x[seeds[:-1]] - reach, 0), b_at[:-1] - np.maximum(y[seeds[:-1]] - reach, 0)
            lone = np.flatnonzero(np.diff(seeds) == 1)
            parts = [(i, low, high) for i in np.flatnonzero(np.diff(seeds) > 1).tolist() for low, high in _parts(
                x[seeds[i]:seeds[i + 1]] + to_a[i], y[seeds[i]:seeds[i + 1]] + to_b[i], a, b, least_alike)]
            chain, low, high = np.concatenate((np.array(parts, np.int64).reshape(-1, 3), np.stack((lone, 0 * lone, 0 * lone), axis=1))).T
            first, last, other_first, other_last = (z[seeds[chain] + k] + more for z in (x, y) for k, more in ((low, 0), (high, SEED_WORDS)))
            own, there = (to_a[chain], a_at[chain], a_at[chain + 1]), (to_b[chain], b_at[chain], b_at[chain + 1])
            back, other_back = _grown(_stretch(a, first + own[0] - 1, -1, *own[1:], reach, -1), _stretch(b, other_first + there[0] - 1, -1, *there[1:], reach, -2))
            on, other_on = _grown(_stretch(a, last + own[0], 1, *own[1:], reach, -1), _stretch(b, other_last + there[0], 1, *there[1:], reach, -2))
            yield pa.RecordBatch.from_pydict({"row": np.asarray(batch.column("row"))[chain], "other": np.asarray(batch.column("other"))[chain],
                                              "start": first - back, "end": last + on, "other_start": other_first - other_back, "other_end": other_last + other_on})
    return align


def shared_passages(docs: DataFrame, least_words: int = 50, least_alike: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` words or more that occur in another row of ``docs`` (doc_id, text), too.

    One row for each passage: doc_id, start_word, end_word (exclusive), n_words and other_doc_id, a
    document that shares part of it.  Passages of one document that overlap or touch are one.
    Case and punctuation don't matter; at most about a fifth of the words may differ.  Every run of 50
    equal words is found; passages with differences are found by the seeds left in them.  Null, empty
    and short texts have none.  Repeated rows share their whole text.
    """
    words = F.arrow_udf(_words, "binary").asNondeterministic()
    rows = saved(docs.select("doc_id", words(F.lower("text")).alias("words"), F.monotonically_increasing_id().alias("row")), "words")
    seeds = rows.select("row", F.explode(F.arrow_udf(_seeds, "array<struct<pos int, hash long, around long>>")("words")).alias("seed")).select("row", "seed.*")
    place = "row long, pos int, other long, other_pos int"

    def matched(found: DataFrame, columns: str) -> DataFrame:
        # One shuffle serves both to find each seed's first occurrence and to match the others with it.
        return found.repartition("hash").sortWithinPartitions("hash", "row", "pos").mapInArrow(_matches, columns)

    by_seed = saved(matched(seeds, f"{place}, apart boolean"), "matches")
    apart = by_seed.where("apart").groupBy("row").agg(F.collect_list("pos").alias("seeds")).join(rows.select("row", "words"), "row")
    runs = apart.select("row", F.explode(F.arrow_udf(_runs, "array<struct<pos int, hash long>>")("words", "seeds")).alias("run")).select("row", "run.*")
    matches = by_seed.drop("apart").unionByName(matched(runs, place))
    around = least_words + 2 * GROWTH
    chains = saved(matches.repartition("row", "other").sortWithinPartitions("row", "other", "pos", "other_pos").mapInArrow(
        _chains, "row long, other long, places array<int>, other_places array<int>"), "chains")

    def cut(places: str) -> F.Column:
        start = F.greatest(F.element_at(places, 1) - around, F.lit(0))
        return F.substring("words", start * 2 + 1, (F.element_at(places, -1) + SEED_WORDS + around - start) * 2)

    words = rows.select("row", "words")
    own = chains.join(words, "row").withColumn("own_words", cut("places")).drop("words")
    both = (own.join(words.withColumnRenamed("row", "other"), "other").withColumn("other_words", cut("other_places"))
            .drop("words").withColumnRenamed("own_words", "words"))
    aligned = saved(both.mapInArrow(_aligned(around, least_alike), "row long, other long, start long, end long, other_start long, other_end long"),
                    "aligned")
    spans = (aligned.select("row", "start", "end", "other")
             .unionByName(aligned.select(F.col("other").alias("row"), F.col("other_start").alias("start"), F.col("other_end").alias("end"), F.col("row").alias("other")))
             .groupBy("row", "start", "end").agg(F.min("other").alias("other"))
             .where(F.col("end") - F.col("start") >= least_words // 2))  # shorter ones are common phrases
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("island", F.sum("new").over(order))
              .groupBy("row", "island").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other"))
              .withColumn("n_words", F.col("end_word") - F.col("start_word")).where(F.col("n_words") >= least_words))
    ids = rows.select("row", "doc_id")
    return (merged.join(ids, "row").join(ids.select(F.col("row").alias("other"), F.col("doc_id").alias("other_doc_id")), "other")
            .select("doc_id", "start_word", "end_word", "n_words", "other_doc_id"))


def run_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several stored documents share."""
    return shared_passages(read_table(spark, folder, "documents"))
