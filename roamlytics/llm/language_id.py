"""Language identification that treats a text as a mixture of languages.

Letter trigrams of labelled texts give each language a distribution.  For a text,
expectation-maximisation estimates the share of trigrams that each language accounts for; a
further language is accepted only if it raises the log-likelihood by more than a penalty that
grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlytics.llm.words import slices, text_bytes
from roamlytics.sources.tables import read_table

BINS = 1 << 15
UNDETERMINED = "und"
_LETTER = np.zeros(256, np.uint32)  # a letter's own byte, 0 for what separates words
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all byte trigrams that hold a letter, and the n+1 offsets of the texts among them."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    b = _LETTER[data]
    codes = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    within = codes > 0
    ends = offsets[1:-1]
    for back in (1, 2):  # trigrams that begin in one text and end in the next
        cut = ends - back
        within[cut[(cut >= 0) & (cut < len(within))]] = False
    kept = np.flatnonzero(within)
    return (codes[kept] * np.uint32(0x9E3779B1)) >> np.uint32(17), np.searchsorted(kept, offsets)


def _padded(text: str | F.Column) -> F.Column:
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


@dataclass
class Model:
    """Languages in order of their names, and for each trigram bin its probability in each language."""

    languages: list[str]
    probabilities: np.ndarray


def train(labelled: DataFrame, smoothing: float = 0.5) -> Model:
    """Learn from all rows of ``labelled`` (text, lang) with a text and a language.

    Every partition sends one row of counts for each language and bin that it has seen.  The
    model takes 256 KB a language; that is all that reaches the Spark driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = batch.column("lang").to_pylist(), 0
            for part in slices(batch.column("text")):
                bins, offsets = _trigrams(part)
                for lang, low, high in zip(langs[done:done + len(part)], offsets[:-1], offsets[1:], strict=True):
                    totals.setdefault(lang, np.zeros(BINS, np.int64))
                    totals[lang] += np.bincount(bins[low:high], minlength=BINS)
                done += len(part)
        for lang, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "bin": pa.array(seen, pa.int64()), "n": pa.array(found[seen], pa.int64())})

    texts = labelled.where("text is not null and lang is not null").select(_padded("text").alias("text"), "lang")
    rows = (texts.mapInArrow(count, "lang string, bin long, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in rows})
    counts = np.full((BINS, len(languages)), smoothing)
    for r in rows:
        counts[r.bin, languages.index(r.lang)] += r.n
    return Model(languages, counts / counts.sum(axis=0) if languages else counts)


def _mixture(counts: np.ndarray, likely: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns of ``likely``) that best explain the counts, and the log-likelihood."""
    shares, total = np.full(likely.shape[1], 1 / likely.shape[1]), counts.sum()
    for _ in range(rounds):
        mixed = likely @ shares
        new = shares * ((counts / mixed) @ likely) / total
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(likely @ shares))


def _languages_of(bins: np.ndarray, model: Model, penalty: float) -> list[tuple[str, float]]:
    """The accepted languages of a text with their shares, largest first."""
    found = np.bincount(bins, minlength=BINS)
    seen = np.flatnonzero(found)
    counts, likely = found[seen].astype(float), model.probabilities[seen]
    cost = penalty * np.log(len(bins) + 1)
    alone = counts @ np.log(likely)
    chosen, shares, reached = [int(alone.argmax())], np.ones(1), alone.max()
    every, most = _mixture(counts, likely)
    for lang in np.argsort(-every, kind="stable"):
        if most - reached <= cost:
            break
        if lang not in chosen:
            new, ll = _mixture(counts, likely[:, [*chosen, lang]])
            if ll - reached <= cost:
                break
            chosen, shares, reached = [*chosen, int(lang)], new, ll
    return sorted(((model.languages[k], float(min(1, s))) for k, s in zip(chosen, shares, strict=True)), key=lambda x: -x[1])


def identify(text: str | F.Column, model: Model, penalty: float = 10.0) -> F.Column:
    """Struct of a text's main language, its share of the text (0 to 1), and all its languages with shares.

    The language is ``und``, with share 0 and no languages, if the text is null or has no letter,
    or if the model knows no language.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                      ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            bins, offsets = _trigrams(part)
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                found = _languages_of(bins[low:high], model, penalty) if low < high and model.languages else [(UNDETERMINED, 0.0)]
                out.append({"lang_pred": found[0][0], "score": found[0][1],
                            "languages": [{"lang": k, "share": s} for k, s in found if k != UNDETERMINED]})
        return pa.array(out, kind)

    text = F.col(text) if isinstance(text, str) else text
    lettered = F.when(text.rlike(r"\p{L}"), _padded(text))
    result = "struct<lang_pred string, score double, languages array<struct<lang string, share double>>>"
    return F.arrow_udf(find, result).asNondeterministic()(lettered)


def run_predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every stored document with a model that has not seen a fifth of them.

    Held out are documents whose crc32(doc_id as text) is divisible by 5; a null doc_id is
    neither held out nor learned from.  Columns: doc_id, held_out, lang_pred, score, languages.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       identify("text", model).alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents of which one language makes up ``least_share`` or more; the model learns from ``docs`` itself.

    Documents without a letter go.  If no row has a language to learn from, all other documents stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("_found", identify("text", model)).where(F.col("_found.score") >= least_share).drop("_found")
