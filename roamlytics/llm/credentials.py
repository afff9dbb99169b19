"""Find credentials in texts, and link parts that are telling only together.

Patterns find strong parts (key assignments, access key ids, long hexadecimal strings), which
always count, and weak ones (log-in names, endpoints, opaque strings), which count only if a
complementary part lies within the same scope: a secret beside a name or an endpoint, and the
other way round.  Every text is searched once, by built-in functions only; what travels between
tasks is the position of each part, and an interval join over each document's ordered parts
finds the nearest complementary one without forming pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.llm.set_join import columns_of, row_key
from roamlytics.sources.tables import read_table

# Kinds of parts in the order in which parts of one start are listed: pattern, the group that holds
# the value, the least length of that value, and the role of the part.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "name"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
    "login": (r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]+)""", 2, 3, "name"),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint"),
    "opaque": (r"\b[A-Za-z0-9+/_-]{32,}", 0, 32, "secret"),
}
# Characters without which a text can't match, looked for first because that is much cheaper.
NEEDED = {"assign": ":=", "login": ":=", "access": "K", "endpoint": "/", "opaque": "0123456789"}
WITH_DIGIT = ("opaque",)  # kinds whose values must hold a digit
STRONG = ("assign", "access", "hex")
MASK = "[SECRET]"


def _matches(text: Column, kind: str) -> Column:
    """Array of a kind's matches: its number, the match's number, the characters before it since the last match, its length."""
    pattern, group, least, _ = KINDS[kind]
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x).cast("long"))
    # Values are looked at only where the length of the whole match doesn't decide.
    judged = group or kind in WITH_DIGIT
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: (F.length(x) >= least) & (
        x.rlike("[0-9]") if kind in WITH_DIGIT else F.lit(True))) if judged else found
    order = list(KINDS).index(kind)
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("size"), values.alias("value")), lambda x, i: F.struct(
        F.lit(order).alias("kind"), i.cast("long").alias("number"), x["gap"].alias("gap"), x["size"].alias("size"),
        (x["value"] if judged else x["value"] >= least).alias("valid")))
    may_match = text.rlike(pattern)
    if kind in NEEDED:
        may_match = reduce(or_, (text.contains(c) for c in NEEDED[kind])) & may_match
    return F.when(may_match, F.filter(rows, lambda x: x["size"].isNotNull())).otherwise(_no_matches())


def _no_matches() -> Column:
    return F.array().cast("array<struct<kind:int,number:bigint,gap:bigint,size:bigint,valid:boolean>>")


def credential_parts(docs: DataFrame, keys: dict[str, Column], scope: int = 200) -> DataFrame:
    """One row for each accepted part of a text, and one without a part (null kind) for each row of ``docs``.

    ``keys`` are columns to carry along.  Columns: those, row (names the row of ``docs``), kind
    (its place in KINDS), start and end (characters, end exclusive).
    """
    text = F.col("_text")
    none = F.array(F.struct(F.lit(-1).alias("kind"), *(F.lit(0).cast("long").alias(c) for c in ("number", "gap", "size")),
                            F.lit(True).alias("valid")))
    parts = (docs.select(*(c.alias(k) for k, c in keys.items()), F.coalesce("text", F.lit("")).alias("_text"),
                         F.monotonically_increasing_id().alias("row"))
             .select(*keys, "row", F.explode(F.concat(none, *(_matches(text, k) for k in KINDS))).alias("part"))
             .select(*keys, "row", "part.*").repartition("row"))
    before = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    parts = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("valid")

    roles = [role for *_, role in KINDS.values()]
    strong = F.col("kind").between(0, len(STRONG) - 1)
    forward, backward = Window.partitionBy("row").orderBy("start", "kind"), Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))

    def within(which: Column) -> Column:
        """Whether such a part lies within the scope before or after this one."""
        last = F.max(F.when(which, F.col("end"))).over(forward.rowsBetween(Window.unboundedPreceding, -1))
        following = F.min(F.when(which, F.col("start"))).over(backward.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.col("start") - last <= scope, F.lit(False)) | F.coalesce(following - F.col("end") <= scope, F.lit(False))

    def covered() -> Column:
        """Whether a strong part shares characters with this one."""
        last = F.max(F.when(strong, F.col("end"))).over(forward.rowsBetween(Window.unboundedPreceding, -1))
        following = F.min(F.when(strong, F.col("start"))).over(backward.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(last > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))

    secrets = F.col("kind").isin([i for i, role in enumerate(roles) if role == "secret"])
    partners = F.col("kind").isin([i for i, role in enumerate(roles) if role != "secret"])
    linked = F.when(secrets, within(partners)).otherwise(within(secrets))
    judged = parts.withColumn("linked", linked).withColumn("covered", covered())
    return (judged.where((F.col("kind") < 0) | strong | (F.col("linked") & ~F.col("covered")))
            .select(*keys, "row", F.when(F.col("kind") >= 0, F.col("kind")).alias("kind"), "start", "end"))


def _listed(which: Column) -> Column:
    """kind:start:end of the chosen parts, by start and then kind, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    parts = F.sort_array(F.collect_list(F.when(which, F.struct("start", "kind", "end"))))
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", F.element_at(names, p["kind"] + 1), p["start"], p["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Credentials of each row of ``docs`` (doc_id, text), null texts counting as empty.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the list of strong parts) and
    spans (the list of all accepted parts, each as kind:start:end in characters, end exclusive).
    Repeated rows give a row each.
    """
    counts = [F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{k}") for i, k in enumerate(STRONG)]
    return (credential_parts(docs, {"doc_id": F.col("doc_id")}, scope).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), *counts,
                 F.sha2(_listed(F.col("kind") < len(STRONG)), 256).alias("base_sha256"), _listed(F.col("kind").isNotNull()).alias("spans"))
            .drop("row"))


def mask_credentials(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by MASK; credentials that overlap are one.

    All rows stay.  Null texts and texts without credentials stay as they are.
    """
    key = row_key()
    names = ["_text_key_1", "_text_key_2"]
    parts = credential_parts(docs, {k: key[k] for k in names}, scope).where(F.col("kind").isNotNull()).select(*names, "start", "end").distinct()
    before = Window.partitionBy(*names).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    clear = F.when(F.col("start") >= F.col("reached"), F.struct("reached", "start"))  # what lies between two credentials
    clear = (parts.withColumn("reached", reached).groupBy(*names)
             .agg(F.sort_array(F.collect_list(clear)).alias("_clear"), F.max("end").alias("_reached")))
    joined = docs.select("*", key.alias("_key")).select(*columns_of(docs), "_key.*").join(clear, names, "left")
    ends = F.concat("_clear", F.array(F.struct(F.col("_reached").alias("reached"), F.length("text").cast("long").alias("start"))))
    masked = F.array_join(_cut(F.col("text"), ends), MASK)
    return joined.withColumn("text", F.when(F.col("_clear").isNull(), F.col("text")).otherwise(masked)).select(columns_of(docs))


def _cut(text: Column, ranges: Column) -> Column:
    """The pieces of a text from ``reached`` to ``start`` of each range, in time that grows with the text, not its square."""
    size = 4096
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))

    def pieces(blocks: Column) -> Column:
        def piece(r: Column) -> Column:
            first, last = (r["reached"] / size).cast("int"), (r["start"] / size).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(near, (r["reached"] % size + 1).cast("int"), (r["start"] - r["reached"]).cast("int"))
        return F.transform(ranges, piece)
    # The blocks are an element of an array so that they are made once, not for each piece.
    return F.element_at(F.transform(F.array(blocks), pieces), 1)


def run_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all stored documents."""
    return find_credentials(read_table(spark, folder, "documents"))
