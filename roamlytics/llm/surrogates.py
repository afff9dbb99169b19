"""Replace personal data in texts by surrogates of the same type and format.

E-mail addresses, IP addresses, telephone and card numbers, and names after a title are found by
patterns.  A title also tells which words name a person, so the same document's other mentions of them
are found without one.  A keyed hash of a value makes its surrogate, and names are made word by word, so
the same person has the same surrogate however they are called, in every document.  Surrogates that
would meet another value's surrogate, or a value that really occurs, are made anew, with more letters
each time, until all are distinct.
"""

from __future__ import annotations

from string import ascii_uppercase
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlytics.llm.set_join import row_key
from roamlytics.llm.storage import saved
from roamlytics.sources.tables import read_table

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}])"
# Telephone numbers have a country code, an area code in brackets or the grouping 3-3-4; a number ends
# before an IP address that follows it.  Card numbers have groups of 4 digits, or 4, 6 and 5.
TELEPHONE = (rf"(?:\+\d(?:(?!{ADDRESS})[\d ()/.-]){{5,17}}(?!{ADDRESS})\d|\(\d{{3,5}}\) ?\d{{3,4}}[ -]?\d{{3,4}}"
             r"|\d{3}([ .-])\d{3}\1\d{4})")
CARD = r"(?:[2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4}|3[47]\d\d([ -]?)\d{6}\3\d{5})"
NUMBER = rf"(?<![\p{{L}}\p{{N}}+])(?<!\d[./-])(?:{TELEPHONE}|{CARD})(?![\p{{L}}\p{{N}}]|[./-]\d)"
# Titles that tell a person's gender, and those that don't.
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
NEUTRAL = "Dr|Prof"
INITIALS = r"(?:\p{Lu}\. )*"
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}+)*+"
TITLE = rf"(?<![\p{{L}}\p{{N}}])(?:{FEMALE}|{MALE}|{NEUTRAL})\.? "
NAME = rf"{TITLE}{INITIALS}{NAME_WORD}(?: {INITIALS}{NAME_WORD})*+"
PERSONAL = "|".join((NUMBER, EMAIL, ADDRESS))  # the numbers' groups come first, so \1 to \3 stay right
GIVEN_FEMALE, GIVEN_MALE, FAMILY = 1, 2, 3
# Consonants and vowels of which names are made, and the endings of female, male and family names.
SCRIPTS = {"Latin": ("bdfgklmnprstvz", "aeiou", "aoa"), "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "аоа"), "Greek": ("βγδζθκλμνπρστ", "αειου", "αοα")}


def _pick(letters: str | Column, at: Column, seed: Column) -> Column:
    """A letter chosen by the keyed hash's bytes at place ``at``, which wraps around."""
    letters = F.lit(letters) if isinstance(letters, str) else letters
    byte = F.conv(F.substring(seed, (at % 32 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
    return F.substring(letters, (byte % F.length(letters) + 1).cast("int"), F.lit(1))


def _same_format(value: Column, seed: Column) -> Column:
    """Another digit for each digit and another letter for each letter, in the same case; the rest stays."""
    def other(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), _pick("0123456789", i, seed)).when(c.rlike(r"\p{Lu}"), F.upper(_pick("abcdefghijklmnopqrstuvwxyz", i, seed)))
                .when(c.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", i, seed)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _more_letters(seed: Column, attempt: Column) -> Column:
    """As many further letters as attempts have failed."""
    return F.translate(F.substring(seed, F.lit(1), attempt), "0123456789", "ghijklmnop")


def _name(value: Column, gender: Column, seed: Column, attempt: Column) -> Column:
    """A name of as many letters in the same script with an ending of the same gender, longer with each attempt."""
    def made(script: tuple[str, str, str]) -> Column:
        consonants, vowels, endings = script

        def letter(c: Column, i: Column) -> Column:
            own = F.when(i % 2 == 0, _pick(consonants, i, seed)).otherwise(_pick(vowels, i, seed))
            return F.when(~c.rlike(r"\p{L}"), c).when(c.rlike(r"\p{Lu}"), F.upper(own)).otherwise(own)
        longer = F.concat(F.substring(value, F.lit(1), F.length(value) - 1), F.repeat(F.lit("x"), attempt))
        return F.concat(F.array_join(F.transform(F.split(longer, ""), letter), ""), F.substring(F.lit(endings), gender, F.lit(1)))
    return (F.when(value.rlike(r"\p{IsCyrillic}+$"), made(SCRIPTS["Cyrillic"])).when(value.rlike(r"\p{IsGreek}+$"), made(SCRIPTS["Greek"]))
            .otherwise(made(SCRIPTS["Latin"])))


def surrogate(value: Column, gender: Column, seed: Column, attempt: Column) -> Column:
    """What stands for ``value``, given a keyed hash of it (64 hexadecimal digits)."""
    parts = [F.conv(F.substring(seed, k, 4), 16, 10).cast("int") % 254 + 1 for k in (1, 5, 9, 13)]
    ending = F.regexp_extract(value, r"\.[^.@]+$", 0)
    email = F.concat(_more_letters(seed, attempt), _same_format(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), seed), ending)
    return (F.when(value.contains("@"), email).when(value.rlike(rf"^(?:{ADDRESS})$"), F.concat_ws(".", *parts))
            .when(value.rlike(r"^[+(]*\d"), _same_format(value, seed)).otherwise(_name(value, gender, seed, attempt)))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each row of ``values`` (value, distinct), none of which is itself a value.

    ``gender`` may say what kind of name a value is: 1 female, 2 male, otherwise a family name.
    """
    if "gender" not in values.columns:
        values = values.withColumn("gender", F.lit(FAMILY))

    def attempt(rows: DataFrame) -> DataFrame:
        seeded = rows.withColumn("seed", F.sha2(F.concat_ws("\n", F.lit(key), "attempt", "value"), 256))
        made = surrogate(F.col("value"), F.coalesce("gender", F.lit(FAMILY)), F.col("seed"), F.col("attempt"))
        return saved(seeded.withColumn("surrogate", made).drop("seed"), "surrogates")

    rows = attempt(values.select("value", "gender", F.lit(0).alias("attempt")))
    while True:
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value")) == 1
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = saved(rows.withColumn("first", first).join(real, "surrogate", "left"), "judged-surrogates")
        clash = F.col("real").isNotNull() | ~F.col("first")
        if judged.where(clash).isEmpty():
            return rows.select("value", "surrogate")
        again = attempt(judged.where(clash).select("value", "gender", (F.col("attempt") + 1).alias("attempt")))
        rows = saved(judged.where(~clash).select(rows.columns).unionByName(again.select(rows.columns)), "surrogates")


def _people(text: Column | str) -> Column:
    """The words that name people in a text, as its titles tell: array of struct<value, gender>."""
    def words(name: Column) -> Column:
        given = F.when(name.rlike(rf"^(?:{FEMALE})\b"), GIVEN_FEMALE).when(name.rlike(rf"^(?:{MALE})\b"), GIVEN_MALE).otherwise(FAMILY)
        own = F.filter(F.split(F.regexp_replace(name, f"^{TITLE}", ""), " "), lambda word: ~word.endswith("."))
        return F.transform(own, lambda word, i: F.struct(word.alias("value"), F.when(i < F.size(own) - 1, given).otherwise(FAMILY).alias("gender")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), words))


def _pattern(people: Column) -> Column:
    """What to replace in a text: personal data, and runs of the words that name its people."""
    word = F.concat(F.lit(r"(?:"), F.array_join(F.array_distinct(people["value"]), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    names = F.concat(F.lit(rf"|(?<![\p{{L}}\p{{N}}]){INITIALS}"), word, F.lit(f"(?: {INITIALS}"), word, F.lit(")*+"))
    return F.concat(F.lit(PERSONAL), F.when(F.size(people) > 0, names).otherwise(""))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, and ``n_replaced``, how many a text had.

    The same ``key`` gives the same surrogates again.  Null and empty texts stay as they are.  A name is
    one replacement, its title stays.  An own column ``n_replaced`` of ``docs`` is replaced.  Only texts
    that hold personal data are shuffled.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    holds = F.coalesce(F.col("text").rlike("[0-9@]|" + TITLE) & F.col("text").rlike(f"{PERSONAL}|{NAME}"), F.lit(False))
    found = docs.where(holds).select(*columns, row_key().alias("_key"), _people("text").alias("_people")).withColumn("_pattern", _pattern(F.col("_people")))
    units = F.regexp_extract_all("text", "_pattern", F.lit(0))
    is_name = F.col("unit").rlike(r"^\p{L}") & ~F.col("unit").contains("@")
    parts = saved(found.select("_key.*", "_people", F.posexplode(units).alias("number", "unit"))
                  .select("_text_key_1", "_text_key_2", "_people", "number", F.posexplode(F.when(is_name, F.split("unit", " ")).otherwise(F.array("unit"))).alias("at", "value"))
                  .withColumn("gender", F.array_min(F.filter("_people", lambda p: p["value"] == F.col("value"))["gender"])).drop("_people").distinct(), "personal-data")
    turn = crc32(key.encode()) % 25 + 1  # initials are too few to be drawn, so the alphabet is turned
    initial = F.translate("value", ascii_uppercase, ascii_uppercase[turn:] + ascii_uppercase[:turn])
    is_initial = F.col("value").rlike(r"^\p{Lu}\.$")
    table = surrogate_table(parts.where(~is_initial).groupBy("value").agg(F.min("gender").alias("gender")), key)
    key_columns = ["_text_key_1", "_text_key_2"]
    words = F.sort_array(F.collect_list(F.struct("at", F.coalesce("surrogate", initial).alias("word"))))
    own = (parts.join(table, "value", "left").groupBy(*key_columns, "number").agg(F.array_join(words["word"], " ").alias("surrogate"))
           .groupBy(*key_columns).agg(F.sort_array(F.collect_list(F.struct("number", "surrogate"))).alias("_parts")))
    pieces = F.zip_with(F.split("text", F.col("_pattern"), -1), "_parts", lambda text, part: F.concat(text, F.coalesce(part["surrogate"], F.lit(""))))
    replaced = (found.select(*columns, "_key.*", "_pattern").join(own, key_columns)
                .withColumns({"text": F.array_join(pieces, ""), "n_replaced": F.size("_parts").cast("long")}))
    return docs.where(~holds).select(*columns, F.lit(0).cast("long").alias("n_replaced")).unionByName(replaced.select(*columns, "n_replaced"))


def run_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents without their personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key="surrogates of the stored documents")
