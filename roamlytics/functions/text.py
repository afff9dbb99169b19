"""Text cleaning and field splitting for raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Leading or trailing white space, Unicode-aware (tabs and no-break spaces included).
_EDGE_WS = r"(?U)^\s+|\s+$"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"
# One CSV field: quoted (commas literal, "" for a quote), unquoted (may hold a quote
# after its first character), or empty.
# Possessive repetition keeps Java's matcher from recursing over long fields.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_CSV_LINE = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"


def strip_ws(text: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(text), _EDGE_WS, "")


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def decimal_or_null(text: Column | str) -> Column:
    """The trimmed text read as a double when it is a decimal number, else null."""
    t = strip_ws(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def int_or_null(text: Column | str) -> Column:
    """The trimmed text read as a 32-bit integer, else null."""
    t = strip_ws(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def long_or_null(text: Column | str) -> Column:
    """The trimmed text read as a 64-bit integer, else null."""
    t = strip_ws(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def tab_fields(line: Column | str) -> Column:
    """Split a line on tab characters, keeping empty fields; quotes have no meaning."""
    return F.split(_col(line), "\t", -1)


def csv_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line with double-quote enclosing, or null if badly quoted.

    Inside quotes commas are literal and two quotes stand for one; a quote inside an
    unquoted field is literal.  A line with an unclosed quote gives null.
    """
    line = _col(line)
    pieces = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1)
    unquoted = F.transform(
        pieces,
        lambda x: F.when(x.startswith('"'),
                         F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .otherwise(x))
    return F.when(line.rlike(_CSV_LINE), unquoted)


def genre_list(genres: Column | str) -> Column:
    """Distinct, trimmed, non-empty genres of a pipe-separated list; empty for null."""
    parts = F.transform(F.split(F.coalesce(_col(genres), F.lit("")), r"\|", -1), strip_ws)
    return F.array_distinct(F.filter(parts, lambda g: g != ""))


def tag_list(tags: Column | str) -> Column:
    """Distinct lower-cased tags of a photo, split at runs of white space."""
    parts = F.split(F.lower(F.coalesce(_col(tags), F.lit(""))), r"(?U)\s+", -1)
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def release_year(title: Column | str) -> Column:
    """Year of a ``(dddd)`` ending the trimmed title, else null."""
    y = F.regexp_extract(strip_ws(title), r"\((\d{4})\)$", 1)
    return F.when(y != "", y.cast("int"))
