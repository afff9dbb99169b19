"""The three readings of a place's country.

* name country: the text after the last comma of ``place_name`` (all of it if there is no comma)
* URL country: the second ``/``-separated part of ``place_url``, as stored
* decoded URL country: the URL country with ``+`` made a space (and, optionally, percent escapes decoded)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlytics.functions.text import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_country_raw(place_name: Column | str) -> Column:
    """Text after the last comma of the name, unchanged (leading space kept)."""
    return F.substring_index(_col(place_name), ",", -1)


def name_country(place_name: Column | str) -> Column:
    """Trimmed text after the last comma of the name; null when empty."""
    c = strip_ws(name_country_raw(place_name))
    return F.when(c != "", c)


def url_country_raw(place_url: Column | str) -> Column:
    """Part between the first and second slash of the URL; null when the URL has no slash."""
    return F.get(F.split(_col(place_url), "/"), 1)


def url_country(place_url: Column | str) -> Column:
    """URL country with every ``+`` made a space; percent escapes are kept."""
    return F.translate(url_country_raw(place_url), "+", " ")


def url_country_decoded(place_url: Column | str) -> Column:
    """URL country with ``+`` made a space and percent escapes decoded as UTF-8."""
    return F.try_url_decode(url_country_raw(place_url))
