"""Column expressions shared by the jobs; all are built-in Spark functions, evaluated in the JVM."""

from roamlytics.functions.dates import epoch_seconds, parse_taken_at, year_month
from roamlytics.functions.places import (
    name_country,
    name_country_raw,
    url_country,
    url_country_decoded,
    url_country_raw,
)
from roamlytics.functions.distances import distance_km, great_circle_km
from roamlytics.functions.text import (
    csv_fields,
    decimal_or_null,
    drop_trailing_cr,
    genre_list,
    int_or_null,
    long_or_null,
    release_year,
    strip_ws,
    tag_list,
    tab_fields,
)

__all__ = [
    "csv_fields", "decimal_or_null", "distance_km", "drop_trailing_cr", "epoch_seconds", "genre_list", "great_circle_km",
    "int_or_null", "long_or_null", "name_country", "name_country_raw", "parse_taken_at",
    "release_year", "strip_ws", "tab_fields", "tag_list", "url_country", "url_country_decoded",
    "url_country_raw", "year_month",
]
