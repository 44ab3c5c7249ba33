"""Request texts sent to the lookup providers, built as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_query_body(*parts) -> Column:
    """``{"textQuery": "..."}`` joining the non-NULL parts with single spaces. A missing
    part is skipped, never written as a word; all parts NULL give ''."""
    query = F.concat_ws(" ", *[_col(p) for p in parts])
    return F.to_json(F.struct(query.alias("textQuery")))


def percent_encode(c) -> Column:
    """UTF-8 percent-encoding that keeps ASCII letters, digits, '-', '.', '_', '~' and '/',
    writes a space as %20 and uses upper-case hex.

    ``url_encode`` is HTML-form encoding, which differs in four places: it writes a space
    as '+' (a literal '+' is already %2B), escapes '/' and '~', and keeps '*'."""
    encoded = F.url_encode(_col(c))
    for old, new in (("+", "%20"), ("%2F", "/"), ("%7E", "~"), ("*", "%2A")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def shortest_decimal(c) -> Column:
    """A coordinate already rounded to at most 4 decimals, written in its shortest decimal
    form with at least one fractional digit (2.0, 48.8566, 0.0005), never in E-notation."""
    fixed = F.format_string("%.4f", _col(c))
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def location_search_url(base: str, key: str, name, latitude, longitude) -> Column:
    """Reviews-provider location search URL for one venue."""
    return F.concat(
        F.lit(f"{base}/location/search?key={key}&searchQuery="),
        percent_encode(name),
        F.lit("&latLong="),
        shortest_decimal(latitude),
        F.lit("%2C"),
        shortest_decimal(longitude),
        F.lit("&language=fr"),
    )


def location_details_url(base: str, key: str, location_id) -> Column:
    """Reviews-provider details URL for one location id."""
    return F.concat(
        F.lit(f"{base}/location/"), _col(location_id), F.lit(f"/details?key={key}&language=fr&currency=EUR")
    )
