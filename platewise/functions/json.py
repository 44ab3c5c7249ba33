"""JSON expressions over provider responses stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What comes before the next number outside a string, and that number. All repeats are possessive, so
# long texts need no backtracking.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'


def whole_json(c) -> Column:
    """The text if it is one JSON value and nothing else, else NULL.

    The parser stops at the end of the value it looks for. As the first item of a list, the text must
    be sound up to its end for the second item to be found."""
    doc = _col(c)
    return F.when(F.get_json_object(F.concat(F.lit("["), doc, F.lit(',"end"]')), "$[1]") == "end", doc)


def json_scalar(c, path: str) -> Column:
    """The scalar at a JSON path, as text: strings unescaped, numbers exactly as written
    (5.0 stays '5.0', 1e3 stays '1e3'), booleans 'true'/'false'. NULL when the path is
    missing, holds JSON null, an object or an array, or the text is not JSON.

    The parser would render numbers anew, so they are put in quotes first.
    ``get_json_object`` renders objects and arrays as JSON text too; only when the result
    starts with '{' or '[' is the document parsed as a variant to tell a string with that
    first character apart from a container.
    """
    doc = F.regexp_replace(whole_json(c), _NEXT_NUMBER, '$1"$2"')
    text = F.get_json_object(doc, path)
    maybe_container = text.startswith("{") | text.startswith("[")
    return F.when(~maybe_container, text).when(_is_string(doc, path), text)


def _is_string(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(doc), path, "variant")).startswith("STRING")


def json_string(c, path: str) -> Column:
    """The string at a JSON path; NULL for anything else."""
    doc = whole_json(c)
    return F.when(_is_string(doc, path), F.get_json_object(doc, path))


def struct_to_json(*cols: Column) -> Column:
    """JSON object keyed by column name, keeping NULL members as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def first_hit_id(c) -> Column:
    """Location id of the first hit of a search response; later hits never count."""
    return json_scalar(c, "$.data[0].location_id")
