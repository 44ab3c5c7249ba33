"""Text expressions: trimming, guarded casts and the venue-name matching key."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space
# and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Plain decimal text accepted by the safe casts: an optional sign, ASCII digits and,
# for fractional targets, an optional fraction.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Legal-form tokens removed from matching keys, tried in this order at each position.
LEGAL_FORMS = ("sarl", "sas", "eurl", "scs", "scop", "sasu", "scic")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip leading and trailing Unicode whitespace; blank text becomes '' (never NULL)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_integer_text(c) -> Column:
    return F.regexp_like(c, F.lit(_INTEGER_TEXT))


def is_decimal_text(c) -> Column:
    return F.regexp_like(c, F.lit(_DECIMAL_TEXT))


def safe_cast(c, data_type: str, input_type: str = "string") -> Column:
    """Cast trimmed text to ``bigint`` or ``double``, giving NULL for anything but plain
    decimal text ('2A', '4F', '3 étoiles' and '0x1A' are NULL, '09' is 9).

    Numeric inputs are cast directly (NULL on overflow).
    """
    c = _col(c)
    if input_type != "string":
        return c.try_cast(data_type)
    text = trim_text(c)
    guard = is_integer_text(text) if data_type in ("bigint", "int", "long") else is_decimal_text(text)
    return F.when(guard, text.try_cast(data_type))


def strict_cast(c, data_type: str, what: str) -> Column:
    """Cast that fails the job, rather than yielding NULL, when a non-NULL value does not
    convert. It does not rely on the session's ANSI setting."""
    c = _col(c)
    converted = c.try_cast(data_type)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: value does not cast to {data_type}: "), c.cast("string"))),
    ).otherwise(converted)


@lru_cache(maxsize=1)
def accent_folding_map() -> tuple[str, str]:
    """Characters whose canonical decomposition (NFD) keeps exactly one ASCII letter or
    digit, paired with that letter or digit. Generated from the Unicode database of the
    running Python, so it follows the same rule as NFD followed by deleting everything
    but [A-Za-z0-9]."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        kept = "".join(x for x in unicodedata.normalize("NFD", ch) if x.isascii() and x.isalnum())
        if kept:
            if len(kept) != 1:  # a multi-letter decomposition cannot be expressed by translate
                raise ValueError(f"U+{cp:04X} decomposes to several ASCII characters")
            src.append(ch)
            dst.append(kept)
    return "".join(src), "".join(dst)


def fold_to_alnum(c) -> Column:
    """NFD-decompose, delete every character that is not an ASCII letter or digit, and
    lower-case. Characters with no ASCII base (œ, Ł, CJK) vanish."""
    src, dst = accent_folding_map()
    folded = F.translate(_col(c), src, dst)
    return F.lower(F.regexp_replace(folded, r"[^A-Za-z0-9]", ""))


def strip_legal_forms(c, tokens=LEGAL_FORMS) -> Column:
    """Delete legal-form tokens anywhere in an already folded key, in one left-to-right
    pass; alternatives are tried in the given order, so 'sas' wins over 'sasu'."""
    return F.regexp_replace(_col(c), "(" + "|".join(tokens) + ")", "")


def normalize_name(c, tokens=LEGAL_FORMS) -> Column:
    """The matching key shared by venues and inspections: fold, then strip legal forms.
    NULL stays NULL; a name with no ASCII letters or digits gives ''."""
    return strip_legal_forms(fold_to_alnum(c), tokens)


def full_address(street, postcode, town) -> Column:
    """'street, postcode, town'; NULL when any part is NULL."""
    return F.concat(_col(street), F.lit(", "), _col(postcode), F.lit(", "), _col(town))


def edit_distance(a, b) -> Column:
    """Levenshtein distance in characters; NULL if either side is NULL."""
    return F.levenshtein(_col(a), _col(b))
