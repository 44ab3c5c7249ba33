import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.functions.text import normalize_name, safe_cast, strict_cast, trim_text

CASES = [
    ("Café de l'Été", "cafedelete"),
    ("SARL Le Bœuf", "lebuf"),
    ("Łódź", "odz"),
    ("SASU Pizza", "upizza"),
    ("Casa Sud", "caud"),
    ("Le Télescope", "letelee"),
    ("S.A.S.", ""),
    ("寿司", ""),
    (None, None),
]


def unicodedata_key(name):
    """The matching key computed with Python's Unicode database, for comparison."""
    if name is None:
        return None
    import re

    kept = "".join(c for c in unicodedata.normalize("NFD", name) if c.isascii() and c.isalnum()).lower()
    return re.sub("(sarl|sas|eurl|scs|scop|sasu|scic)", "", kept)


def test_normalize_cases(spark):
    df = spark.createDataFrame([(n,) for n, _ in CASES], "name string")
    got = [r[0] for r in df.select(normalize_name("name")).collect()]
    assert got == [e for _, e in CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1, max_size=40))
def test_normalize_matches_unicodedata(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(normalize_name("name")).collect()]
    assert got == [unicodedata_key(n) for n in names]


def test_trim_unicode_whitespace(spark):
    df = spark.createDataFrame([(" a b\t",), (" x　",), ("  ",), (None,), ("\n",)], "s string")
    assert [r[0] for r in df.select(trim_text("s")).collect()] == ["a b", "x", "", None, ""]


def test_safe_cast(spark):
    df = spark.createDataFrame([("09",), ("2A",), (" 2 ",), ("4F",), ("3 étoiles",), ("-1",), ("4.5",), ("0x1A",),
                                ("",), (None,), ("99999999999999999999",)], "s string")
    rows = df.select(safe_cast("s", "bigint").alias("i"), safe_cast("s", "double").alias("d")).collect()
    assert [r.i for r in rows] == [9, None, 2, None, None, -1, None, None, None, None, None]
    assert [r.d for r in rows] == [9.0, None, 2.0, None, None, -1.0, 4.5, None, None, None, 1e20]


def test_strict_cast_fails_the_job(spark):
    ok = spark.createDataFrame([("7",), (None,)], "s string")
    assert [r[0] for r in ok.select(strict_cast("s", "bigint", "code")).collect()] == [7, None]
    bad = spark.createDataFrame([("7",), ("x",)], "s string")
    with pytest.raises(Exception, match="does not cast"):
        bad.select(strict_cast("s", "bigint", "code")).collect()
