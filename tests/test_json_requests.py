from urllib.parse import quote

from pyspark.sql import functions as F

from platewise.functions.json import first_hit_id, json_scalar, json_string
from platewise.functions.requests import percent_encode, shortest_decimal, text_query_body


def test_json_scalar(spark):
    docs = ['{"a":5.0,"b":"x","c":{"d":1},"e":[1],"f":null,"g":true,"h":"{not an object"}', "not json", "{}"]
    df = spark.createDataFrame([(d,) for d in docs], "r string")
    rows = df.select(*[json_scalar("r", f"$.{k}").alias(k) for k in "abcdefgh"]).collect()
    assert tuple(rows[0]) == ("5.0", "x", None, None, None, None, "true", "{not an object")
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_numbers_stay_as_written(spark):
    docs = ['{"a":4.50,"b":[1e3,-0.10E-2],"c":"a \\" 4.50, [7]","d":100000000.0,"e":12345678901234567890}', '{"a":1} x', '{"a":1},{"a":2}', '{"a":01}', '{"a":1.}', "", None,
            '{"a":2,"c":"' + "1 \\n" * 100_000 + '"}']
    df = spark.createDataFrame([(d,) for d in docs], "r string")
    paths = ("$.a", "$.b[0]", "$.b[1]", "$.c", "$.d", "$.e")
    rows = [tuple(r) for r in df.select(*[json_scalar("r", p).alias(f"c{i}") for i, p in enumerate(paths)]).collect()]
    assert rows[0] == ("4.50", "1e3", "-0.10E-2", 'a " 4.50, [7]', "100000000.0", "12345678901234567890")
    assert all(r == (None,) * 6 for r in rows[1:7])
    assert rows[7][0] == "2" and rows[7][3] == "1 \n" * 100_000
    found = df.select(json_string("r", "$.a"), json_string("r", "$.c")).first()
    assert tuple(found) == (None, 'a " 4.50, [7]')


def test_first_hit(spark):
    docs = ['{"data":[{"location_id":"71"},{"location_id":"72"}]}', '{"data":[]}', "{}",
            '{"data":[{"name":"x"},{"location_id":"9"}]}', '{"data":[{"location_id":12}]}', '{"data":{"location_id":"1"}}']
    df = spark.createDataFrame([(d,) for d in docs], "r string")
    assert [r[0] for r in df.select(first_hit_id("r")).collect()] == ["71", None, None, None, "12", None]


def test_percent_encoding_matches_python(spark):
    names = ["Café de l'Été", "A&B / C~D*E+F", "寿司 bar", "100% (ok)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(percent_encode("n")).collect()] == [quote(n) for n in names]


def test_shortest_decimal_matches_python_repr(spark):
    values = [2.0, 48.8566, -0.0005, 0.0001, 45.1, -1.25, 180.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(shortest_decimal("v")).collect()] == [repr(v) for v in values]


def test_text_query_skips_missing_parts(spark):
    df = spark.createDataFrame([("Chez A", None, "75001", "Paris"), (None, None, None, None)], "a string, b string, c string, d string")
    assert [r[0] for r in df.select(text_query_body("a", "b", "c", "d")).collect()] == [
        '{"textQuery":"Chez A 75001 Paris"}', '{"textQuery":""}']
    assert df.select(F.lit(1)).count() == 2
