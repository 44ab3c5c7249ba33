from pyspark.sql import functions as F

from platewise.operators.prefilter import likely_in


def test_rows_without_a_partner_are_mostly_left_out_before_they_move(spark):
    rows = spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"), F.lit("text").alias("text"))
    keys = rows.where("a % 10 = 0").select("a", "b").union(spark.range(3).selectExpr("-id - 1 AS a", "id AS b"))
    kept = likely_in(rows, keys, ["a", "b"])
    found = {r.a for r in kept.collect()}
    assert kept.columns == rows.columns and set(range(0, 20_000, 10)) <= found and len(found) < 2_100
    assert likely_in(rows, keys.limit(0), ["a", "b"]).isEmpty()


def test_repeated_and_null_keys_keep_each_row_once(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,), (2,)], "a long")
    assert sorted(str(r.a) for r in likely_in(rows, rows.where("a = 1 OR a IS NULL"), ["a"]).collect()) == ["1", "1", "None"]
