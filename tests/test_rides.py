from pyspark.sql import functions as F


def test_parse_both_styles(spark):
    df = spark.createDataFrame(
        [("4/3/2019 6:22",), ("08-03-2019 07:47:20",), ("31/2/2019 1:00",), ("junk",)], "t string"
    )
    from casebook.functions.timestamps import parse_day_first

    got = [r[0] for r in df.select(parse_day_first(F.col("t")).cast("string")).collect()]
    assert got == ["2019-03-04 06:22:00", "2019-03-08 07:47:20", None, None]
