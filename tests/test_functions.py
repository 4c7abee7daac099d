import datetime as dt


from pricelens.functions import scalars


def test_verdict_bands(spark):
    df = spark.createDataFrame([(65.0,), (64.9,), (35.0,), (34.9,), (None,)], "s double")
    got = [r[0] for r in df.select(scalars.verdict("s")).collect()]
    assert got == ["Buy now", "Decent deal", "Decent deal", "Wait for a better price", None]


def test_discount_ratio_and_clip(spark):
    df = spark.createDataFrame([(50, 100), (90, 90), (0, 0), (None, 10), (120, 100)], "c int, b int")
    got = [r[0] for r in df.select(scalars.discount_ratio("c", "b")).collect()]
    assert got == [0.5, 1.0, 0.0, 0.0, 1.0]
    clipped = spark.createDataFrame([(None,), (5.0,)], "x double").select(scalars.clip("x", 0.0, 1.0)).collect()
    assert [r[0] for r in clipped] == [None, 1.0]


def test_review_pct_half_even(spark):
    df = spark.createDataFrame([(1, 8), (5, 16), (0, 0), (2, 3)], "p long, n long")
    got = [r[0] for r in df.select(scalars.review_score_pct("p", "n")).collect()]
    assert got == [12.5, 31.2, None, 66.7]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 1, 4, 23, 30),)], "t timestamp")
    before = df.select(scalars.utc_date("t")).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = df.select(scalars.utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_strip_blank_and_ascii_lower(spark):
    df = spark.createDataFrame([("  Ünïcode ABC \t",)], "s string")
    r = df.select(scalars.strip_blank("s").alias("a"), scalars.ascii_lower(scalars.strip_blank("s")).alias("b")).first()
    assert r.a == "Ünïcode ABC" and r.b == "Ünïcode abc"


def test_first_or_null(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "arr array<string>")
    assert [r[0] for r in df.select(scalars.first_or_null("arr")).collect()] == ["a", None, None]
