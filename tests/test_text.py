from pyspark.sql import functions as F

from textops.functions import text as T


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr("x").alias("y")).first()["y"]


def test_clean_text_cases(spark):
    cases = {
        "<p>Goed  boek</p>": "Goed boek",
        "a<br>b": "a b",
        "a b": "a b",
        "1 < 2 en 3 > 2": "1 2",
        "x &amp; y": "x &amp; y",
        "open <b": "open <b",
        "\ufeffhallo": "\ufeffhallo",
        " \t\n  ": "",
        "": "",
        "a\u0085b\u001cc": "a b c",
    }
    for raw, want in cases.items():
        assert _one(spark, T.clean_text, raw) == want, raw


def test_clean_text_idempotent_and_tidy(spark):
    texts = ["<b>x</b>  y\t\tz ", "  <<a>>  b", "no change", "<i>\n</i>"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    once = df.select(T.clean_text("x").alias("c"))
    twice = once.select(T.clean_text("c").alias("c2"), "c")
    for r in twice.collect():
        assert r["c"] == r["c2"]
        assert "  " not in r["c"] and r["c"] == r["c"].strip(" ")


def test_token_count(spark):
    cases = {"": 0, " a b ": 2, "  ": 0, "<b>x</b> y": 2, "één twee\tdrie": 3}
    for raw, want in cases.items():
        assert _one(spark, T.token_count, raw) == want, raw


def test_ngram_terms(spark):
    got = _one(spark, lambda c: T.ngram_terms(c, 2), "Het Boek, a b is GOED_1 ok")
    assert got == ["het", "boek", "is", "goed_1", "ok", "het boek", "boek is", "is goed_1", "goed_1 ok"]
    assert _one(spark, lambda c: T.ngram_terms(c, 2), "a . b") == []
    assert _one(spark, lambda c: T.ngram_terms(c, 1), "één café") == ["één", "café"]


def test_fallback_and_transcript_tokens(spark):
    assert _one(spark, T.fallback_tokens, "Ik'm 42 café_x ÿ") == ["ik'm", "café", "x", "ÿ"]
    assert _one(spark, T.transcript_words, "Ik kan niet, ademen! ã ß 42") == ["ik", "kan", "niet", "ademen", "42"]
    assert _one(spark, T.transcript_words, None) is None


def test_code_point_length(spark):
    df = spark.createDataFrame([("😀a",)], "x string")
    assert df.select(T.code_point_length("x")).first()[0] == 2
    assert df.select(F.length("x")).first()[0] == 2


def test_whitespace_class_matches_python(spark):
    chars = [chr(cp) for cp in range(0x10000) if not 0xD800 <= cp <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r["c"] for r in df.where(F.col("c").rlike("^" + T.WHITESPACE_CLASS + "$")).collect()}
    assert got == {c for c in chars if c.isspace()}
