from textops.operators import scoring as SC

DICTIONARY = [(1, "urgency", "ademnood"), (2, "urgency", "adem"), (3, "urgency", "pijn"),
              (4, "medication", "paracetamol"), (5, "urgency", "flauwgevallen"), (6, "urgency", "gevallen"),
              (7, "urgency", "pijn op de borst")]


def _dict(spark):
    return spark.createDataFrame(DICTIONARY, "ordinal int, category string, phrase string")


def _reqs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, text string")


def test_keywords(spark):
    texts = ["pijn op de borst", "ik gebruik paracetamol", "alles goed", "FLAUWGEVALLEN", None, "",
             "Ademnood!", "PIJNstiller"]
    got = {r["request_id"]: [(k["text"], k["type"]) for k in r["keywords"]]
           for r in SC.tag_keywords(_reqs(spark, texts), _dict(spark)).collect()}
    assert got[0] == [("pijn", "urgency"), ("pijn op de borst", "urgency")]
    assert got[1] == [("paracetamol", "medication")]
    assert got[2] == [] and got[4] == [] and got[5] == []
    assert got[3] == [("flauwgevallen", "urgency"), ("gevallen", "urgency")]
    assert got[6] == [("ademnood", "urgency"), ("adem", "urgency")]
    assert got[7] == [("pijn", "urgency")]


def test_keywords_of_a_large_dictionary(spark):
    phrases = spark.createDataFrame([(i, f"woord{i}.", "urgency") for i in range(2001)],
                                    "ordinal int, phrase string, category string")
    got = SC.tag_keywords(_reqs(spark, ["woord2000. en WOORD7.", "niets"]), phrases).orderBy("request_id").collect()
    assert [[k["text"] for k in r["keywords"]] for r in got] == [["woord7.", "woord2000."], []]


def test_validate_requests_lengths(spark):
    texts = ["", "a", "x" * 10000, "x" * 10001, None, "   ", "😀" * 10000]
    got = {r["request_id"]: (r["valid"], r["reason"]) for r in SC.validate_requests(_reqs(spark, texts)).collect()}
    assert got == {0: (False, "too_short"), 1: (True, None), 2: (True, None), 3: (False, "too_long"),
                   4: (False, "missing"), 5: (True, None), 6: (True, None)}


def test_analyze_dedups_and_splits_rejects(spark):
    rows = [(1, "s", "pijn"), (1, "s", "pijn"), (2, "s", ""), (3, "s", "rustig")]
    reqs = spark.createDataFrame(rows, "request_id long, site string, text string")
    weights = spark.createDataFrame([("pijn", 0, 1.0, -2.0, 0.0, [0, 1]), ("rustig", 1, 1.0, 2.0, 0.0, [0, 1])],
                                    "term string, idx int, idf double, coef double, bias double, classes array<int>")
    scored, rejects = SC.analyze(reqs, weights, _dict(spark))
    s = {r["request_id"]: r for r in scored.collect()}
    assert set(s) == {1, 3} and s[1]["sentiment"] == "negatief" and s[3]["sentiment"] == "positief"
    assert [(r["request_id"], r["reason"]) for r in rejects.collect()] == [(2, "too_short")]
    # The result ignores the case of the text.
    upper = spark.createDataFrame([(1, "s", "PIJN")], "request_id long, site string, text string")
    assert SC.analyze(upper, weights, _dict(spark))[0].first()["confidence"] == s[1]["confidence"]
