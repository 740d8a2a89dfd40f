import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from textops.operators import features as FT
from textops.operators import models as M
from textops.operators import scoring as SC
from textops.plans import training
from textops.sources.weights import export_json, load_json


def _rows(spark, texts, labels, weights=None):
    weights = weights or [1.0] * len(texts)
    data = [(f"r{i}", t, y, w) for i, (t, y, w) in enumerate(zip(texts, labels, weights))]
    return spark.createDataFrame(data, "row_id string, text string, label int, weight double")


def test_vocabulary_and_tfidf_small_case(spark):
    rows = _rows(spark, ["aa bb", "aa cc", "aa bb bb"], [1, 0, 1])
    vocab = FT.fit_vocabulary(rows, "text", ngram_max=1, min_df=2, max_features=100)
    got = {r["term"]: r for r in vocab.collect()}
    assert set(got) == {"aa", "bb"}
    assert math.isclose(got["aa"]["idf"], 1.0) and round(got["bb"]["idf"], 4) == 1.2877
    assert (got["aa"]["idx"], got["bb"]["idx"]) == (0, 1)
    tf = {(r["row_id"], r["term"]): r["weight"] for r in FT.tfidf(rows, vocab, "text", "row_id", 1).collect()}
    assert round(tf[("r0", "aa")], 4) == 0.6134 and round(tf[("r0", "bb")], 4) == 0.7898
    assert tf[("r1", "aa")] == 1.0 and ("r1", "cc") not in tf
    assert round(tf[("r2", "aa")], 4) == 0.3620 and round(tf[("r2", "bb")], 4) == 0.9322


def test_vocabulary_top_terms_and_copies(spark):
    rows = _rows(spark, ["xx yy", "xx yy zz", "zz ww q"], [1, 0, 1], [1.0, 1.0, 3.0])
    vocab = {r["term"]: r for r in FT.fit_vocabulary(rows, "text", 1, 2, 2).collect()}
    # Copies count: zz is in 1 + 3 rows (df 4), ww in 3; one-letter tokens never count.
    assert set(vocab) == {"zz", "ww"}
    assert vocab["zz"]["df"] == 4 and vocab["ww"]["total"] == 3
    assert math.isclose(vocab["zz"]["idf"], math.log((1 + 5) / (1 + 4)) + 1)


def _dense(rows, vocab):
    """Brute-force TF-IDF matrix (L2-normalised) for the test rows."""
    index = {t: i for i, t in enumerate(vocab.terms)}
    X = []
    for r in rows:
        v = np.zeros(len(vocab))
        for t in r["terms"]:
            if t in index:
                v[index[t]] += 1
        v = v * np.array(vocab.idf)
        n = np.linalg.norm(v)
        X.append(v / n if n > 0 else v)
    return np.array(X)


TEXTS = ["goed boek echt goed", "slecht boek", "heel slecht verhaal", "goed verhaal mooi",
         "mooi en goed", "slecht en saai", "saai boek", "echt mooi verhaal", "hulp nodig nu", "alles goed"]
LABELS = [1, 0, 0, 1, 1, 0, 0, 1, 0, 1]
WEIGHTS = [1.0] * 8 + [5.0, 1.0]


def _data(spark):
    rows = _rows(spark, TEXTS, LABELS, WEIGHTS)
    vocab_df = FT.fit_vocabulary(rows, "text", 2, 1, 1000)
    vocab = FT.Vocabulary.collect(vocab_df, 2)
    terms = rows.select("row_id", FT.T.ngram_terms("text", 2).alias("terms")).orderBy("row_id").collect()
    order = sorted(range(len(TEXTS)), key=lambda i: f"r{i}")
    X = _dense(terms, vocab)
    y = np.array([LABELS[i] for i in order], dtype=float)
    w = np.array([WEIGHTS[i] for i in order])
    return rows, vocab, X, y, w


def test_naive_bayes_matches_brute_force(spark):
    rows, vocab, X, y, w = _data(spark)
    model = {r["term"]: r for r in M.train_naive_bayes(rows, vocab).collect()}
    V = len(vocab)
    s1 = (X * (w * y)[:, None]).sum(0)
    s0 = (X * (w * (1 - y))[:, None]).sum(0)
    coef = np.log((s1 + 1) / (s1.sum() + V)) - np.log((s0 + 1) / (s0.sum() + V))
    bias = math.log((w * y).sum() / (w * (1 - y)).sum())
    for i, t in enumerate(vocab.terms):
        assert math.isclose(model[t]["coef"], coef[i], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(model[t]["bias"], bias, rel_tol=1e-12)


def _newton(X, y, w, C):
    """Exact minimiser of 0.5|b|^2 + C sum w_i log(1 + exp(-s_i (x_i b + c)))."""
    n, d = X.shape
    Z = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Z @ beta))
        grad = reg @ beta + C * Z.T @ (w * (p - y))
        H = reg + C * (Z * (w * p * (1 - p))[:, None]).T @ Z
        step = np.linalg.solve(H, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta[:-1], beta[-1]


def test_logistic_matches_newton(spark):
    rows, vocab, X, y, w = _data(spark)
    coef, bias = _newton(X, y, w, 1.0)
    model = {r["term"]: r for r in M.train_logistic(rows, vocab, C=1.0, max_iter=500).collect()}
    got = np.array([model[t]["coef"] for t in vocab.terms])
    assert np.abs(got - coef).max() < 1e-4
    assert abs(model[vocab.terms[0]]["bias"] - bias) < 1e-4


def test_vocabularies_from_shared_counts_equal_separate_ones(spark):
    rows = _rows(spark, [*TEXTS, None], [*LABELS, 0], [*WEIGHTS, 1.0])
    counts = FT.count_terms(rows, "text", 2)
    for setting in ((1, 1, 100), (1, 2, 4), (2, 1, 12), (2, 2, 100)):
        shared = FT.fit_vocabulary(rows, "text", *setting, counts=counts).orderBy("idx").collect()
        assert shared and shared == FT.fit_vocabulary(rows, "text", *setting).orderBy("idx").collect()


def test_sweep_splits_training_texts_twice_for_any_grid(spark, scratch, monkeypatch):
    # Sentences made up for the test.
    words = ["goed", "mooi", "fijn", "slecht", "saai", "boek"]
    files = [(f"train/{'pos' if i % 2 else 'neg'}/{i}.txt",
              bytearray(f"{words[i % 2]} {words[i % 6]} boek {words[i % 5]} nummer{i}".encode())) for i in range(60)]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch}/text_files.parquet")
    spark.createDataFrame([(1, "domain", "hulp nodig", 0)], "ordinal int, kind string, text string, label int") \
        .write.parquet(f"{scratch}/domain_sentences.parquet")
    data = training.TrainingData(spark, scratch)
    grid = [M.TrainConfig(1, 1, 50, 1.0), M.TrainConfig(2, 2, 8, 0.5), M.TrainConfig(1, 3, 4, 2.0)]
    calls, split = [], FT.T.term_tokens
    monkeypatch.setattr(FT.T, "term_tokens", lambda text: calls.append(text) or split(text))
    results = training.sweep(data, grid)
    assert len(calls) == 2 + len(grid)  # each model also scores the val split
    for result in results:
        got = {r["term"]: r for r in result["weights"].collect()}
        alone = {r["term"]: r for r in data.fit(result["config"])[1].collect()}
        assert got.keys() == alone.keys()
        assert all(abs(got[t]["coef"] - alone[t]["coef"]) < 1e-4 and got[t]["idf"] == alone[t]["idf"] for t in got)


def test_scorer_matches_dense_margin(spark):
    rows, vocab, X, y, w = _data(spark)
    weights = M.train_naive_bayes(rows, vocab)
    coef = np.array([r["coef"] for r in weights.orderBy("idx").collect()])
    bias = weights.first()["bias"]
    scored = {r["row_id"]: r["margin"] for r in SC.margins(rows, weights, "text", "row_id", 2).collect()}
    for k, rid in enumerate(sorted(scored)):
        assert math.isclose(scored[rid], bias + X[k] @ coef, rel_tol=1e-9, abs_tol=1e-12)


def test_unknown_text_scores_bias_and_fallback_null(spark):
    rows, vocab, *_ = _data(spark)
    weights = M.train_naive_bayes(rows, vocab)
    bias = weights.first()["bias"]
    req = spark.createDataFrame([(1, "123"), (2, "goed boek")], "request_id long, text string")
    m = {r["request_id"]: r["margin"] for r in SC.margins(req, weights, "text", "request_id").collect()}
    assert m[1] == bias
    fb = {r["request_id"]: r for r in SC.fallback_score(req, weights).collect()}
    assert fb[1]["sentiment"] is None and fb[1]["confidence"] is None
    assert fb[2]["sentiment"] in ("positief", "negatief")


def test_tie_is_negative(spark):
    weights = spark.createDataFrame([("x", 0, 1.0, 0.0, 0.0, [0, 1])], M.WEIGHTS_SCHEMA)
    req = spark.createDataFrame([(1, "x y")], "request_id long, text string")
    r = SC.predict_sentiment(req, weights).first()
    assert r["sentiment"] == "negatief" and r["confidence"] == 0.5


def test_weights_checks_and_top_terms(spark):
    w = spark.createDataFrame([("a", 0, 1.0, -2.0, 0.1, [0, 1]), ("b", 1, 1.0, 3.0, 0.1, [0, 1]),
                               ("c", 2, 1.0, -2.0, 0.1, [0, 1])], M.WEIGHTS_SCHEMA)
    checks = {r["check"]: r["violations"] for r in M.validate_weights(w).collect()}
    assert checks == {"parts_present": 0, "lengths_agree": 0, "idx_dense": 0, "bias_single": 0}
    broken = w.withColumn("idx", F.lit(0)).withColumn("bias", F.col("coef"))
    bad = {r["check"]: r["violations"] for r in M.validate_weights(broken).collect()}
    assert bad["idx_dense"] == 3 and bad["bias_single"] == 1
    top = [(r["side"], r["rank"], r["term"]) for r in M.top_terms(w, 2).collect()]
    assert ("negative", 1, "a") in top and ("negative", 2, "c") in top and ("positive", 1, "b") in top


def test_json_model_reads_back_unchanged_and_faults_are_told(spark, scratch):
    rows = [("één", 0, 0.1 + 0.2, -1e-17, 1 / 3, [0, 1]), ("hulp nu", 1, 1.0, 12345.678901234567, 1 / 3, [0, 1])]
    weights = spark.createDataFrame(rows, M.WEIGHTS_SCHEMA)
    export_json(weights, f"{scratch}/model")
    assert sorted(tuple(r) for r in load_json(spark, f"{scratch}/model").collect()) == sorted(rows)
    line = spark.read.text(f"{scratch}/model").first()["value"]
    assert set(json.loads(line)) == {"vocab", "idf", "coef", "bias", "classes"}
    # Made-up broken model files.
    for i, bad in enumerate(['{"vocab":{"a":0},"idf":[1.0],"coef":[1.0],"classes":[0,1]}',
                             '{"vocab":{"a":0},"idf":[1.0,2.0],"coef":[1.0],"bias":0.0,"classes":[0,1]}']):
        spark.createDataFrame([(bad,)], "value string").coalesce(1).write.text(f"{scratch}/bad{i}")
        with pytest.raises(ValueError):
            load_json(spark, f"{scratch}/bad{i}")


def test_scoring_adds_no_shuffle(spark):
    rows = spark.range(10).selectExpr("id AS request_id", "'goed boek' AS text")
    weights = spark.createDataFrame([("goed", 0, 1.0, 2.0, 0.5, [0, 1])], M.WEIGHTS_SCHEMA)
    for scored in (SC.margins(rows, weights), SC.fallback_score(rows, weights)):
        assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
