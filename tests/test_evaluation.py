import math

from pyspark.sql import functions as F

from textops.operators import evaluation as EV


def _scored(spark, labels, scores):
    rows = [(i, y, int(s > 0.5), float(s)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "id int, label int, prediction int, score double")


def test_metrics_small_case(spark):
    df = _scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    m = EV.classification_metrics(df).first()
    assert (m["rows"], m["accuracy"], m["f1_weighted"]) == (4, 0.75, 0.7333)
    assert EV.roc_auc(df).first()["auc"] == 0.75
    cm = {(r["label"], r["prediction"]): r["rows"] for r in EV.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_per_class_report_zero_denominators(spark):
    df = _scored(spark, [1, 1, 1], [0.9, 0.8, 0.2])
    rep = {r["class"]: r for r in EV.per_class_report(df).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["recall"] == 0.0 and rep["0"]["support"] == 0
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == round(2 / 3, 4)
    assert rep["weighted avg"]["support"] == 3
    assert rep["macro avg"]["f1"] == round((0 + 0.8) / 2, 4)


def test_roc_curve_ties_and_auc_probability(spark):
    labels = [0, 1, 1, 0, 1, 0, 1]
    scores = [0.2, 0.7, 0.7, 0.7, 0.9, 0.1, 0.3]
    df = _scored(spark, labels, scores)
    pts = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in EV.roc_curve(df).orderBy("point").collect()]
    assert pts[0] == (0, None, 0.0, 0.0) and pts[-1][2:] == (1.0, 1.0)
    assert len(pts) == 1 + len(set(scores))
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert EV.roc_auc(df).first()["auc"] == round(pairs / (len(pos) * len(neg)), 4)
    one_class = _scored(spark, [1, 1], [0.2, 0.3])
    assert EV.roc_auc(one_class).first()["auc"] is None


def test_calibration_bins(spark):
    scores = [i / 20 for i in range(20)]
    labels = [int(s > 0.5) for s in scores]
    rows = EV.calibration_curve(_scored(spark, labels, scores), 10).collect()
    assert sum(r["rows"] for r in rows) == 20
    assert all(0 <= r["bin"] <= 9 for r in rows)
    first = min(rows, key=lambda r: r["bin"])
    assert first["bin"] == 0 and math.isclose(first["mean_predicted"], 0.025)


def test_majority_baseline_tie_picks_zero(spark):
    train = spark.createDataFrame([(0,), (1,)], "label int")
    test = _scored(spark, [0, 1, 1], [0.1, 0.9, 0.4])
    r = EV.majority_baseline(train, test).first()
    assert r["majority_label"] == 0 and r["baseline_accuracy"] == round(1 / 3, 4)
    assert r["model_accuracy"] == round(2 / 3, 4) and r["lift"] == round(1 / 3, 4)


def test_compare_models_single_winner(spark):
    a = _scored(spark, [0, 1, 1, 0], [0.2, 0.9, 0.8, 0.3]).withColumn("model", F.lit("a"))
    b = _scored(spark, [0, 1, 1, 0], [0.2, 0.9, 0.8, 0.3]).withColumn("model", F.lit("b"))
    out = EV.compare_models(a.unionByName(b), ["b", "a"]).collect()
    winners = [r["model"] for r in out if r["winner"]]
    assert winners == ["b"]
