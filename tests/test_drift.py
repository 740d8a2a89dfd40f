from textops.operators import drift as DR


def _vals(spark, values, cohort=None):
    if cohort is None:
        return spark.createDataFrame([(float(v),) for v in values], "v double")
    return spark.createDataFrame([(cohort, float(v)) for v in values], "cohort string, v double")


def test_psi_cases(spark):
    ref = _vals(spark, range(1, 101))
    assert abs(DR.psi(ref, ref, "v").first()["psi"]) < 1e-12
    assert round(DR.psi(ref, _vals(spark, range(1, 51)), "v").first()["psi"], 4) == 6.1030
    assert round(DR.psi(ref, _vals(spark, range(101, 201)), "v").first()["psi"], 4) == 11.5129
    const = _vals(spark, [5] * 30)
    assert DR.psi(const, _vals(spark, range(10)), "v").first()["psi"] == 0.0


def test_ks_cases(spark):
    ref = _vals(spark, range(1, 101))
    r = DR.ks_two_sample(ref, ref, "v").first()
    assert r["ks_stat"] == 0.0 and r["ks_p"] == 1.0
    assert DR.ks_two_sample(ref, _vals(spark, range(1, 51)), "v").first()["ks_stat"] == 0.5
    far = DR.ks_two_sample(ref, _vals(spark, range(101, 201)), "v").first()
    assert far["ks_stat"] == 1.0 and far["ks_p"] < 1e-10
    empty = DR.ks_two_sample(ref, _vals(spark, []), "v").first()
    assert empty["ks_stat"] is None and empty["ks_p"] is None


def test_ks_pvalue_series(spark):
    import math
    d, n, m = 0.2, 100, 80
    lam = d * math.sqrt(n * m / (n + m))
    want, k = 0.0, 1
    while True:
        t = math.exp(-2 * k * k * lam * lam)
        if t < 1e-16:
            break
        want += (-1) ** (k - 1) * t
        k += 1
    want = min(max(2 * want, 0.0), 1.0)
    from pyspark.sql import functions as F
    got = spark.range(1).select(DR.ks_pvalue(F.lit(d), F.lit(float(n)), F.lit(float(m)))).first()[0]
    assert abs(got - want) < 1e-15


def test_drift_report_by_cohort(spark):
    ref = _vals(spark, range(1, 101))
    cohorts = _vals(spark, range(1, 101), "same").unionByName(_vals(spark, range(101, 201), "shifted"))
    rep = {r["cohort"]: r for r in DR.drift_report(ref, cohorts, "v").collect()}
    assert rep["same"]["verdict"] == "stable" and rep["shifted"]["verdict"] == "significant drift"
    assert rep["shifted"]["psi"] == 11.5129 and rep["same"]["size"] == 100


def test_retrain_signal_reasons(spark):
    drift = spark.createDataFrame([("a", 0.4), ("b", 0.3), ("c", 0.0)], "site string, drift_score double")
    psi = spark.createDataFrame([(0.25,)], "psi double")
    alert = spark.createDataFrame([(True,)], "fired boolean")
    got = {r["site"]: r["reasons"] for r in DR.retrain_signal(drift, psi, alert).collect()}
    assert got["a"] == ["drift", "psi", "recall"] and got["b"] == ["psi", "recall"]
    calm = DR.retrain_signal(drift, spark.createDataFrame([(0.1,)], "psi double"),
                             spark.createDataFrame([(False,)], "fired boolean"))
    r = {x["site"]: (x["retrain"], x["reasons"]) for x in calm.collect()}
    assert r["c"] == (False, []) and r["a"] == (True, ["drift"])
