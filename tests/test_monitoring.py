import datetime as dt

from pyspark.sql import functions as F

from textops.operators import monitoring as MO

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)
LOG_SCHEMA = ("event_id long, site string, ts timestamp, latency_ms double, error boolean, "
              "label string, confidence double")


def _log(spark, latencies, labels=None, errors=None, site="s1", start=0, step_s=60):
    labels = labels or ["positief"] * len(latencies)
    errors = errors or [False] * len(latencies)
    rows = [(start + i, site, T0 + dt.timedelta(seconds=step_s * i), float(l), e, lab, 0.8)
            for i, (l, lab, e) in enumerate(zip(latencies, labels, errors))]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_latency_percentiles_by_index(spark):
    r = MO.latency_percentiles(_log(spark, range(1, 21))).first()
    assert (r["samples"], r["p50_ms"], r["p95_ms"]) == (20, 11.0, 20.0)
    r = MO.latency_percentiles(_log(spark, range(1, 251))).first()
    assert (r["samples"], r["p50_ms"], r["p95_ms"]) == (200, 151.0, 241.0)


def test_copies_and_late_rows(spark):
    log = _log(spark, range(1, 251))
    copies = log.where("event_id % 7 = 0")
    # A late row: old event time, arrives last.
    late = spark.createDataFrame([(999, "s1", T0 - dt.timedelta(hours=1), 5000.0, True, "negatief", None)], LOG_SCHEMA)
    both = log.unionByName(copies).unionByName(late)
    c = MO.request_counters(both).first()
    assert (c["requests_total"], c["requests_errors"], c["error_rate"]) == (251, 1, round(1 / 251, 4))
    assert c["first_ts"] == T0 - dt.timedelta(hours=1)
    r = MO.latency_percentiles(both).first()
    assert (r["samples"], r["p50_ms"], r["p95_ms"]) == (200, 151.0, 241.0)
    conf = MO.rolling_confidence(both).first()
    assert conf["samples"] == 100 and conf["avg_confidence"] == 0.8


def test_output_drift_cases(spark):
    assert MO.output_drift(_log(spark, [1], ["positief"])).first()["status"] == "insufficient data"
    r = MO.output_drift(_log(spark, [1] * 40, ["positief"] * 20 + ["negatief"] * 20)).first()
    assert r["status"] == "normal" and r["drift_score"] == 0.0
    r = MO.output_drift(_log(spark, [1] * 100, ["positief"] * 80 + ["negatief"] * 20)).first()
    assert r["status"] == "drift" and r["drift_score"] == 0.3 and r["positive_rate"] == 0.8
    r = MO.output_drift(_log(spark, [1] * 100, ["positief"] * 20 + ["Positief"] * 80)).first()
    assert r["status"] == "normal" and r["positive_rate"] == 0.2


def test_stress_snapshot_fires_three_alerts(spark, tables):
    log = _log(spark, [700] * 20, ["negatief"] * 20, [i < 2 for i in range(20)])
    rules = spark.read.parquet(f"{tables}/sf0.001/alert_rules.parquet")
    alerts = MO.evaluate_alerts(MO.service_snapshot(log), rules).collect()
    assert sorted(a["metric"] for a in alerts) == ["drift_score", "error_rate", "p95_ms"]
    calm = _log(spark, [700] * 100, ["positief"] * 80 + ["negatief"] * 20)
    fired = {a["metric"] for a in MO.evaluate_alerts(MO.service_snapshot(calm), rules).collect()}
    assert "drift_score" not in fired


def test_timeseries_last_day_equals_snapshot(spark, tables):
    log = spark.read.parquet(f"{tables}/sf0.001/request_log.parquet")
    ts = MO.metrics_timeseries(log)
    last = (ts.groupBy("site").agg(F.max("day").alias("day")).join(ts, ["site", "day"]).drop("day"))
    snap = MO.service_snapshot(log)
    assert sorted(map(tuple, last.select("site", *MO.SNAPSHOT_COLUMNS).collect())) == \
        sorted(map(tuple, snap.select("site", *MO.SNAPSHOT_COLUMNS).collect()))


def test_timeseries_matches_prefix_snapshots(spark):
    rows = []
    for d in range(4):
        for i in range(90):
            rows.append((d * 1000 + i, "s1", T0 + dt.timedelta(days=d, minutes=i), float((i * 37 + d) % 101),
                         i % 17 == 0, "positief" if (i + d) % 3 else "negatief", 0.5 + (i % 5) / 10))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    series = {r["day"]: r for r in MO.metrics_timeseries(log).collect()}
    for day, r in series.items():
        prefix = log.where(F.to_date("ts") <= F.lit(day))
        snap = MO.service_snapshot(prefix).first()
        assert tuple(r[c] for c in MO.SNAPSHOT_COLUMNS) == tuple(snap[c] for c in MO.SNAPSHOT_COLUMNS)


def test_windowed_rates(spark):
    log = _log(spark, [1] * 10, step_s=40, errors=[i % 2 == 0 for i in range(10)])
    out = {(r["window_minutes"], r["window_start"]): r for r in MO.windowed_rates(log).collect()}
    assert sum(r["requests"] for (m, _), r in out.items() if m == 1) == 10
    five = [r for (m, _), r in out.items() if m == 5]
    assert len(five) == 2 and sum(r["errors"] for r in five) == 5
    assert all(abs(r["rps"] - r["requests"] / 300) < 1e-12 for r in five)


def test_exposition_and_approx(spark):
    log = _log(spark, range(1, 1001), step_s=1)
    snap = MO.service_snapshot(log)
    exp = MO.metric_exposition(snap).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in exp] == list(range(1, 9)) and exp[1]["value"] == 1000.0
    text = MO.exposition_text(MO.metric_exposition(snap)).first()["text"]
    assert text.count("# HELP") == 8 and 'svc_requests_total{site="s1"} 1000.0' in text
    q = MO.approx_latency_quantiles(log).first()
    assert q["requests"] == 1000 and abs(q["p95_ms"] - 950) <= 10 and abs(q["p50_ms"] - 500) <= 10
