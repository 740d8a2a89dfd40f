"""Monitoring jobs over the request log, input-drift jobs over the
train-ready layer, and the alerts that combine them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.operators import drift as DR
from textops.operators import monitoring as MO
from textops.operators import sampling
from textops.plans.dataset import LAYERS_SQL, train_ready_frame
from textops.plans.training import SLICE_RECALL_PART, naive_bayes_model, score_split
from textops.session import job_dir, table

SITE = "site"


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "request_log")


def request_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.request_counters(request_log(spark, tables_dir), SITE)


def latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.latency_percentiles(request_log(spark, tables_dir), SITE)


def rolling_confidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.rolling_confidence(request_log(spark, tables_dir), SITE)


def output_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.output_drift(request_log(spark, tables_dir), SITE)


def service_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.service_snapshot(request_log(spark, tables_dir), SITE)


def metrics_timeseries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.metrics_timeseries(request_log(spark, tables_dir), SITE)


def windowed_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.windowed_rates(request_log(spark, tables_dir), SITE)


def approx_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.approx_latency_quantiles(request_log(spark, tables_dir), SITE)


def evaluate_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the rule table against each site's snapshot, written with the evaluation time."""
    snap = MO.service_snapshot(request_log(spark, tables_dir), SITE)
    alerts = MO.evaluate_alerts(snap, table(spark, tables_dir, "alert_rules"), SITE)
    out = f"{job_dir(spark, tables_dir, 'evaluate_alerts')}/alerts"
    alerts.withColumn("evaluated_at", F.current_timestamp()).write.mode("append").parquet(out)
    return alerts


def alert_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and worst value of every alert, replayed over the whole log."""
    return MO.alert_history(metrics_timeseries_job(spark, tables_dir), table(spark, tables_dir, "alert_rules"), SITE)


def metric_exposition_job(spark: SparkSession, tables_dir: str, prefix: str = "svc") -> DataFrame:
    """Eight metrics per site; the exposition text is written one file per site."""
    snap = MO.service_snapshot(request_log(spark, tables_dir), SITE)
    exposed = MO.metric_exposition(snap, prefix, SITE).persist()
    out = f"{job_dir(spark, tables_dir, 'metric_exposition')}/text"
    (MO.exposition_text(exposed, SITE).select(SITE, "text")
     .write.mode("overwrite").partitionBy(SITE).text(out))
    return exposed


# Input drift over token counts -------------------------------------------

def token_samples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train token counts, test rows with review_id, token_count, label)."""
    ready = train_ready_frame(spark, tables_dir).persist()
    ref = ready.where(F.col("split") == "train").select("token_count")
    test = ready.where(F.col("split") == "test").select("review_id", "token_count", "label")
    return ref, test


def psi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, test = token_samples(spark, tables_dir)
    return DR.psi(ref, test, "token_count", 10)


def ks_two_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, test = token_samples(spark, tables_dir)
    return DR.ks_two_sample(ref, test, "token_count")


def drift_cohorts(test: DataFrame) -> DataFrame:
    short = sampling.quantile_slice(test, "token_count", 0.25, inclusive=False)
    return DR.value_cohorts(test, [("test-set", test), ("short-only", short)], "token_count")


def drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ref, test = token_samples(spark, tables_dir)
    return DR.drift_report(ref, drift_cohorts(test), "token_count", "cohort")


def recall_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "alert_rules").where(F.col("metric") == "class0_recall_short")


def slice_recall_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urgent-class recall overall and on the shortest quarter of test texts."""
    data, weights = naive_bayes_model(spark, tables_dir)
    scored = score_split(weights, data.split_rows("test"), 2)
    test = data.ready.where(F.col("split") == "test").select("review_id", "token_count", "label")
    short = sampling.quantile_slice(test, "token_count", 0.25, inclusive=True)
    return DR.slice_recall_alert(scored, short, recall_rule(spark, tables_dir))


def retrain_signal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: retrain on output drift, input PSI or the short-text recall alert."""
    drift = MO.output_drift(request_log(spark, tables_dir), SITE)
    ref, test = token_samples(spark, tables_dir)
    psi_value = DR.psi(ref, test, "token_count", 10)
    alert = slice_recall_alert_job(spark, tables_dir)
    return DR.retrain_signal(drift, psi_value, alert, SITE)


# Reference SQL (DuckDB) ------------------------------------------------------
# The monitors restated over the table request_log, for testing the jobs above.

EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, site, ts, latency_ms, error, label, confidence FROM request_log)
"""

RECENT_PART = """
, lat AS (
  SELECT site, list_sort(list(latency_ms)) AS s
  FROM (SELECT site, latency_ms, row_number() OVER (PARTITION BY site ORDER BY ts DESC, event_id DESC) AS rn FROM e)
  WHERE rn <= 200 GROUP BY site
), conf AS (
  SELECT site, count(*) AS n, sum(CAST(round(confidence * 1000000000) AS BIGINT)) AS units
  FROM (SELECT site, confidence, row_number() OVER (PARTITION BY site ORDER BY ts DESC, event_id DESC) AS rn
        FROM e WHERE confidence IS NOT NULL)
  WHERE rn <= 100 GROUP BY site
), lab AS (
  SELECT site, count(*) AS n, count(*) FILTER (WHERE label = 'positief') AS pos,
         count(*) FILTER (WHERE label = 'positief') / count(*) AS rate
  FROM (SELECT site, label, row_number() OVER (PARTITION BY site ORDER BY ts DESC, event_id DESC) AS rn
        FROM e WHERE label IS NOT NULL)
  WHERE rn <= 100 GROUP BY site
), sites AS (SELECT DISTINCT site FROM e)
, recent AS (
  SELECT sites.site,
         CAST(coalesce(len(lat.s), 0) AS BIGINT) AS lat_samples,
         CASE WHEN coalesce(len(lat.s), 0) = 0 THEN 0.0 ELSE round(lat.s[CAST(floor(len(lat.s) / 2) AS INTEGER) + 1], 2) END AS p50_ms,
         CASE WHEN coalesce(len(lat.s), 0) = 0 THEN 0.0 ELSE round(lat.s[CAST(floor(len(lat.s) * 0.95) AS INTEGER) + 1], 2) END AS p95_ms,
         CAST(coalesce(conf.n, 0) AS BIGINT) AS conf_samples,
         coalesce((2 * conf.units * 1000 + conf.n * 1000000000) // (2 * conf.n * 1000000000) / 1000.0, 0.0)
           AS avg_confidence,
         CASE WHEN coalesce(lab.n, 0) < 10 THEN 'insufficient data'
              WHEN abs(lab.rate - 0.5) > CAST(0.3 AS DOUBLE) THEN 'drift' ELSE 'normal' END AS drift_status,
         CASE WHEN coalesce(lab.n, 0) < 10 THEN 0.0
              ELSE (2 * lab.pos * 1000 + lab.n) // (2 * lab.n) / 1000.0 END AS positive_rate,
         CASE WHEN coalesce(lab.n, 0) < 10 THEN 0.0
              ELSE (2 * abs(2 * lab.pos - lab.n) * 1000 + 2 * lab.n) // (4 * lab.n) / 1000.0 END AS drift_score,
         CAST(coalesce(lab.n, 0) AS BIGINT) AS drift_samples
  FROM sites LEFT JOIN lat USING (site) LEFT JOIN conf USING (site) LEFT JOIN lab USING (site)
), counters AS (
  SELECT site, CAST(count(*) AS BIGINT) AS requests_total,
         CAST(count(*) FILTER (WHERE error) AS BIGINT) AS requests_errors,
         (2 * count(*) FILTER (WHERE error) * 10000 + greatest(count(*), 1)) // (2 * greatest(count(*), 1))
           / 10000.0 AS error_rate,
         timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
         (2 * (epoch_us(max(ts)) - epoch_us(min(ts))) * 10 + 1000000) // 2000000 / 10.0 AS uptime_s
  FROM e GROUP BY site
), snapshot AS (
  SELECT c.site, requests_total, requests_errors, error_rate, uptime_s, p50_ms, p95_ms, avg_confidence,
         drift_status, positive_rate, drift_score, drift_samples
  FROM counters c JOIN recent r USING (site)
)
"""

RECENT_SQL = EVENTS_SQL + RECENT_PART

REQUEST_COUNTERS_SQL = RECENT_SQL + "SELECT * FROM counters"
LATENCY_PERCENTILES_SQL = RECENT_SQL + "SELECT site, lat_samples AS samples, p50_ms, p95_ms FROM recent"
ROLLING_CONFIDENCE_SQL = RECENT_SQL + "SELECT site, conf_samples AS samples, avg_confidence FROM recent"
OUTPUT_DRIFT_SQL = RECENT_SQL + """
SELECT site, drift_status AS status, positive_rate, drift_score, drift_samples AS samples FROM recent"""
SERVICE_SNAPSHOT_SQL = RECENT_SQL + "SELECT * FROM snapshot"
EVALUATE_ALERTS_SQL = RECENT_SQL + """
, long AS (
  SELECT site, 'error_rate' AS metric, coalesce(error_rate, 0.0) AS value FROM snapshot
  UNION ALL SELECT site, 'p95_ms', coalesce(p95_ms, 0.0) FROM snapshot
  UNION ALL SELECT site, 'drift_score', coalesce(drift_score, 0.0) FROM snapshot
)
SELECT l.site, r.name AS rule, l.metric, l.value, r.threshold, r.severity
FROM long l JOIN alert_rules r ON r.metric = l.metric
WHERE (r.op = '>' AND l.value > r.threshold) OR (r.op = '<' AND l.value < r.threshold)"""
WINDOWED_RATES_SQL = EVENTS_SQL + """
SELECT site, CAST(m AS INTEGER) AS window_minutes,
       make_timestamp(CAST(floor(epoch_us(ts) / (m * 60000000)) AS BIGINT) * m * 60000000) AS window_start,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE error) AS BIGINT) AS errors,
       count(*) / (60.0 * m) AS rps, count(*) FILTER (WHERE error) / count(*) AS error_ratio
FROM e, (VALUES (1), (5)) w(m)
GROUP BY site, m, window_start"""
STREAM_WINDOWED_RATES_SQL = WINDOWED_RATES_SQL
METRIC_EXPOSITION_SQL = RECENT_SQL + "\n".join([
    "SELECT site, ordinal, metric, type, help, value FROM (",
    "\nUNION ALL\n".join(
        f"SELECT site, {i} AS ordinal, 'svc_{name}' AS metric, '{kind}' AS type, "
        f"'{help_text}' AS help, coalesce(CAST({col} AS DOUBLE), 0.0) AS value FROM snapshot"
        for i, (name, kind, col, help_text) in enumerate(MO.EXPOSITION_METRICS, start=1)),
    ")"])

PSI_PART = """
, ref AS (SELECT CAST(token_count AS DOUBLE) AS v FROM train_ready WHERE split = 'train')
, ptest AS (SELECT review_id, CAST(token_count AS DOUBLE) AS v FROM train_ready WHERE split = 'test')
, cohorts AS (
  SELECT 'test-set' AS cohort, v FROM ptest
  UNION ALL
  SELECT 'short-only', v FROM ptest WHERE v < (SELECT quantile_cont(v, 0.25) FROM ptest)
)
, edges AS (SELECT list_sort(list_distinct(quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e,
                   count(*) AS reference_size FROM ref)
, binned_ref AS (
  SELECT CASE WHEN v = e[len(e)] THEN len(e) - 2 ELSE len(list_filter(e, lambda x: x <= v)) - 1 END AS bin, count(*) AS n
  FROM ref, edges WHERE v >= e[1] AND v <= e[len(e)] GROUP BY bin
), binned_cur AS (
  SELECT cohort, CASE WHEN v = e[len(e)] THEN len(e) - 2 ELSE len(list_filter(e, lambda x: x <= v)) - 1 END AS bin,
         count(*) AS n
  FROM cohorts, edges WHERE v >= e[1] AND v <= e[len(e)] GROUP BY cohort, bin
), sizes AS (SELECT cohort, count(*) AS current_size FROM cohorts GROUP BY cohort)
, grid AS (SELECT cohort, current_size, reference_size, e, unnest(range(0, greatest(len(e) - 1, 1))) AS bin
           FROM sizes, edges)
, psi AS (
  SELECT g.cohort, g.reference_size, g.current_size,
         CASE WHEN len(any_value(g.e)) < 3 THEN 0.0 ELSE sum(
           (coalesce(c.n, 0) / greatest(g.current_size, 1) + 1e-6 - (coalesce(r.n, 0) / greatest(g.reference_size, 1) + 1e-6))
           * ln((coalesce(c.n, 0) / greatest(g.current_size, 1) + 1e-6) / (coalesce(r.n, 0) / greatest(g.reference_size, 1) + 1e-6))) END AS psi
  FROM grid g LEFT JOIN binned_ref r ON r.bin = g.bin LEFT JOIN binned_cur c ON c.cohort = g.cohort AND c.bin = g.bin
  GROUP BY g.cohort, g.reference_size, g.current_size
)
, vals AS (
  SELECT c.cohort, v FROM (SELECT DISTINCT cohort FROM cohorts) c, ref
  UNION SELECT cohort, v FROM cohorts
), cdf AS (
  SELECT x.cohort, x.v,
         (SELECT count(*) FROM ref WHERE ref.v <= x.v) / (SELECT count(*) FROM ref) AS fr,
         (SELECT count(*) FROM cohorts c WHERE c.cohort = x.cohort AND c.v <= x.v)
           / (SELECT count(*) FROM cohorts c WHERE c.cohort = x.cohort) AS fc
  FROM (SELECT DISTINCT cohort, v FROM vals) x
), ks AS (SELECT cohort, max(abs(fr - fc)) AS d FROM cdf GROUP BY cohort)
, ksp AS (
  SELECT ks.cohort, ks.d, s.current_size, e.reference_size,
         ks.d * sqrt(e.reference_size * s.current_size / (e.reference_size + s.current_size)) AS lam
  FROM ks JOIN sizes s USING (cohort), edges e
), ksv AS (
  SELECT cohort, d, CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
      SELECT coalesce(sum(CASE WHEN k % 2 = 1 THEN t ELSE -t END), 0.0)
      FROM (SELECT k, exp(-2.0 * k * k * lam * lam) AS t FROM range(1, 201) r(k)) WHERE t >= 1e-16), 0.0), 1.0) END AS p
  FROM ksp
)"""
PSI_BASE_SQL = LAYERS_SQL + PSI_PART
PSI_SQL = PSI_BASE_SQL + """
SELECT CAST(reference_size AS BIGINT) AS reference_size, CAST(current_size AS BIGINT) AS current_size, psi
FROM psi WHERE cohort = 'test-set'"""
KS_TWO_SAMPLE_SQL = PSI_BASE_SQL + """
SELECT CAST(e.reference_size AS BIGINT) AS reference_size, CAST(s.current_size AS BIGINT) AS current_size,
       ksv.d AS ks_stat, ksv.p AS ks_p
FROM ksv JOIN sizes s USING (cohort), edges e WHERE cohort = 'test-set'"""
DRIFT_REPORT_SQL = PSI_BASE_SQL + """
SELECT p.cohort, CAST(p.reference_size AS BIGINT) AS reference_size, CAST(p.current_size AS BIGINT) AS size,
       round(p.psi, 4) AS psi, round(k.d, 4) AS ks_stat, k.p AS ks_p,
       CASE WHEN p.psi < 0.1 THEN 'stable' WHEN p.psi < 0.25 THEN 'mild drift' ELSE 'significant drift' END AS verdict
FROM psi p JOIN ksv k USING (cohort)"""


def latency_slo_daily_job(spark: SparkSession, tables_dir: str, slo_ms: float = 500.0) -> DataFrame:
    """Daily share of each site's requests slower than the latency objective."""
    return MO.latency_slo_daily(request_log(spark, tables_dir), slo_ms, SITE)


LATENCY_SLO_DAILY_SQL = EVENTS_SQL + """
SELECT site, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE latency_ms > 500.0) AS BIGINT) AS slow_requests,
       (2 * count(*) FILTER (WHERE latency_ms > 500.0) * 10000 + count(*)) // (2 * count(*)) / 10000.0 AS slow_share
FROM e GROUP BY site, day"""

METRICS_TIMESERIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, site, ts, latency_ms, error, label, confidence,
                  CAST(timezone('UTC', ts) AS DATE) AS day FROM request_log)
, days AS (SELECT DISTINCT site, day FROM e)
, pref AS (SELECT d.site, d.day AS upto, x.* EXCLUDE (site, day) FROM days d JOIN e x ON x.site = d.site AND x.day <= d.day)
, counters AS (
  SELECT site, upto, count(*) AS n, count(*) FILTER (WHERE error) AS errs, min(ts) AS first_ts, max(ts) AS last_ts
  FROM pref GROUP BY site, upto
), lat AS (
  SELECT site, upto, list_sort(list(latency_ms)) AS s
  FROM (SELECT site, upto, latency_ms,
               row_number() OVER (PARTITION BY site, upto ORDER BY ts DESC, event_id DESC) AS rn FROM pref)
  WHERE rn <= 200 GROUP BY site, upto
), conf AS (
  SELECT site, upto, count(*) AS n, sum(CAST(round(confidence * 1000000000) AS BIGINT)) AS units
  FROM (SELECT site, upto, confidence,
               row_number() OVER (PARTITION BY site, upto ORDER BY ts DESC, event_id DESC) AS rn
        FROM pref WHERE confidence IS NOT NULL)
  WHERE rn <= 100 GROUP BY site, upto
), lab AS (
  SELECT site, upto, count(*) AS n, count(*) FILTER (WHERE label = 'positief') AS pos,
         count(*) FILTER (WHERE label = 'positief') / count(*) AS rate
  FROM (SELECT site, upto, label,
               row_number() OVER (PARTITION BY site, upto ORDER BY ts DESC, event_id DESC) AS rn
        FROM pref WHERE label IS NOT NULL)
  WHERE rn <= 100 GROUP BY site, upto
)
SELECT c.site, c.upto AS day, CAST(c.n AS BIGINT) AS requests_total, CAST(c.errs AS BIGINT) AS requests_errors,
       (2 * c.errs * 10000 + greatest(c.n, 1)) // (2 * greatest(c.n, 1)) / 10000.0 AS error_rate,
       (2 * (epoch_us(c.last_ts) - epoch_us(c.first_ts)) * 10 + 1000000) // 2000000 / 10.0 AS uptime_s,
       CASE WHEN coalesce(len(lat.s), 0) = 0 THEN 0.0 ELSE round(lat.s[CAST(floor(len(lat.s) / 2) AS INTEGER) + 1], 2) END AS p50_ms,
       CASE WHEN coalesce(len(lat.s), 0) = 0 THEN 0.0 ELSE round(lat.s[CAST(floor(len(lat.s) * 0.95) AS INTEGER) + 1], 2) END AS p95_ms,
       coalesce((2 * conf.units * 1000 + conf.n * 1000000000) // (2 * conf.n * 1000000000) / 1000.0, 0.0) AS avg_confidence,
       CASE WHEN coalesce(lab.n, 0) < 10 THEN 'insufficient data'
            WHEN abs(lab.rate - 0.5) > CAST(0.3 AS DOUBLE) THEN 'drift' ELSE 'normal' END AS drift_status,
       CASE WHEN coalesce(lab.n, 0) < 10 THEN 0.0 ELSE (2 * lab.pos * 1000 + lab.n) // (2 * lab.n) / 1000.0 END AS positive_rate,
       CASE WHEN coalesce(lab.n, 0) < 10 THEN 0.0
            ELSE (2 * abs(2 * lab.pos - lab.n) * 1000 + 2 * lab.n) // (4 * lab.n) / 1000.0 END AS drift_score,
       CAST(coalesce(lab.n, 0) AS BIGINT) AS drift_samples
FROM counters c LEFT JOIN lat USING (site, upto) LEFT JOIN conf USING (site, upto) LEFT JOIN lab USING (site, upto)"""

ALERT_HISTORY_SQL = "WITH days AS (" + METRICS_TIMESERIES_SQL + """), long AS (
  UNPIVOT (SELECT site, day, CAST(error_rate AS DOUBLE) AS error_rate, CAST(p95_ms AS DOUBLE) AS p95_ms,
                  CAST(drift_score AS DOUBLE) AS drift_score FROM days)
  ON error_rate, p95_ms, drift_score INTO NAME metric VALUE value
), judged AS (
  SELECT l.*, r.name AS rule, r.op, r.severity,
         CASE r.op WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold ELSE false END AS fires
  FROM long l JOIN alert_rules r USING (metric)
), marked AS (
  SELECT *, lead(day) OVER w AS next_day, row_number() OVER w - row_number() OVER f AS incident
  FROM judged WINDOW w AS (PARTITION BY site, rule ORDER BY day), f AS (PARTITION BY site, rule, fires ORDER BY day)
)
SELECT site, rule, severity, min(day) AS started, CASE WHEN count(next_day) = count(*) THEN max(next_day) END AS ended,
       count(*) AS days, CASE WHEN op = '>' THEN max(value) ELSE min(value) END AS worst
FROM marked WHERE fires GROUP BY site, rule, severity, op, incident"""
RETRAIN_SIGNAL_SQL = SLICE_RECALL_PART + PSI_PART + """
, e AS (SELECT DISTINCT event_id, site, ts, latency_ms, error, label, confidence FROM request_log)""" + RECENT_PART + """
, flags AS (
  SELECT r.site, r.drift_score, p.psi,
         CASE WHEN rule.op = '<' THEN rec.rs < rule.threshold WHEN rule.op = '>' THEN rec.rs > rule.threshold
              ELSE false END AS recall_alert
  FROM recent r, (SELECT psi FROM psi WHERE cohort = 'test-set') p, rec, rule
)
SELECT site, drift_score, psi, recall_alert, drift_score > 0.30 OR psi > 0.20 OR recall_alert AS retrain,
       list_filter([CASE WHEN drift_score > 0.30 THEN 'drift' END, CASE WHEN psi > 0.20 THEN 'psi' END,
                    CASE WHEN recall_alert THEN 'recall' END], lambda x: x IS NOT NULL) AS reasons
FROM flags"""
