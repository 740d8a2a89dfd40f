"""Service monitoring over a request log: counters, recent-window metrics,
drift of the output labels, dashboard rates, alerts and exposition.

The log has one row per request (``event_id, <key>, ts, latency_ms, error,
label, confidence``); a request may be delivered more than once as an exact
copy.  Metrics follow event time, ordering by ``(ts, event_id)``.

Recent-window metrics (last 200 latencies, last 100 confidences, last 100
labels per key) never sort a key's whole history: a ``dense_rank`` filtered
to the window size becomes a window-group limit that keeps each key's newest
rows before the shuffle, so a hot key costs the same as any other.  Copies
tie in ``dense_rank`` and are removed inside the bounded buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textops.functions.times import utc_day

POSITIVE_LABEL = "positief"
N_LATENCY, N_CONFIDENCE, N_LABEL = 200, 100, 100
DRIFT_THRESHOLD, DRIFT_MIN_SAMPLES = 0.30, 10

# (kind, filter on the event, value column, window size)
BUFFERS = (("lat", None, "latency_ms", N_LATENCY),
           ("conf", "confidence", "confidence", N_CONFIDENCE),
           ("label", "label", "label", N_LABEL))

SNAPSHOT_COLUMNS = ["requests_total", "requests_errors", "error_rate", "uptime_s", "p50_ms", "p95_ms",
                    "avg_confidence", "drift_status", "positive_rate", "drift_score", "drift_samples"]

# The eight exposed metrics: (name, type, snapshot column, help text).
EXPOSITION_METRICS = (
    ("uptime_seconds", "gauge", "uptime_s", "Seconds between the first and the last request."),
    ("requests_total", "counter", "requests_total", "Scoring requests handled."),
    ("requests_errors_total", "counter", "requests_errors", "Scoring requests that failed."),
    ("latency_p50_ms", "gauge", "p50_ms", "Median latency of the last 200 requests in ms."),
    ("latency_p95_ms", "gauge", "p95_ms", "95th percentile latency of the last 200 requests in ms."),
    ("avg_confidence", "gauge", "avg_confidence", "Mean confidence of the last 100 predictions."),
    ("drift_score", "gauge", "drift_score", "Distance of the recent positive rate from 0.5."),
    ("drift_samples", "gauge", "drift_samples", "Labelled predictions in the drift window."),
)


def ratio_rounded(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` places, in exact integer arithmetic
    (num >= 0, den > 0), so every engine and every summation order agrees."""
    scale = 10 ** digits
    n, d = num.cast("long"), den.cast("long")
    return ((F.lit(2) * n * F.lit(scale) + d).cast("long") / (F.lit(2) * d)).cast("long") / F.lit(float(scale))


def error_rate_column(errors: Column, total: Column) -> Column:
    """errors / max(total, 1) to 4 places."""
    return ratio_rounded(errors, F.greatest(total, F.lit(1)), 4)


def uptime_column(first_ts: Column, last_ts: Column) -> Column:
    """Seconds from first to last event, to 1 place (exact on microseconds)."""
    return ratio_rounded(F.unix_micros(last_ts) - F.unix_micros(first_ts), F.lit(1_000_000), 1)


def dedup_events(log: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per event id, keeping ``cols`` (with event_id).

    Copies of an event are identical, so a hash ``distinct`` over the needed
    columns removes them with map-side partial aggregation and reads only
    those columns.
    """
    keep = ["event_id", *[c for c in (cols or []) if c != "event_id"]]
    return log.select(*keep).distinct() if cols is not None else log.dropDuplicates(["event_id"])


def count_requests(events: DataFrame, key: str = "site") -> DataFrame:
    """Requests, errors and first and last time per key; counts of separate events add up."""
    return events.groupBy(key).agg(
        F.count(F.lit(1)).alias("requests_total"),
        F.count_if(F.col("error")).alias("requests_errors"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _with_ratios(counts: DataFrame, key: str) -> DataFrame:
    return counts.select(
        key, F.col("requests_total").cast("bigint"), F.col("requests_errors").cast("bigint"),
        error_rate_column(F.col("requests_errors"), F.col("requests_total")).alias("error_rate"),
        "first_ts", "last_ts",
        uptime_column(F.col("first_ts"), F.col("last_ts")).alias("uptime_s"))


def request_counters(log: DataFrame, key: str = "site") -> DataFrame:
    """Lifetime requests, errors, error rate (4 places) and event-time uptime."""
    return _with_ratios(count_requests(dedup_events(log, [key, "ts", "error"]), key), key)


def recent_buffers(log: DataFrame, group_cols: Sequence[str], kinds: Sequence[str] = ("lat", "conf", "label")) -> DataFrame:
    """Per group and kind ('lat', 'conf', 'label'): the newest n events by
    (ts, event_id) as ``buf array<struct<ts, event_id, num, str>>``, copies removed.

    The log is read once: each event yields an entry for every buffer it belongs to.
    """
    entries = []
    for kind, cond, value, _ in BUFFERS:
        if kind in kinds:
            num = F.col(value).cast("double") if value != "label" else F.lit(None).cast("double")
            txt = F.col(value) if value == "label" else F.lit(None).cast("string")
            entries.append(F.struct(F.lit(kind).alias("kind"), num.alias("num"), txt.alias("str"),
                                    (F.lit(True) if cond is None else F.col(cond).isNotNull()).alias("_in")))
    stacked = log.select(*group_cols, "ts", "event_id", F.inline(F.array(*entries))).where("_in").drop("_in")
    newest = Window.partitionBy(*group_cols, "kind").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    limited = (stacked.withColumn("_r", F.dense_rank().over(newest))
               .where(F.col("_r") <= max(n for *_, n in BUFFERS)))
    n_for = F.when(F.col("kind") == "lat", N_LATENCY).otherwise(N_CONFIDENCE)
    return (limited.where(F.col("_r") <= n_for)
            .groupBy(*group_cols, "kind")
            .agg(F.array_distinct(F.collect_list(F.struct("ts", "event_id", "num", "str"))).alias("buf")))


def newest_of_kind(buf: str, kind: str) -> Column:
    """A buffer cut to the number of events that its kind keeps."""
    return F.when(F.col(kind) == "lat", _newest(F.col(buf), N_LATENCY)).otherwise(_newest(F.col(buf), N_CONFIDENCE))


def _newest(buf: Column, n: int) -> Column:
    """The n newest entries of a buffer (entries are (ts, event_id, ...) structs)."""
    ordered = F.reverse(F.array_sort(buf))
    return F.slice(ordered, 1, n)


def buffer_metrics(buffers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Latency percentiles, mean confidence and output drift from the buffers."""
    wide = (buffers.groupBy(*group_cols)
            .agg(*[F.first(F.when(F.col("kind") == k, F.col("buf")), ignorenulls=True).alias(f"_{k}")
                   for k, *_ in BUFFERS]))
    empty = F.array().cast("array<struct<ts:timestamp,event_id:bigint,num:double,str:string>>")
    lat = F.array_sort(F.transform(_newest(F.coalesce("_lat", empty), N_LATENCY), lambda x: x["num"]))
    conf = F.transform(_newest(F.coalesce("_conf", empty), N_CONFIDENCE), lambda x: x["num"])
    labels = F.transform(_newest(F.coalesce("_label", empty), N_LABEL), lambda x: x["str"])
    return wide.select(*group_cols, lat.alias("_s"), conf.alias("_c"), labels.alias("_l")).select(
        *group_cols, *latency_columns("_s"), *confidence_columns("_c"), *drift_columns("_l"))


def latency_columns(sorted_lat: str) -> list[Column]:
    """samples, p50_ms = s[m // 2], p95_ms = s[floor(0.95 m)] (zero-based), 0 when empty."""
    m = F.size(sorted_lat)
    p50 = F.get(F.col(sorted_lat), F.floor(m / 2).cast("int"))
    p95 = F.get(F.col(sorted_lat), F.floor(m * F.lit(0.95)).cast("int"))
    return [m.cast("bigint").alias("lat_samples"),
            F.when(m > 0, F.round(p50, 2)).otherwise(F.lit(0.0)).alias("p50_ms"),
            F.when(m > 0, F.round(p95, 2)).otherwise(F.lit(0.0)).alias("p95_ms")]


# Confidences are summed in units of 1e-9 so that the mean, and its rounding
# to 3 places, do not depend on the order of summation.
CONFIDENCE_UNITS = 1_000_000_000


def confidence_columns(conf: str) -> list[Column]:
    """conf_samples and the mean confidence to 3 places, 0.0 when empty."""
    n = F.size(conf)
    units = F.aggregate(F.col(conf), F.lit(0).cast("long"),
                        lambda acc, x: acc + F.round(x * F.lit(float(CONFIDENCE_UNITS))).cast("long"))
    mean = ratio_rounded(units, n.cast("long") * F.lit(CONFIDENCE_UNITS), 3)
    return [n.cast("bigint").alias("conf_samples"),
            F.when(n > 0, mean).otherwise(F.lit(0.0)).alias("avg_confidence")]


def drift_columns(labels: str, threshold: float = DRIFT_THRESHOLD,
                  min_samples: int = DRIFT_MIN_SAMPLES) -> list[Column]:
    """Status, positive rate and drift score of the recent labels.

    Only the exact positive label counts as positive.  Status compares the
    unrounded score; the reported rate and score are rounded to 3 places.
    """
    n = F.size(labels)
    pos = F.size(F.filter(F.col(labels), lambda x: x == F.lit(POSITIVE_LABEL)))
    rate = pos.cast("double") / n.cast("double")
    score = F.abs(rate - F.lit(0.5))
    enough = n >= min_samples
    # Reported values are the exact ratios pos / n and |2 pos - n| / 2n, rounded half up.
    rate_3 = ratio_rounded(pos, n, 3)
    score_3 = ratio_rounded(F.abs(F.lit(2) * pos - n), F.lit(2) * n, 3)
    return [F.when(~enough, F.lit("insufficient data"))
            .when(score > F.lit(threshold), F.lit("drift")).otherwise(F.lit("normal")).alias("drift_status"),
            F.when(enough, rate_3).otherwise(F.lit(0.0)).alias("positive_rate"),
            F.when(enough, score_3).otherwise(F.lit(0.0)).alias("drift_score"),
            n.cast("bigint").alias("drift_samples")]


def recent_metrics(log: DataFrame, key: str = "site") -> DataFrame:
    """Per key: latency percentiles, mean confidence and output drift."""
    return buffer_metrics(recent_buffers(log, [key]), [key])


def latency_percentiles(log: DataFrame, key: str = "site") -> DataFrame:
    m = buffer_metrics(recent_buffers(log, [key], ["lat"]), [key])
    return m.select(key, F.col("lat_samples").alias("samples"), "p50_ms", "p95_ms")


def rolling_confidence(log: DataFrame, key: str = "site") -> DataFrame:
    m = recent_metrics(log, key)
    return m.select(key, F.col("conf_samples").alias("samples"), "avg_confidence")


def output_drift(log: DataFrame, key: str = "site") -> DataFrame:
    m = recent_metrics(log, key)
    return m.select(key, F.col("drift_status").alias("status"), "positive_rate", "drift_score",
                    F.col("drift_samples").alias("samples"))


def service_snapshot(log: DataFrame, key: str = "site") -> DataFrame:
    """Counters, latency percentiles, mean confidence and drift per key."""
    counts = count_requests(dedup_events(log, [key, "ts", "error"]), key)
    return snapshot_of(counts, recent_buffers(log, [key]), key)


def snapshot_of(counts: DataFrame, buffers: DataFrame, key: str = "site") -> DataFrame:
    """The snapshot of each key in ``counts``, from its counts and its newest events."""
    return (_with_ratios(counts, key).join(buffer_metrics(buffers, [key]), key, "left")
            .select(key, *SNAPSHOT_COLUMNS))


def metrics_timeseries(log: DataFrame, key: str = "site") -> DataFrame:
    """The snapshot of each key as it stood at the end of each UTC day with events.

    Lifetime counters are running sums over per-day aggregates.  The recent
    windows ending at a day come from per-day buffers (each day's newest n):
    a range frame over the running event count selects exactly the days that
    can contribute to the last n events, so each row merges at most about 2n
    buffered entries whatever the key's history length.
    """
    log = log.withColumn("day", utc_day("ts"))
    events = dedup_events(log, [key, "day", "ts", "error", "confidence", "label"])
    per_day = events.groupBy(key, "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("error")).alias("_e"),
        F.count("confidence").alias("_nc"), F.count("label").alias("_nl"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_day = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_day
           .withColumn("requests_total", F.sum("_n").over(by_day))
           .withColumn("requests_errors", F.sum("_e").over(by_day))
           .withColumn("_cum_lat", F.col("requests_total"))
           .withColumn("_cum_conf", F.sum("_nc").over(by_day))
           .withColumn("_cum_label", F.sum("_nl").over(by_day))
           .withColumn("_first_ts", F.min("_first").over(by_day))
           .withColumn("_last_ts", F.max("_last").over(by_day)))
    buffers = recent_buffers(log, [key, "day"])
    wide = (buffers.groupBy(key, "day")
            .agg(*[F.first(F.when(F.col("kind") == k, F.col("buf")), ignorenulls=True).alias(f"_b_{k}")
                   for k, *_ in BUFFERS]))
    joined = cum.join(wide, [key, "day"], "left")
    empty = F.array().cast("array<struct<ts:timestamp,event_id:bigint,num:double,str:string>>")
    for kind, _, _, n in BUFFERS:
        frame = Window.partitionBy(key).orderBy(f"_cum_{kind}").rangeBetween(-(n - 1), 0)
        merged = F.flatten(F.collect_list(F.coalesce(f"_b_{kind}", empty)).over(frame))
        joined = joined.withColumn(f"_m_{kind}", _newest(merged, n))
    lat = F.array_sort(F.transform("_m_lat", lambda x: x["num"]))
    conf = F.transform("_m_conf", lambda x: x["num"])
    labels = F.transform("_m_label", lambda x: x["str"])
    staged = joined.select(
        key, "day", F.col("requests_total").cast("bigint"), F.col("requests_errors").cast("bigint"),
        error_rate_column(F.col("requests_errors"), F.col("requests_total")).alias("error_rate"),
        uptime_column(F.col("_first_ts"), F.col("_last_ts")).alias("uptime_s"),
        lat.alias("_s"), conf.alias("_c"), labels.alias("_l"))
    return staged.select(key, "day", "requests_total", "requests_errors", "error_rate", "uptime_s",
                         *latency_columns("_s")[1:], *confidence_columns("_c")[1:], *drift_columns("_l"))


def count_windows(events: DataFrame, key: str = "site", sizes_minutes: Sequence[int] = (1, 5)) -> DataFrame:
    """Requests, errors and newest time per key and epoch-aligned tumbling
    window, for each window size, in one aggregation."""
    sizes = F.array(*[F.lit(m) for m in sizes_minutes])
    exploded = events.select(key, "ts", "error", F.explode(sizes).alias("window_minutes"))
    step = F.col("window_minutes").cast("bigint") * F.lit(60_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / step).cast("bigint") * step)
    return (exploded.withColumn("window_start", start)
            .groupBy(key, "window_minutes", "window_start")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error")).alias("errors"),
                 F.max("ts").alias("last_ts")))


def window_rates(counts: DataFrame, key: str = "site") -> DataFrame:
    """Requests per second and error ratio of counted windows."""
    return counts.select(key, F.col("window_minutes").cast("int"), "window_start",
                         F.col("requests").cast("bigint"), F.col("errors").cast("bigint"),
                         (F.col("requests") / (F.lit(60.0) * F.col("window_minutes"))).alias("rps"),
                         (F.col("errors") / F.col("requests")).alias("error_ratio"))


def windowed_rates(log: DataFrame, key: str = "site", sizes_minutes: Sequence[int] = (1, 5)) -> DataFrame:
    """Requests, errors, requests per second and error ratio per key, window size and window."""
    return window_rates(count_windows(dedup_events(log, [key, "ts", "error"]), key, sizes_minutes), key)


def approx_latency_quantiles(log: DataFrame, key: str = "site", accuracy: int = 10_000) -> DataFrame:
    """Exact request counts and approximate p50/p95/p99 of all latencies
    (rank error at most N / accuracy), with partial aggregation per task."""
    events = dedup_events(log, [key, "latency_ms"])
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = events.groupBy(key).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select(key, F.col("requests").cast("bigint"), F.col("_q")[0].alias("p50_ms"),
                      F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def snapshot_metrics_long(snapshots: DataFrame, metrics: Sequence[str], *keys: str) -> DataFrame:
    """Unpivot snapshot columns to ``(*keys, metric, value)``; nulls become 0."""
    cols = [F.struct(F.lit(m).alias("metric"),
                     F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in metrics]
    return snapshots.select(*keys, F.inline(F.array(*cols)))


def rule_fires() -> Column:
    """``value op threshold``, strict; an unknown operator never fires."""
    return (F.when(F.col("op") == ">", F.col("value") > F.col("threshold"))
            .when(F.col("op") == "<", F.col("value") < F.col("threshold"))
            .otherwise(F.lit(False)))


def evaluate_alerts(snapshots: DataFrame, rules: DataFrame, key: str = "site",
                    metrics: Sequence[str] = ("error_rate", "p95_ms", "drift_score")) -> DataFrame:
    """One row per key and fired rule (``value op threshold``, strict).

    Rules on metrics the snapshot does not carry are left to their own jobs.
    """
    present = [m for m in metrics if m in snapshots.columns]
    long = snapshot_metrics_long(snapshots, present, key)
    r = rules.select(F.col("name").alias("rule"), "metric", "op", "threshold", "severity")
    return (long.join(r, "metric").where(rule_fires())
            .select(key, "rule", "metric", "value", "threshold", "severity"))


def alert_history(daily: DataFrame, rules: DataFrame, key: str = "site",
                  metrics: Sequence[str] = ("error_rate", "p95_ms", "drift_score")) -> DataFrame:
    """Incidents: unbroken series of a key's daily snapshots on which a rule fires.

    ``ended`` is the day of the first snapshot after the incident, null while
    the rule still fires.  ``worst`` is the value farthest beyond the threshold.
    The windows run over one row per key, rule and day.
    """
    r = rules.select(F.col("name").alias("rule"), "metric", "op", "threshold", "severity")
    judged = (snapshot_metrics_long(daily, [m for m in metrics if m in daily.columns], key, "day")
              .join(r, "metric").withColumn("_fires", F.coalesce(rule_fires(), F.lit(False))))
    by_day = Window.partitionBy(key, "rule").orderBy("day")
    # The number of quiet days so far is the same throughout an incident and differs between incidents.
    marked = (judged.withColumn("_next", F.lead("day").over(by_day))
              .withColumn("_incident", F.count_if(~F.col("_fires")).over(by_day)))
    worst = F.when(F.col("op") == ">", F.max("value")).otherwise(F.min("value"))
    return (marked.where("_fires").groupBy(key, "rule", "severity", "op", "_incident")
            .agg(F.min("day").alias("started"), F.max_by("_next", "day").alias("ended"),
                 F.count(F.lit(1)).alias("days"), worst.alias("worst"))
            .select(key, "rule", "severity", "started", "ended", "days", "worst"))


def metric_exposition(snapshots: DataFrame, prefix: str = "svc", key: str = "site") -> DataFrame:
    """Eight metrics per key with type, help text and value (0 when null)."""
    entries = [F.struct(F.lit(i).alias("ordinal"), F.lit(f"{prefix}_{name}").alias("metric"),
                        F.lit(kind).alias("type"), F.lit(help_text).alias("help"),
                        F.coalesce(F.col(col).cast("double"), F.lit(0.0)).alias("value"))
               for i, (name, kind, col, help_text) in enumerate(EXPOSITION_METRICS, start=1)]
    return snapshots.select(key, F.inline(F.array(*entries)))


def exposition_text(exposed: DataFrame, key: str = "site") -> DataFrame:
    """One text document per key: HELP, TYPE and sample lines in metric order."""
    lines = F.concat_ws("\n",
                        F.concat(F.lit("# HELP "), F.col("metric"), F.lit(" "), F.col("help")),
                        F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" "), F.col("type")),
                        F.concat(F.col("metric"), F.lit('{' + key + '="'), F.col(key), F.lit('"} '),
                                 F.col("value").cast("string")))
    per_metric = exposed.select(key, "ordinal", lines.alias("_block"))
    return (per_metric.groupBy(key)
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "_block"))),
                                          lambda s: s["_block"]), "\n").alias("text")))


def latency_slo_daily(log: DataFrame, slo_ms: float = 500.0, key: str = "site") -> DataFrame:
    """Per key and UTC day: requests, requests slower than the objective and
    their share (4 places), from deduplicated events."""
    events = dedup_events(log, [key, "ts", "latency_ms"]).withColumn("day", utc_day("ts"))
    agg = events.groupBy(key, "day").agg(F.count(F.lit(1)).alias("requests"),
                                          F.count_if(F.col("latency_ms") > F.lit(slo_ms)).alias("slow"))
    return agg.select(key, "day", F.col("requests").cast("bigint"), F.col("slow").cast("bigint").alias("slow_requests"),
                      ratio_rounded(F.col("slow"), F.col("requests"), 4).alias("slow_share"))
