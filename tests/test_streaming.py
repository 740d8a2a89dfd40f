import datetime as dt

import pytest
from pyspark.sql import functions as F

from textops.operators import cleaning
from textops.operators import monitoring as MO
from textops.operators import scoring as SC
from textops.sources.text_files import ingest_labeled_text
from textops.streaming import jobs, monitors
from textops.streaming.common import run_available

T0 = dt.datetime(2026, 10, 1, 8, 0, 0)


def _append_chunks(df, landing, chunks):
    for c in chunks:
        df.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)


def test_stream_clean_equals_batch_across_restart(spark, scratch):
    # Made-up files; two share a cleaned text and one holds a leftover tag.
    files = [(f"train/{'pos' if i % 2 else 'neg'}/{i}_3.txt", f"tekst <b>{i % 5}</b> nummer".encode(), i % 3)
             for i in range(30)]
    files += [("test/pos/x_1.txt", b"open <b", 2), ("test/neg/y_1.txt", b"", 0)]
    df = spark.createDataFrame(files, "path string, content binary, _chunk int") \
        .withColumn("size_bytes", F.length("content").cast("long")).withColumn("modified_at", F.current_timestamp())
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _append_chunks(df, landing, [0])
    jobs.stream_clean_files(spark, landing, out, ckpt)
    _append_chunks(df, landing, [1, 2])
    total = jobs.stream_clean_files(spark, landing, out, ckpt)
    batch = cleaning.clean_rows(ingest_labeled_text(df.drop("_chunk"))[0])
    got = sorted(map(tuple, spark.read.parquet(out).select(*cleaning.CLEAN_COLUMNS).collect()))
    assert got == sorted(map(tuple, batch.collect())) and total == len(got) == 31


def _log_rows():
    rows = []
    for i in range(300):
        site = "hot" if i % 3 else f"s{i % 4}"
        ts = T0 + dt.timedelta(minutes=i)
        if i % 50 == 7:
            ts = ts - dt.timedelta(minutes=90)  # a late row
        rows.append((i, site, ts, float((i * 13) % 97), i % 11 == 0,
                     None if i % 11 == 0 else ("positief" if i % 4 else "negatief"),
                     None if i % 11 == 0 or i % 13 == 0 else 0.5 + (i % 7) / 20, "m1"))
    return rows


LOG_SCHEMA = ("event_id long, site string, ts timestamp, latency_ms double, error boolean, label string, "
              "confidence double, model string")


def _log(spark):
    rows = _log_rows()
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    copies = df.where("event_id % 9 = 0")  # delivered twice, later in the stream
    chunked = df.withColumn("_chunk", (F.col("event_id") / 100).cast("int"))
    return chunked.unionByName(copies.withColumn("_chunk", F.lit(3))), df


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_monitors_equal_batch_for_any_order_batch_size_and_restart(spark, scratch, tables, files_per_batch):
    stream_df, batch_df = _log(spark)
    rules = spark.read.parquet(f"{tables}/sf0.001/alert_rules.parquet")
    landing, snaps, rates = f"{scratch}/in", f"{scratch}/snapshots", f"{scratch}/rates"
    for chunks in ([2, 0], [3, 1]):  # the oldest events come after newer ones, and after the restart
        _append_chunks(stream_df, landing, chunks)
        monitors.stream_monitor(spark, landing, rules, snaps, f"{scratch}/c1", files_per_batch)
        monitors.stream_windowed_rates(spark, landing, rates, f"{scratch}/c2", max_files_per_trigger=files_per_batch,
                                       input_ended=chunks == [3, 1])
    got = sorted(map(tuple, monitors.latest_snapshots(spark, snaps).collect()))
    assert got == sorted(map(tuple, MO.service_snapshot(batch_df).collect()))
    got = sorted(map(tuple, monitors.latest_rates(spark, rates).collect()))
    assert got == sorted(map(tuple, MO.windowed_rates(batch_df).collect()))
    alerts = spark.read.parquet(f"{snaps}/alerts")
    assert set(alerts.columns) >= {"site", "rule", "metric", "value", "threshold", "severity", "batch_id"}


def test_windows_are_written_when_they_close_and_again_only_when_corrected(spark, scratch):
    def event(i, minute):
        return (i, "s", T0 + dt.timedelta(minutes=minute), 1.0, False, None, None, "m1")

    landing, out = f"{scratch}/in", f"{scratch}/out"
    batches = [[event(1, 0)], [event(2, 181)], [event(3, 182)], [event(1, 0)], [event(4, 0), event(5, 183)]]
    for rows in batches:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    monitors.stream_windowed_rates(spark, landing, out, f"{scratch}/c", sizes_minutes=[1])  # one file a batch
    written = spark.read.parquet(f"{out}/closed").select("batch_id", "window_start", "requests").collect()
    # 181 minutes are exactly three hours after the window's end, which is not more than three.
    assert sorted(map(tuple, written)) == [(2, T0, 1), (4, T0, 2)]


def test_window_state_is_updated_once_a_batch(spark, scratch, monkeypatch):
    updated = []

    def run(query):
        run_available(query)
        updated.extend(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"])
        return query

    monkeypatch.setattr(monitors, "run_available", run)
    _log(spark)[1].coalesce(1).write.parquet(f"{scratch}/in")
    monitors.stream_windowed_rates(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/c", input_ended=True)
    assert updated == [monitors.latest_rates(spark, f"{scratch}/out").count()]


def test_stream_analyze_equals_batch(spark, scratch, tables):
    reqs = [(i, "s", T0, "web", t) for i, t in enumerate(["pijn op de borst", "alles rustig", "", None, "adem"] * 6)]
    df = spark.createDataFrame(reqs, "request_id long, site string, received_at timestamp, channel string, text string")
    df = df.unionByName(df.where("request_id < 5")).withColumn("_chunk", (F.col("request_id") % 3).cast("int"))
    weights = spark.createDataFrame([("pijn", 0, 1.0, -2.0, 0.1, [0, 1]), ("rustig", 1, 1.0, 2.0, 0.1, [0, 1])],
                                    "term string, idx int, idf double, coef double, bias double, classes array<int>")
    dictionary = spark.read.parquet(f"{tables}/sf0.001/keyword_dictionary.parquet")
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _append_chunks(df, landing, [0])
    jobs.stream_analyze_requests(spark, landing, weights, dictionary, out, ckpt)
    _append_chunks(df, landing, [1, 2])
    jobs.stream_analyze_requests(spark, landing, weights, dictionary, out, ckpt)
    got = spark.read.parquet(f"{out}/scored").drop("batch_id")
    want, _ = SC.analyze(df.drop("_chunk"), weights, dictionary)
    cols = ["request_id", "sentiment", "confidence", "keywords"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    assert got.count() == got.select("request_id").distinct().count() == 18
