"""Streaming monitors over the arriving request log: windowed rates and the
per-site snapshot.

The log arrives in any order, with copies, and every event counts however late
it comes.  Both monitors therefore merge: a batch is reduced to counts and
newest-n buffers by ordinary aggregations, spread over all tasks, and these
small results are merged with what earlier batches left.  No site is bound to
one task, and results equal those of the batch operators over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.operators import monitoring as MO
from textops.streaming.common import BatchTable, batch_path, file_stream, run_available, triggered

REQUEST_LOG_SCHEMA = ("event_id long, site string, ts timestamp, latency_ms double, error boolean, label string, "
                      "confidence double, model string")
WINDOW_KEY = ["site", "window_minutes", "window_start"]
WINDOW_SCHEMA = ("site string, window_minutes int, window_start timestamp, requests long, errors long, "
                 "last_ts timestamp")
COUNTS_SCHEMA = ("site string, requests_total long, requests_errors long, first_ts timestamp, last_ts timestamp, "
                 "changed long")
BUFFERS_SCHEMA = "site string, kind string, buf array<struct<ts:timestamp,event_id:bigint,num:double,str:string>>"


def _new_events(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None, *columns: str) -> DataFrame:
    """Arriving events (all columns unless some are named) without copies; the ids seen are kept for good, spread over all tasks."""
    events = file_stream(spark, source_dir, REQUEST_LOG_SCHEMA, max_files_per_trigger)
    return (events.select("event_id", *columns) if columns else events).dropDuplicates(["event_id"])


# Windowed rates ----------------------------------------------------------------

def stream_windowed_rates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          lateness: str = "3 hours", sizes_minutes=(1, 5), max_files_per_trigger: int | None = 1,
                          available_now: bool = True, input_ended: bool = False) -> None:
    """Requests and errors per site in tumbling event-time windows.

    A window closes, and is written, once an event more than ``lateness`` after
    its end has been seen.  An event for a closed window still counts: the
    window is written again, corrected.  ``input_ended`` says that nothing will
    follow what has arrived, which closes the windows that are still open.

    Counts of all windows live in the stream's state store.  Windows that are
    not closed yet are kept as a table that each batch replaces.
    """
    events = _new_events(spark, source_dir, max_files_per_trigger, "site", "ts", "error")
    counts = MO.count_windows(events, "site", sizes_minutes)
    waiting = BatchTable(spark, f"{out_dir}/open", WINDOW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch joined with itself is computed again despite persist(), and its state with it: it is read once here.
        # A window's count only grows, so its newest row is the one with most requests.
        windows = (waiting.before(batch_id).unionByName(batch).groupBy(*WINDOW_KEY)
                   .agg(F.max(F.struct("requests", "errors", "last_ts")).alias("last"))
                   .select(*WINDOW_KEY, "last.*").persist())
        # The newest event's own window is always open, so the newest time seen is among these.
        newest = windows.agg(F.unix_micros(F.max("last_ts"))).first()[0]
        end = F.col("window_start") + F.make_dt_interval(mins=F.col("window_minutes"))
        closed = F.lit(newest).cast("long") > F.unix_micros(end + F.expr(f"INTERVAL {lateness}"))
        (MO.window_rates(windows.where(closed)).write.mode("overwrite")
         .parquet(f"{batch_path(f'{out_dir}/closed', batch_id)}/ended=false"))
        waiting.write(windows.where(~closed), batch_id)
        windows.unpersist()

    writer = counts.writeStream.foreachBatch(handle).outputMode("update").option("checkpointLocation", checkpoint)
    run_available(triggered(writer, available_now).start())
    if input_ended:
        batch_id, windows = waiting.newest()
        (MO.window_rates(windows).write.mode("overwrite")
         .parquet(f"{batch_path(f'{out_dir}/closed', batch_id)}/ended=true"))


def latest_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last written row of each window."""
    rows = spark.read.parquet(f"{out_dir}/closed")
    values = ["requests", "errors", "rps", "error_ratio"]
    return (rows.groupBy(*WINDOW_KEY)
            .agg(F.max_by(F.struct(*values), F.struct("batch_id", "ended")).alias("last"))
            .select(*WINDOW_KEY, *[F.col(f"last.{c}") for c in values]))


# Snapshot per site ---------------------------------------------------------------

def _merged_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    return (old.unionByName(new).groupBy("site")
            .agg(F.sum("requests_total").alias("requests_total"), F.sum("requests_errors").alias("requests_errors"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.max("changed").alias("changed")))


def _merged_buffers(old: DataFrame, new: DataFrame) -> DataFrame:
    return (old.unionByName(new).groupBy("site", "kind")
            .agg(F.flatten(F.collect_list("buf")).alias("buf"))
            .withColumn("buf", MO.newest_of_kind("buf", "kind")))


def stream_monitor(spark: SparkSession, source_dir: str, rules: DataFrame, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = 1, available_now: bool = True) -> None:
    """Keep the monitor's state per site over the arriving request log.

    A site's state is its counters and its newest 200 latencies, 100
    confidences and 100 labels by (ts, event_id), so late events take their
    place in time.  After each batch the snapshots of the sites that changed,
    and the alerts that they fire, are written under the batch id.
    """
    counts = BatchTable(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
    buffers = BatchTable(spark, f"{out_dir}/buffers", BUFFERS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        new_counts = MO.count_requests(events, "site").withColumn("changed", F.lit(batch_id).cast("long"))
        counts.write(_merged_counts(counts.before(batch_id), new_counts), batch_id)
        buffers.write(_merged_buffers(buffers.before(batch_id), MO.recent_buffers(events, ["site"])), batch_id)
        events.unpersist()
        changed = counts.at(batch_id).where(F.col("changed") == batch_id)
        snapshots = MO.snapshot_of(changed, buffers.at(batch_id), "site").persist()
        snapshots.write.mode("overwrite").parquet(batch_path(f"{out_dir}/snapshots", batch_id))
        (MO.evaluate_alerts(snapshots, rules, "site")
         .write.mode("overwrite").parquet(batch_path(f"{out_dir}/alerts", batch_id)))
        snapshots.unpersist()

    events = _new_events(spark, source_dir, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    run_available(triggered(writer, available_now).start())


def latest_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last written snapshot of each site."""
    return (spark.read.parquet(f"{out_dir}/snapshots").groupBy("site")
            .agg(F.max_by(F.struct(*MO.SNAPSHOT_COLUMNS), "batch_id").alias("last"))
            .select("site", *[F.col(f"last.{c}") for c in MO.SNAPSHOT_COLUMNS]))
