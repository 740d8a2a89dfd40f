"""Streaming jobs: cleaning arriving text files, scoring arriving requests and
parsing arriving log lines.

All jobs run with an ``availableNow`` trigger by default (drain what has
arrived, then stop), and pick up where they stopped on the next run from
their checkpoint folder.  A continuously running deployment passes a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Tp

from textops.operators import scoring as SC
from textops.operators.cleaning import clean_rows
from textops.sources.log_events import parse_log_lines
from textops.sources.text_files import ingest_labeled_text
from textops.streaming.common import batch_path, file_stream, run_available, triggered

TEXT_FILE_SCHEMA = Tp.StructType([
    Tp.StructField("path", Tp.StringType()), Tp.StructField("content", Tp.BinaryType()),
    Tp.StructField("size_bytes", Tp.LongType()), Tp.StructField("modified_at", Tp.TimestampType())])
REQUEST_SCHEMA = Tp.StructType([
    Tp.StructField("request_id", Tp.LongType()), Tp.StructField("site", Tp.StringType()),
    Tp.StructField("received_at", Tp.TimestampType()), Tp.StructField("channel", Tp.StringType()),
    Tp.StructField("text", Tp.StringType())])
LOG_LINE_SCHEMA = Tp.StructType([
    Tp.StructField("file", Tp.StringType()), Tp.StructField("line_no", Tp.LongType()),
    Tp.StructField("line", Tp.StringType())])


# Cleaning arriving text files -----------------------------------------------

def stream_clean_files(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> int:
    """Clean each arriving batch of text files and append it to Parquet.

    Deliberately no deduplication: identical cleaned texts all appear.  The
    file sink's commit log makes every batch land exactly once.  Returns the
    total rows in the sink.
    """
    files = file_stream(spark, source_dir, TEXT_FILE_SCHEMA, max_files_per_trigger)
    raw, _ = ingest_labeled_text(files)
    cleaned = clean_rows(raw)
    writer = (cleaned.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_available(triggered(writer, available_now).start())
    return spark.read.parquet(out_dir).count()


# Scoring arriving requests --------------------------------------------------

def stream_analyze_requests(spark: SparkSession, source_dir: str, weights: DataFrame, dictionary: DataFrame,
                            out_dir: str, checkpoint: str, max_files_per_trigger: int = 1,
                            available_now: bool = True, ngram_max: int = 2) -> None:
    """Validate, score and tag arriving requests; each request id is written once.

    Repeats are removed by a streaming deduplication on request_id (state in
    the checkpoint).  Each batch writes its scored rows and rejects to
    folders named by the batch id, so a replayed batch overwrites itself.
    """
    weights = weights.persist()
    dictionary = dictionary.persist()
    requests = file_stream(spark, source_dir, REQUEST_SCHEMA, max_files_per_trigger)
    fresh = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch; without this each would run the deduplication state again.
        checked = SC.validate_requests(batch).persist()
        valid = checked.where("valid").drop("valid", "reason")
        scored = (SC.tag_keywords(SC.predict_sentiment(valid, weights, "text", "request_id", ngram_max), dictionary)
                  .select("request_id", "site", "received_at", "sentiment", "confidence", "keywords"))
        scored.write.mode("overwrite").parquet(batch_path(f"{out_dir}/scored", batch_id))
        (checked.where(~F.col("valid")).select("request_id", "reason")
         .write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejects", batch_id)))
        checked.unpersist()

    writer = fresh.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    run_available(triggered(writer, available_now).start())


# Parsing arriving log lines -------------------------------------------------

def stream_log_events(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True) -> None:
    """Parse arriving log lines as the batch job does; each (file, line_no) once.

    Events and quarantined lines are written per batch id (idempotent on
    replay); repeats across batches are removed by streaming deduplication.
    """
    lines = file_stream(spark, source_dir, LOG_LINE_SCHEMA, max_files_per_trigger)
    fresh = lines.dropDuplicates(["file", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events, quarantine = parse_log_lines(batch)
        events.write.mode("overwrite").parquet(batch_path(f"{out_dir}/events", batch_id))
        quarantine.write.mode("overwrite").parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    writer = fresh.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    run_available(triggered(writer, available_now).start())
