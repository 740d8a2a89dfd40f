"""Join calls with the labels that staff gave them later, and watch the model by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textops.functions import text as T
from textops.operators.drift import drift_per_group
from textops.operators.scoring import predict_sentiment

URGENT = 0
RECALL_FLOOR = 0.80


def reviewed_calls(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label`` to every request: that of its latest review by (reviewed_at, review_id).

    It is null without a review, or when the latest reviewer could not tell.
    Repeated reviews change nothing, and reviews of unknown requests are left out.
    """
    latest = reviews.groupBy("request_id").agg(F.max_by("label", F.struct("reviewed_at", "review_id")).alias("label"))
    return requests.drop("label").join(latest, "request_id", "left")


def judged_calls(calls: DataFrame, weights: DataFrame, ngram_max: int = 2) -> DataFrame:
    """(request_id, site, received_at, label, token_count, missed_text) of reviewed calls.

    ``missed_text`` is the text of an urgent call that the model scores
    positive, else null.  Only urgent texts are scored.
    """
    urgent = F.coalesce(F.col("label") == URGENT, F.lit(False))
    scored = predict_sentiment(calls.withColumn("_urgent_text", F.when(urgent, F.col("text")).otherwise("")),
                               weights, "_urgent_text", "request_id", ngram_max)
    return scored.select("request_id", "site", "received_at", "label", T.token_count("text").alias("token_count"),
                         F.when(urgent & (F.col("sentiment") == "positief"), F.col("text")).alias("missed_text"))


def live_quality(judged: DataFrame, days: int = 7) -> DataFrame:
    """Per site: urgent calls that the model missed, and drift of the last ``days`` days' text lengths.

    The days count back from the latest request of all sites.  ``alert`` is set
    when the urgent recall is under ``RECALL_FLOOR``; a site without urgent
    calls has a null recall and no alert.
    """
    latest = judged.agg((F.max("received_at") - F.expr(f"INTERVAL {days} DAYS")).alias("_since"))
    samples = judged.crossJoin(F.broadcast(latest))  # one row
    drift = drift_per_group(samples, "site", "token_count", F.col("received_at") > F.col("_since"))
    counts = judged.groupBy("site").agg(
        F.count("*").alias("requests"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == URGENT).alias("urgent"), F.count("missed_text").alias("missed"))
    recall = F.try_divide((F.col("urgent") - F.col("missed")).cast("double"), F.col("urgent").cast("double"))
    return (counts.withColumn("urgent_recall", recall)
            .withColumn("alert", F.coalesce(F.col("urgent_recall") < RECALL_FLOOR, F.lit(False)))
            .join(drift, "site", "left"))
