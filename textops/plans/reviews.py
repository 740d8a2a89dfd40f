"""Jobs that use staff reviews of calls: live model quality and weekly retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.operators import evaluation as EV
from textops.operators import models as M
from textops.operators import reviews as RV
from textops.operators import sampling
from textops.plans.dataset import SEED
from textops.plans.serving import valid_requests
from textops.plans.training import FULL, TrainingData, naive_bayes_model, score_split
from textops.session import job_dir, run_dir, table
from textops.sources import run_log
from textops.sources.weights import export_weights


def calls_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RV.reviewed_calls(valid_requests(spark, tables_dir), table(spark, tables_dir, "call_reviews"))


def live_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, missed urgent calls and drift of last week's texts; the missed calls are written for follow-up.

    Every text is read once; the report then works on short rows written by that pass.
    """
    _, weights = naive_bayes_model(spark, tables_dir)
    judged_dir = run_dir(spark, "judged-calls")
    RV.judged_calls(calls_with_labels(spark, tables_dir), weights).write.parquet(judged_dir)
    judged = spark.read.parquet(judged_dir)
    (judged.where("missed_text IS NOT NULL").select("request_id", "site", F.col("missed_text").alias("text"))
     .write.mode("overwrite").parquet(f"{job_dir(spark, tables_dir, 'live_quality_report')}/missed"))
    return RV.live_quality(judged)


def no_worse(scores: dict[str, tuple[float, float]], tol: float) -> bool:
    """Whether the candidate loses at most ``tol`` to the incumbent on every test set of (incumbent, candidate)."""
    return all(candidate >= incumbent - tol for incumbent, candidate in scores.values())


def retrain_on_reviewed_calls_job(spark: SparkSession, tables_dir: str, tol: float = 0.005) -> DataFrame:
    """Refit the production model with reviewed calls added, and promote it if it is no worse on calls and on texts.

    Appends a run record, writes the decision, and exports the candidate as the
    production model only when it is promoted.
    """
    out = job_dir(spark, tables_dir, "retrain_on_reviewed_calls")
    labelled = (calls_with_labels(spark, tables_dir).where("label IS NOT NULL")
                .select(F.col("request_id").cast("string").alias("review_id"), "text", F.col("label").cast("int").alias("label")))
    calls_dir = run_dir(spark, "labelled-calls")
    sampling.stratified_split(labelled, seed=SEED).write.parquet(calls_dir)
    calls = spark.read.parquet(calls_dir)

    data = TrainingData(spark, tables_dir)
    new_rows = calls.where("split = 'train'").select(
        F.concat(F.lit("call_"), "review_id").alias("row_id"), "text", "label", F.lit(1.0).alias("weight"))
    rows = data.rows.unionByName(new_rows).persist()
    incumbent = data.fit(FULL, "logistic")[1].persist()
    candidate = M.fit_and_weights(rows, FULL, "logistic", M.fit_vocabulary_for(rows, FULL))[1].persist()

    sizes, scores = {}, {}
    for name, test in (("calls", calls.where("split != 'train'")), ("texts", data.split_rows("test"))):
        found = [EV.classification_metrics(score_split(w, test, FULL.ngram_max), digits=None).first()
                 for w in (incumbent, candidate)]
        sizes[name] = found[0]["rows"]
        scores[name] = tuple(r["f1_weighted"] or 0.0 for r in found)
    promoted = no_worse(scores, tol)
    run_log.append_runs(run_log.run_record(
        spark, "reviewed-calls", "logistic",
        {"ngram_max": FULL.ngram_max, "max_features": FULL.max_features, "min_df": FULL.min_df, "C": FULL.C, "tol": tol},
        {f"{name}_{model}_f1": f1 for name, pair in scores.items()
         for model, f1 in zip(("incumbent", "candidate"), pair, strict=True)}), f"{out}/runs")
    decision = spark.createDataFrame(
        [(name, sizes[name], round(old, 4), round(new, 4), promoted) for name, (old, new) in scores.items()],
        "test_set string, rows long, incumbent_f1 double, candidate_f1 double, promoted boolean")
    decision.coalesce(1).write.mode("overwrite").json(f"{out}/decision")
    if promoted:
        export_weights(candidate, f"{out}/production", FULL.ngram_max)
    return decision
