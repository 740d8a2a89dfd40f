"""Training, evaluation and model-selection jobs over the train-ready layer.

The training set is the train split plus each seed sentence of kind
'domain' standing for 100 copies (a ``weight`` column instead of physical
copies).  Vocabulary, features and models are fitted on it; every model is
a weights table, scored with the same broadcast-join scorer that serves
requests, so evaluation measures exactly what would be deployed.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.operators import evaluation as EV
from textops.operators import features as FT
from textops.operators import models as M
from textops.operators import sampling
from textops.operators.scoring import margins, predict_sentiment, sigmoid
from textops.plans.dataset import LAYERS_SQL, SEED, train_ready_frame
from textops.session import job_dir, table
from textops.sources import run_log
from textops.sources.weights import export_json, export_size_bytes, export_weights, load_json, load_weights

OVERSAMPLE_TIMES = 100
FULL = M.TrainConfig(ngram_max=2, min_df=2, max_features=5000, C=1.0, max_iter=500)
COMPACT = M.TrainConfig(ngram_max=1, min_df=3, max_features=800, C=0.5, max_iter=300)
GRID = [(1, 1000, 0.5), (1, 5000, 1.0), (2, 5000, 1.0), (2, 10000, 0.5), (2, 10000, 2.0)]
VAL_FLOOR, TEST_FLOOR = 0.70, 0.80


class TrainingData:
    """Train-ready layer and the weighted training rows of one input folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = SEED):
        self.spark = spark
        self.tables_dir = tables_dir
        self.ready = train_ready_frame(spark, tables_dir, seed).persist()
        self.seeds = table(spark, tables_dir, "domain_sentences")
        self.train = self.ready.where(F.col("split") == "train")
        self.rows = sampling.training_rows(
            self.train, self.seeds.where(F.col("kind") == "domain"), OVERSAMPLE_TIMES).persist()
        self._vocabs: dict[tuple, FT.Vocabulary] = {}

    def split_rows(self, split: str) -> DataFrame:
        return (self.ready.where(F.col("split") == split)
                .select(F.col("review_id"), F.col("text_clean").alias("text"), "label"))

    def vocabulary(self, config: M.TrainConfig, counts: DataFrame | None = None) -> FT.Vocabulary:
        """Vocabulary of the training rows for a configuration, fitted once per job."""
        key = (config.ngram_max, config.min_df, config.max_features)
        if key not in self._vocabs:
            self._vocabs[key] = M.fit_vocabulary_for(self.rows, config, counts)
        return self._vocabs[key]

    def fit(self, config: M.TrainConfig, trainer: str = "logistic", counted: FT.CountedTexts | None = None):
        return M.fit_and_weights(self.rows, config, trainer, self.vocabulary(config), counted)


def score_split(weights: DataFrame, rows: DataFrame, ngram_max: int = 2,
                id_col: str = "review_id") -> DataFrame:
    """label, prediction (margin > 0) and score (probability to 6 places)."""
    m = margins(rows, weights, "text", id_col, ngram_max)
    return m.select(id_col, "label", (F.col("margin") > 0).cast("int").alias("prediction"),
                    F.round(sigmoid("margin"), 6).alias("score"))


def _metrics_row(scored: DataFrame) -> dict:
    r = EV.classification_metrics(scored, digits=None).first()
    return {"rows": r["rows"], "accuracy": r["accuracy"], "f1": r["f1_weighted"]}


# Features -------------------------------------------------------------------

def ngram_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready = train_ready_frame(spark, tables_dir)
    return FT.ngram_terms(ready, "text_clean", "review_id", 2)


def fit_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_ready_frame(spark, tables_dir).where(F.col("split") == "train")
    return FT.fit_vocabulary(train, "text_clean", 2, 2, 5000)


def tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready = train_ready_frame(spark, tables_dir).persist()
    vocab = FT.fit_vocabulary(ready.where(F.col("split") == "train"), "text_clean", 2, 2, 5000)
    return FT.tfidf(ready, vocab, "text_clean", "review_id", 2)


def oversample_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready = train_ready_frame(spark, tables_dir)
    seeds = table(spark, tables_dir, "domain_sentences").where(F.col("kind") == "domain")
    return sampling.oversample_union(ready.where(F.col("split") == "train"), seeds, OVERSAMPLE_TIMES)


# Models ---------------------------------------------------------------------

def naive_bayes_model(spark: SparkSession, tables_dir: str) -> tuple[TrainingData, DataFrame]:
    data = TrainingData(spark, tables_dir)
    _, weights = data.fit(FULL, "naive_bayes")
    return data, weights.persist()


def train_naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_bayes_model(spark, tables_dir)[1]


def train_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = TrainingData(spark, tables_dir)
    return data.fit(FULL, "logistic")[1]


def export_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the naive Bayes model and load it back."""
    _, weights = naive_bayes_model(spark, tables_dir)
    uri = f"{job_dir(spark, tables_dir, 'export_weights')}/naive_bayes"
    export_weights(weights, uri, ngram_max=2)
    return load_weights(spark, uri)


def validate_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.validate_weights(export_weights_job(spark, tables_dir))


def top_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_terms(naive_bayes_model(spark, tables_dir)[1], 12)


def train_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the logistic model, score val and test, gate on accuracy floors,
    export the weights when the gate passes and log the run."""
    data = TrainingData(spark, tables_dir)
    _, weights = data.fit(FULL, "logistic")
    weights = weights.persist()
    val = _metrics_row(score_split(weights, data.split_rows("val"), FULL.ngram_max))
    test = _metrics_row(score_split(weights, data.split_rows("test"), FULL.ngram_max))
    n_train = int(data.rows.agg(F.sum("weight")).first()[0])
    n_features = weights.count()
    passed = val["accuracy"] >= VAL_FLOOR and test["accuracy"] >= TEST_FLOOR
    out_dir = job_dir(spark, tables_dir, "train_sentiment_model")
    if passed:
        export_weights(weights, f"{out_dir}/model", FULL.ngram_max)
    run = run_log.run_record(
        spark, "sentiment", "logistic",
        {"C": FULL.C, "ngram_range": f"(1, {FULL.ngram_max})", "max_features": FULL.max_features},
        {"val_accuracy": val["accuracy"], "val_f1": val["f1"], "test_accuracy": test["accuracy"],
         "test_f1": test["f1"], "passed": float(passed)})
    run_log.append_runs(run, f"{out_dir}/runs")
    row = (n_train, n_features, round(val["accuracy"], 4), round(val["f1"], 4),
           round(test["accuracy"], 4), round(test["f1"], 4), passed)
    return spark.createDataFrame([row], "n_train bigint, n_features int, val_accuracy double, val_f1 double, "
                                        "test_accuracy double, test_f1 double, passed boolean")


def train_compact_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact unigram model against the full model: sizes and accuracy loss."""
    data = TrainingData(spark, tables_dir)
    data.vocabulary(FULL)
    data.vocabulary(COMPACT)
    full, compact = in_parallel(lambda cfg: data.fit(cfg, "logistic")[1].persist(), [FULL, COMPACT])
    test = data.split_rows("test").persist()
    acc_full = _metrics_row(score_split(full, test, FULL.ngram_max))["accuracy"]
    acc_compact = _metrics_row(score_split(compact, test, COMPACT.ngram_max))["accuracy"]
    out_dir = job_dir(spark, tables_dir, "train_compact_model")
    export_weights(full, f"{out_dir}/full", FULL.ngram_max)
    export_weights(compact, f"{out_dir}/compact", COMPACT.ngram_max)
    ratio = export_size_bytes(spark, f"{out_dir}/full") / max(1, export_size_bytes(spark, f"{out_dir}/compact"))
    rel = (acc_full - acc_compact) / acc_full if acc_full else None
    run_log.append_runs(run_log.run_record(
        spark, "sentiment", "compact",
        {"C": COMPACT.C, "ngram_range": "(1, 1)", "max_features": COMPACT.max_features, "min_df": COMPACT.min_df},
        {"test_accuracy": acc_compact, "rel_loss": rel, "size_ratio": ratio}), f"{out_dir}/runs")
    row = (full.count(), compact.count(), round(acc_full, 4), round(acc_compact, 4),
           round(rel, 4) if rel is not None else None, float(ratio))
    return spark.createDataFrame([row], "n_features_full int, n_features_compact int, acc_full double, "
                                        "acc_compact double, rel_loss double, size_ratio double")


def export_model_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact model as one JSON file for devices that score offline, read back."""
    weights = TrainingData(spark, tables_dir).fit(COMPACT, "logistic")[1]
    uri = f"{job_dir(spark, tables_dir, 'export_model_json')}/model"
    export_json(weights, uri)
    return load_json(spark, uri)


def calibrated_svm_scores(data: TrainingData) -> DataFrame:
    vocab = data.vocabulary(FULL)
    model = M.train_calibrated_svm(data.rows, vocab, folds=3, C=1.0, max_iter=3000)
    return model.predict(data.split_rows("test")).select("review_id", "label", "prediction", "probability")


def train_calibrated_svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibrated_svm_scores(TrainingData(spark, tables_dir))


def average_site_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logistic model per training shard on a shared vocabulary; averaged."""
    data = TrainingData(spark, tables_dir)
    train = data.train.select(F.col("review_id").alias("row_id"), F.col("text_clean").alias("text"),
                              "label", F.lit(1.0).alias("weight"))
    vocab_df = FT.fit_vocabulary(train, "text", 2, 2, 5000)
    vocab = FT.Vocabulary.collect(vocab_df, 2)
    sharded = sampling.shard_rows(train, 3, SEED, id_col="row_id").persist()
    fitted = in_parallel(lambda k: M.train_logistic(sharded.where(F.col("shard") == k), vocab, 1.0, 500).persist(),
                         list(range(3)))
    avg = M.average_models(spark, fitted).persist()
    acc = _metrics_row(score_split(avg, data.split_rows("test"), 2))["accuracy"]
    return avg.select("term", "idx", "coef", "bias", F.round(F.lit(acc), 4).alias("test_accuracy"))


# Scored test set (naive Bayes) and its metrics ------------------------------

def scored_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split rows with label, naive Bayes prediction and rounded score."""
    data, weights = naive_bayes_model(spark, tables_dir)
    return score_split(weights, data.split_rows("test"), 2).persist()


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_metrics(scored_test_set(spark, tables_dir))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.confusion_matrix(scored_test_set(spark, tables_dir))


def per_class_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.per_class_report(scored_test_set(spark, tables_dir))


def roc_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.roc_curve(scored_test_set(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.roc_auc(scored_test_set(spark, tables_dir))


def calibration_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.calibration_curve(scored_test_set(spark, tables_dir), 10)


def majority_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, weights = naive_bayes_model(spark, tables_dir)
    scored = score_split(weights, data.split_rows("test"), 2)
    return EV.majority_baseline(data.train, scored)


def sanity_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every domain and sanity sentence; flag mismatches (warnings only)."""
    _, weights = naive_bayes_model(spark, tables_dir)
    seeds = table(spark, tables_dir, "domain_sentences")
    scored = predict_sentiment(seeds, weights, "text", "ordinal", 2)
    pred = F.when(F.col("sentiment") == "positief", 1).otherwise(0)
    return scored.select(F.col("ordinal").cast("int"), "kind", F.col("label").cast("int"),
                         pred.alias("prediction"), "confidence",
                         (pred != F.col("label")).alias("mismatch"))


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic, calibrated SVM and naive Bayes on one test set; winner by F1."""
    data = TrainingData(spark, tables_dir)
    test = data.split_rows("test").persist()
    data.vocabulary(FULL)
    lr, nb, svm = in_parallel(lambda task: task(), [lambda: data.fit(FULL, "logistic")[1],
                                                   lambda: data.fit(FULL, "naive_bayes")[1],
                                                   lambda: calibrated_svm_scores(data).persist()])
    parts = [score_split(lr, test, 2).withColumn("model", F.lit("logistic")),
             svm.select("review_id", "label", "prediction", F.round("probability", 6).alias("score"))
             .withColumn("model", F.lit("calibrated_svm")),
             score_split(nb, test, 2).withColumn("model", F.lit("naive_bayes"))]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2]).persist()
    order = ["logistic", "calibrated_svm", "naive_bayes"]
    result = EV.compare_models(scored, order).persist()
    runs = None
    for r in result.collect():
        rec = run_log.run_record(spark, "model_comparison", r["model"], {},
                                 {"accuracy": r["accuracy"], "f1": r["f1"], "auc": r["auc"]})
        runs = rec if runs is None else runs.unionByName(rec)
    run_log.append_runs(runs, f"{job_dir(spark, tables_dir, 'compare_models')}/runs")
    return result


# Cross-validation and model selection ----------------------------------------

def _cross_validate(spark: SparkSession, tables_dir: str, trainer: str, config: M.TrainConfig) -> DataFrame:
    data = TrainingData(spark, tables_dir)
    folds = sampling.assign_folds(data.train, 5, SEED, "label", "review_id").persist()
    seeds = data.seeds.where(F.col("kind") == "domain")

    def one_fold(f: int) -> tuple[int, int, float]:
        fit_rows = sampling.training_rows(folds.where(F.col("fold") != f), seeds, OVERSAMPLE_TIMES).persist()
        _, weights = M.fit_and_weights(fit_rows, config, trainer)
        held = folds.where(F.col("fold") == f).select("review_id", F.col("text_clean").alias("text"), "label")
        m = _metrics_row(score_split(weights, held, config.ngram_max))
        fit_rows.unpersist()
        return f, int(m["rows"]), float(m["f1"])

    results = in_parallel(one_fold, list(range(5)))
    per_fold = spark.createDataFrame(results, "fold int, n_eval bigint, f1 double")
    return EV.f1_stats(per_fold)


def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stratified folds of the naive Bayes trainer."""
    return _cross_validate(spark, tables_dir, "naive_bayes", FULL)


def cross_validate_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stratified folds of the logistic trainer."""
    return _cross_validate(spark, tables_dir, "logistic", FULL)


# Independent fits (grid points, folds) are submitted from a few driver
# threads at once, so that their Spark jobs share the cluster instead of
# running one after another.
PARALLEL_FITS = 4


def in_parallel(fn, items: Sequence, workers: int = PARALLEL_FITS) -> list:
    """``[fn(x) for x in items]`` with the calls running concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def sweep(data: TrainingData, grid: Sequence[M.TrainConfig], runs_uri: str | None = None) -> list[dict]:
    """Fit each configuration and measure it on the val split.

    Each result holds the configuration, its val accuracy and F1, and the
    fitted weights (persisted), so the best point needs no refit.  The
    training texts are split into terms twice for the whole grid: once to fit
    all vocabularies and once to count the terms that any of them holds.
    """
    val = data.split_rows("val").persist()
    counts = FT.count_terms(data.rows, "text", max(cfg.ngram_max for cfg in grid)).persist()
    vocabs = [data.vocabulary(cfg, counts) for cfg in grid]
    counts.unpersist()
    counted = M.count_training_rows(data.rows, vocabs)

    def fit_one(cfg: M.TrainConfig) -> dict:
        _, weights = data.fit(cfg, "logistic", counted)
        weights = weights.persist()
        m = _metrics_row(score_split(weights, val, cfg.ngram_max))
        return {"config": cfg, "accuracy": m["accuracy"], "f1": m["f1"], "weights": weights}

    out = in_parallel(fit_one, list(grid))
    counted.rows.unpersist()
    if runs_uri:
        runs = None
        for r in out:
            cfg = r["config"]
            rec = run_log.run_record(
                data.spark, "grid_sweep", f"ngram{cfg.ngram_max}_mf{cfg.max_features}_C{cfg.C}",
                {"ngram_max": cfg.ngram_max, "max_features": cfg.max_features, "C": cfg.C, "min_df": cfg.min_df},
                {"val_accuracy": r["accuracy"], "val_f1": r["f1"]})
            runs = rec if runs is None else runs.unionByName(rec)
        run_log.append_runs(runs, runs_uri)
    return out


def _ranked(results: list[dict]) -> list[int]:
    """Rank by F1 (rounded to 4 places) descending, ties in listed order."""
    order = sorted(range(len(results)), key=lambda i: (-round(results[i]["f1"], 4), i))
    ranks = [0] * len(results)
    for r, i in enumerate(order, start=1):
        ranks[i] = r
    return ranks


def grid_configs() -> list[M.TrainConfig]:
    return [M.TrainConfig(ngram_max=n, min_df=2, max_features=mf, C=c) for n, mf, c in GRID]


def grid_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five listed logistic configurations ranked by validation F1."""
    data = TrainingData(spark, tables_dir)
    results = sweep(data, grid_configs(), f"{job_dir(spark, tables_dir, 'grid_sweep')}/runs")
    ranks = _ranked(results)
    rows = [(r["config"].ngram_max, r["config"].max_features, float(r["config"].C),
             round(r["accuracy"], 4), round(r["f1"], 4), ranks[i]) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "ngram_max int, max_features int, C double, accuracy double, "
                                       "f1 double, rank int")


def search_params_job(spark: SparkSession, tables_dir: str, trials: int = 8, seed: int = SEED) -> DataFrame:
    """Seeded random search: C log-uniform in [0.1, 5], max_features in
    {2000, 5000, 10000}, min_df 1..5, unigrams or bigrams; the best on val F1
    is refitted and scored on test."""
    rng = random.Random(seed)
    import math
    configs = []
    for _ in range(trials):
        c = math.exp(rng.uniform(math.log(0.1), math.log(5.0)))
        configs.append(M.TrainConfig(ngram_max=rng.choice([1, 2]), min_df=rng.randint(1, 5),
                                     max_features=rng.choice([2000, 5000, 10000]), C=round(c, 6)))
    data = TrainingData(spark, tables_dir)
    results = sweep(data, configs, f"{job_dir(spark, tables_dir, 'search_params')}/runs")
    ranks = _ranked(results)
    best = results[ranks.index(1)]["config"]
    weights = results[ranks.index(1)]["weights"]
    test = _metrics_row(score_split(weights, data.split_rows("test"), best.ngram_max))
    rows = [(i + 1, r["config"].ngram_max, r["config"].min_df, r["config"].max_features, float(r["config"].C),
             round(r["accuracy"], 4), round(r["f1"], 4), ranks[i], ranks[i] == 1,
             round(test["accuracy"], 4) if ranks[i] == 1 else None,
             round(test["f1"], 4) if ranks[i] == 1 else None)
            for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "trial int, ngram_max int, min_df int, max_features int, C double, "
                                       "val_accuracy double, val_f1 double, rank int, best boolean, "
                                       "test_accuracy double, test_f1 double")


def promotion_gate_job(spark: SparkSession, tables_dir: str, tol: float = 0.005) -> DataFrame:
    """Promote the grid's best configuration over the incumbent logistic model
    when its test F1 is at least the incumbent's minus ``tol``."""
    data = TrainingData(spark, tables_dir)
    grid = grid_configs()
    results = sweep(data, grid)
    ranks = _ranked(results)
    best = results[ranks.index(1)]["config"]
    test = data.split_rows("test").persist()
    # Refitting a configuration gives the same minimiser: reuse the sweep's fits.
    fitted = {(r["config"].ngram_max, r["config"].min_df, r["config"].max_features, r["config"].C): r["weights"]
              for r in results}
    key = (FULL.ngram_max, FULL.min_df, FULL.max_features, FULL.C)
    incumbent = fitted[key] if key in fitted else data.fit(FULL, "logistic")[1]
    candidate = results[ranks.index(1)]["weights"]
    inc = _metrics_row(score_split(incumbent, test, FULL.ngram_max))
    cand = _metrics_row(score_split(candidate, test, best.ngram_max))
    promoted = cand["f1"] >= inc["f1"] - tol
    selected = "candidate" if promoted else "incumbent"
    chosen, chosen_cfg = (candidate, best) if promoted else (incumbent, FULL)
    acc = _metrics_row(score_split(chosen, test, chosen_cfg.ngram_max))["accuracy"]
    out_dir = job_dir(spark, tables_dir, "promotion_gate")
    export_weights(chosen, f"{out_dir}/production", chosen_cfg.ngram_max)
    row = (round(cand["f1"], 4), round(inc["f1"], 4), float(tol), promoted, selected, round(acc, 4))
    decision = spark.createDataFrame([row], "candidate_f1 double, incumbent_f1 double, tol double, "
                                            "promoted boolean, selected string, accuracy double")
    decision.coalesce(1).write.mode("overwrite").json(f"{out_dir}/decision")
    return decision


def latest_runs_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Log a naive Bayes and a logistic run, then list count and newest k runs per experiment."""
    data = TrainingData(spark, tables_dir)
    val = data.split_rows("val").persist()
    uri = f"{job_dir(spark, tables_dir, 'latest_runs')}/runs"
    for trainer in ("naive_bayes", "logistic"):
        _, weights = data.fit(FULL, trainer)
        m = _metrics_row(score_split(weights, val, FULL.ngram_max))
        run_log.append_runs(run_log.run_record(
            spark, "sentiment", trainer,
            {"ngram_max": FULL.ngram_max, "max_features": FULL.max_features, "min_df": FULL.min_df},
            {"val_accuracy": m["accuracy"], "val_f1": m["f1"]}), uri)
    return run_log.latest_runs(run_log.read_runs(spark, uri), k)


def sentiment_run_metrics(spark: SparkSession, tables_dir: str) -> dict:
    """Validation and test accuracy of the logistic sentiment model."""
    data = TrainingData(spark, tables_dir)
    _, weights = data.fit(FULL, "logistic")
    weights = weights.persist()
    val = _metrics_row(score_split(weights, data.split_rows("val"), FULL.ngram_max))
    test = _metrics_row(score_split(weights, data.split_rows("test"), FULL.ngram_max))
    return {"val_accuracy": val["accuracy"], "test_accuracy": test["accuracy"]}


def quality_gates(spark: SparkSession, metrics: dict, wer: DataFrame) -> DataFrame:
    """Release gates: val accuracy >= 0.70, test accuracy >= 0.80, fine-tuned
    WER no worse than base, and fine-tuned WER < 0.50.  A null value fails."""
    w = {r["model"]: r["mean_wer"] for r in wer.select("model", "mean_wer").collect()}
    before, after = w.get("base"), w.get("finetuned")
    val = round(metrics["val_accuracy"], 4) if metrics.get("val_accuracy") is not None else None
    test = round(metrics["test_accuracy"], 4) if metrics.get("test_accuracy") is not None else None
    gates = [("val_accuracy", val, VAL_FLOOR, val is not None and val >= VAL_FLOOR),
             ("test_accuracy", test, TEST_FLOOR, test is not None and test >= TEST_FLOOR),
             ("wer_not_worse", after, before, after is not None and before is not None and after <= before),
             ("wer_limit", after, 0.50, after is not None and after < 0.50)]
    all_passed = all(g[3] for g in gates)
    rows = [(name, None if v is None else float(v), None if lim is None else float(lim), ok, all_passed)
            for name, v, lim, ok in gates]
    return spark.createDataFrame(rows, "gate string, value double, limit double, passed boolean, "
                                       "all_passed boolean")


def quality_gates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from textops.operators.speech import asr_summary
    wer = asr_summary(table(spark, tables_dir, "asr_results"))
    return quality_gates(spark, sentiment_run_metrics(spark, tables_dir), wer)


# Reference SQL (DuckDB) ------------------------------------------------------
# The naive Bayes model, its scored test split and their metrics, restated
# over text_files and domain_sentences for testing the jobs above.


def terms_sql(source: str, id_col: str, text_col: str, name: str) -> str:
    """CTE ``name(id, term, c)``: vocabulary-candidate term counts per row of ``source``."""
    return f"""
, {name}_tok AS (
  SELECT {id_col} AS id, regexp_extract_all(lower({text_col}), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t FROM {source}
), {name} AS (
  SELECT id, term, count(*) AS c
  FROM (SELECT id, unnest(list_concat(t, CASE WHEN len(t) > 1
          THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE [] END)) AS term
        FROM {name}_tok)
  GROUP BY id, term
)"""


def nb_ctes(train_rows: str) -> str:
    """CTEs (from ``trows``) of the naive Bayes model fitted on ``train_rows``,
    a SELECT of (text, label) rows of the train split; seed sentences are added
    with weight 100."""
    return f"""trows AS (
  SELECT row_id, text, label, 1.0 AS w FROM ({train_rows})
  UNION ALL
  SELECT 'domain_' || CAST(ordinal AS VARCHAR), text, label, 100.0 FROM domain_sentences WHERE kind = 'domain'
)""" + terms_sql("trows", "row_id", "text", "ttf") + """
, ntrain AS (SELECT sum(w) AS n FROM trows)
, tstats AS (
  SELECT term, sum(r.w) AS df, sum(ttf.c * r.w) AS total
  FROM ttf JOIN trows r ON r.row_id = ttf.id GROUP BY term HAVING sum(r.w) >= 2
), vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, df, total,
         ln((1 + ntrain.n) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM tstats ORDER BY total DESC, term LIMIT 5000), ntrain
), tx AS (
  SELECT ttf.id, ttf.term, ttf.c * v.idf AS raw FROM ttf JOIN vocab v USING (term)
), txn AS (
  SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS x FROM tx
), cls AS (
  SELECT term, sum(CASE WHEN r.label = 1 THEN r.w * x ELSE 0 END) AS s1,
         sum(CASE WHEN r.label = 0 THEN r.w * x ELSE 0 END) AS s0
  FROM txn JOIN trows r ON r.row_id = txn.id GROUP BY term
), full_cls AS (
  SELECT v.term, v.idx, v.idf, coalesce(c.s1, 0) AS s1, coalesce(c.s0, 0) AS s0 FROM vocab v LEFT JOIN cls c USING (term)
), tot AS (SELECT sum(s1) AS t1, sum(s0) AS t0, count(*) AS nv FROM full_cls)
, pri AS (
  SELECT sum(CASE WHEN label = 1 THEN w END) AS n1, sum(CASE WHEN label = 0 THEN w END) AS n0 FROM trows
), nb AS (
  SELECT term, idx, idf, ln((s1 + 1) / (tot.t1 + tot.nv)) - ln((s0 + 1) / (tot.t0 + tot.nv)) AS coef,
         ln(pri.n1 / pri.n0) AS bias, [0, 1] AS classes
  FROM full_cls, tot, pri
)"""


NB_MODEL_SQL = LAYERS_SQL + ", " + nb_ctes(
    "SELECT review_id AS row_id, text_clean AS text, label FROM train_ready WHERE split = 'train'")


def margin_sql(source: str, id_col: str, text_col: str, name: str) -> str:
    """CTE ``name(id, m)``: naive Bayes margin of every row of ``source`` (bias when no term)."""
    return terms_sql(source, id_col, text_col, f"{name}_tf") + f"""
, {name}_dot AS (
  SELECT t.id, sum(t.c * nb.idf * nb.coef) AS dot, sum((t.c * nb.idf) * (t.c * nb.idf)) AS sq
  FROM {name}_tf t JOIN nb USING (term) GROUP BY t.id
), {name} AS (
  SELECT s.{id_col} AS id, (SELECT max(bias) FROM nb) + coalesce(d.dot / sqrt(d.sq), 0.0) AS m
  FROM {source} s LEFT JOIN {name}_dot d ON d.id = s.{id_col}
)"""


METRIC_CTES = """
, counts AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0, count(*) FILTER (WHERE prediction = 0) AS pred0,
         count(*) FILTER (WHERE label = 0) AS act0,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1, count(*) FILTER (WHERE prediction = 1) AS pred1,
         count(*) FILTER (WHERE label = 1) AS act1
  FROM scored
), pr AS (
  SELECT *, CASE WHEN pred0 = 0 THEN 0.0 ELSE tp0 / pred0 END AS p0, CASE WHEN act0 = 0 THEN 0.0 ELSE tp0 / act0 END AS r0,
         CASE WHEN pred1 = 0 THEN 0.0 ELSE tp1 / pred1 END AS p1, CASE WHEN act1 = 0 THEN 0.0 ELSE tp1 / act1 END AS r1
  FROM counts
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
         CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM pr
)"""

SCORED_TEST_SQL = NB_MODEL_SQL + """
, test AS (SELECT review_id, text_clean AS text, label FROM train_ready WHERE split = 'test')""" + \
    margin_sql("test", "review_id", "text", "tm") + """
, scored AS (
  SELECT t.review_id, t.label, CAST(tm.m > 0 AS INTEGER) AS prediction, round(1 / (1 + exp(-tm.m)), 6) AS score
  FROM test t JOIN tm ON tm.id = t.review_id
)""" + METRIC_CTES

TRAIN_NAIVE_BAYES_SQL = NB_MODEL_SQL + " SELECT term, idx, idf, coef, bias, classes FROM nb"
EXPORT_WEIGHTS_SQL = TRAIN_NAIVE_BAYES_SQL
TOP_TERMS_SQL = NB_MODEL_SQL + """
SELECT 'negative' AS side, CAST(row_number() OVER (ORDER BY coef ASC, term ASC) AS INTEGER) AS rank, term, coef
FROM (SELECT * FROM nb ORDER BY coef ASC, term ASC LIMIT 12)
UNION ALL
SELECT 'positive', CAST(row_number() OVER (ORDER BY coef DESC, term ASC) AS INTEGER), term, coef
FROM (SELECT * FROM nb ORDER BY coef DESC, term ASC LIMIT 12)"""
CLASSIFICATION_METRICS_SQL = SCORED_TEST_SQL + """
SELECT CAST(rows AS BIGINT) AS rows, round((tp0 + tp1) / rows, 4) AS accuracy,
       round((f0 * act0 + f1 * act1) / rows, 4) AS f1_weighted FROM f"""
CONFUSION_MATRIX_SQL = SCORED_TEST_SQL + """
SELECT a.label, p.prediction, CAST(count(s.review_id) AS BIGINT) AS rows
FROM (VALUES (0), (1)) a(label) CROSS JOIN (VALUES (0), (1)) p(prediction)
LEFT JOIN scored s ON s.label = a.label AND s.prediction = p.prediction
GROUP BY a.label, p.prediction"""
PER_CLASS_REPORT_SQL = SCORED_TEST_SQL + """
SELECT '0' AS class, round(p0, 4) AS precision, round(r0, 4) AS recall, round(f0, 4) AS f1, CAST(act0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', round(p1, 4), round(r1, 4), round(f1, 4), CAST(act1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', round((p0 + p1) / 2, 4), round((r0 + r1) / 2, 4), round((f0 + f1) / 2, 4),
                 CAST(rows AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', round((p0 * act0 + p1 * act1) / rows, 4), round((r0 * act0 + r1 * act1) / rows, 4),
                 round((f0 * act0 + f1 * act1) / rows, 4), CAST(rows AS BIGINT) FROM f"""
ROC_SQL = SCORED_TEST_SQL + """
, per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
          FROM scored GROUP BY score)
, run AS (SELECT score, CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS point,
                 sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                 sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
                 sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per)
, curve AS (
  SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN (SELECT act0 FROM counts) > 0 THEN 0.0 END AS fpr,
         CASE WHEN (SELECT act1 FROM counts) > 0 THEN 0.0 END AS tpr
  UNION ALL
  SELECT point, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM run
)"""
ROC_CURVE_SQL = ROC_SQL + " SELECT point, threshold, fpr, tpr FROM curve"
ROC_AUC_SQL = ROC_SQL + """
SELECT CASE WHEN count(*) FILTER (WHERE fpr IS NULL OR tpr IS NULL) > 0 THEN NULL
            ELSE round(sum(d), 4) END AS auc
FROM (SELECT fpr, tpr, (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2 AS d
      FROM curve)"""
CALIBRATION_CURVE_SQL = SCORED_TEST_SQL + """
, edges AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM scored)
SELECT CAST(len(list_filter(e, lambda x: x < score)) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS rows,
       avg(score) AS mean_predicted, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM scored, edges GROUP BY bin"""
MAJORITY_BASELINE_SQL = SCORED_TEST_SQL + """
, maj AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1 ELSE 0 END AS m
          FROM train_ready WHERE split = 'train')
SELECT CAST(maj.m AS INTEGER) AS majority_label, round(avg(CASE WHEN label = maj.m THEN 1.0 ELSE 0.0 END), 4) AS baseline_accuracy,
       round(avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END), 4) AS model_accuracy,
       round(avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) - avg(CASE WHEN label = maj.m THEN 1.0 ELSE 0.0 END), 4) AS lift
FROM scored, maj GROUP BY maj.m"""
SANITY_SUITE_SQL = NB_MODEL_SQL + margin_sql("domain_sentences", "ordinal", "text", "sm") + """
SELECT CAST(d.ordinal AS INTEGER) AS ordinal, d.kind, CAST(d.label AS INTEGER) AS label,
       CAST(1 / (1 + exp(-sm.m)) > 0.5 AS INTEGER) AS prediction,
       round(greatest(1 / (1 + exp(-sm.m)), 1 - 1 / (1 + exp(-sm.m))), 3) AS confidence,
       CAST(1 / (1 + exp(-sm.m)) > 0.5 AS INTEGER) <> d.label AS mismatch
FROM domain_sentences d JOIN sm ON sm.id = d.ordinal"""

NGRAM_TERMS_SQL = LAYERS_SQL + """
, tok AS (SELECT review_id, regexp_extract_all(lower(text_clean), '[\\p{L}\\p{N}_]{2,}') AS t FROM train_ready)
SELECT review_id, list_concat(t, CASE WHEN len(t) > 1
         THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) ELSE [] END) AS terms
FROM tok"""

VOCAB_TRAIN_SQL = LAYERS_SQL + """
, train AS (SELECT review_id, text_clean FROM train_ready WHERE split = 'train')""" + \
    terms_sql("train", "review_id", "text_clean", "vtf") + """
, vstats AS (SELECT term, count(*) AS df, sum(c) AS total FROM vtf GROUP BY term HAVING count(*) >= 2)
, vocab_train AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, CAST(df AS BIGINT) AS df,
         CAST(total AS BIGINT) AS total, ln((1 + (SELECT count(*) FROM train)) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM vstats ORDER BY total DESC, term LIMIT 5000)
)"""
FIT_VOCABULARY_SQL = VOCAB_TRAIN_SQL + " SELECT * FROM vocab_train"
TFIDF_SQL = VOCAB_TRAIN_SQL + terms_sql("train_ready", "review_id", "text_clean", "atf") + """
, araw AS (SELECT atf.id, atf.term, atf.c * v.idf AS raw FROM atf JOIN vocab_train v USING (term))
SELECT id AS review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM araw"""

SLICE_RECALL_PART = SCORED_TEST_SQL + """
, q AS (SELECT quantile_cont(token_count, 0.25) AS q FROM train_ready WHERE split = 'test')
, short AS (SELECT s.* FROM scored s JOIN train_ready t USING (review_id), q WHERE t.token_count <= q.q)
, rule AS (SELECT op, threshold, severity FROM alert_rules WHERE metric = 'class0_recall_short' LIMIT 1)
, rec AS (
  SELECT (SELECT CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN 0.0 ELSE
                   count(*) FILTER (WHERE label = 0 AND prediction = 0) / count(*) FILTER (WHERE label = 0) END FROM scored) AS ro,
         (SELECT CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN 0.0 ELSE
                   count(*) FILTER (WHERE label = 0 AND prediction = 0) / count(*) FILTER (WHERE label = 0) END FROM short) AS rs,
         (SELECT count(*) FROM short) AS n
)"""
SLICE_RECALL_ALERT_SQL = SLICE_RECALL_PART + """
SELECT round(ro, 4) AS recall_overall, round(rs, 4) AS recall_short, CAST(n AS BIGINT) AS short_rows,
       CASE WHEN op = '<' THEN rs < threshold WHEN op = '>' THEN rs > threshold ELSE false END AS fired,
       CASE WHEN (op = '<' AND rs < threshold) OR (op = '>' AND rs > threshold) THEN severity END AS severity
FROM rec, rule"""

VALIDATE_WEIGHTS_SQL = NB_MODEL_SQL + """
SELECT 'parts_present' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'lengths_agree', CAST(CASE WHEN count(term) = count(idf) AND count(idf) = count(coef) THEN 0 ELSE 1 END AS BIGINT),
                 count(term) = count(idf) AND count(idf) = count(coef) FROM nb
UNION ALL SELECT 'idx_dense', CAST(v AS BIGINT), v = 0 FROM (
  SELECT (SELECT count(term) FROM nb)
         - count(*) FILTER (WHERE n = 1 AND idx >= 0 AND idx < (SELECT count(term) FROM nb))
         + coalesce(sum(n) FILTER (WHERE idx < 0 OR idx >= (SELECT count(term) FROM nb)), 0) AS v
  FROM (SELECT idx, count(*) AS n FROM nb GROUP BY idx))
UNION ALL SELECT 'bias_single', CAST(greatest(count(DISTINCT bias) - 1, 0) AS BIGINT), count(DISTINCT bias) <= 1 FROM nb"""


def _fold_sql(k: int) -> str:
    return f"""
SELECT {k} AS fold, CAST(rows AS BIGINT) AS n_eval, (f0 * act0 + f1 * act1) / rows AS f1 FROM (
WITH {nb_ctes(f"SELECT review_id AS row_id, text_clean AS text, label FROM folds WHERE fold <> {k}")}
, test AS (SELECT review_id, text_clean AS text, label FROM folds WHERE fold = {k})""" + \
        margin_sql("test", "review_id", "text", "tm") + """
, scored AS (
  SELECT t.review_id, t.label, CAST(tm.m > 0 AS INTEGER) AS prediction FROM test t JOIN tm ON tm.id = t.review_id
)""" + METRIC_CTES + """
SELECT * FROM f)"""


CROSS_VALIDATE_SQL = LAYERS_SQL + """
, folds AS (
  SELECT review_id, text_clean, label,
         CAST((row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT,
                                  review_id) - 1) % 5 AS INTEGER) AS fold
  FROM train_ready WHERE split = 'train'
), per_fold AS (""" + "\nUNION ALL".join(_fold_sql(k) for k in range(5)) + """
)
SELECT fold, n_eval, f1, avg(f1) OVER () AS mean_f1, stddev_pop(f1) OVER () AS std_f1 FROM per_fold"""
