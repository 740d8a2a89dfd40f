"""Linear text models as weights tables.

A model is a table with one row per vocabulary term -- ``term, idx, idf,
coef`` -- plus ``bias`` and ``classes`` repeated on every row.  Fitting runs
on Spark (MLlib's L-BFGS, or one weighted aggregation for naive Bayes); only
vocabulary-sized arrays (at most ``max_features`` numbers) reach the driver.

Training rows carry a ``weight`` column: the number of identical copies the
row stands for (oversampled seed sentences).  Every fit weighs rows by it, so
a weighted row is exactly equivalent to its copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Tp

from textops.operators import features as FT
from textops.operators.sampling import assign_folds

WEIGHTS_SCHEMA = Tp.StructType([
    Tp.StructField("term", Tp.StringType()),
    Tp.StructField("idx", Tp.IntegerType()),
    Tp.StructField("idf", Tp.DoubleType()),
    Tp.StructField("coef", Tp.DoubleType()),
    Tp.StructField("bias", Tp.DoubleType()),
    Tp.StructField("classes", Tp.ArrayType(Tp.IntegerType())),
])


@dataclass
class TrainConfig:
    """Vectoriser and regularisation settings of a logistic model."""

    ngram_max: int = 2
    min_df: int = 2
    max_features: int = 5000
    C: float = 1.0
    max_iter: int = 500
    tol: float = 1e-9


def weights_table(spark: SparkSession, vocab: FT.Vocabulary, coef, bias: float) -> DataFrame:
    """Build the weights table from driver-side (vocabulary-sized) arrays."""
    rows = [(t, i, float(f), float(c), float(bias), [0, 1])
            for i, (t, f, c) in enumerate(zip(vocab.terms, vocab.idf, coef))]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


# Rows per partition of a cached training set.  Each L-BFGS iteration is one
# Spark job over the cached vectors; with fewer rows than this per task the
# job is dominated by scheduling, with more it is dominated by arithmetic.
ROWS_PER_TRAINING_PARTITION = 20_000


def _total_weight(rows: DataFrame) -> float:
    return _sizes(rows)[0]


def _sizes(rows: DataFrame) -> tuple[float, int]:
    """(sum of weights, row count) in one pass."""
    w = F.col("weight") if "weight" in rows.columns else F.lit(1.0)
    r = rows.agg(F.sum(w), F.count(F.lit(1))).first()
    return float(r[0] or 0.0), int(r[1])


def _training_partitions(n_rows: int, spark: SparkSession) -> int:
    """Partitions for a cached training set: enough rows per task to amortise
    per-iteration scheduling, however many tasks that makes."""
    return max(1, -(-n_rows // ROWS_PER_TRAINING_PARTITION))


def train_naive_bayes(rows: DataFrame, vocab: FT.Vocabulary, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on TF-IDF weights, expressed as a linear model.

    ``w_ct`` = weighted sum of term t's TF-IDF over rows of class c;
    ``log p(t|c) = ln((w_ct + alpha) / (w_c + alpha V))``; priors are the
    unsmoothed class shares.  coef = log p(t|1) - log p(t|0) and
    bias = ln(p(1) / p(0)).  One pass: a weighted vector sum per class.
    """
    spark = rows.sparkSession
    vec = FT.vectorize(rows, vocab, text_col="text")
    w = F.col("weight") if "weight" in rows.columns else F.lit(1.0)
    sums = (vec.withColumn("_w", w)
            .groupBy("label")
            .agg(Summarizer.sum(F.col("features"), F.col("_w")).alias("s"),
                 F.sum("_w").alias("n"))
            .collect())
    by_label = {int(r["label"]): (r["s"].toArray(), float(r["n"])) for r in sums}
    V = len(vocab)
    zeros = (np.zeros(V), 0.0)
    s0, n0 = by_label.get(0, zeros)
    s1, n1 = by_label.get(1, zeros)
    logp1 = np.log((s1 + alpha) / (s1.sum() + alpha * V))
    logp0 = np.log((s0 + alpha) / (s0.sum() + alpha * V))
    coef = logp1 - logp0
    total = n0 + n1
    bias = math.log((n1 / total) / (n0 / total)) if n0 > 0 and n1 > 0 else (
        math.inf if n1 > 0 else -math.inf)
    return weights_table(spark, vocab, coef, bias)


def _logistic(C: float, n: float, max_iter: int, tol: float) -> LogisticRegression:
    # C-form objective 0.5 |w|^2 + C sum(loss) divided by C n is MLlib's
    # mean loss + regParam/2 |w|^2 with regParam = 1 / (C n), unstandardised.
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              regParam=1.0 / (C * n), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=tol, family="binomial")


def _with_weight(rows: DataFrame) -> DataFrame:
    if "weight" in rows.columns:
        return rows.withColumn("weight", F.col("weight").cast("double"))
    return rows.withColumn("weight", F.lit(1.0))


def count_training_rows(rows: DataFrame, vocabs: Sequence[FT.Vocabulary]) -> FT.CountedTexts:
    """Cached term counts of weighted training rows, for fits on any of ``vocabs``."""
    rows = _with_weight(rows)
    _, n_rows = _sizes(rows)
    spread = (rows.select("text", F.col("label").cast("double").alias("label"), "weight")
              .repartition(_training_partitions(n_rows, rows.sparkSession)))
    counted = FT.CountedTexts.count(spread, vocabs)
    counted.rows.persist()
    return counted


def train_logistic(rows: DataFrame, vocab: FT.Vocabulary, C: float = 1.0, max_iter: int = 500,
                   tol: float = 1e-9, counted: FT.CountedTexts | None = None) -> DataFrame:
    """L2 logistic regression (unpenalised intercept) on TF-IDF vectors.

    Several fits on the same rows can share ``counted``, their
    ``count_training_rows``.  The vectors themselves are not cached: MLlib
    reads them twice and keeps its own blocks of them.
    """
    texts = counted or count_training_rows(rows, [vocab])
    try:
        model = _logistic(C, _total_weight(texts.rows), max_iter, tol).fit(texts.vectorize(vocab))
    finally:
        if counted is None:
            texts.rows.unpersist()
    coef = model.coefficients.toArray()[texts.positions(vocab)]
    return weights_table(rows.sparkSession, vocab, coef, model.intercept)


def fit_vocabulary_for(rows: DataFrame, config: TrainConfig, counts: DataFrame | None = None) -> FT.Vocabulary:
    """The vectoriser vocabulary of a configuration, collected to the driver
    (at most ``max_features`` terms)."""
    vocab_df = FT.fit_vocabulary(rows, text_col="text", ngram_max=config.ngram_max, min_df=config.min_df,
                                 max_features=config.max_features, counts=counts)
    return FT.Vocabulary.collect(vocab_df, config.ngram_max)


def fit_and_weights(rows: DataFrame, config: TrainConfig, trainer: str = "logistic",
                    vocab: FT.Vocabulary | None = None, counted: FT.CountedTexts | None = None):
    """Fit (or reuse) the vocabulary and fit a model on weighted training rows.

    Returns ``(vocab, weights)``.
    """
    if vocab is None:
        vocab = fit_vocabulary_for(rows, config)
    if trainer == "logistic":
        weights = train_logistic(rows, vocab, config.C, config.max_iter, config.tol, counted)
    elif trainer == "naive_bayes":
        weights = train_naive_bayes(rows, vocab)
    else:
        raise ValueError(f"unknown trainer {trainer!r}")
    return vocab, weights


@dataclass
class CalibratedSVM:
    """Fold models of a sigmoid-calibrated linear SVM."""

    vocab: FT.Vocabulary
    folds: list  # (LinearSVCModel, slope, intercept)

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``probability`` (mean calibrated probability over folds) and
        ``prediction`` (probability > 0.5)."""
        out = FT.vectorize(df, self.vocab, text_col=text_col)
        prob_cols = []
        for k, (svc, a, b) in enumerate(self.folds):
            raw = f"_raw{k}"
            svc_k = svc.copy()
            svc_k.setRawPredictionCol(raw).setPredictionCol(f"_pred{k}")
            out = svc_k.transform(out)
            margin = vector_to_array(F.col(raw))[1]
            prob_cols.append(F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * margin + F.lit(b)))))
            out = out.drop(f"_pred{k}")
        prob = sum(prob_cols[1:], prob_cols[0]) / F.lit(float(len(prob_cols)))
        out = out.withColumn("probability", prob)
        return (out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
                .drop("features", *[f"_raw{k}" for k in range(len(self.folds))]))


def train_calibrated_svm(rows: DataFrame, vocab: FT.Vocabulary, folds: int = 3,
                         C: float = 1.0, max_iter: int = 3000, seed: int = 42,
                         tol: float = 1e-3) -> CalibratedSVM:
    """Linear SVM per calibration fold plus a sigmoid map fitted on the held-out fold.

    The hinge loss is not smooth, so L-BFGS creeps towards its minimum;
    ``tol`` stops it once the loss changes by less than that share per
    iteration (the margins are recalibrated afterwards anyway).
    """
    rows = _with_weight(rows)
    assigned = assign_folds(rows, k=folds, seed=seed, label_col="label", id_col="row_id")
    _, n_rows = _sizes(rows)
    vec = (FT.vectorize(assigned, vocab, text_col="text")
           .select("features", F.col("label").cast("double").alias("label"), "weight", "fold")
           .repartition(_training_partitions(n_rows, rows.sparkSession))
           .persist())
    models = []
    try:
        for k in range(folds):
            fit_part = vec.where(F.col("fold") != k)
            held = vec.where(F.col("fold") == k)
            n = float(fit_part.agg(F.sum("weight")).first()[0] or 1.0)
            svc = LinearSVC(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (C * n), standardization=False, maxIter=max_iter,
                            tol=tol, fitIntercept=True).fit(fit_part)
            margins = (svc.transform(held)
                       .select(array_to_vector(F.array(vector_to_array(F.col("rawPrediction"))[1]))
                               .alias("features"), "label", "weight"))
            platt = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                       regParam=0.0, standardization=False, maxIter=200).fit(margins)
            models.append((svc, float(platt.coefficients[0]), float(platt.intercept)))
    finally:
        vec.unpersist()
    return CalibratedSVM(vocab, models)


def average_models(spark: SparkSession, weights_list: list[DataFrame]) -> DataFrame:
    """Unweighted mean of coefficients (per term) and of biases over models
    that share one vocabulary."""
    stacked = None
    for k, w in enumerate(weights_list):
        part = w.withColumn("_model", F.lit(k))
        stacked = part if stacked is None else stacked.unionByName(part)
    return (stacked.groupBy("term")
            .agg(F.first("idx").alias("idx"), F.first("idf").alias("idf"),
                 F.avg("coef").alias("coef"), F.avg("bias").alias("bias"),
                 F.first("classes").alias("classes"))
            .select("term", F.col("idx").cast("int"), "idf", "coef", "bias", "classes"))


def top_terms(weights: DataFrame, k: int = 12) -> DataFrame:
    """The k lowest-coef terms (side 'negative') and k highest (side 'positive');
    ties broken by term ascending on both sides."""
    neg = weights.orderBy(F.col("coef").asc(), F.col("term").asc()).limit(k)
    pos = weights.orderBy(F.col("coef").desc(), F.col("term").asc()).limit(k)
    # Both windows run over the k rows left after each limit.
    neg = neg.select(F.lit("negative").alias("side"),
                     F.row_number().over(Window.orderBy(F.col("coef").asc(), F.col("term").asc()))
                     .cast("int").alias("rank"), "term", "coef")
    pos = pos.select(F.lit("positive").alias("side"),
                     F.row_number().over(Window.orderBy(F.col("coef").desc(), F.col("term").asc()))
                     .cast("int").alias("rank"), "term", "coef")
    return neg.unionByName(pos)


def validate_weights(weights: DataFrame) -> DataFrame:
    """Checks of an exported model: parts_present, lengths_agree, idx_dense, bias_single."""
    parts = ["term", "idf", "coef", "bias", "classes"]
    cols = set(weights.columns)
    present = {p: (F.count(F.col(p)) > 0) if p in cols else F.lit(False) for p in parts}
    missing = sum((F.when(present[p], 0).otherwise(1) for p in parts), F.lit(0))
    v = F.count(F.col("term")) if "term" in cols else F.lit(0)
    if "idx" in cols:
        per_idx = weights.groupBy("idx").agg(F.count(F.lit(1)).alias("_c"))
        stats = weights.agg(v.alias("_v"), *[F.count(F.col(p)).alias(f"_c_{p}") if p in cols
                                               else F.lit(0).alias(f"_c_{p}") for p in ("term", "idf", "coef")],
                            missing.alias("parts_present"),
                            F.count_distinct("bias").alias("_bias_n") if "bias" in cols else F.lit(0).alias("_bias_n"))
        dense = (per_idx.crossJoin(F.broadcast(stats.select("_v")))  # one-row aggregate
                 .agg(F.sum(F.when((F.col("idx") >= 0) & (F.col("idx") < F.col("_v")) & (F.col("_c") == 1), 1)
                            .otherwise(0)).alias("_used_once"),
                      F.sum(F.when((F.col("idx") < 0) | (F.col("idx") >= F.col("_v")), F.col("_c"))
                            .otherwise(0)).alias("_outside")))
        joined = stats.crossJoin(dense)
        idx_bad = (F.col("_v") - F.coalesce(F.col("_used_once"), F.lit(0))
                   + F.coalesce(F.col("_outside"), F.lit(0)))
    else:
        joined = weights.agg(v.alias("_v"), *[F.count(F.col(p)).alias(f"_c_{p}") if p in cols
                                              else F.lit(0).alias(f"_c_{p}") for p in ("term", "idf", "coef")],
                             missing.alias("parts_present"),
                             F.count_distinct("bias").alias("_bias_n") if "bias" in cols else F.lit(0).alias("_bias_n"))
        idx_bad = F.col("_v")
    lengths = F.when((F.col("_c_term") == F.col("_c_idf")) & (F.col("_c_idf") == F.col("_c_coef")), 0).otherwise(1)
    checks = F.array(
        F.struct(F.lit("parts_present").alias("check"), F.col("parts_present").cast("bigint").alias("violations")),
        F.struct(F.lit("lengths_agree").alias("check"), lengths.cast("bigint").alias("violations")),
        F.struct(F.lit("idx_dense").alias("check"), idx_bad.cast("bigint").alias("violations")),
        F.struct(F.lit("bias_single").alias("check"),
                 F.greatest(F.col("_bias_n") - 1, F.lit(0)).cast("bigint").alias("violations")))
    return joined.select(F.inline(checks)).withColumn("passed", F.col("violations") == 0)
