"""Classification metrics, curves and model comparison over scored rows.

A scored table holds ``label``, ``prediction`` (0/1) and, for curves,
``score`` (probability of label 1).  Every metric accepts grouping columns
(model, fold, cohort...) so that many evaluations share one aggregate.
Counts come from one ``count_if`` aggregate with map-side partial
aggregation; curves aggregate per distinct score first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLASSES = (0, 1)


def _div(a, b):
    """a / b, 0 when b is 0 (metric convention for empty denominators)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: rows and tp/pred/actual counts for classes 0 and 1."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CLASSES:
        aggs += [F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"tp{c}"),
                 F.count_if(F.col("prediction") == c).alias(f"pred{c}"),
                 F.count_if(F.col("label") == c).alias(f"act{c}")]
    return scored.groupBy(*group_cols).agg(*aggs)


def _class_metrics(c: int):
    p = _div(F.col(f"tp{c}"), F.col(f"pred{c}"))
    r = _div(F.col(f"tp{c}"), F.col(f"act{c}"))
    f1 = _div(2 * p * r, p + r)
    return p, r, f1


def classification_metrics(scored: DataFrame, group_cols: Sequence[str] = (),
                           digits: int | None = 4) -> DataFrame:
    """rows, accuracy and support-weighted F1 (rounded to ``digits``)."""
    counts = confusion_counts(scored, group_cols)
    acc = _div(F.col("tp0") + F.col("tp1"), F.col("rows"))
    f1w = _div(sum((_class_metrics(c)[2] * F.col(f"act{c}") for c in CLASSES), F.lit(0.0)), F.col("rows"))
    rnd = (lambda x: F.round(x, digits)) if digits is not None else (lambda x: x)
    return counts.select(*group_cols, F.col("rows").cast("bigint").alias("rows"),
                         rnd(acc).alias("accuracy"), rnd(f1w).alias("f1_weighted"))


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts by (label, prediction) over {0,1} x {0,1}, zero cells included."""
    aggs = [F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"c{a}{p}")
            for a in CLASSES for p in CLASSES]
    wide = scored.groupBy(*group_cols).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"),
                               F.col(f"c{a}{p}").cast("bigint").alias("rows"))
                      for a in CLASSES for p in CLASSES])
    return wide.select(*group_cols, F.inline(cells))


def per_class_report(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted means."""
    counts = confusion_counts(scored, group_cols)
    entries = []
    ms = {c: _class_metrics(c) for c in CLASSES}
    for c in CLASSES:
        p, r, f1 = ms[c]
        entries.append(F.struct(F.lit(str(c)).alias("class"), F.round(p, 4).alias("precision"),
                                F.round(r, 4).alias("recall"), F.round(f1, 4).alias("f1"),
                                F.col(f"act{c}").cast("bigint").alias("support")))
    k = float(len(CLASSES))
    macro = [sum((ms[c][i] for c in CLASSES), F.lit(0.0)) / F.lit(k) for i in range(3)]
    weighted = [_div(sum((ms[c][i] * F.col(f"act{c}") for c in CLASSES), F.lit(0.0)), F.col("rows"))
                for i in range(3)]
    for name, vals in (("macro avg", macro), ("weighted avg", weighted)):
        entries.append(F.struct(F.lit(name).alias("class"), F.round(vals[0], 4).alias("precision"),
                                F.round(vals[1], 4).alias("recall"), F.round(vals[2], 4).alias("f1"),
                                F.col("rows").cast("bigint").alias("support")))
    return counts.select(*group_cols, F.inline(F.array(*entries)))


def roc_curve(scored: DataFrame, group_cols: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """(point, threshold, fpr, tpr) per distinct score, descending, from (0, 0).

    Rows are first reduced to one row per distinct score (scores are rounded
    upstream, so that count is bounded); the running sums then run over those.
    """
    g = list(group_cols)
    per_score = (scored.groupBy(*g, score_col)
                 .agg(F.count_if(F.col("label") == 1).alias("_pos"),
                      F.count_if(F.col("label") != 1).alias("_neg")))
    w = Window.partitionBy(*g).orderBy(F.col(score_col).desc())
    totals = Window.partitionBy(*g)
    pts = (per_score
           .withColumn("point", F.row_number().over(w).cast("int"))
           .withColumn("_tp", F.sum("_pos").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_fp", F.sum("_neg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_P", F.sum("_pos").over(totals))
           .withColumn("_N", F.sum("_neg").over(totals)))
    curve = pts.select(*g, "point", F.col(score_col).cast("double").alias("threshold"),
                       F.try_divide(F.col("_fp").cast("double"), F.col("_N")).alias("fpr"),
                       F.try_divide(F.col("_tp").cast("double"), F.col("_P")).alias("tpr"))
    origin_base = pts.groupBy(*g).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    origin = origin_base.select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                                F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
                                F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = (), score_col: str = "score",
            digits: int | None = 4) -> DataFrame:
    """Trapezoid area under ``roc_curve``; null when a class is absent."""
    g = list(group_cols)
    curve = roc_curve(scored, g, score_col)
    w = Window.partitionBy(*g).orderBy("point")
    area = (curve
            .withColumn("_df", F.col("fpr") - F.lag("fpr").over(w))
            .withColumn("_st", F.col("tpr") + F.lag("tpr").over(w))
            .groupBy(*g)
            .agg(F.sum(F.col("_df") * F.col("_st") / 2).alias("_auc"),
                 F.count_if(F.col("fpr").isNull() | F.col("tpr").isNull()).alias("_undef")))
    auc = F.when(F.col("_undef") > 0, F.lit(None).cast("double")).otherwise(F.col("_auc"))
    return area.select(*g, (F.round(auc, digits) if digits is not None else auc).alias("auc"))


def calibration_curve(scored: DataFrame, bins: int = 10, group_cols: Sequence[str] = (),
                      score_col: str = "score") -> DataFrame:
    """Per non-empty quantile bin: rows, mean score and share of label 1.

    Edges are the exact interpolated quantiles at 0, 1/bins, ..., 1; a row's
    bin is the number of inner edges strictly below its score.
    """
    g = list(group_cols)
    inner = [i / bins for i in range(1, bins)]
    edges = scored.groupBy(*g).agg(F.percentile(F.col(score_col), inner).alias("_edges"))
    joined = scored.join(F.broadcast(edges), g, "inner") if g else scored.crossJoin(F.broadcast(edges))
    binned = joined.withColumn("bin", F.size(F.filter("_edges", lambda e: e < F.col(score_col))).cast("int"))
    return (binned.groupBy(*g, "bin")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.avg(score_col).alias("mean_predicted"),
                 F.avg((F.col("label") == 1).cast("double")).alias("observed_rate")))


def majority_baseline(train: DataFrame, test_scored: DataFrame) -> DataFrame:
    """Commonest training label (tie picks 0), its test accuracy, the model's
    test accuracy and the lift, each to 4 places."""
    counts = train.agg(F.count_if(F.col("label") == 0).alias("_n0"),
                       F.count_if(F.col("label") == 1).alias("_n1"))
    maj = counts.select(F.when(F.col("_n1") > F.col("_n0"), 1).otherwise(0).alias("majority_label"))
    acc = (test_scored.crossJoin(F.broadcast(maj))  # one row
           .groupBy("majority_label")
           .agg(F.avg((F.col("label") == F.col("majority_label")).cast("double")).alias("_b"),
                F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("_m")))
    # An empty test split still yields the majority label.
    out = maj.join(acc, "majority_label", "left")
    return out.select(F.col("majority_label").cast("int"),
                      F.round("_b", 4).alias("baseline_accuracy"),
                      F.round("_m", 4).alias("model_accuracy"),
                      F.round(F.col("_m") - F.col("_b"), 4).alias("lift"))


def compare_models(scored_by_model: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """Accuracy, weighted F1 and AUC per model; exactly one winner: highest
    F1 (rounded), the first listed on a tie."""
    metrics = classification_metrics(scored_by_model, ["model"])
    has_score = scored_by_model.where(F.col("score").isNotNull())
    auc = roc_auc(has_score, ["model"])
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    joined = metrics.join(auc, "model", "left").withColumn("_order", order)
    # One row per model: a window over the (few) models.
    rank = F.row_number().over(Window.orderBy(F.col("f1_weighted").desc(), F.col("_order")))
    return (joined.withColumn("winner", rank == 1)
            .select("model", "accuracy", F.col("f1_weighted").alias("f1"), "auc", "winner", "_order")
            .orderBy("_order").drop("_order"))


def f1_stats(per_fold: DataFrame, f1_col: str = "f1") -> DataFrame:
    """Add the mean and population standard deviation of F1 over folds."""
    w = Window.partitionBy()  # one row per fold: a handful of rows
    return (per_fold.withColumn("mean_f1", F.avg(f1_col).over(w))
            .withColumn("std_f1", F.stddev_pop(f1_col).over(w)))
