"""Input drift (PSI, two-sample KS), cohort reports, recall alerts and the
retraining signal.

Samples are long tables of values, optionally with a ``cohort`` column on
the current side so that every cohort is compared in one plan.  Both tests
first reduce a sample to counts per distinct value (partial aggregation),
so their windows and joins run over distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PSI_EPS = 1e-6
KS_TERM_FLOOR = 1e-16
KS_MAX_TERMS = 200


def _cur_groups(cur: DataFrame, cohort_col: str | None) -> list[str]:
    return [cohort_col] if cohort_col else []


def _bin(col: str) -> Column:
    """Number of the bin between ``_edges`` that holds a value; null outside all bins."""
    v = F.col(col).cast("double")
    last = F.element_at("_edges", -1)
    return (F.when((v < F.col("_edges")[0]) | (v > last), F.lit(None))
            .when(v == last, F.size("_edges") - 2)
            .otherwise(F.size(F.filter("_edges", lambda e: e <= v)) - 1))


def psi(ref: DataFrame, cur: DataFrame, col: str, bins: int = 10,
        cohort_col: str | None = None) -> DataFrame:
    """Population Stability Index of ``cur`` against ``ref`` on reference-quantile bins.

    Edges are the distinct interpolated reference quantiles at 0, 1/bins, ..., 1;
    bins are [e_i, e_i+1) with the last closed; values outside the edges fall
    in no bin but stay in the sizes.  Shares get +1e-6; every bin, empty or
    not, adds (cur - ref) ln(cur / ref).  Fewer than 3 edges gives 0.
    """
    g = _cur_groups(cur, cohort_col)
    qs = [i / bins for i in range(bins + 1)]
    edges = ref.agg(F.array_distinct(F.percentile(F.col(col).cast("double"), qs)).alias("_edges"),
                    F.count(F.lit(1)).alias("reference_size"))
    nbins = F.size("_edges") - 1

    def binned(df: DataFrame, groups: list[str]) -> DataFrame:
        per_value = df.groupBy(*groups, col).agg(F.count(F.lit(1)).alias("_c"))
        return (per_value.crossJoin(F.broadcast(edges.select("_edges")))  # one row
                .withColumn("bin", _bin(col)).where(F.col("bin").isNotNull())
                .groupBy(*groups, "bin").agg(F.sum("_c").alias("_n")))

    ref_bins = binned(ref, [])
    cur_bins = binned(cur, g)
    cur_sizes = cur.groupBy(*g).agg(F.count(F.lit(1)).alias("current_size"))
    grid = (cur_sizes.crossJoin(F.broadcast(edges))  # one row
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.greatest(nbins - 1, F.lit(0))))))
    joined = (grid.join(ref_bins.withColumnRenamed("_n", "_r"), "bin", "left")
              .join(cur_bins.withColumnRenamed("_n", "_k"), [*g, "bin"], "left"))
    r = F.coalesce("_r", F.lit(0)) / F.greatest(F.col("reference_size"), F.lit(1)) + F.lit(PSI_EPS)
    c = F.coalesce("_k", F.lit(0)) / F.greatest(F.col("current_size"), F.lit(1)) + F.lit(PSI_EPS)
    term = (c - r) * F.log(c / r)
    out = (joined.groupBy(*g, "reference_size", "current_size", "_edges")
           .agg(F.sum(term).alias("_psi")))
    value = F.when(F.size("_edges") < 3, F.lit(0.0)).otherwise(F.col("_psi"))
    return out.select(*g, F.col("reference_size").cast("bigint"), F.col("current_size").cast("bigint"),
                      value.alias("psi"))


def ks_pvalue(d: Column, n: Column, m: Column) -> Column:
    """Asymptotic two-sided p-value: 2 sum (-1)^(k-1) exp(-2 k^2 lambda^2)
    with lambda = D sqrt(n m / (n + m)); clamped to [0, 1]; 1 when lambda < 0.2."""
    lam = d * F.sqrt(n * m / (n + m))
    ks = F.sequence(F.lit(1), F.lit(KS_MAX_TERMS))
    terms = F.transform(ks, lambda k: F.exp(F.lit(-2.0) * k * k * lam * lam))
    kept = F.filter(terms, lambda t: t >= F.lit(KS_TERM_FLOOR))
    signed = F.aggregate(F.zip_with(F.sequence(F.lit(1), F.greatest(F.size(kept), F.lit(1))), kept,
                                    lambda k, t: F.when(k % 2 == 1, t).otherwise(-t)),
                         F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    p = F.least(F.greatest(F.lit(2.0) * signed, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def ks_two_sample(ref: DataFrame, cur: DataFrame, col: str, cohort_col: str | None = None) -> DataFrame:
    """Largest gap between the empirical CDFs, checked at every distinct value, and its p-value."""
    g = _cur_groups(cur, cohort_col)
    ref_counts = ref.groupBy(col).agg(F.count(F.lit(1)).alias("_r"))
    cur_counts = cur.groupBy(*g, col).agg(F.count(F.lit(1)).alias("_k"))
    cur_sizes = cur.groupBy(*g).agg(F.count(F.lit(1)).alias("current_size"))
    ref_size = ref.agg(F.count(F.lit(1)).alias("reference_size"))
    if g:
        # Every cohort sees the reference's distinct values; the cohort list
        # is the caller's handful of named samples.
        ref_side = ref_counts.crossJoin(F.broadcast(cur_sizes.select(*g)))
    else:
        ref_side = ref_counts
    values = (ref_side.select(*g, col, "_r", F.lit(0).alias("_k"))
              .unionByName(cur_counts.select(*g, col, F.lit(0).alias("_r"), "_k"))
              .groupBy(*g, col).agg(F.sum("_r").alias("_r"), F.sum("_k").alias("_k")))
    w = Window.partitionBy(*g).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    sizes = cur_sizes.crossJoin(F.broadcast(ref_size))  # one-row reference size
    running = values.withColumn("_cr", F.sum("_r").over(w)).withColumn("_ck", F.sum("_k").over(w))
    cdf = running.join(sizes, g, "inner") if g else running.crossJoin(sizes)
    gap = F.abs(F.try_divide(F.col("_cr"), F.col("reference_size"))
                - F.try_divide(F.col("_ck"), F.col("current_size")))
    d = cdf.groupBy(*g, "reference_size", "current_size").agg(F.max(gap).alias("_d"))
    # Empty samples: keep a row with null statistics.
    if g:
        base = sizes.join(d.drop("reference_size", "current_size"), g, "left")
    else:
        base = (sizes.withColumn("_one", F.lit(1))
                .join(d.select("_d").withColumn("_one", F.lit(1)), "_one", "left").drop("_one"))
    n = F.col("reference_size").cast("double")
    m = F.col("current_size").cast("double")
    ok = (F.col("reference_size") > 0) & (F.col("current_size") > 0)
    return base.select(*g, F.col("reference_size").cast("bigint"), F.col("current_size").cast("bigint"),
                       F.when(ok, F.col("_d")).alias("ks_stat"),
                       F.when(ok, ks_pvalue(F.col("_d"), n, m)).alias("ks_p"))


def drift_per_group(samples: DataFrame, group: str, col: str, current: Column, bins: int = 10) -> DataFrame:
    """PSI and KS p-value of each group's ``current`` rows against its other rows; null when either side is empty.

    Rows are counted per group and distinct value first, so that a large group
    costs one task no more than its distinct values.
    """
    counts = (samples.where(F.col(col).isNotNull()).groupBy(group, col)
              .agg(F.count_if(~current).alias("_r"), F.count_if(current).alias("_k")))
    quantiles = F.percentile(F.col(col).cast("double"), [i / bins for i in range(bins + 1)], F.col("_r"))
    groups = counts.groupBy(group).agg(F.sum("_r").alias("_n"), F.sum("_k").alias("_m"),
                                       F.array_distinct(quantiles).alias("_edges")).where("_n > 0 AND _m > 0")
    below = Window.partitionBy(group).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.sum("_r").over(below) / F.col("_n") - F.sum("_k").over(below) / F.col("_m"))
    binned = (counts.join(groups, group).withColumn("_gap", gap).withColumn("_bin", _bin(col))
              .groupBy(group, "_n", "_m", "_edges", "_bin")
              .agg(F.sum("_r").alias("_r"), F.sum("_k").alias("_k"), F.max("_gap").alias("_gap")))
    r, c = F.col("_r") / F.col("_n") + PSI_EPS, F.col("_k") / F.col("_m") + PSI_EPS
    # A bin that is empty on both sides adds nothing.
    term = F.when(F.col("_bin").isNotNull() & (F.size("_edges") >= 3), (c - r) * F.log(c / r)).otherwise(0.0)
    n, m = F.col("_n").cast("double"), F.col("_m").cast("double")
    return (binned.groupBy(group, "_n", "_m").agg(F.sum(term).alias("psi"), F.max("_gap").alias("_d"))
            .select(group, "psi", ks_pvalue(F.col("_d"), n, m).alias("ks_p")))


def psi_verdict(value: Column) -> Column:
    return (F.when(value < 0.1, F.lit("stable")).when(value < 0.25, F.lit("mild drift"))
            .otherwise(F.lit("significant drift")))


def drift_report(ref: DataFrame, cohorts: DataFrame, col: str, cohort_col: str = "cohort") -> DataFrame:
    """Per cohort: sizes, PSI and KS (4 places), KS p-value and a verdict from the unrounded PSI."""
    p = psi(ref, cohorts, col, 10, cohort_col)
    k = ks_two_sample(ref, cohorts, col, cohort_col).drop("reference_size", "current_size")
    return (p.join(k, cohort_col)
            .select(cohort_col, "reference_size", F.col("current_size").alias("size"),
                    F.round("psi", 4).alias("psi"), F.round("ks_stat", 4).alias("ks_stat"), "ks_p",
                    psi_verdict(F.col("psi")).alias("verdict")))


def class_recall(scored: DataFrame, cls: int = 0) -> Column:
    """Aggregate: rows with label cls and prediction cls / rows with label cls (0 when none)."""
    tp = F.count_if((F.col("label") == cls) & (F.col("prediction") == cls))
    actual = F.count_if(F.col("label") == cls)
    return F.coalesce(F.try_divide(tp.cast("double"), actual.cast("double")), F.lit(0.0))


def slice_recall_alert(scored: DataFrame, slice_ids: DataFrame, rule: DataFrame,
                       id_col: str = "review_id", cls: int = 0) -> DataFrame:
    """Class recall overall and on a slice; fired when the slice recall meets
    the rule (``recall op threshold``, unrounded); severity when fired."""
    overall = scored.agg(class_recall(scored, cls).alias("_overall"))
    short = (scored.join(slice_ids.select(id_col), id_col, "left_semi")
             .agg(class_recall(scored, cls).alias("_short"), F.count(F.lit(1)).alias("short_rows")))
    rule_row = rule.select("op", "threshold", "severity").limit(1)
    fired = (F.when(F.col("op") == "<", F.col("_short") < F.col("threshold"))
             .when(F.col("op") == ">", F.col("_short") > F.col("threshold")).otherwise(F.lit(False)))
    return (overall.crossJoin(short).crossJoin(rule_row)  # three one-row frames
            .select(F.round("_overall", 4).alias("recall_overall"), F.round("_short", 4).alias("recall_short"),
                    F.col("short_rows").cast("bigint"), fired.alias("fired"),
                    F.when(fired, F.col("severity")).alias("severity")))


def retrain_signal(drift: DataFrame, psi_value: DataFrame, recall_alert: DataFrame, key: str = "site",
                   drift_limit: float = 0.30, psi_limit: float = 0.20) -> DataFrame:
    """Per key: retrain when drift score > 0.30, PSI > 0.20 or the recall alert fired;
    reasons in the order drift, psi, recall."""
    both = (drift.select(key, "drift_score")
            .crossJoin(F.broadcast(psi_value.select("psi")))  # one row
            .crossJoin(F.broadcast(recall_alert.select(F.col("fired").alias("recall_alert")))))  # one row
    conds = [("drift", F.col("drift_score") > drift_limit), ("psi", F.col("psi") > psi_limit),
             ("recall", F.coalesce(F.col("recall_alert"), F.lit(False)))]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in conds]), lambda x: x.isNotNull())
    retrain = conds[0][1] | conds[1][1] | conds[2][1]
    return both.select(key, "drift_score", "psi", F.coalesce("recall_alert", F.lit(False)).alias("recall_alert"),
                       retrain.alias("retrain"), reasons.alias("reasons"))


def value_cohorts(df: DataFrame, specs: Sequence[tuple[str, DataFrame]], col: str) -> DataFrame:
    """Stack named samples into one ``(cohort, col)`` table."""
    out = None
    for name, part in specs:
        p = part.select(F.lit(name).alias("cohort"), F.col(col))
        out = p if out is None else out.unionByName(p)
    return out
