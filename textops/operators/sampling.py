"""Seeded splits, shards and folds, oversampling, tiling and template expansion.

All assignments hang off ``seeded_hash(id, seed)``, so a row's split, shard
or fold depends only on its id and the seed -- never on partitioning, input
order or other rows beyond their count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textops.functions.hashing import seeded_hash
from textops.operators.cleaning import with_clean_text
from textops.operators.ordering import rank_by_hash

SPLIT_NAMES = ("train", "val", "test")


def _cumulative(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    out, acc = [], 0.0
    for w in weights:
        acc += w / total
        # Rounded so that (0.8, 0.1, 0.1) cuts at exactly 0.8 and 0.9.
        out.append(round(acc, 12))
    return out


def stratified_split(df: DataFrame, label_col: str = "label", id_col: str = "review_id",
                     weights: Sequence[float] = (0.8, 0.1, 0.1), seed: int = 42,
                     names: Sequence[str] = SPLIT_NAMES, split_col: str = "split") -> DataFrame:
    """Assign train/val/test within each label by rank of (hash, id).

    With n rows in a label, ranks up to floor(w1 n) get the first name, up to
    floor((w1 + w2) n) the second, and the rest the last, so sizes are exact.
    """
    cums = _cumulative(weights)
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(id_col, seed)),
                          [label_col], "_h", id_col, rank_col="_rank", size_col="_n")
    expr = None
    for name, cum in zip(names[:-1], cums[:-1]):
        cond = F.col("_rank") <= F.floor(F.col("_n") * F.lit(cum))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    cols = [c for c in df.columns if c != split_col]
    return ranked.select(*cols, expr.alias(split_col))


def random_split(df: DataFrame, id_col: str = "review_id",
                 weights: Sequence[float] = (0.8, 0.1, 0.1), seed: int = 42,
                 names: Sequence[str] = SPLIT_NAMES, split_col: str = "split") -> DataFrame:
    """Unstratified split by thresholds on h / 2**32; no shuffle, sizes approximate."""
    u = seeded_hash(id_col, seed) / F.lit(float(2 ** 32))
    cums = _cumulative(weights)
    expr = None
    for name, cum in zip(names[:-1], cums[:-1]):
        expr = F.when(u < cum, F.lit(name)) if expr is None else expr.when(u < cum, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    cols = [c for c in df.columns if c != split_col]
    return df.select(*cols, expr.alias(split_col))


def shard_rows(df: DataFrame, k: int = 3, seed: int = 42, id_col: str = "review_id",
               shard_col: str = "shard") -> DataFrame:
    """Shards 0..k-1 of near-equal size: (rank by (hash, id) - 1) mod k."""
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(id_col, seed)), [], "_h", id_col,
                          rank_col="_rank", size_col="_n")
    return ranked.withColumn(shard_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "_n")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, label_col: str = "label",
                 id_col: str = "review_id", fold_col: str = "fold") -> DataFrame:
    """Stratified folds: within each label, (rank by (hash, id) - 1) mod k."""
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(id_col, seed)), [label_col], "_h", id_col,
                          rank_col="_rank", size_col="_n")
    return ranked.withColumn(fold_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "_n")


def training_rows(train: DataFrame, seeds: DataFrame, times: int = 100,
                  text_col: str = "text_clean", id_col: str = "review_id") -> DataFrame:
    """Training rows with a ``weight`` column: 1 for each training row and
    ``times`` for each seed sentence.

    This is the oversampled training set without materialising the copies:
    every statistic downstream (term counts, class sums, the loss) weighs a
    row by how many copies it stands for.
    """
    base = train.select(F.col(id_col).cast("string").alias("row_id"),
                        F.col(text_col).alias("text"), F.col("label").cast("int").alias("label"),
                        F.lit(1.0).alias("weight"))
    extra = seeds.select(F.concat(F.lit("domain_"), F.col("ordinal").cast("string")).alias("row_id"),
                         F.col("text"), F.col("label").cast("int").alias("label"),
                         F.lit(float(times)).alias("weight"))
    return base.unionByName(extra)


def oversample_union(train: DataFrame, seeds: DataFrame, times: int = 100,
                     text_col: str = "text_clean", id_col: str = "review_id") -> DataFrame:
    """Every training row once (copy 1), then each seed sentence ``times`` times."""
    base = train.select(F.col(id_col).cast("string").alias("row_id"), F.lit(1).alias("copy"),
                        F.col(text_col).alias("text"), F.col("label").cast("int").alias("label"))
    extra = (seeds
             .select(F.concat(F.lit("domain_"), F.col("ordinal").cast("string")).alias("row_id"),
                     F.explode(F.sequence(F.lit(1), F.lit(times))).alias("copy"),
                     F.col("text"), F.col("label").cast("int").alias("label")))
    return base.unionByName(extra)


def stress_tiling(raw: DataFrame, copies: int = 12) -> DataFrame:
    """Every raw row ``copies`` times, each copy cleaned; empty cleaned texts dropped."""
    tiled = raw.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    cleaned = with_clean_text(tiled)
    return (cleaned
            .where(F.col("label").isin(0, 1) & (F.col("text_clean") != ""))
            .select("review_id", F.col("copy").cast("int"), "label", "split", "text_clean"))


def quantile_slice(df: DataFrame, col: str = "token_count", q: float = 0.25,
                   inclusive: bool = False) -> DataFrame:
    """Rows whose ``col`` is under the exact, linearly interpolated q-quantile.

    Strict (<) for a drift cohort, inclusive (<=) for a recall cohort.
    """
    cut = df.agg(F.percentile(F.col(col), q).alias("_q"))
    joined = df.crossJoin(F.broadcast(cut))  # one-row aggregate
    cond = F.col(col) <= F.col("_q") if inclusive else F.col(col) < F.col("_q")
    return joined.where(cond).drop("_q")


def expand_templates(templates: DataFrame, slots: DataFrame, limit: int = 120,
                     slot_names: Sequence[str] = ("p", "s", "m")) -> DataFrame:
    """Fill templates from the product of slot values; keep the first ``limit``
    distinct sentences in product order (template, then each slot by ordinal).

    A template that leaves a slot unused repeats each sentence once per value
    of that slot; the first repeat is at that slot's smallest ordinal, so the
    product over unused slots is never generated.
    """
    per_slot = (slots.groupBy("slot")
                .agg(F.sort_array(F.collect_list(F.struct("ordinal", "value"))).alias("vals")))
    # One row holding the (small, fixed) value list of every slot.
    slot_row = per_slot.agg(F.map_from_entries(F.collect_list(F.struct("slot", "vals"))).alias("slot_map"))
    combos = templates.crossJoin(F.broadcast(slot_row))
    for name in slot_names:
        token = "{" + name + "}"
        vals = F.col("slot_map")[name]
        used = F.col("template").contains(token)
        first_only = F.slice(vals, 1, 1)
        combos = combos.withColumn(
            f"_{name}", F.explode(F.when(used, vals).otherwise(first_only)))
    sentence = F.col("template")
    for name in slot_names:
        sentence = F.replace(sentence, F.lit("{" + name + "}"), F.col(f"_{name}.value"))
    order_key = F.struct(F.col("ordinal").alias("t"),
                         *[F.col(f"_{n}.ordinal").alias(n) for n in slot_names])
    firsts = (combos.select(sentence.alias("sentence"), order_key.alias("_k"),
                            F.col("ordinal").alias("template_ordinal"))
              .groupBy("sentence")
              .agg(F.min_by(F.struct("_k", "template_ordinal"), F.col("_k")).alias("_first")))
    top = firsts.orderBy(F.col("_first._k")).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("_first._k"))).cast("int").alias("position"),
        "sentence",
        F.col("_first.template_ordinal").cast("int").alias("template_ordinal"))


def cumulative_weights(weights: Sequence[float]) -> list[float]:
    """Cumulative shares of ``weights``, as the split thresholds use them."""
    return _cumulative(weights)


def floor_sizes(n: int, weights: Sequence[float]) -> list[int]:
    """Exact per-split sizes of ``stratified_split`` for a label with n rows."""
    cuts = [math.floor(n * c) for c in _cumulative(weights)[:-1]]
    bounds = [0, *cuts, n]
    return [b - a for a, b in zip(bounds, bounds[1:])]
