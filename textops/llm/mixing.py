"""Mix document sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end on a line of words,
which is cut into blocks of equal length.  Slots of the mix are numbered from
0; slot ``t`` falls on the golden-ratio point ``frac((t + 1) / phi)``, and the
source whose share of the unit interval holds that point fills the slot.  The
slots of a source are ranked, and its k-th slot takes its k-th block, starting
over when all blocks are used.  Every stretch of the mix therefore holds the
sources close to their weights, and no random draw is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from textops.llm.common import stored, word_count
from textops.session import table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
BUCKET_ROWS = 4096
SLOTS_PER_CHUNK = 1 << 16
#: 2**64 divided by the golden ratio, made odd: multiples modulo 2**64 are the golden-ratio points.
GOLDEN_STEP = 11400714819323198485


def target_words(sizes: np.ndarray, weights: np.ndarray, max_repeats: int = MAX_REPEATS) -> np.ndarray:
    """Words that each source gives, in proportion to its weight.

    The targets add up to all words.  A source stops at ``max_repeats`` times
    its size, and the others share the excess by weight.  Sources are settled
    in the order in which they reach that limit.
    """
    caps = sizes.astype(float) * max_repeats
    targets = np.zeros(len(sizes))
    left, weight_left = float(sizes.sum()), float(weights.sum())
    for i in np.argsort(caps / weights, kind="stable"):
        targets[i] = min(caps[i], left * weights[i] / weight_left)
        left -= targets[i]
        weight_left = max(weight_left - weights[i], 1e-300)
    return targets


def source_plan(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: its number, size, target, blocks and slots.

    Sources in code-point order, null last, take the weights in turn.  One row
    per source passes the driver; the number of sources must fit there.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r["size"] for r in rows], dtype=np.int64)
    turns = np.resize(np.array(weights, dtype=float), len(rows))
    targets = target_words(sizes, turns, max_repeats) if len(rows) else sizes
    plan = []
    for i, (row, size, target) in enumerate(zip(rows, sizes.tolist(), targets.tolist(), strict=True)):
        words, blocks = min(round(target), max_repeats * size), -(-size // block_words)
        rounds, rest = divmod(words, size) if size else (0, 0)
        plan.append((i, row.source, size, target, words, blocks, rounds * blocks - (-rest // block_words)))
    return sized.sparkSession.createDataFrame(
        plan, "src int, source string, source_size long, target double, target_words long, blocks long, slots long")


def schedule(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """The mix as (slot, src, epoch, block): which block of which source fills each slot."""
    shares = [r.slots for r in plan.select("src", "slots").orderBy("src").collect()]
    total = sum(shares)
    edges = np.cumsum(np.array(shares, dtype=float)) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN_STEP)
        found = np.searchsorted(edges, points / 2.0 ** 64, side="right")
        return pd.Series(np.minimum(found, len(edges) - 1).astype(np.int32))

    # Ranks come from counts per chunk of slots plus a rank inside the chunk, so
    # that no task sorts all the slots of a large source.
    dealt = (spark.range(total).select(F.col("id").alias("slot"), source_at("id").alias("src"),
                                       (F.col("id") / SLOTS_PER_CHUNK).cast("long").alias("chunk")))
    before = W.partitionBy("src").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    counts = dealt.groupBy("src", "chunk").agg(F.count("*").alias("n"))
    starts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = W.partitionBy("src", "chunk").orderBy("slot")
    ranked = (dealt.join(starts, ["src", "chunk"])
              .select("slot", "src", (F.col("first") + F.row_number().over(inside) - 1).alias("rank")))
    # The points hit each share to within a few slots; the last slots even that out.
    short = (plan.join(counts.groupBy("src").agg(F.sum("n").alias("n")), "src", "left")
             .withColumn("n", F.coalesce("n", F.lit(0))).filter("n < slots")
             .select("src", F.explode(F.sequence("n", F.col("slots") - 1)).alias("rank"))
             .select((F.lit(total) + F.col("rank") * len(shares) + F.col("src")).alias("slot"), "src", "rank"))
    return (ranked.unionByName(short).join(plan.select("src", "blocks", "slots"), "src")
            .filter("rank < slots")
            .select("slot", "src", F.expr("rank div blocks").alias("epoch"),
                    F.expr("rank % blocks").alias("block")))


def on_source_lines(sized: DataFrame, plan: DataFrame, seed: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``start``: where a row's words begin on its source's shuffled line of words.

    Rows are ordered by a seeded hash of their id.  Running sums are taken per
    hash bucket and joined to the buckets' own running sums.
    """
    buckets = max(1, -(-sized.count() // bucket_rows))
    rows = (sized.join(plan.select("src", F.col("source").alias("_source")),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("order_key", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("bucket", F.pmod("order_key", F.lit(buckets))))
    before = W.partitionBy("src").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (rows.groupBy("src", "bucket").agg(F.sum("size").alias("words"))
               .select("src", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    inside = (W.partitionBy("src", "bucket").orderBy("order_key", "doc_id", "size", "row")
              .rowsBetween(W.unboundedPreceding, -1))
    return (rows.join(offsets, ["src", "bucket"])
            .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .drop("offset", "bucket", "order_key"))


def mix_segments(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                 block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mix as stretches of documents.

    ``sized`` has ``row`` (unique), ``doc_id``, ``source`` and ``size`` in
    words.  Each result row says that ``slot`` takes ``n_words`` words of a
    document from word ``first_word`` on.  A document outside the mix (no
    words, or none wanted) has one row with a null slot and 0 words.  Ids may
    repeat or be null: every row is a document of its own.
    """
    spark = sized.sparkSession
    plan = source_plan(sized, weights, max_repeats, block_words)
    lines = on_source_lines(sized, plan, seed)
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    pieces = lines.withColumn("block", F.explode(F.sequence(
        (F.col("start") / block_words).cast("long"), (last / block_words).cast("long"))))
    slots = (schedule(spark, plan).join(plan.select("src", "source_size", "target_words"), "src")
             .withColumn("stop", F.least("source_size", F.col("target_words") - F.col("epoch") * F.col("source_size")))
             .select("slot", "src", "epoch", "block", "stop"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words, "stop")
    return (pieces.join(slots, ["src", "block"], "left")
            .withColumn("first_word", begin - F.col("start"))
            .withColumn("n_words", F.when(F.col("slot").isNull(), 0).otherwise(F.greatest(end - begin, F.lit(0))))
            .join(plan.select("src", "source_size", "target"), "src")
            .select("row", "doc_id", "source", "size", "source_size", "target", "slot", "epoch",
                    "first_word", "n_words"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Whole documents of the mix, with the columns of ``docs``.

    A document appears once for every time the schedule takes its first word,
    so up to ``max_repeats`` times, or not at all.  Documents without words
    stay as they are.  Rows equal in id and text are taken together.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("text"))
    sized = stored(docs.select(key.alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
                               word_count(F.col("text")).alias("size"))
                   .groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.min("source").alias("source"),
                                       F.sum("size").alias("size")), "mix-sizes")
    starts = F.count(F.when((F.col("first_word") == 0) & (F.col("n_words") > 0), 1))
    copies = (mix_segments(sized, **options).groupBy("row").agg(starts.alias("n"), F.max("size").alias("size"))
              .select(F.col("row").alias("_row"), F.when(F.col("size") == 0, 1).otherwise(F.col("n")).alias("_n"))
              .filter("_n > 0"))
    return (docs.select(F.struct(*docs.columns).alias("_doc"), key.alias("_row")).join(copies, "_row")
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select("_doc.*"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    docs = table(spark, tables_dir, "documents")
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                               word_count(F.col("text")).alias("size")), "mix-sizes")
    return (mix_segments(sized).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size"),
                 F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                 F.sum("n_words").alias("taken"))
            .drop("row"))
