"""Shared steps of the text classifiers: held-out documents and bounded samples of labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textops.llm.common import stored

#: Rows of each class that a sample has at least, or all rows of a class with fewer.
CLASS_ROWS = 300


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in three, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, seed: int = 3) -> DataFrame:
    """(doc_id, text, label) of about ``limit`` documents, drawn from all that may be learned from.

    All classes are drawn at one rate, but a class of which this would take
    fewer than ``CLASS_ROWS`` rows is drawn at a higher one, to have about as many.
    """
    usable = labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    sizes = stored(usable.groupBy("label").agg(F.count("*").alias("n")), "class-sizes")
    share = min(1.0, limit / max(1, sizes.agg(F.sum("n")).first()[0] or 0))
    shares = sizes.select("label", F.greatest(F.lit(share), F.least(F.lit(1.0), CLASS_ROWS / F.col("n"))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < (F.col("share") * (1 << 30)).cast("long")
    chosen = usable.join(F.broadcast(shares), "label").filter(drawn).select("doc_id", "label")
    # The sample is bounded by ``limit`` and ``CLASS_ROWS`` for each class, so it can be broadcast.
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id"), "sample")
