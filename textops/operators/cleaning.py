"""Row cleaning, leftover-tag quarantine and exact deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textops.functions import text as T

CLEAN_COLUMNS = ["review_id", "text", "label", "source_file", "text_clean", "split"]


def with_clean_text(raw: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``text_clean`` and ``split`` (the path up to its first '/')."""
    return (raw
            .withColumn("text_clean", T.clean_text(text_col))
            .withColumn("split", F.substring_index(F.col("source_file"), "/", 1)))


def has_text(text_col: str = "text_clean") -> Column:
    """True for a non-null, non-empty cleaned text."""
    return F.col(text_col).isNotNull() & (F.col(text_col) != "")


def labelled_clean_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows with label 0 or 1; empty cleaned texts are still present."""
    return with_clean_text(raw).where(F.col("label").isin(0, 1)).select(*CLEAN_COLUMNS)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows with label 0 or 1 and a non-empty cleaned text.

    No deduplication and no tag check: rows with leftover tags stay.
    """
    return labelled_clean_rows(raw).where(has_text())


def clean_layer(raw: DataFrame) -> DataFrame:
    """The clean layer: one row per cleaned text among the non-empty, untagged rows.

    Equal to ``dedup_exact`` of the rows ``split_leftover_tags`` keeps, but
    each text is cleaned once.  Emptiness and leftover tags depend only on
    the cleaned text, which is the dedup key, so whole keys pass or fail and
    the checks can run on the one row kept per key.  Placed after the
    aggregate, they read the cleaned text as a column; placed before it,
    Catalyst would substitute the cleaning expression into every check and
    run its regular expressions once per check.
    """
    kept = dedup_exact(labelled_clean_rows(raw), "text_clean", "source_file")
    return kept.where(has_text() & ~T.has_leftover_tag("text_clean"))


def split_leftover_tags(clean: DataFrame, text_col: str = "text_clean") -> tuple[DataFrame, DataFrame]:
    """Separate rows whose cleaned text still holds markup: ``(kept, quarantined)``."""
    tagged = T.has_leftover_tag(text_col)
    return clean.where(~tagged), clean.where(tagged)


def _digest(col: str) -> Column:
    """SHA-256 of a column's text: 32 bytes to group and sort by, whatever its length."""
    return F.unhex(F.sha2(F.col(col).cast("string").cast("binary"), 256)).alias("_digest")


def dedup_exact(df: DataFrame, key: str = "text_clean",
                order: Sequence[str] | str = "source_file") -> DataFrame:
    """Keep one row per distinct ``key``: the one with the smallest ``order``.

    Implemented as a ``min_by`` aggregate rather than a window so that a key
    shared by a large share of the rows is reduced map-side before the
    shuffle instead of being sorted in one task.  Rows are grouped by the
    SHA-256 of the key, so sorts compare 32 bytes, not whole texts.  ``order``
    must identify a row within its key (ties would keep an arbitrary row).
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order_cols])
    kept = (df.groupBy(_digest(key))
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")))
    return kept.select(*[F.col("_row." + c).alias(c) for c in cols])


def label_conflicts(clean: DataFrame) -> DataFrame:
    """Cleaned texts that occur under both labels, for someone to correct.

    Counts the rows under each label and names the row that ``dedup_exact``
    keeps, whose label wins.
    """
    kept = F.min_by(F.struct("text_clean", "source_file", "label"), F.col("source_file"))
    return (clean.groupBy(_digest("text_clean"))
            .agg(F.count_if(F.col("label") == 0).alias("negatives"),
                 F.count_if(F.col("label") == 1).alias("positives"), kept.alias("_kept"))
            .where((F.col("negatives") > 0) & (F.col("positives") > 0))
            .select("_kept.text_clean", "negatives", "positives", F.col("_kept.source_file").alias("kept_source"),
                    F.col("_kept.label").alias("kept_label")))
