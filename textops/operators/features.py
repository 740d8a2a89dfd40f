"""Text features: n-gram terms, vocabulary fitting and TF-IDF.

Terms are built with Spark SQL expressions.  The vocabulary is fitted with
two aggregations (per row and term, then per term) and capped at
``max_features`` terms, so it is bounded and safe to broadcast or to hand to
MLlib.  TF-IDF comes in two forms: a long ``(id, term, weight)`` table for
SQL-style work, and sparse MLlib vectors built entirely in the JVM
(``CountVectorizerModel`` -> ``ElementwiseProduct`` -> ``Normalizer``).

The IDF is the smoothed ``ln((1 + n) / (1 + df)) + 1``; MLlib's ``IDF``
omits the final ``+ 1``, so it is applied as an element-wise product.
Training rows may carry a ``weight`` (how many identical copies a row
stands for); document frequencies, totals and n then count copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textops.functions import text as T

VOCAB_COLUMNS = ["term", "idx", "df", "total", "idf"]


def ngram_terms(df: DataFrame, text_col: str = "text_clean", id_col: str = "review_id",
                ngram_max: int = 2) -> DataFrame:
    """``(id, terms)``: unigrams then adjacent pairs, lower-cased, repeats kept."""
    return df.select(F.col(id_col), T.ngram_terms(text_col, ngram_max).alias("terms"))


def _weight(df: DataFrame) -> F.Column:
    return F.col("weight") if "weight" in df.columns else F.lit(1.0)


def count_terms(rows: DataFrame, text_col: str = "text", ngram_max: int = 2) -> DataFrame:
    """``term, df, total``: in how many rows each term occurs, and how often.

    Every row is one document; both sums count copies via ``weight``.
    """
    base = (rows.select(_weight(rows).alias("_w"), T.term_tokens(text_col).alias("_tok"))
            .select("_w", T.ngrams_of_tokens("_tok", ngram_max).alias("_terms"))
            .select("_w", "_terms", F.array_distinct("_terms").alias("_once")))
    # Each row emits its distinct terms once (document frequency), then every
    # term occurrence (total count), so one aggregation by term does both
    # sums and combines them map-side; no (row, term) pairs are shuffled.
    emitted = base.select("_w", F.size("_once").alias("_n_once"),
                          F.posexplode(F.concat("_once", "_terms")).alias("_pos", "term"))
    once = F.when(F.col("_pos") < F.col("_n_once"), 1).otherwise(0)
    return (emitted.groupBy("term")
            .agg(F.sum(F.col("_w") * once).alias("df"), F.sum(F.col("_w") * (1 - once)).alias("total")))


def fit_vocabulary(rows: DataFrame, text_col: str = "text", ngram_max: int = 2, min_df: int = 2,
                   max_features: int = 5000, counts: DataFrame | None = None) -> DataFrame:
    """Fit the vocabulary: ``term, idx, df, total, idf``.

    Every row is one document.  Terms in fewer than ``min_df`` rows are dropped, then the ``max_features``
    terms with the largest total count are kept (ties by term), indexed in
    term order.  ``n`` is the number of rows (copies counted via ``weight``).

    Several vocabularies of the same rows can share ``counts``, the rows'
    ``count_terms`` with the largest ``ngram_max`` among them.
    """
    n = rows.agg(F.sum(_weight(rows)).alias("_n"))
    if counts is None:
        counts = count_terms(rows, text_col, ngram_max)
    elif ngram_max == 1:
        counts = counts.where(~F.contains(F.col("term"), F.lit(" ")))  # only pairs hold a space
    stats = (counts.where(F.col("df") >= min_df)
             .orderBy(F.col("total").desc(), F.col("term")).limit(max_features))
    # At most max_features rows: a single ordered window is bounded.
    indexed = stats.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    return (indexed.crossJoin(F.broadcast(n))  # one-row aggregate
            .select("term", "idx",
                    F.col("df").cast("bigint").alias("df"),
                    F.col("total").cast("bigint").alias("total"),
                    (F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
                    .alias("idf")))


@dataclass
class Vocabulary:
    """A fitted vocabulary held on the driver (at most ``max_features`` terms)."""

    terms: list[str]
    idf: list[float]
    ngram_max: int

    @classmethod
    def collect(cls, vocab: DataFrame, ngram_max: int) -> "Vocabulary":
        rows = vocab.select("term", "idx", "idf").orderBy("idx").collect()
        return cls([r["term"] for r in rows], [float(r["idf"]) for r in rows], ngram_max)

    def __len__(self) -> int:
        return len(self.terms)


def scaled_counts(df: DataFrame, terms: list[str], scale: list[float], terms_col: str,
                  out_col: str) -> DataFrame:
    """Add a sparse vector: how often each of ``terms`` occurs in the array
    ``terms_col``, times the term's ``scale``.  Needs no shuffle."""
    if not terms:
        raise ValueError("empty vocabulary")
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf")
    scaled = ElementwiseProduct(scalingVec=DenseVector(scale), inputCol="_tf", outputCol=out_col)
    return scaled.transform(counter.transform(df)).drop("_tf")


def _with_terms(df: DataFrame, text_col: str, ngram_max: int) -> DataFrame:
    """Add ``_terms``; a null text has none."""
    return (df.withColumn("_tok", T.term_tokens(F.coalesce(F.col(text_col), F.lit(""))))
            .withColumn("_terms", T.ngrams_of_tokens("_tok", ngram_max)).drop("_tok"))


def vectorize(df: DataFrame, vocab: Vocabulary, text_col: str = "text",
              features_col: str = "features") -> DataFrame:
    """Add sparse L2-normalised TF-IDF vectors (index = vocabulary idx).

    Counting, IDF scaling and normalisation are MLlib transformers, so the
    whole step stays in the JVM and needs no shuffle.  A null text has no terms.
    """
    scaled = scaled_counts(_with_terms(df, text_col, vocab.ngram_max), vocab.terms, vocab.idf, "_terms", "_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
    return norm.transform(scaled).drop("_terms", "_tfidf")


@dataclass
class CountedTexts:
    """Rows whose texts were counted once, for every vocabulary within ``terms``.

    ``rows`` holds the sparse vector ``counts``: how often each of ``terms``
    occurs in the row's text.
    """

    rows: DataFrame
    terms: list[str]

    @classmethod
    def count(cls, df: DataFrame, vocabs: Sequence[Vocabulary], text_col: str = "text") -> "CountedTexts":
        """Replace the text by its counts of all terms of ``vocabs``."""
        terms = sorted({t for v in vocabs for t in v.terms})
        if not terms:
            raise ValueError("empty vocabulary")
        with_terms = _with_terms(df, text_col, max(v.ngram_max for v in vocabs)).drop(text_col)
        counter = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="counts")
        return cls(counter.transform(with_terms).drop("_terms"), terms)

    def positions(self, vocab: Vocabulary) -> list[int]:
        """Where each term of ``vocab`` stands in ``terms``."""
        at = {t: i for i, t in enumerate(self.terms)}
        return [at[t] for t in vocab.terms]

    def vectorize(self, vocab: Vocabulary, features_col: str = "features") -> DataFrame:
        """The vectors of ``vectorize`` with each term at its place in
        ``terms``; terms outside ``vocab`` weigh 0."""
        if not vocab.terms:
            raise ValueError("empty vocabulary")
        scale = np.zeros(len(self.terms))
        scale[self.positions(vocab)] = vocab.idf
        scaled = ElementwiseProduct(scalingVec=DenseVector(scale), inputCol="counts", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
        return norm.transform(scaled.transform(self.rows)).drop("counts", "_tfidf")


def tfidf(df: DataFrame, vocab: DataFrame, text_col: str = "text_clean", id_col: str = "review_id",
          ngram_max: int = 2) -> DataFrame:
    """Long TF-IDF: ``(id, term, weight)`` with weights L2-normalised per row.

    The entries of each row's vector, with the terms named by a broadcast
    join: the vocabulary has at most ``max_features`` rows.
    """
    fitted = Vocabulary.collect(vocab, ngram_max)
    if not fitted.terms:
        return df.where(F.lit(False)).select(id_col, F.lit("").alias("term"), F.lit(0.0).alias("weight"))
    vector = F.unwrap_udt("_v")
    entries = (vectorize(df.select(id_col, text_col), fitted, text_col, "_v")
               .select(id_col, F.inline(F.arrays_zip(vector["indices"].alias("idx"), vector["values"].alias("weight")))))
    names = df.sparkSession.createDataFrame(list(enumerate(fitted.terms)), "idx int, term string")
    return (entries.where(F.col("weight") > 0)
            .join(F.broadcast(names), "idx")
            .select(id_col, "term", "weight"))
