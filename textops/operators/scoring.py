"""Request validation, keyword tagging and linear-model scoring.

Scoring reads the weights table once: it has one row per vocabulary term,
bounded by the vectoriser's ``max_features``.  Each text is then scored where
it lies, as a sparse vector inside the JVM, so scoring adds no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Tp

from textops.functions import text as T
from textops.operators import features as FT

KEYWORD_TYPE = Tp.ArrayType(Tp.StructType([
    Tp.StructField("text", Tp.StringType()),
    Tp.StructField("type", Tp.StringType()),
]))


def validate_requests(requests: DataFrame, text_col: str = "text", min_len: int = 1,
                      max_len: int = 10_000) -> DataFrame:
    """Add ``valid`` and ``reason`` ('missing', 'too_short', 'too_long' or null).

    Length counts Unicode code points; whitespace-only text is valid.
    """
    length = T.code_point_length(text_col)
    reason = (F.when(F.col(text_col).isNull(), F.lit("missing"))
              .when(length < min_len, F.lit("too_short"))
              .when(length > max_len, F.lit("too_long")))
    return requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def distinct_requests(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per request id (client retries repeat a row exactly)."""
    return requests.dropDuplicates([id_col])


def dictionary_row(dictionary: DataFrame) -> DataFrame:
    """The whole dictionary as one row: ``_phrases array<struct<ordinal, text, type>>`` in order."""
    entry = F.struct("ordinal", F.col("phrase").alias("text"), F.col("category").alias("type"))
    return dictionary.agg(F.sort_array(F.collect_list(entry)).alias("_phrases"))


def tag_keywords(df: DataFrame, dictionary: DataFrame, text_col: str = "text",
                 out_col: str = "keywords") -> DataFrame:
    """Add every dictionary phrase contained in the lower-cased text, once, in
    ordinal order, as ``array<struct<text, type>>``.  Substring match: no
    word boundaries, so overlapping phrases both match.

    The dictionary travels as one row that holds all its phrases in order.
    """
    phrases = dictionary_row(dictionary)
    lowered = F.coalesce(F.lower(F.col(text_col)), F.lit(""))
    found = F.transform(F.filter("_phrases", lambda k: F.contains(lowered, k["text"])),
                        lambda k: F.struct(k["text"].alias("text"), k["type"].alias("type")))
    return df.join(F.broadcast(phrases)).withColumn(out_col, found.cast(KEYWORD_TYPE)).drop("_phrases")


@dataclass
class LinearModel:
    """A weights table held on the driver (at most ``max_features`` terms)."""

    terms: list[str]
    idf: list[float]
    coef: list[float]
    bias: float | None

    @classmethod
    def collect(cls, weights: DataFrame) -> "LinearModel":
        rows = weights.select("term", "idf", "coef", "bias").orderBy("idx").collect()
        bias = next((r["bias"] for r in rows if r["bias"] is not None), None)
        return cls([r["term"] for r in rows], [r["idf"] for r in rows], [r["coef"] for r in rows], bias)


def _with_entry_sum(df: DataFrame, vector_col: str, out_col: str) -> DataFrame:
    """Replace a sparse vector column by the sum of its entries."""
    total = F.aggregate(F.unwrap_udt(vector_col)["values"], F.lit(0.0), lambda a, x: a + x)
    return df.withColumn(out_col, total).drop(vector_col)


def margins(df: DataFrame, weights: DataFrame, text_col: str = "text", id_col: str = "request_id",
            ngram_max: int = 2) -> DataFrame:
    """Add ``margin`` = bias + sum over vocabulary terms of L2-normalised
    TF-IDF weight x coef.  A text with no vocabulary term gets the bias.
    Rows without an id are left out.
    """
    model = LinearModel.collect(weights)
    df = df.where(F.col(id_col).isNotNull())
    bias = F.lit(model.bias).cast("double")
    if not model.terms:
        return df.withColumn("margin", bias)
    vectors = FT.vectorize(df, FT.Vocabulary(model.terms, model.idf, ngram_max), text_col, "_features")
    weighted = ElementwiseProduct(scalingVec=DenseVector(model.coef), inputCol="_features",
                                  outputCol="_parts").transform(vectors).drop("_features")
    return _with_entry_sum(weighted, "_parts", "_dot").withColumn("margin", bias + F.col("_dot")).drop("_dot")


def sigmoid(margin) -> F.Column:
    m = F.col(margin) if isinstance(margin, str) else margin
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predict_sentiment(df: DataFrame, weights: DataFrame, text_col: str = "text",
                      id_col: str = "request_id", ngram_max: int = 2) -> DataFrame:
    """Add ``sentiment`` ('positief' when p > 0.5, so a tie is negative) and
    ``confidence`` = max(p, 1 - p) to 3 places."""
    scored = margins(df, weights, text_col, id_col, ngram_max)
    p = sigmoid("margin")
    return (scored
            .withColumn("_p", p)
            .withColumn("sentiment", F.when(F.col("_p") > 0.5, "positief").otherwise("negatief"))
            .withColumn("confidence", F.round(F.greatest(F.col("_p"), 1 - F.col("_p")), 3))
            .drop("_p", "margin"))


def fallback_score(df: DataFrame, weights: DataFrame, text_col: str = "text",
                   id_col: str = "request_id") -> DataFrame:
    """Portable scorer: own tokenizer, length-normalised counts, no L2 norm.

    margin = bias + sum over distinct known tokens of (count / N) x idf x coef
    with N all tokens.  No tokens gives null sentiment and confidence.
    """
    model = LinearModel.collect(weights)
    tokens = F.coalesce(T.fallback_tokens(text_col), F.array().cast("array<string>"))
    rows = df.where(F.col(id_col).isNotNull()).withColumn("_tokens", tokens)
    if model.terms:
        scale = [i * c for i, c in zip(model.idf, model.coef)]
        rows = _with_entry_sum(FT.scaled_counts(rows, model.terms, scale, "_tokens", "_parts"), "_parts", "_sum")
    else:
        rows = rows.withColumn("_sum", F.lit(0.0))
    p = sigmoid(F.lit(model.bias).cast("double") + F.col("_sum") / F.size("_tokens"))
    out = rows.withColumn("_p", F.when(F.size("_tokens") > 0, p))
    return (out.withColumn("sentiment", F.when(F.col("_p").isNull(), F.lit(None).cast("string"))
                           .when(F.col("_p") > 0.5, "positief").otherwise("negatief"))
            .withColumn("confidence", F.greatest(F.col("_p"), 1 - F.col("_p")))
            .drop("_tokens", "_sum", "_p"))


def analyze(requests: DataFrame, weights: DataFrame, dictionary: DataFrame,
            id_col: str = "request_id", text_col: str = "text",
            ngram_max: int = 2) -> tuple[DataFrame, DataFrame]:
    """Validate, score and tag requests: returns ``(scored, rejects)``."""
    checked = validate_requests(distinct_requests(requests, id_col), text_col)
    valid = checked.where("valid").drop("valid", "reason")
    rejects = checked.where(~F.col("valid")).select(id_col, "reason")
    scored = tag_keywords(predict_sentiment(valid, weights, text_col, id_col, ngram_max),
                          dictionary, text_col, "keywords")
    return scored, rejects
