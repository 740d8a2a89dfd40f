"""Portable model export: a weights table plus a one-row metadata table, or one JSON file.

``export_weights`` writes ``<uri>/weights`` (term, idx, idf, coef) and
``<uri>/metadata`` (bias, classes, ngram_max, n_features) as Parquet, which
stores doubles bit for bit.  ``load_weights`` joins them back into the
model table the scorers take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.sources.layers import data_files

MODEL_COLUMNS = ["term", "idx", "idf", "coef", "bias", "classes"]


def export_weights(weights: DataFrame, uri: str, ngram_max: int = 2) -> None:
    """Write the weights and metadata tables under ``uri``, replacing any earlier export."""
    (weights.select("term", "idx", "idf", "coef").coalesce(1)
     .write.mode("overwrite").parquet(f"{uri}/weights"))
    meta = weights.agg(F.first("bias", ignorenulls=True).alias("bias"),
                       F.first("classes", ignorenulls=True).alias("classes"),
                       F.count(F.lit(1)).alias("n_features"))
    (meta.withColumn("ngram_max", F.lit(ngram_max)).coalesce(1)
     .write.mode("overwrite").parquet(f"{uri}/metadata"))


def load_weights(spark: SparkSession, uri: str) -> DataFrame:
    """Read an export back as the model table (bias and classes on every row)."""
    weights = spark.read.parquet(f"{uri}/weights")
    meta = spark.read.parquet(f"{uri}/metadata").select("bias", "classes")
    return weights.crossJoin(F.broadcast(meta)).select(*MODEL_COLUMNS)  # one-row metadata


def load_ngram_max(spark: SparkSession, uri: str) -> int:
    return int(spark.read.parquet(f"{uri}/metadata").first()["ngram_max"])


def export_size_bytes(spark: SparkSession, uri: str) -> int:
    """Total bytes of the Parquet files of an export."""
    return int(data_files(spark, uri).agg(F.sum("length")).first()[0] or 0)


JSON_MODEL_SCHEMA = "vocab map<string,int>, idf array<double>, coef array<double>, bias double, classes array<int>"


def export_json(weights: DataFrame, uri: str) -> None:
    """Write the whole model as one JSON object in one text file below ``uri``.

    Keys: vocab (term to idx), idf and coef (in idx order), bias and classes.
    The table has at most ``max_features`` rows, so one value holds it.
    """
    model = weights.agg(F.sort_array(F.collect_list(F.struct("idx", "term", "idf", "coef"))).alias("_rows"),
                        F.first("bias", ignorenulls=True).alias("bias"),
                        F.first("classes", ignorenulls=True).alias("classes"))
    rows = F.col("_rows")
    line = F.to_json(F.struct(F.map_from_arrays(rows["term"], rows["idx"]).alias("vocab"), rows["idf"].alias("idf"),
                              rows["coef"].alias("coef"), "bias", "classes"))
    model.select(line.alias("value")).coalesce(1).write.mode("overwrite").text(uri)


def load_json(spark: SparkSession, uri: str) -> DataFrame:
    """Read a JSON export as the model table; fails when a key is missing or lengths differ."""
    text = spark.read.text(uri, wholetext=True)
    model = text.select(F.from_json("value", JSON_MODEL_SCHEMA).alias("m")).select("m.*")
    read = model.select(*[F.col(c).isNull().alias(c) for c in model.columns],
                        F.size("vocab").alias("_v"), F.size("idf").alias("_i"), F.size("coef").alias("_c")).first()
    missing = [c for c in model.columns if read is None or read[c]]
    if missing:
        raise ValueError(f"model file lacks {', '.join(missing)}")
    if not read["_v"] == read["_i"] == read["_c"]:
        raise ValueError(f"model file has {read['_v']} terms, {read['_i']} idf and {read['_c']} coef values")
    return (model.select(F.explode("vocab").alias("term", "idx"), "*")
            .select("term", "idx", F.get("idf", F.col("idx")).alias("idf"), F.get("coef", F.col("idx")).alias("coef"),
                    "bias", "classes"))
