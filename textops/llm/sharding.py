"""Shuffle a corpus into shards in two passes.

The first pass scatters the records over buckets by a seeded hash of their id;
a bucket is small enough for one task's memory.  The second pass shuffles each
bucket (Fisher-Yates) and writes it.  Buckets laid end to end give every record
a place in one global random order, and the shards are equal stretches of it:
their row counts differ by at most one, and most buckets write to one shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from textops.session import run_dir, table

BUCKET_BYTES = 16 << 20
N_SHARDS = 40


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS, bucket_bytes: int = BUCKET_BYTES,
                 seed: int = 29) -> DataFrame:
    """Write ``docs`` as ``path/shard=N`` with a gapless ``slot`` per shard and return the written table.

    The order depends only on ids, texts and the seed.  Records without an id
    or text are kept; input columns called ``shard`` or ``slot`` are replaced.
    Ids are expected to be unique: copies of one id share a bucket.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total, n_bytes = docs.agg(F.count("*"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()
    n_buckets = max(1, -(-(n_bytes or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(n_buckets))
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("n"))
    before = W.orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    firsts = counts.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    schema = docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema

    def place(rows: pa.Table) -> pa.Table:
        first = rows["_first"][0].as_py()
        rng = np.random.default_rng([seed, rows["_bucket"][0].as_py()])
        order = np.array(pc.sort_indices(rows, sort_keys=[("doc_id", "ascending"), ("_tie", "ascending")]))
        rng.shuffle(order)  # Fisher-Yates
        spot = first + np.arange(len(order), dtype=np.int64)
        shard = spot * n_shards // total
        return (rows.take(pa.array(order)).drop_columns(["_bucket", "_first", "_tie"])
                .append_column("slot", pa.array(spot - -(-shard * total // n_shards)))
                .append_column("shard", pa.array(shard.astype(np.int32))))

    (docs.withColumn("_bucket", bucket).withColumn("_tie", F.xxhash64(*docs.columns)).join(firsts, "_bucket")
     .groupBy("_bucket").applyInArrow(place, schema)
     .write.partitionBy("shard").parquet(path))
    return spark.read.schema(schema).parquet(path)


def shard_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into 40 shuffled shards and list where each one went.

    ``law`` names what the shards share evenly: their row counts.
    """
    shards = write_shards(table(spark, tables_dir, "documents"), run_dir(spark, "corpus-shards"))
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
