"""Exact search for the largest inner products.

Candidates are laid out by descending length and cut into chunks; a query
skips a chunk whose longest vector cannot reach its k-th best score.  Inside a
chunk all vectors are rotated so that the first axes carry most of the squared
length (the right singular vectors of the whole table).  The product over these
axes, plus the product of the remaining lengths, bounds the inner product from
above (Cauchy-Schwarz), so most pairs end there; the rest are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.llm.common import stored
from textops.llm.vectors import (QUERY_BLOCK, Best, best_overall, candidates_above, matrix, second_moments,
                                 usable_vectors)
from textops.session import table

CHUNK_ROWS = 16_384
STEP_ROWS = 1024
HEAD_SHARE = 0.8


def _scan(queries: pa.Table, chunk: pa.Table, k: int, rotation: np.ndarray, head: int) -> pa.Table:
    """The k best candidates of one chunk for one block of queries."""
    dim = len(rotation)
    q_ids, c_ids = queries["vec_id"].to_numpy(), chunk["vec_id"].to_numpy()
    best = Best(len(q_ids), k)
    if len(q_ids) and len(c_ids):
        order = np.argsort(-chunk["length"].to_numpy(), kind="stable")
        c_ids, lengths = c_ids[order], chunk["length"].to_numpy()[order]
        q, c = matrix(queries["vec"], dim), matrix(chunk["vec"], dim)[order]
        q_turned, c_turned = q @ rotation, c @ rotation
        q_rest, c_rest = (np.sqrt((m[:, head:] ** 2).sum(axis=1)) for m in (q_turned, c_turned))
        q_length = queries["length"].to_numpy()
        best.floor = queries["floor"].to_numpy().copy()
        slack = 1e-9 * (1 + q_length.max() * lengths[0])
        for at in range(0, len(c_ids), STEP_ROWS):
            part = slice(at, at + STEP_ROWS)
            live = np.nonzero(q_length * lengths[at] + slack >= best.floor)[0]
            if not len(live):
                break
            bound = q_turned[live, :head] @ c_turned[part, :head].T + np.outer(q_rest[live], c_rest[part])
            open_pairs = bound + slack >= best.floor[live][:, None]
            if open_pairs.mean() > 0.1:
                scores = np.where(open_pairs, q[live] @ c[part].T, -np.inf)
            else:
                i, j = np.nonzero(open_pairs)
                scores = np.full(open_pairs.shape, -np.inf)
                scores[i, j] = np.einsum("ij,ij->i", q[live[i]], c[part][j])
            scores[q_ids[live][:, None] == c_ids[part]] = -np.inf
            i, j = candidates_above(scores, best.floor[live], k)
            best.add(live[i], c_ids[part][j], scores[i, j])
    return pa.table({"query_id": q_ids[best.query], "vec_id": best.ids, "score": best.score})


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, chunk_rows: int = CHUNK_ROWS,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, ties to the smaller id.

    Both inputs come from ``usable_vectors``.  A query never meets the
    candidate with its own id.  Shorter vectors count as filled up with zeros.
    """
    n, dim = candidates.agg(F.count("*"), F.max(F.size("vec"))).first()
    n_queries = queries.count()
    dim = max(dim or 1, 1)
    energy, axes = np.linalg.eigh(second_moments(candidates, dim))
    energy, rotation = np.maximum(energy[::-1], 0), axes[:, ::-1].copy()
    head = int(np.searchsorted(np.cumsum(energy), HEAD_SHARE * energy.sum())) + 1
    # The second key parts candidates of equal length.
    chunks = stored(candidates.repartitionByRange(max(1, -(-n // chunk_rows)), F.desc("length"), "vec_id")
                    .withColumn("chunk", F.spark_partition_id()), "vectors-by-length")
    blocks = max(1, -(-n_queries // query_block))
    in_blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    reach = chunks.groupBy("chunk").agg(F.max("length").alias("reach"))
    scan_schema = "query_id long, vec_id long, score double"

    def scanned(asked: DataFrame, among: DataFrame) -> DataFrame:
        dealt = among.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asked = asked.toDF(*asked.columns)  # both sides stem from the chunks; new columns tell them apart
        return (asked.groupBy("chunk", "block").cogroup(dealt.groupBy("chunk", "block"))
                .applyInArrow(lambda q, c: _scan(q, c, k, rotation, head), scan_schema))

    # The longest vectors come first; their k-th best score is what other chunks must beat.
    longest = reach.agg(F.max_by("chunk", "reach")).first()[0]
    first = stored(scanned(in_blocks.withColumns({"chunk": F.lit(longest).cast("int"), "floor": F.lit(float("-inf"))}),
                           chunks.filter(F.col("chunk") == longest)), "first-matches")
    floors = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
              .filter(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "floor"))
    asked = (in_blocks.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
             .join(reach.filter(F.col("chunk") != longest),
                   F.col("length") * F.col("reach") * (1 + 1e-9) >= F.col("floor")).drop("reach"))
    rest = scanned(asked, chunks.filter(F.col("chunk") != longest))
    return best_overall(first.unionByName(rest), k, "double")


def top_inner_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 50th embedding's five best partners among all embeddings, in steps of 1/256 per component."""
    vectors = stored(usable_vectors(table(spark, tables_dir, "embeddings"), lambda v: np.floor(256 * v)), "vectors")
    found = top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return found.withColumn("score", F.col("score").cast("long"))
