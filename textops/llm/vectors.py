"""Shared steps of the vector searches: reading vectors, keeping the best matches, and scanning in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK = 4096


def usable_vectors(df: DataFrame, to_double: Callable[[np.ndarray], np.ndarray] = lambda v: v,
                   skip_zero: bool = False) -> DataFrame:
    """(vec_id, vec, length) of rows whose vector has only finite components.

    ``to_double`` changes the components of a vector; ``length`` is the
    Euclidean norm after that.  Null vectors and vectors with null, NaN or
    infinite components are left out, and so are zero vectors on request.
    """

    def usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
                if vector is None:
                    continue
                vec = np.asarray(vector, dtype=np.float64)
                if np.isfinite(vec).all() and (vec.any() or not skip_zero):
                    vec = to_double(vec)
                    out.append((vec_id, vec, float(np.sqrt(vec @ vec))))
            yield pd.DataFrame(out, columns=["vec_id", "vec", "length"])

    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    return rows.mapInPandas(usable, "vec_id long, vec array<double>, length double")


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled up with zeros."""
    flat = column.combine_chunks()
    flat = flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)
    sizes = np.asarray(flat.value_lengths())
    values = flat.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == dim).all():
        return values.reshape(len(sizes), dim)
    out = np.zeros((len(sizes), dim))
    out[np.arange(dim) < sizes[:, None]] = values
    return out


def second_moments(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sum of v v^T over all vectors: one dim x dim matrix from each task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = matrix(pa.chunked_array([batch["vec"]]), dim)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(dim, dtype=np.int32), "row": list(total)})

    parts = vectors.select("vec").mapInArrow(partial, "i int, row array<double>")
    sums = (parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    out = np.zeros((dim, dim))
    for r in sums:
        out[r.i, r.j] = r.x
    return out


class Best:
    """The k best (score, id) per query so far; ties go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.n, self.k = n_queries, k
        self.query = self.ids = np.zeros(0, np.int64)
        self.score = np.zeros(0)
        self.floor = np.full(n_queries, -np.inf)  # k-th best score

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.ids, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        new = np.ones(len(query), bool)  # a vector can come from several lists
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, score = query[new], ids[new], score[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.query, self.ids, self.score = query[keep], ids[keep], score[keep]
        full = rank == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])


def candidates_above(scores: np.ndarray, floor: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a queries x candidates matrix that can be among a query's k best."""
    cut = floor
    if scores.shape[1] > k:
        cut = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero((scores >= (cut - slack)[:, None]) & (scores > -np.inf))


def best_overall(found: DataFrame, k: int, score_type: str) -> DataFrame:
    """The k best of each query from the k best of each block."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast(score_type).alias("score")))
