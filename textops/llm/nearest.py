"""Approximate nearest neighbours by inner product, from balanced posting lists.

A bounded sample is halved again and again at the median, which gives lists of
nearly equal size; their means are the centroids.  Every vector goes to its
nearest centroid's list, and vectors near a boundary also to the next lists.
A query walks a neighbour graph over the centroids and scans only the lists
nearest to it.  How many these are is measured for each table: a sample of the
queries is answered by brute force, and lists are added until they hold
``RECALL`` of its true neighbours.

Distances are taken after adding one coordinate that gives all vectors the
same length, so that the nearest vector is the one with the largest product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.llm.common import stored
from textops.llm.vectors import QUERY_BLOCK, Best, best_overall, candidates_above, matrix, usable_vectors
from textops.session import table

SAMPLE_ROWS = 50_000
LIST_ROWS = 512
MAX_LISTS = 8192
COPIES = 4
COPY_RATIO = 1.05
#: Fewest lists that a query scans.
PROBE_LISTS = 128
#: Share of the true neighbours that the scanned lists must hold, measured on SAMPLE_QUERIES queries.
RECALL = 0.95
SAMPLE_QUERIES = 256
SHELF_ROWS = 32_768


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with a coordinate added that brings them all to length ``radius``."""
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


def balanced_centroids(sample: np.ndarray, n_lists: int, seed: int = 5) -> np.ndarray:
    """Means of equal parts of the sample, halved along the line between two far points."""
    rng = np.random.default_rng(seed)
    parts = [np.arange(len(sample))]
    while len(parts) < n_lists and len(parts[0]) > 1:
        halves = []
        for part in parts:
            rows = sample[part]
            a = rows[rng.integers(len(rows))]
            for _ in range(3):  # two-means with a median cut
                b = rows[np.argmax(((rows - a) ** 2).sum(axis=1))] if _ == 0 else rows[side].mean(axis=0)
                a = a if _ == 0 else rows[~side].mean(axis=0)
                along = rows @ (b - a)
                side = np.argsort(np.argsort(along, kind="stable")) >= len(rows) // 2
            halves += [part[~side], part[side]]
        parts = sorted((p for p in halves if len(p)), key=len, reverse=True)
    return np.unique(np.stack([sample[p].mean(axis=0) for p in parts]), axis=0)


class CentroidGraph:
    """Neighbour graph over the centroids, searched best first."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        self.squares = (centroids ** 2).sum(axis=1)
        near = np.argsort(self.squares[None, :] - 2 * centroids @ centroids.T, axis=1)[:, :degree + 1]
        links = [set(row.tolist()) for row in near]
        for i, row in enumerate(near.tolist()):
            for j in row:
                links[j].add(i)
        # A ring keeps the graph in one piece.
        self.links = [np.array(sorted((s | {(i + 1) % len(links)}) - {i}), dtype=np.int64) for i, s in enumerate(links)]

    def search(self, query: np.ndarray, n: int) -> np.ndarray:
        """About the n nearest centroids, nearest first."""
        if 16 * n >= len(self.centroids):  # comparing with all is cheaper than a long walk
            return np.argsort(self.squares - 2 * (self.centroids @ query), kind="stable")[:n]
        size = float(query @ query)
        seen = np.zeros(len(self.centroids), bool)
        seen[0] = True
        first = size + self.squares[0] - 2 * float(self.centroids[0] @ query)
        queue, found = [(first, 0)], [(-first, 0)]
        while queue:
            distance, node = heapq.heappop(queue)
            if len(found) >= n and distance > -found[0][0]:
                break
            new = self.links[node][~seen[self.links[node]]]
            seen[new] = True
            far = size + self.squares[new] - 2 * (self.centroids[new] @ query)
            for d, i in zip(far.tolist(), new.tolist(), strict=True):
                if len(found) < n or d < -found[0][0]:
                    heapq.heappush(queue, (d, i))
                    heapq.heappush(found, (-d, i))
                    if len(found) > n:
                        heapq.heappop(found)
        found.sort(reverse=True)
        return np.array([i for _, i in found])

    def lists(self, vec: np.ndarray, radius: float, n: int) -> np.ndarray:
        """The n lists to scan for a vector, which is brought to the length of the indexed ones."""
        query = np.zeros(self.centroids.shape[1])
        size = min(len(query) - 1, len(vec))
        query[:size] = vec[:size]
        return self.search(query * (radius / max(float(np.sqrt(query @ query)), 1e-300)), n)


def posting_lists(vectors: DataFrame, centroids: np.ndarray, radius: float, copies: int = COPIES,
                  copy_ratio: float = COPY_RATIO) -> DataFrame:
    """(list, vec_id, vec): each vector in its nearest list and in others nearly as near."""
    dim = centroids.shape[1] - 1
    squares = (centroids ** 2).sum(axis=1)
    copies = min(copies, len(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = lifted(matrix(pa.chunked_array([batch["vec"]]), dim), radius)
            for at in range(0, len(rows), 2048):
                part = rows[at:at + 2048]
                far = np.sqrt(np.maximum((part ** 2).sum(axis=1)[:, None] + squares - 2 * part @ centroids.T, 0))
                lists = np.argpartition(far, copies - 1, axis=1)[:, :copies]
                far = np.take_along_axis(far, lists, axis=1)
                i, j = np.nonzero(far <= copy_ratio * far.min(axis=1)[:, None])
                taken = batch.take(pa.array(at + i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[i, j].astype(np.int32)), taken["vec_id"], taken["vec"]], ["list", "vec_id", "vec"])

    return vectors.select("vec_id", "vec").mapInArrow(assign, "list int, vec_id long, vec array<double>")


def true_neighbours(ids: np.ndarray, vectors: np.ndarray, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of a few queries, by comparing them with all candidates."""
    dim = vectors.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            rows, names = matrix(pa.chunked_array([batch["vec"]]), dim), batch["vec_id"].to_numpy()
            scores = vectors @ rows.T
            scores[ids[:, None] == names] = -np.inf
            i, j = candidates_above(scores, best.floor, k)
            best.add(i, names[j], scores[i, j])
        yield pa.RecordBatch.from_pydict({"query_id": ids[best.query], "vec_id": best.ids, "score": best.score})

    found = candidates.select("vec_id", "vec").mapInArrow(scan, "query_id long, vec_id long, score double")
    return best_overall(found, k, "double")


def lists_to_probe(queries: DataFrame, candidates: DataFrame, lists: DataFrame, centroids: np.ndarray, radius: float,
                   k: int, least: int = PROBE_LISTS, recall: float = RECALL, sample_queries: int = SAMPLE_QUERIES) -> int:
    """How many lists a query must scan to find ``recall`` of its true neighbours, measured on a sample of the queries."""
    if least >= len(centroids):
        return len(centroids)
    sample = (queries.select("vec_id", "vec").orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(sample_queries)
              .toArrow().to_pandas().drop_duplicates("vec_id"))
    ids = sample["vec_id"].to_numpy(np.int64)
    vectors = matrix(pa.chunked_array([pa.array(sample["vec"], pa.list_(pa.float64()))]), centroids.shape[1] - 1)
    truth = true_neighbours(ids, vectors, candidates, k).select("query_id", "vec_id")
    held = lists.select("list", "vec_id").join(F.broadcast(truth), "vec_id").toPandas()
    pair = held.groupby(["query_id", "vec_id"]).ngroup().to_numpy()
    query = pd.Index(ids).get_indexer(held["query_id"])
    graph, n = CentroidGraph(centroids), least
    while n < len(centroids) and len(held):
        chosen = np.zeros((len(ids), len(centroids)), bool)
        for row, vec in zip(chosen, vectors, strict=True):
            row[graph.lists(vec, radius, n)] = True
        hit = np.bincount(pair, chosen[query, held["list"]]) > 0
        if hit.mean() >= recall:
            break
        n += -(-n // 4)
    return min(n, len(centroids))


def _scan(queries: pa.Table, shelf: pa.Table, k: int, dim: int) -> pa.Table:
    """The k best of one shelf's lists for the queries that chose them."""
    q_ids, c_ids = queries["vec_id"].to_numpy(), shelf["vec_id"].to_numpy()
    best = Best(len(q_ids), k)
    if len(q_ids) and len(c_ids):
        q, lists = matrix(queries["vec"], dim), shelf["list"].to_numpy()
        order = np.argsort(lists, kind="stable")
        c, c_ids, lists = matrix(shelf["vec"], dim)[order], c_ids[order], lists[order]
        wanted = queries["lists"].combine_chunks()
        asks = np.repeat(np.arange(len(q_ids)), np.asarray(wanted.value_lengths()))
        asked = wanted.flatten().to_numpy()
        for name in np.unique(asked):
            mine = asks[asked == name]
            low, high = np.searchsorted(lists, [name, name + 1])
            for at in range(low, high, 1024):
                part = slice(at, min(at + 1024, high))
                scores = q[mine] @ c[part].T
                scores[q_ids[mine][:, None] == c_ids[part]] = -np.inf
                i, j = candidates_above(scores, best.floor[mine], k, slack=1e-12 * (1 + np.abs(scores[np.isfinite(scores)]).max(initial=0)))
                # Row by row, equal vectors get exactly equal scores, whatever their place in a block.
                exact = np.concatenate([np.zeros(0)] + [
                    np.einsum("ij,ij->i", q[mine[i[s:s + 65536]]], c[part][j[s:s + 65536]]) for s in range(0, len(i), 65536)])
                best.add(mine[i], c_ids[part][j], exact)
    return pa.table({"query_id": q_ids[best.query], "vec_id": best.ids, "score": best.score})


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int, list_rows: int = LIST_ROWS,
                       probe_lists: int = PROBE_LISTS, recall: float = RECALL,
                       shelf_rows: int = SHELF_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query.

    Both inputs come from ``usable_vectors``.  The centroids are fitted on at
    most about ``SAMPLE_ROWS`` vectors; all vectors are indexed.  A query scans
    ``probe_lists`` lists, or as many more as ``recall`` takes.  Lists longer
    than a shelf are spread over several shelves and still scanned in full.
    """
    spark = candidates.sparkSession
    n, dim, radius = candidates.agg(F.count("*"), F.max(F.size("vec")), F.max("length")).first()
    schema = "query_id long, vec_id long, score double"
    if not n:
        return best_overall(spark.createDataFrame([], schema), k, "double")
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / n) * (1 << 30))
    sample = candidates.filter(share).select("vec").toArrow()
    if not sample.num_rows:
        sample = candidates.select("vec").limit(1).toArrow()
    centroids = balanced_centroids(lifted(matrix(sample["vec"], dim), radius), min(MAX_LISTS, -(-n // list_rows)))
    lists = stored(posting_lists(candidates, centroids, radius), "posting-lists")
    n_probes = lists_to_probe(queries, candidates, lists, centroids, radius, k, probe_lists, recall)

    # A shelf is what one task scans: whole lists, or even parts of long ones.
    sizes = lists.groupBy("list").agg(F.count("*").alias("n"))
    parts = (F.col("n") / (shelf_rows // 4)).cast("int") + 1
    shelves = max(1, -(-lists.count() // shelf_rows))
    layout = sizes.select("list", parts.alias("parts"))
    shelf = F.pmod(F.xxhash64("list", "part"), F.lit(shelves)).cast("int")
    on_shelves = (lists.join(F.broadcast(layout), "list")  # at most MAX_LISTS rows
                  .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
                  .select(shelf.alias("shelf"), "list", "vec_id", "vec"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = CentroidGraph(centroids)
        for batch in batches:
            chosen = [graph.lists(vec, radius, n_probes).astype(np.int32) for vec in batch["vec"]]
            yield batch.assign(lists=chosen)

    blocks = max(1, -(-queries.count() // query_block))
    probes = (queries.select("vec_id", "vec").mapInPandas(choose, "vec_id long, vec array<double>, lists array<int>")
              .select("vec_id", "vec", F.explode("lists").alias("list")).join(F.broadcast(layout), "list")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy(shelf.alias("shelf"), "vec_id").agg(F.first("vec").alias("vec"), F.collect_set("list").alias("lists"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    dealt = on_shelves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    probes = probes.toDF(*probes.columns)  # both sides stem from the lists; new columns tell them apart
    found = (probes.groupBy("shelf", "block").cogroup(dealt.groupBy("shelf", "block"))
             .applyInArrow(lambda q, c: _scan(q, c, k, dim), schema))
    return best_overall(found, k, "double")


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 20th embedding's 20 nearest among all embeddings."""
    vectors = stored(usable_vectors(table(spark, tables_dir, "embeddings"), skip_zero=True), "vectors")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
