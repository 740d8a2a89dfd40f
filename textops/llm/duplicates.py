"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Documents are sets of five-word shingles, and two of them link when the sets
overlap by at least ``THRESHOLD``.  All shingles have one common order in which
widespread ones come last.  Linked sets differ so little that they share one
of their first shingles, so each of these is the centre of a region that holds
every document near its boundary.  For two documents of a region, the shingles
before the shared one and the triangle inequality on the set sizes give a least
distance; only pairs under the limit are compared.

A region first compares its documents with one pivot, its lowest document.
What links to the pivot is one component and needs no further comparison
within it; the pairs that are still apart are compared in a second join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from textops.llm.common import free_memory, restricted, stored, texts_of, use_small_batches
from textops.llm.components import connected_components
from textops.llm.shingles import mixed, shingle_sets
from textops.session import table

#: Similarity in percent: sets link when 100 * |a and b| >= THRESHOLD * |a or b|.
THRESHOLD = 80
#: A shingle is widespread when it is in this many documents of one task, and more than one in COMMON_SHARE of them.
COMMON_DOCS = 3
COMMON_SHARE = 16_384
#: Most widespread shingles that are ordered last; it bounds what is broadcast and has no effect on results.
COMMON_SHINGLES = 100_000
SKETCH_PARTS = 256
#: Shingles of a task that are counted together.
COUNTED_SHINGLES = 2_000_000


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that stand for a set."""
    return int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mixed(shingles).sum(dtype=np.uint64).view(np.int64))


_SUMMARY = pa.schema([("document", pa.bool_()), *((name, pa.int64()) for name in ["doc_id", "n", "high", "low"])])


def _summary_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_SUMMARY)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SUMMARY, strict=True)], schema=_SUMMARY)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and digest, then a row per shingle that is widespread in this task."""
    seen, counts, documents = set(), {}, 0
    waiting: list[np.ndarray] = []

    def count() -> None:
        # Sorted in place, as nearly all shingles of a batch stand in one document only.
        every = np.concatenate(waiting)
        waiting.clear()
        every.sort()
        names, more = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        for name, k in zip(names.view(np.int64).tolist(), more.tolist(), strict=True):
            counts[name] = counts.get(name, 0) + k + 1

    for batch in batches:
        rows = []
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(texts_of(batch)), strict=True):
            digest = _digest(shingles)
            rows.append((True, doc_id, len(shingles), *digest))
            if digest not in seen and len(shingles):
                seen.add(digest)
                waiting.append(shingles)
        documents += len(rows)
        yield _summary_rows(rows)
        if sum(map(len, waiting)) >= COUNTED_SHINGLES:
            count()
        free_memory()
    if waiting:
        count()
    least = max(COMMON_DOCS, documents // COMMON_SHARE)
    common = [(False, None, n, name, 0) for name, n in counts.items() if n >= least]
    yield _summary_rows(common)


def _ordered(shingles: np.ndarray, common: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The set in the common order: by how widespread a shingle is, then by hash."""
    if not len(common):
        return shingles
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    n = np.where(common[at] == shingles, frequency[at], 0)
    return shingles[np.argsort(n, kind="stable")]


def region_entries(docs: DataFrame, common: np.ndarray, frequency: np.ndarray, threshold: int) -> DataFrame:
    """(region, doc_id, n, place): the regions that each set must enter so that linked sets meet.

    ``place`` counts the set's shingles before the region's own.  Exact copies
    in one task enter once.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((common, frequency))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            regions, ids, sizes, places = [], [], [], []
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(texts_of(batch)), strict=True):
                digest = _digest(shingles)
                if not len(shingles) or digest in seen or doc_id is None:
                    continue
                seen.add(digest)
                n = len(shingles)
                first = n - -(-threshold * n // 100) + 1
                regions.append(_ordered(shingles, *broadcast.value)[:first])
                ids.append(np.full(first, doc_id))
                sizes.append(np.full(first, n, np.int32))
                places.append(np.arange(first, dtype=np.int32))
            if regions:
                yield pa.RecordBatch.from_pydict({
                    "region": np.concatenate(regions).view(np.int64), "doc_id": np.concatenate(ids),
                    "n": np.concatenate(sizes), "place": np.concatenate(places)})
            regions, ids, sizes, places = [], [], [], []
            free_memory()

    return docs.select("doc_id", "text").mapInArrow(entries, "region long, doc_id long, n int, place int")


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by region, those whose region has another row."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        region = rows["region"].to_numpy()
        same = region[1:] == region[:-1]
        keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        # The last row waits for its successor; when it already has a partner, it is sent twice at most.
        yield from rows.filter(pa.array(keep)).to_batches()
        held = rows.slice(len(rows) - 1).combine_chunks().to_batches()[0]


def _can_link(a: str, b: str, threshold: int) -> Column:
    """Whether two entries of a region can belong to linked sets.

    With ``i`` and ``j`` shingles before the shared one, the sets differ in at
    least i + j + |(n_a - i) - (n_b - j)| shingles, and linked sets differ in at
    most (n_a + n_b) * (100 - threshold) / (100 + threshold).
    """
    rest = F.abs((F.col(f"{a}.n") - F.col(f"{a}.place")) - (F.col(f"{b}.n") - F.col(f"{b}.place")))
    apart = F.col(f"{a}.place") + F.col(f"{b}.place") + rest
    return apart * (100 + threshold) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - threshold)


@F.pandas_udf(LongType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of shingles that two stored sets share."""
    out = np.zeros(len(a), np.int64)
    for k, (x, y) in enumerate(zip(a, b, strict=True)):
        both = np.sort(np.concatenate([np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)]))
        out[k] = (both[1:] == both[:-1]).sum()
    return pd.Series(out)


@F.pandas_udf(LongType())
def _least_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """Least number of shingles that are in one of two sets only, from their sketches."""
    x, y = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, SKETCH_PARTS).astype(np.int16) for side in (a, b))
    return pd.Series(np.abs(x - y).sum(axis=1, dtype=np.int64))


def _sketches(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(doc_id, n, sketch) of the documents in ``members``.

    A sketch counts a set's shingles in each of ``SKETCH_PARTS`` fixed parts of
    all shingles.  These are distances to fixed pivots: by the triangle
    inequality two sets differ at least as much as their counts do.
    """
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, parts = [], []
            for shingles in shingle_sets(batch["text"]):
                counts = np.bincount((shingles % SKETCH_PARTS).astype(np.int64), minlength=SKETCH_PARTS)
                sizes.append(len(shingles))
                parts.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "sketch": parts})
            free_memory()

    ids = stored(members.select("doc_id").distinct(), "member-ids")
    return stored(restricted(docs, ids, "doc_id").mapInPandas(sketches, "doc_id long, n long, sketch binary"), "sketches")


def _sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``pairs``."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [s.tobytes() for s in shingle_sets(batch["text"])]})
            free_memory()

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    return stored(restricted(docs, ids, "doc_id").mapInPandas(sets, "doc_id long, shingles binary"), "compared-sets")


def _links(docs: DataFrame, sketches: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    def side(table: DataFrame, x: str) -> DataFrame:
        return table.select(*(F.col(c).alias(x if c == "doc_id" else f"{x}_{c}") for c in table.columns))

    most = (F.col("a_n") + F.col("b_n")) * (100 - threshold)
    close = stored(pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b")
                   .filter(_least_difference("a_sketch", "b_sketch") * (100 + threshold) <= most)
                   .select("a", "b", (F.col("a_n") + F.col("b_n")).alias("size")), "close-pairs")
    sets = _sets(docs, close)
    return (close.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
            .select("a", "b", "size", _overlap("a_shingles", "b_shingles").alias("both"))
            .filter(100 * F.col("both") >= threshold * (F.col("size") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id`` long, ``text``).

    ``component_id`` is the smallest id that links lead to.  Texts without words
    have no shingles and link with nothing.  Rows with the same id share its
    component; a null id stays alone, with a null component.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(docs.mapInArrow(_summaries, "document boolean, doc_id long, n long, high long, low long"), "sets")
    sets = found.filter("document").drop("document")
    common = (found.filter("not document").groupBy("high").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "high").limit(COMMON_SHINGLES).toPandas())
    names = common["high"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    # Exact copies link through their digest; only the first of them enters the join.
    copies = (sets.filter("n > 0 and doc_id is not null").groupBy("n", "high", "low").agg(F.min("doc_id").alias("b")))
    same = stored(sets.filter("doc_id is not null").join(copies, ["n", "high", "low"])
                  .select(F.col("doc_id").alias("a"), "b").filter("a != b"), "copies")
    originals = restricted(docs, stored(same.select(F.col("a").alias("doc_id")).distinct(), "copy-ids"), "doc_id", "left_anti")
    entries = region_entries(originals, names[order], common["n"].to_numpy(np.int64)[order], threshold)
    members = stored(entries.repartition("region").sortWithinPartitions("region")
                     .mapInArrow(_shared_only, entries.schema), "regions").distinct()
    sketches = _sketches(docs, members)

    first = F.min_by(F.struct("doc_id", "n", "place"), "doc_id")
    regions = members.groupBy("region").agg(first.alias("pivot"))
    with_pivot = stored(members.join(regions, "region").select(
        "region", F.struct("doc_id", "n", "place").alias("x"), "pivot"), "pivots")
    to_pivot = (with_pivot.filter((F.col("x.doc_id") != F.col("pivot.doc_id")) & _can_link("x", "pivot", threshold))
                .select(F.col("x.doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct())
    links = stored(same.union(_links(docs, sketches, to_pivot, threshold)), "pivot-links")
    joined = connected_components(links)

    # Second join: documents outside their pivot's component against all that is still apart from them.
    label = F.coalesce(F.col("component"), F.col("x.doc_id"))
    labelled = (with_pivot.join(joined, F.col("x.doc_id") == F.col("node"), "left")
                .select("region", "x", F.col("pivot.doc_id").alias("pivot"), label.alias("part")))
    pivots = labelled.filter("x.doc_id = pivot").select("region", F.col("part").alias("pivot_part")).distinct()
    labelled = stored(labelled.join(pivots, "region"), "parts")
    outside = labelled.filter("part != pivot_part").select("region", F.col("x").alias("y"), F.col("part").alias("y_part"))
    apart = (outside.join(labelled, "region")
             .filter((F.col("part") != F.col("y_part")) & (F.col("x.doc_id") != F.col("pivot")) & _can_link("x", "y", threshold))
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
             .distinct())
    more = _links(docs, sketches, apart, threshold)
    components = connected_components(links.union(more))
    return (sets.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def keep_one_per_group(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the smallest id.

    Rows that repeat an id are one document, of which one row stays.  Rows with
    a null id or a text without words all stay.
    """
    found = stored(near_duplicates(docs, threshold), "groups").filter("doc_id is not null")
    gone = stored(found.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    kept = restricted(docs, gone, "doc_id", "left_anti")
    repeated = stored(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns))
