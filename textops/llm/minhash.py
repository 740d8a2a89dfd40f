"""Near-duplicate documents found with one-permutation MinHash signatures.

A text is its set of three-word shingles.  One hash function deals the shingles
over ``BINS`` bins, and the smallest hash of each bin is the signature.  An
empty bin takes the value of another bin, the first filled one in an order of
its own, which keeps the chance that two signatures agree in a bin equal to
the similarity of the sets.  Texts that agree in all ``ROWS`` bins of a band
share a bucket.

Every bucket is a star: its texts are paired with its centre only, so pairs
grow with the rows and not with their square.  Links are confirmed on the whole
sets.  A star can miss a link between two texts that are both too far from its
centre.  Texts of buckets that the links leave in several parts are therefore
joined once more, on the rarest of their shingles: texts that link share one of
these, while texts that each differ from the centre in their own way do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from textops.llm.common import restricted, stored
from textops.llm.components import connected_components
from textops.llm.shingles import mixed, shingle_sets
from textops.session import table

WORDS = 3
#: Similarity in percent: texts link when 100 * |a and b| >= THRESHOLD * |a or b|.
THRESHOLD = 85
#: At a similarity of 0.85 two texts share none of the 32 bands once in 10**8 pairs.
BINS = 160
ROWS = 5
#: Signatures are also kept as one bit for each bin.  Two linked texts are expected to differ in at most 7.5 % of
#: the bits, 12; more than this many, six standard deviations above, rule a link out.
MOST_BITS = 32
#: Texts with one shingle that are compared with the others as one block.
BLOCK_TEXTS = 4096

_STARTS = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_ORDER = np.stack([np.concatenate([[i], np.random.default_rng(i).permutation(np.delete(np.arange(BINS), i))])
                   for i in range(BINS)])
_PLACES = mixed(np.arange(1, BINS + 1, dtype=np.uint64))
_BITS = ["bits0", "bits1", "bits2"]
_TEXT_FIELDS = "key long, n long, bits0 long, bits1 long, bits2 long, bands array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest shingle of each bin for a sorted, non-empty set; empty bins copy the first filled bin in their order."""
    first = np.searchsorted(shingles, _STARTS)
    filled = np.diff(first, append=len(shingles)) > 0
    if not filled.all():
        first = first[_ORDER[np.arange(BINS), filled[_ORDER].argmax(axis=1)]]
    return shingles[first]


def _bands_and_bits(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each band, and one bit for each bin in three integers."""
    placed = mixed(signatures ^ _PLACES)
    bands = mixed(placed.reshape(len(placed), -1, ROWS).sum(axis=2, dtype=np.uint64))
    bits = np.zeros((len(placed), 64 * len(_BITS)), np.uint8)
    bits[:, :BINS] = (placed >> np.uint64(63)).astype(np.uint8)
    return bands.view(np.int64), np.packbits(bits, axis=1).view(np.int64)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document: its set's digest and size, and its signature as buckets and bits; null without words."""
    for batch in batches:
        sets = list(shingle_sets(batch["text"], WORDS))
        out = pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets]})
        full = np.flatnonzero(out["n"].to_numpy())
        fields = {name: np.full(len(out), None, object) for name in ["key", *_BITS, "bands"]}
        if len(full):
            bands, bits = _bands_and_bits(np.stack([signature(sets[i]) for i in full]))
            fields["key"][full] = [_digest(sets[i]) for i in full]
            for at, name in enumerate(_BITS):
                fields[name][full] = bits[:, at]
            fields["bands"][full] = list(bands)
        yield out.assign(**fields)


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for a set."""
    return int(mixed(shingles).sum(dtype=np.uint64).view(np.int64))


@F.pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of shingles that two stored sets share."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _can_link(a: str, b: str, threshold: int) -> Column:
    """Whether sizes and signature bits of two texts allow a link."""
    apart = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in _BITS), F.lit(0))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= threshold * large) & (apart <= MOST_BITS)


def _whole_sets(docs: DataFrame, texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, n, shingles) of the texts in ``keys``, computed again from the documents."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], WORDS))
            yield pd.DataFrame({"key": [_digest(s) for s in found], "n": [len(s) for s in found],
                                "shingles": [s.view(np.int64) for s in found]})

    keys = stored(keys, "keys")
    ids = stored(restricted(texts.select("key", "doc_id"), keys, "key").select("doc_id").distinct(), "ids")
    # One id can stand on several rows with different texts; only the wanted ones stay.
    found = restricted(docs, ids, "doc_id").mapInPandas(sets, "key long, n long, shingles array<long>")
    return stored(restricted(found, keys, "key").dropDuplicates(["key"]), "whole-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs of keys (a, b) whose whole sets overlap enough."""
    a, b = (sets.select(F.col("key").alias(x), F.col("shingles").alias(f"{x}_set"), F.col("n").alias(f"{x}_n")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").withColumn("both", _shared("a_set", "b_set"))
    return both.filter(100 * F.col("both") >= threshold * (F.col("a_n") + F.col("b_n") - F.col("both"))).select("a", "b")


def _rare_pairs(sets: DataFrame, parts: DataFrame, plain: DataFrame, threshold: int) -> DataFrame:
    """Pairs of keys (a, b) in different parts that share one of their rarest shingles and can link.

    With the shingles of every set in one order, rare ones first, two linked
    sets have a common shingle within their first n - threshold * n / 100 + 1.
    With ``i`` and ``j`` shingles before the first common one they differ in at
    least i + j + |(n_a - i) - (n_b - j)|.
    """
    every = sets.select("key", F.explode("shingles").alias("shingle"))
    shared = every.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    # Shingles of one text alone come first and match nothing; they only move the places of the others.
    ranked = (every.join(shared, "shingle").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("ranked"))
              .join(sets.select("key", "n"), "key").withColumn("alone", F.col("n") - F.size("ranked"))
              .withColumn("first", F.col("n") - F.ceil(F.lit(threshold) * F.col("n") / 100) + 1 - F.col("alone"))
              .filter("first > 0"))
    entries = (ranked.select("key", "alone", F.posexplode(F.slice("ranked", F.lit(1), F.col("first").cast("int"))).alias("at", "own"))
               .select("key", "own.*", (F.col("alone") + F.col("at")).alias("place"))
               .join(parts, "key").join(plain, "key"))
    entries = stored(entries.select("shingle", "texts", "place", "part", "x"), "rare-shingles")
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    a = entries.select("shingle", "x", F.col("place").alias("i"), F.col("part").alias("part_x"),
                       F.pmod("x.key", blocks).cast("int").alias("block"))
    b = entries.select("shingle", F.col("x").alias("y"), F.col("place").alias("j"), F.col("part").alias("part_y"),
                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    apart = F.col("i") + F.col("j") + F.abs((F.col("x.n") - F.col("i")) - (F.col("y.n") - F.col("j")))
    near = apart * (100 + threshold) <= (F.col("x.n") + F.col("y.n")) * (100 - threshold)
    return (a.join(b, ["shingle", "block"])
            .filter((F.col("x.key") < F.col("y.key")) & (F.col("part_x") != F.col("part_y")) & near & _can_link("x", "y", threshold))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())


def minhash_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (``doc_id`` long, ``text``).

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that has it.  Null and blank texts have no shingles and link with
    nothing.  Rows that repeat an id take part with their own texts.  A row with
    a null id links with nothing, has a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInPandas(_described, f"doc_id long, {_TEXT_FIELDS}"), "signatures")
    # Exact copies are one text from here on.
    texts = stored(rows.filter("key is not null and doc_id is not null").groupBy("key")
                   .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ["n", *_BITS, "bands"])), "texts")
    facts = F.struct("key", "n", *_BITS)
    plain = texts.select("key", facts.alias("x"))

    entries = texts.select("key", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(entries.join(sizes, "bucket"), "buckets")
    # The centre is the text that shares most buckets with others: among copies of one text, the one edited least.
    weights = members.groupBy("key").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "key").groupBy("bucket").agg(F.max(F.struct("weight", "key"))["key"].alias("centre"))
    members = stored(members.join(centres, "bucket"), "stars")
    rays = members.filter("key != centre").select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()
    close = stored(rays.join(plain.toDF("a", "x"), "a").join(plain.toDF("b", "y"), "b")
                   .filter(_can_link("x", "y", threshold)).select("a", "b"), "rays")
    sets = _whole_sets(docs, texts, close.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    links = stored(_confirmed(close, sets, threshold), "links")

    joined = connected_components(links).withColumnRenamed("node", "key")
    parted = (members.filter("size > 2").join(joined, "key", "left")
              .select("bucket", "key", F.coalesce("component", "key").alias("part")))
    unjoined = parted.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    parts = stored(parted.join(unjoined, "bucket", "left_semi").select("key", "part").distinct(), "parts")
    sets = _whole_sets(docs, texts, parts.select("key"))
    more = stored(_confirmed(stored(_rare_pairs(sets, parts, plain, threshold), "rare-pairs"), sets, threshold), "more-links")

    joined = connected_components(links.union(more)).withColumnRenamed("node", "key")
    groups = texts.select("key", "doc_id").join(joined, "key")
    lowest = groups.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    named = groups.join(lowest, "component").select("key", "lowest").unionByName(
        texts.join(joined, "key", "left_anti").select("key", F.col("doc_id").alias("lowest")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return (rows.select("doc_id", "key", F.col("n").alias("n_shingles")).join(named, "key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def minhash_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether the document stays."""
    return minhash_duplicates(table(spark, tables_dir, "documents"))
