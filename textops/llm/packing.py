"""Pack documents into training sequences of several permitted lengths.

Documents are dealt by a hash of their id into groups that fit one task.  In a
group the longest pieces go first, each into the open bin where it leaves the
least room.  When none fits, a new bin is opened at the permitted length that
costs least per word, given how well the pieces still to come would fill it.
At the end each bin shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.llm.common import stored, word_count
from textops.session import table

LENGTHS = (512, 1024, 2048, 4096, 8192)
BIN_COST = 16
GROUP_ROWS = 16_384


def _filled(room: int, ascending: list[int], upto: int) -> int:
    """Words that the pieces ``ascending[:upto]`` would put into ``room``, largest first."""
    left = room
    while left and upto and (upto := bisect_left(ascending, left + 1, 0, upto)):
        upto -= 1
        left -= ascending[upto]
    return room - left


def pack_pieces(sizes: np.ndarray, lengths=LENGTHS, bin_cost: int = BIN_COST):
    """Place pieces of at most ``max(lengths)`` words: (bin, offset) per piece and the length of each bin.

    ``bin_cost`` is the fixed cost of a sequence, in words of padding.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    ascending = sizes[order][::-1].tolist()
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    capacity: list[int] = []
    rooms: list[tuple[int, int]] = []  # (free words, bin), ascending
    for done, i in enumerate(order.tolist()):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            _, b = rooms.pop(at)
        else:
            to_come = len(ascending) - done - 1
            b = len(used)
            capacity.append(min((n for n in lengths if n >= size),
                                key=lambda n: (n + bin_cost) / max(1, size + _filled(n - size, ascending, to_come))))
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        if used[b] < capacity[b]:
            insort(rooms, (capacity[b] - used[b], b))
    final = np.array([lengths[bisect_left(lengths, u)] for u in used], dtype=np.int64)
    return bins, offsets, final


def pack_documents(sized: DataFrame, lengths=LENGTHS, bin_cost: int = BIN_COST,
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pieces of documents with their bins.

    ``sized`` has ``doc_id`` and ``size`` in words; every row is a document of
    its own, so ids may repeat or be null.  Documents longer than the largest
    length are cut into pieces of that length and a rest.  A document without
    words has one piece of 0 words, which takes no room.
    """
    largest = max(lengths)
    groups = max(1, -(-sized.count() // group_rows))
    # Repeated ids spread over the groups by their size and by the task that read them.
    group = F.pmod(F.xxhash64("doc_id", "size", F.spark_partition_id()), F.lit(groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], kind="stable", ignore_index=True)
        counts = np.maximum(1, -(-rows["size"].to_numpy() // largest))
        rows = rows.loc[rows.index.repeat(counts)]
        piece = rows.groupby(level=0).cumcount().to_numpy()
        n_words = np.minimum(rows["size"].to_numpy() - piece * largest, largest)
        bins, offsets, final = pack_pieces(n_words, lengths, bin_cost)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].to_numpy(), "piece": piece, "first_word": piece * largest, "n_words": n_words,
            "bin_id": rows["pack_group"].to_numpy() * (1 << 32) + bins, "bin_offset": offsets,
            "bin_length": final[bins]})

    id_type = dict(sized.dtypes)["doc_id"]
    return (sized.select("doc_id", "size", group.alias("pack_group")).groupBy("pack_group").applyInPandas(
        pack, f"doc_id {id_type}, piece int, first_word long, n_words long, bin_id long, bin_offset long, "
              "bin_length long"))


def pack_corpus(docs: DataFrame, **options) -> DataFrame:
    """Count the words of ``docs`` (``doc_id``, ``text``) and pack them."""
    sized = stored(docs.select("doc_id", word_count(F.col("text")).alias("size")), "pack-sizes")
    return pack_documents(sized, **options)


def pack_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words."""
    return pack_corpus(table(spark, tables_dir, "documents"))
