"""Turn texts into packed matrices of token ids.

Each task tokenises its documents and packs them a matrix at a time: the
longest segments first, each into the fullest row that still has room, found
with a segment tree over the rows' free space.  Documents longer than a row
are cut into row-long segments and a rest; segments carry their document and
token position, so that every document can be put together again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from textops.session import table

#: How the vocabulary's authors part a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
MATRIX_ROWS = 256
REMEMBERED_PIECES = 500_000

MATRIX_SCHEMA = ("n_rows int, row_tokens int, id_bytes int, ids binary, positions binary, cu_seqlens array<int>, "
                 "seg_row array<int>, seg_doc_id array<{id}>, seg_first_token array<long>")


class Tokenizer(dict):
    """Byte-pair tokenizer of a rank file.

    Pieces of a text are merged independently of each other, so the ids of
    pieces seen before are kept, packed as ``dtype``.
    """

    def __init__(self, rank_file: bytes, dtype: np.dtype | str = "<u2"):
        import tiktoken

        super().__init__()
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(PATTERN)
        self.dtype = np.dtype(dtype)

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = np.array(self.encoding.encode_ordinary(piece), dtype=self.dtype).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces.findall(text))), self.dtype)


class FreeSpace:
    """Segment tree over free space 0..n: finds the row with the least room that still fits a segment."""

    def __init__(self, n: int):
        self.leaves = 1 << n.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(n + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free, row) with the smallest free >= size."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go up until there is a right sibling
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()


def pack_rows(lengths: np.ndarray, row_tokens: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: (row, offset) of each segment, and the number of rows."""
    rows, offsets, n_rows = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), np.int64), 0
    space = FreeSpace(row_tokens)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = space.take(size)
        if found is None:
            found, n_rows = (row_tokens, n_rows), n_rows + 1
        free, rows[i] = found
        offsets[i] = row_tokens - free
        space.add(free - size, int(rows[i]))
    return rows, offsets, n_rows


def _matrices(segments: list[tuple], row_tokens: int, matrix_rows: int, id_type: np.dtype, pad: int) -> Iterator[dict]:
    """Matrices of at most ``matrix_rows`` rows from (doc_id, first token, ids) segments."""
    rows, offsets, n_rows = pack_rows(np.array([len(s[2]) for s in segments], dtype=np.int64), row_tokens)
    order = np.lexsort((offsets, rows))
    edges = np.searchsorted(rows[order], np.arange(0, n_rows + matrix_rows, matrix_rows))
    for k in range(-(-n_rows // matrix_rows)):
        mine = order[edges[k]:edges[k + 1]]
        height = min(matrix_rows, n_rows - k * matrix_rows)
        ids = np.full((height, row_tokens), pad, dtype=id_type)
        positions = np.zeros((height, row_tokens), dtype=np.uint32)
        lengths = []
        for i in mine.tolist():
            row, at, part = rows[i] - k * matrix_rows, offsets[i], segments[i][2]
            ids[row, at:at + len(part)] = part
            positions[row, at:at + len(part)] = np.arange(len(part))
            lengths.append(len(part))
        yield {"n_rows": height, "row_tokens": row_tokens, "id_bytes": id_type.itemsize, "ids": ids.tobytes(),
               "positions": positions.tobytes(), "cu_seqlens": np.concatenate([[0], np.cumsum(lengths)]).tolist(),
               "seg_row": (rows[mine] - k * matrix_rows).tolist(), "seg_doc_id": [segments[i][0] for i in mine.tolist()],
               "seg_first_token": [segments[i][1] for i in mine.tolist()]}


def token_matrices(docs: DataFrame, rank_file: Broadcast, row_tokens: int = ROW_TOKENS,
                   matrix_rows: int = MATRIX_ROWS, id_type: str = "uint16", pad: int = 50_256) -> DataFrame:
    """Packed token matrices of ``docs`` (``doc_id``, ``text``).

    ``ids`` and ``positions`` hold a row-major ``n_rows`` x ``row_tokens``
    matrix of little-endian integers (``id_type`` and uint32).  Positions start
    again at 0 with each segment.  ``cu_seqlens`` has the cumulative lengths of
    the segments, whose row, document and first token are listed beside it; a
    row's segments lie one after the other from its start, and ``pad`` fills
    the rest.  A null or empty text is a segment of length 0.
    """
    schema = MATRIX_SCHEMA.format(id=dict(docs.dtypes)["doc_id"])
    dtype = np.dtype(id_type).newbyteorder("<")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(rank_file.value, dtype)
        waiting, n_tokens = [], 0

        def matrices() -> Iterator[pd.DataFrame]:
            for matrix in _matrices(waiting, row_tokens, matrix_rows, dtype, pad):
                yield pd.DataFrame([matrix])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer.encode(text or "")
                waiting += [(doc_id, at, ids[at:at + row_tokens]) for at in range(0, max(1, len(ids)), row_tokens)]
                n_tokens += len(ids)
                if n_tokens >= row_tokens * matrix_rows or len(waiting) >= 64 * matrix_rows:
                    yield from matrices()
                    waiting, n_tokens = [], 0
        if waiting:
            yield from matrices()

    return docs.select("doc_id", "text").mapInPandas(pack, schema)


def read_rank_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a rank file (about 1 MB) to the executors; by default the byte-level one in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def token_matrices_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as packed matrices of 2,048-token rows."""
    return token_matrices(table(spark, tables_dir, "documents"), read_rank_file(spark, tokenizer_path))
