"""Align the tokens that two tokenizers make of the same texts.

Tokens of the two link when they have bytes in common, and a text is cut into
groups wherever a token of each ends at the same byte.  All texts of a batch
are walked in lockstep: one vector of positions in the tokens of A and one in
those of B move on together, a link a step, and texts that are done leave the
vectors.  Long texts walk as several stretches at once.

How often a pair of token ids is linked is counted over the whole corpus: each
block of documents sums its own pairs first and gets the totals of just these
pairs back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.llm.common import stored, utf8
from textops.session import table

#: A single space between other characters.  Both tokenizers always part a text before it.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: Characters that are aligned at once; longer texts are cut at gaps.
CHUNK = 1 << 20
#: Characters of the documents of one block.
BLOCK = 1 << 22
STRETCH = 64
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
LOST = 0xFFFF

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3


@dataclass
class Alignment:
    """Aligned tokens of several texts, one after the other.

    ``steps`` has an entry per link, in order: which of the two linked tokens
    ends first, or ``BOTH_END``, where a group is complete.  Text ``k`` has the
    tokens ``a_from[k]:a_from[k + 1]`` of ``a``, and likewise for ``b`` and
    ``steps``.  A text that cannot be put together again from its tokens has none.
    """

    a: np.ndarray
    b: np.ndarray
    steps: np.ndarray
    a_from: np.ndarray
    b_from: np.ndarray
    steps_from: np.ndarray

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and ``b`` of the two tokens of each link."""
        on_a, on_b = (self.steps & A_ENDS).astype(np.int64), (self.steps >> 1).astype(np.int64)
        return np.cumsum(on_a) - on_a, np.cumsum(on_b) - on_b


def walk(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Steps over all links of two token sequences with the given end bytes and the same total length.

    Stretches begin at the positions ``starts`` in A, each with the token of B that covers its first byte.
    """
    i, stop = starts.copy(), np.append(starts[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.where(i > 0, a_ends[i - 1], 0), "right")
    # A link of tokens i and j is the only one with its sum of positions.
    steps = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while len(i):
        a_end, b_end = a_ends[i], b_ends[j]
        on_a, on_b = a_end <= b_end, b_end <= a_end
        steps[i + j] = on_a + 2 * on_b.astype(np.uint8)
        i += on_a
        j += on_b
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return steps[steps > 0]


class Aligner:
    """Two tokenizers, and the tokens of the words that they met last.

    ``a_file`` holds a byte-level tokenizer as JSON, ``b_file`` a sentence piece model that adds a space in front.
    """

    def __init__(self, a_file: bytes, b_file: bytes):
        import sentencepiece
        import tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = tokenizers.Tokenizer.from_buffer(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        lengths = {i: len(token) for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_lengths = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else utf8(p.replace("▁", " ")) for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(p) for p in self.pieces])
        if max(len(self.a_lengths), len(self.pieces)) > LOST:
            raise ValueError("vocabularies of up to 65,535 tokens can be aligned")
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _tokens(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of each word with a space before it, by A and by B."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(words).difference(self.known))
        by_a = self.a.encode_batch([" " + w for w in new], add_special_tokens=False)
        for word, a, b in zip(new, by_a, self.b.encode(new, num_threads=1), strict=True):
            whole = b"".join([self.pieces[i] for i in b]) == b" " + utf8(word)
            self.known[word] = np.array(a.ids, "<u2").tobytes(), np.array(b if whole else [LOST], "<u2").tobytes()
        tokens = [self.known[w] for w in words]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return tokens

    def align(self, texts: list[str]) -> Alignment:
        """Align the tokens of a space and each text; empty texts have none."""
        words = [GAP.split(t) if t else [] for t in texts]
        tokens = self._tokens([w for ws in words for w in ws])
        a, b = (np.frombuffer(b"".join([t[side] for t in tokens]), "<u2").astype(np.int64) for side in (0, 1))
        word_from = np.cumsum([0] + [len(ws) for ws in words])
        a_from, b_from = (np.concatenate([[0], np.cumsum([len(t[side]) // 2 for t in tokens], dtype=np.int64)])[word_from]
                          for side in (0, 1))
        lost = np.unique(np.searchsorted(b_from, np.flatnonzero(b == LOST), "right") - 1)
        if len(lost):
            return self.align([None if k in set(lost.tolist()) else t for k, t in enumerate(texts)])
        of_text = np.repeat(a_from[:-1], np.diff(a_from))
        starts = np.flatnonzero((np.arange(len(a)) - of_text) % STRETCH == 0)
        steps = walk(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), starts)
        ends = np.concatenate([[0], np.cumsum(steps & A_ENDS, dtype=np.int64)])
        return Alignment(a, b, steps, a_from, b_from, np.searchsorted(ends, a_from))


def _chunks(text: str) -> Iterator[str]:
    """A text in parts of about ``CHUNK`` characters, without the single spaces between them."""
    at = 0
    while gap := GAP.search(text, at + CHUNK):
        yield text[at:gap.start()]
        at = gap.end()
    yield text[at:]


def _numerals(size: int) -> np.ndarray:
    """Decimal digits of 0 to ``size`` - 1 as bytes, filled up with zero bytes."""
    digits = np.array([str(i).encode() for i in range(size)])
    return digits.view(np.uint8).reshape(size, -1)


class GroupWriter:
    """Writes aligned groups as text: ids of A, a bar, ids of B, and a semicolon between groups."""

    def __init__(self, size: int):
        self.numerals = _numerals(size)

    def write(self, found: Alignment) -> list[bytes]:
        """The groups of each text, with a semicolon after the last one too."""
        i, j = (side[found.steps == BOTH_END] for side in found.links)
        width = self.numerals.shape[1]
        out = np.zeros((len(found.a) + len(found.b), width + 1), np.uint8)
        # Before a token stand all earlier ones of its side, and all tokens of the other side in earlier groups or, for B, its own.
        at_a = np.arange(len(found.a)) + np.repeat(np.append(0, j + 1)[:-1], np.diff(i, prepend=-1))
        at_b = np.arange(len(found.b)) + np.repeat(i + 1, np.diff(j, prepend=-1))
        out[at_a, :width], out[at_b, :width] = self.numerals[found.a], self.numerals[found.b]
        out[:, width] = ord(",")
        out[at_a[i], width], out[at_b[j], width] = ord("|"), ord(";")
        bounds = (found.a_from + found.b_from).tolist()
        return [out[low:high].tobytes().translate(None, b"\0") for low, high in zip(bounds, bounds[1:], strict=False)]


def align_tokens(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """(doc_id, a_ids, b_ids, steps) for every row of ``docs``: the ids that both tokenizers give and how they align.

    ``steps`` is explained at ``Alignment``.  Null and empty texts, and texts
    that the tokens do not give back, have empty lists.
    """
    files = docs.sparkSession.sparkContext.broadcast((a_file, b_file))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for at, texts in _blocks(batch["text"].to_pylist()):
                found = aligner.align(texts)
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32())) for edges, values in (
                    (found.a_from, found.a), (found.b_from, found.b), (found.steps_from, found.steps))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), *lists], ["doc_id", "a_ids", "b_ids", "steps"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(aligned, "doc_id long, a_ids array<int>, b_ids array<int>, steps array<int>"))


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of about ``BLOCK`` characters, each with the place of its first text."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size > BLOCK:
            yield start, texts[start:at + 1]
            start, size = at + 1, 0
    if start < len(texts):
        yield start, texts[start:]


_DOC_FIELDS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK_COLUMNS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                  "pairs binary, ids array<long>, counts array<long>")
_BLOCK_SCHEMA = pa.schema([*((name, pa.int64()) for name in ["block", "doc_id", *_DOC_FIELDS]), ("groups_sha256", pa.string()),
                           ("pairs", pa.binary()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _block_rows(columns: dict[str, list], rows: int) -> pa.RecordBatch:
    """Rows of the block table; columns that are not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
                                       for f in _BLOCK_SCHEMA], schema=_BLOCK_SCHEMA)


def _summaries(aligner: Aligner, writer: GroupWriter, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns for a block of documents, and its distinct pairs of linked ids with their numbers of links.

    ``pairs`` holds the place of each link's pair among the distinct ones.
    """
    columns: dict[str, list] = {name: [] for name in [*_DOC_FIELDS, "groups_sha256"]}
    codes, at = [], 0
    while at < len(texts):
        # Short texts are aligned together, a long one in chunks.
        run, size = [], 0
        while at < len(texts) and (not run or size + len(texts[at] or "") <= CHUNK):
            size += len(texts[at] or "")
            run.append(texts[at])
            at += 1
        parts = [[c] for c in _chunks(run[0])] if size > CHUNK else [run]
        sums, digests, linked = np.zeros((len(run), 4), np.int64), [hashlib.sha256() for _ in run], []
        whole = True
        for number, part in enumerate(parts):
            found = aligner.align(part)
            whole &= len(parts) == 1 or len(found.a) > 0
            i, j = found.links
            code = found.a[i] * len(aligner.pieces) + found.b[j]
            groups = np.concatenate([[0], np.cumsum(found.steps == BOTH_END)])[found.steps_from]
            sums += np.stack([np.diff(x) for x in (found.a_from, found.b_from, groups, found.steps_from)], axis=1)
            linked.append(np.split(code, found.steps_from[1:-1]))
            for digest, text in zip(digests, writer.write(found), strict=True):
                digest.update((b";" if number else b"") + text[:-1])
        if not whole:
            sums[:], linked = 0, [[np.zeros(0, np.int64)]]
        for name, column in zip(_DOC_FIELDS, sums.T.tolist(), strict=True):
            columns[name] += column
        columns["groups_sha256"] += [d.hexdigest() if n else "" for d, n in zip(digests, sums[:, 0], strict=True)]
        codes += [np.concatenate(own) for own in zip(*linked, strict=True)]
    distinct, places, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    packed = places.astype(_place_type(len(distinct)))
    edges = np.cumsum([0] + [len(c) for c in codes]).tolist()
    columns["pairs"] = [packed[low:high].tobytes() for low, high in zip(edges, edges[1:], strict=False)]
    return columns, distinct, counts


def alignment_statistics(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """How the tokens of every row of ``docs`` align, and how common its links are in the whole corpus.

    Per row: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``
    (links whose id pair is the commonest of its id of B, ties included),
    ``count_sum`` (corpus-wide counts of the pairs, over all links) and
    ``groups_sha256``.  Texts without tokens have zeros and an empty digest.
    """
    files = docs.sparkSession.sparkContext.broadcast((a_file, b_file))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        writer = GroupWriter(max(len(aligner.a_lengths), len(aligner.pieces)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in _blocks(batch["text"].to_pylist()):
                columns, distinct, counts = _summaries(aligner, writer, texts)
                block, ids = np.full(len(texts), number), batch["doc_id"].slice(at, len(texts))
                yield _block_rows({"block": block, "doc_id": ids, **columns}, len(texts))
                yield _block_rows({"block": [number], "ids": [distinct], "counts": [counts]}, 1)
                number += 1

    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(blocks, _BLOCK_COLUMNS), "aligned")

    own = found.filter("ids is not null").select("block", F.explode(F.arrays_zip("ids", "counts")).alias("pair"))
    own = own.select("block", F.col("pair.ids").alias("pair"), F.col("pair.counts").alias("n"))
    totals = stored(own.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    b_size = _vocabulary_size(b_file)
    # One row for each id of B, so its size is bounded by the vocabulary.
    highest = totals.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("total").alias("highest"))
    marked = (totals.join(F.broadcast(highest), F.col("pair") % b_size == F.col("b"))
              .select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")))
    looked_up = own.select(F.col("block").alias("of_block"), "pair").join(marked, "pair")

    def finished(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
        dtype = _place_type(len(order))
        places = [np.frombuffer(p, dtype) for p in documents["pairs"].to_pylist()]
        return (documents.select(["doc_id", *_DOC_FIELDS, "groups_sha256"])
                .append_column("n_best", pa.array([int(best[p].sum()) for p in places], pa.int64()))
                .append_column("count_sum", pa.array([int(total[p].sum()) for p in places], pa.int64())))

    documents = found.filter("ids is null").select("block", "doc_id", *_DOC_FIELDS, "groups_sha256", "pairs")
    linked = (documents.filter("n_links > 0").groupBy("block").cogroup(looked_up.groupBy("of_block"))
              .applyInArrow(finished, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                      "n_best long, count_sum long"))
    none = F.lit(0).cast("long")
    return linked.unionByName(documents.filter("n_links = 0").drop("block", "pairs").withColumns({"n_best": none, "count_sum": none}))


def _place_type(pairs: int) -> str:
    """Smallest type that numbers so many pairs."""
    return "<u2" if pairs <= 1 << 16 else "<u4"


def _vocabulary_size(b_file: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=b_file).get_piece_size()


def alignment_job(spark: SparkSession, tables_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Alignment figures of every document; the tokenizer files default to two in ``TOKENIZER_DIR``."""
    paths = (a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
             b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    files = []
    for path in paths:
        with open(path, "rb") as file:
            files.append(file.read())
    return alignment_statistics(table(spark, tables_dir, "documents"), *files)
