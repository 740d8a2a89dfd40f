"""Phrases whose words stand together far more often than chance would have it.

Texts become blocks of word numbers, each block with its own small word list.
Words that occur often enough get corpus-wide ids, the commonest first, which
every task looks up for the words of its blocks.  A block then counts its pairs of
neighbouring ids in square tiles: a tile that many pairs fall into is one dense
array, the pairs of all other tiles are sorted.  For longer phrases it counts
the runs of up to five ids that begin at each word.  Pairs are dealt by both
ids and runs by their first three, so all phrases with the same beginning meet
and are counted in one sorted pass, and every word is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textops.llm.common import stored, utf8
from textops.operators.ordering import rank_by_hash
from textops.session import table

LONGEST = 5
#: Occurrences that a phrase needs, and phrases reported for each language.
LEAST = 100
BEST = 2000
#: A phrase goes when a longer one occurs at least this often for every 100 times that it does.
INSIDE_PERCENT = 100
BLOCK_WORDS = 1 << 20
TILE_BITS = 9
#: A tile is counted densely when it holds one pair for every so many of its cells.
DENSE_SHARE = 16
PAIR_BITS = 31
BREAK = -1
#: Words of the corpus for each part that phrases are dealt to.
PART_WORDS = 1 << 21
#: Frequent words up to this number, about 30 MB, are broadcast.
BROADCAST_WORDS = 2_000_000

_BLOCK_COLUMNS = "block long, lang string, ids binary, words string, key long, n long, name string"
_PARTS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")
_CHUNK = 1 << 20

COLLOCATIONS_SQL = """
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\\x0A-\\x0D]')) AS piece
    FROM documents),
runs AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\\x20\\x09]+'), lambda w: w != '') AS words FROM pieces),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS s FROM runs),
sized AS (SELECT lang, words, s, unnest(range(1, 6)) AS k FROM starts),
grams AS (
    SELECT lang, k, array_to_string(words[s:s + k - 1], ' ') AS phrase, count(*) AS f
    FROM sized WHERE s + k - 1 <= len(words) GROUP BY ALL HAVING count(*) >= 100),
totals AS (SELECT lang, sum(len(words)) AS n FROM runs GROUP BY lang),
cuts AS (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, k)) AS cut FROM grams WHERE k > 1),
scored AS (
    SELECT c.lang, c.k, c.phrase, c.f AS a, c.cut, x.f AS l, y.f AS r, t.n,
           (1000::HUGEINT * c.f * t.n) // (x.f::HUGEINT * y.f) AS score
    FROM cuts c JOIN totals t USING (lang)
    JOIN grams x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[:c.cut], ' ')
    JOIN grams y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[c.cut + 1:], ' ')),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
kept AS (
    SELECT * FROM lowest s WHERE NOT EXISTS (
        SELECT 1 FROM grams g WHERE g.lang = s.lang AND g.k > s.k AND 100 * g.f >= 100 * s.a
        AND contains(' ' || g.phrase || ' ', ' ' || s.phrase || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM kept QUALIFY rank <= 2000
"""


class _Words(dict):
    """Numbers words as they come; the sign between parts of a text has its own number."""

    def __init__(self) -> None:
        super().__init__({b".": BREAK})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def word_numbers(text: str | None, words: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The words of a text as numbers, with ``BREAK`` between its parts and at its end."""
    data = utf8(text or "").lower().translate(_PARTS).replace(b".", b" . ") + b" . "
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _CHUNK)
        found = data[at:end if end >= 0 else len(data)].split()
        yield np.fromiter(map(words.__getitem__, found), np.int32, len(found))
        at = end if end >= 0 else len(data)


def count_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids, packed as one number each, and how often each occurs."""
    tiles_wide = int(max(x.max(initial=0), y.max(initial=0)) >> TILE_BITS) + 1
    tile = (x >> TILE_BITS) * tiles_wide + (y >> TILE_BITS)
    order = np.argsort(tile, kind="stable")
    x, y = x[order], y[order]
    names, first, size = np.unique(tile[order], return_index=True, return_counts=True)
    cells, side = 1 << 2 * TILE_BITS, (1 << TILE_BITS) - 1
    pairs, counts, sparse = [], [], np.ones(len(x), bool)
    for name, low, n in zip(names.tolist(), first.tolist(), size.tolist(), strict=True):
        if n * DENSE_SHARE >= cells:
            own = slice(low, low + n)
            sparse[own] = False
            dense = np.bincount(((x[own] & side) << TILE_BITS) + (y[own] & side), minlength=cells)
            cell = np.flatnonzero(dense)
            row, column = name // tiles_wide << TILE_BITS, name % tiles_wide << TILE_BITS
            pairs.append(((cell >> TILE_BITS) + row << PAIR_BITS) + (cell & side) + column)
            counts.append(dense[cell])
    rest, n = np.unique((x[sparse] << PAIR_BITS) + y[sparse], return_counts=True)
    return np.concatenate([*pairs, rest]), np.concatenate([*counts, n])


def _packed(runs: np.ndarray) -> bytes:
    """Columns of small numbers, compressed with equal bytes of their numbers side by side."""
    planes = np.ascontiguousarray(runs, np.int32).view(np.uint8).reshape(len(runs), -1, 4).transpose(0, 2, 1)
    return pa.Codec("zstd", compression_level=3).compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, size: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * columns * 4, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 4, size).transpose(0, 2, 1)).view(np.int32)[..., 0]


def _block_rows(number: int, lang: str, ids: np.ndarray, counts: np.ndarray, words: list[str]) -> pa.RecordBatch:
    """The rows of one block: its ids in text order, their number and all words, then a row for each distinct word with its count."""
    n = len(words) + 1
    return pa.RecordBatch.from_pydict({
        "block": pa.array(np.full(n, number)), "lang": pa.array([lang] * n, pa.string()),
        "ids": pa.array([_packed(ids[None])] + [None] * (n - 1), pa.binary()),
        "words": pa.array([" ".join(words)] + [None] * (n - 1), pa.string()),
        "key": pa.array(np.arange(-1, n - 1)), "n": pa.array(np.append(len(ids), counts).astype(np.int64)),
        "name": pa.array([None, *words], pa.string())})


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language as blocks of word numbers, with the words (``name``) that the numbers (``key``) stand for."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, open_blocks = TaskContext.get().partitionId() << 32, {}

        def closed(lang: str) -> pa.RecordBatch:
            nonlocal number
            words, runs, _ = open_blocks.pop(lang)
            ids = np.concatenate(runs)
            names = [w.decode() for w in words if w != b"."]
            number += 1
            return _block_rows(number, lang, ids, np.bincount(ids[ids != BREAK], minlength=len(names)), names)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words, runs, size = open_blocks.get(lang) or (_Words(), [], 0)
                own = list(word_numbers(text, words))
                open_blocks[lang] = words, runs + own if len(runs) < 1000 else [np.concatenate(runs + own)], size + sum(map(len, own))
                if sum(b[2] for b in open_blocks.values()) > BLOCK_WORDS:
                    yield closed(max(open_blocks, key=lambda x: open_blocks[x][2]))
        for lang in list(open_blocks):
            yield closed(lang)

    return (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
            .mapInArrow(blocks, _BLOCK_COLUMNS))


def _begins(runs: np.ndarray) -> np.ndarray:
    """Where a new run begins among sorted ones."""
    return np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0)))


def block_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """The pairs and longer runs of a block, a column each: ``longest`` ids, filled up with 0, and how often it occurs.

    ``ids`` has 0 where a run ends.  A run of three and more is as long as it can be from its first word on.
    """
    ids = np.append(ids, np.zeros(longest, ids.dtype))
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    pairs, counts = count_pairs(ids[at], ids[at + 1])
    found = np.zeros((longest + 1, len(pairs)), np.int32)
    found[0], found[1], found[-1] = pairs >> PAIR_BITS, pairs & (1 << PAIR_BITS) - 1, counts
    if longest < 3:
        return found
    at = at[ids[at + 2] > 0]
    runs = np.zeros((longest, len(at)), np.int32)
    for k in range(longest):
        runs[k] = ids[at + k] * (runs[k - 1] > 0 if k else 1)
    if not len(at):
        return found
    runs = runs[:, np.lexsort(runs[::-1])]
    first = _begins(runs)
    return np.concatenate([found, np.vstack([runs[:, first], np.diff(np.append(first, len(at)))])], axis=1)


def count_runs(runs: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, ids, counts) of all phrases that occur ``least`` times in runs from ``block_runs`` with the same beginnings."""
    longest = len(runs) - 1
    runs = runs[:, np.lexsort(runs[-2::-1])]
    for words in range(2, longest + 1):
        own = runs[:, runs[words - 1] > 0] if words > 2 else runs[:, runs[2] == 0] if longest > 2 else runs
        if own.shape[1]:
            first = _begins(own[:words])
            counts = np.add.reduceat(own[-1].astype(np.int64), first)
            enough = counts >= least
            yield words, own[:words, first[enough]], counts[enough]


def _dealt(lang: str, numbers: np.ndarray, ids: np.ndarray, parts: int, longest: int) -> pa.RecordBatch:
    """The runs of a block for each part; ``ids`` has the id of each word number, from 1, or 0, and 0 for ``BREAK`` at its end."""
    runs = block_runs(ids[numbers], longest)
    start = np.zeros(runs.shape[1], np.uint64)
    for column in runs[:min(3, longest)]:
        start = (start ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        start ^= start >> np.uint64(32)
    part = (start % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    pieces = np.split(runs[:, order], first[1:], axis=1) if len(names) else []
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(names), pa.string()), "part": names,
        "size": pa.array([p.shape[1] for p in pieces], pa.int64()), "runs": pa.array([_packed(p) for p in pieces], pa.binary())})


_DEALT_COLUMNS = "lang string, part long, size long, runs binary"


def _dealt_by_lookup(blocks: DataFrame, ranked: DataFrame, parts: int, longest: int) -> DataFrame:
    """Runs of all blocks, where every task has all frequent words."""
    table = ranked.select("lang", "name", "id").toArrow()
    known = {lang: pc.cast(table.filter(pc.equal(table["lang"], lang)).sort_by("id")["name"], pa.string()).combine_chunks()
             for lang in pc.unique(table["lang"]).to_pylist()}
    shared = blocks.sparkSession.sparkContext.broadcast(known)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data, size, words in zip(*(batch[c] for c in ("lang", "ids", "n", "words")), strict=True):
                own = pa.array(words.as_py().split(" "), pa.string())
                at = pc.index_in(own, shared.value.get(lang.as_py(), pa.array([], pa.string())))
                ids = np.append(pc.fill_null(at, -1).to_numpy().astype(np.int64) + 1, 0)
                yield _dealt(lang.as_py(), _unpacked(data.as_py(), size.as_py(), 1)[0], ids, parts, longest)

    return blocks.select("lang", "ids", "n", "words").mapInArrow(dealt, _DEALT_COLUMNS)


def _dealt_by_join(blocks: DataFrame, own: DataFrame, ranked: DataFrame, parts: int, longest: int) -> DataFrame:
    """Runs of all blocks, where each block is sent the ids of its own words."""
    wanted = own.join(ranked.select("lang", "name", "id"), ["lang", "name"]).select(F.col("block").alias("of_block"), "key", "id")

    def dealt(block: pa.Table, frequent: pa.Table) -> pa.Table:
        numbers = _unpacked(block["ids"][0].as_py(), block["n"][0].as_py(), 1)[0]
        ids = np.zeros(max(0, numbers.max(initial=BREAK)) + 2, np.int64)
        ids[frequent["key"].to_numpy()] = frequent["id"].to_numpy() + 1
        return pa.Table.from_batches([_dealt(block["lang"][0].as_py(), numbers, ids, parts, longest)])

    return (blocks.select("block", "lang", "ids", "n").groupBy("block").cogroup(wanted.groupBy("of_block"))
            .applyInArrow(dealt, _DEALT_COLUMNS))


def _long_phrases(dealt: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, ids, f) of the phrases of two words and more that occur ``least`` times; ids count from 1."""
    def counted(pieces: pa.Table) -> pa.Table:
        runs = np.concatenate([_unpacked(data.as_py(), size.as_py(), longest + 1)
                               for data, size in zip(pieces["runs"], pieces["size"], strict=True)], axis=1)
        ids, counts = [], []
        for _, found, n in count_runs(runs, least):
            ids += found.T.tolist()
            counts += n.tolist()
        return pa.table({"lang": pa.array([pieces["lang"][0].as_py()] * len(ids), pa.string()),
                         "ids": pa.array(ids, pa.list_(pa.int32())), "f": pa.array(counts, pa.int64())})

    return dealt.groupBy("lang", "part").applyInArrow(counted, "lang string, ids array<int>, f long")


def _numbered(totals: DataFrame) -> DataFrame:
    """Add ``id`` to (lang, name, f): 0, 1, 2, ... within a language, commoner ones first by steps of a sixteenth power of two."""
    common = F.lit(1023) - F.least(F.lit(1023), F.floor(F.log2("f") * 16)).cast("long")
    spread = F.pmod(F.xxhash64("name"), F.lit(1 << 22))
    return (rank_by_hash(totals.withColumn("order", common * (1 << 22) + spread), ["lang"], "order", "name")
            .select("lang", "name", "f", (F.col("rank") - 1).alias("id")))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, words, phrase, f) of all phrases of up to ``longest`` words that occur ``least`` times, and (lang, n) words in all."""
    blocks = stored(_word_blocks(docs), "word-blocks")
    own = blocks.filter("ids is null").select("block", "lang", "key", "n", "name")
    total = stored(own.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    enough = own.groupBy("lang", "name").agg(F.sum("n").alias("f")).filter(F.col("f") >= least)
    ranked = stored(_numbered(stored(enough, "word-counts")), "frequent")
    found = ranked.select("lang", F.lit(1).alias("words"), F.col("name").alias("phrase"), "f")
    if longest < 2:
        return found, total
    parts = max(1, (total.agg(F.sum("n")).first()[0] or 0) // PART_WORDS)
    texts = blocks.filter("ids is not null")
    # Looking words up spares shuffling the texts and the words of all blocks once more.
    dealt = (_dealt_by_lookup(texts, ranked, parts, longest) if ranked.count() <= BROADCAST_WORDS
             else _dealt_by_join(texts, own, ranked, parts, longest))
    phrases = stored(_long_phrases(dealt, least, longest), "phrases")
    named = (phrases.select("lang", "ids", "f", F.posexplode("ids").alias("at", "id"))
             .join(ranked.select("lang", (F.col("id") + 1).cast("int").alias("id"), "name"), ["lang", "id"])
             .groupBy("lang", "ids", "f").agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("names")))
    return found.unionByName(named.select("lang", F.size("ids").alias("words"),
                                          F.array_join("names.name", " ").alias("phrase"), "f")), total


def _words(low: Column | int, size: Column) -> Column:
    """``size`` words of the phrase from word ``low`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), low, size), " ")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two to five words for each language.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text
    empty.  A phrase that occurs ``a`` times among ``n`` words scores
    1000 * a * n / (l * r), rounded down, where its two parts occur ``l`` and
    ``r`` times, cut where that is lowest.  Phrases that nearly always belong to
    a longer one are left out.
    """
    found, total = frequent_phrases(docs, least)
    found = stored(found, "all-phrases")
    candidates = found.filter("words > 1")
    part = found.select("lang", F.col("phrase").alias("part"), "f")
    cuts = (candidates.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
            .withColumns({"left": _words(1, F.col("cut")), "right": _words(F.col("cut") + 1, F.col("words") - F.col("cut"))})
            .join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
            .join(total, "lang"))
    exact = {c: F.col(c).cast("decimal(17,0)") for c in "anlr"}
    cuts = cuts.withColumns({"above": exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "below": exact["l"] * exact["r"]})
    lowest = (cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "words", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    # A phrase inside a much longer one is also inside one that has a single word more and is at least as common.
    longer = (candidates.filter("words > 2")
              .select("lang", F.explode(F.array(_words(1, F.col("words") - 1), _words(2, F.col("words") - 1))).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (lowest.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).filter(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(table(spark, tables_dir, "documents"))
