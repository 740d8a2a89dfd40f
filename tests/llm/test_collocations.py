"""Phrase mining against SQL and brute force."""

from collections import Counter

import duckdb
import numpy as np
import pytest

from textops.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def _sql(documents, sql):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(sql).fetchall())


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up texts of few words, so that many phrases repeat, with odd rows."""
    rng = np.random.default_rng(2)
    words = np.array("new york city hall of the a big red dog ran É x-ray 3d".split())
    chance = 1 / np.arange(1, len(words) + 1)
    texts = ["".join(w + s for w, s in zip(rng.choice(words, 60, p=chance / chance.sum()), rng.choice([" ", "  ", "\t", ". ", "\n", "?"], 60,
                                                                                                  p=[.7, .1, .05, .05, .05, .05]), strict=True))
             for _ in range(200)]
    rows = [(t.upper() if k % 5 == 0 else t, [None, "en", "fr"][k % 3], k) for k, t in enumerate(texts)]
    rows += [(None, "en", 1), ("", None, 2), (" .,; ", "de", 3), ("New York " * 3000, "en", 4)]
    return spark.createDataFrame(rows, "text string, lang string, n int").repartition(3)


@pytest.mark.parametrize("block_words", [collocations.BLOCK_WORDS, 500])
def test_made_up_texts_match_sql(made_up, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    got = sorted(tuple(r[c] for c in COLUMNS) for r in collocations.collocations(made_up, least=20).collect())
    sql = collocations.COLLOCATIONS_SQL.replace("count(*) >= 100", "count(*) >= 20")
    assert got == _sql(made_up.toPandas(), sql) and len(got) > 50
    assert collocations.collocations(made_up.limit(0)).count() == 0


def test_blocks_look_frequent_words_up(made_up, monkeypatch):
    """No rows are joined for each block and word, unless there are too many frequent words for every task to hold."""
    def joined(*_):
        raise AssertionError("joined")

    want = sorted(map(tuple, collocations.frequent_phrases(made_up, 20)[0].collect()))
    with monkeypatch.context() as few:
        few.setattr(collocations, "BROADCAST_WORDS", 0)
        assert sorted(map(tuple, collocations.frequent_phrases(made_up, 20)[0].collect())) == want
    monkeypatch.setattr(collocations, "_dealt_by_join", joined)
    assert sorted(map(tuple, collocations.frequent_phrases(made_up, 20)[0].collect())) == want


def test_documents_match_sql(spark, tables):
    docs = spark.read.parquet(f"{tables}/sf0.01/documents.parquet")
    got = sorted(tuple(r[c] for c in COLUMNS) for r in collocations.collocations(docs).collect())
    assert got == _sql(docs.toPandas(), collocations.COLLOCATIONS_SQL)


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(3)
    x, y = rng.zipf(1.2, (2, 200_000)) % 5000
    pairs, counts = collocations.count_pairs(x, y)
    want = Counter(zip(x.tolist(), y.tolist(), strict=True))
    assert dict(zip(pairs.tolist(), counts.tolist(), strict=True)) == {(a << collocations.PAIR_BITS) + b: n for (a, b), n in want.items()}


def test_runs_count_every_phrase_once():
    """Blocks send each word on once, whatever number of phrases is frequent."""
    rng = np.random.default_rng(4)
    blocks = [rng.integers(0, 6, 3000) for _ in range(3)]
    runs = [collocations.block_runs(ids, 5) for ids in blocks]
    for ids, own in zip(blocks, runs, strict=True):
        assert own[-1].sum() <= 2 * (ids > 0).sum()
    want = Counter(tuple(ids[i:i + k].tolist()) for ids in blocks for k in range(2, 6) for i in range(len(ids) - k + 1)
                   if (ids[i:i + k] > 0).all())
    got = {tuple(x): n for _, found, counts in collocations.count_runs(np.concatenate(runs, axis=1), 3)
           for x, n in zip(found.T.tolist(), counts.tolist(), strict=True)}
    assert got == {x: n for x, n in want.items() if n >= 3}
