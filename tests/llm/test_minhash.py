"""MinHash near duplicates against brute force on made-up documents."""

import numpy as np

from textops.llm import minhash
from textops.llm.shingles import shingle_sets


def _copies(rng, base, edits, n):
    for _ in range(n):
        words = list(base)
        for at in rng.integers(0, len(words), edits):
            words[at] = f"new{rng.integers(1000)}"
        yield " ".join(words)


def _brute_force(rows, threshold):
    """Smallest id reachable over links between rows (id, text), for each row."""
    sets = [set(s.tolist()) for s in shingle_sets([t for _, t in rows], 3)]
    low = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and low[b] < low[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    low[a], changed = low[b], True
    return sorted((i, len(s), x) for (i, _), s, x in zip(rows, sets, low, strict=True))


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, rng.integers(3, 90))) for _ in range(40)]
    base = [f"b{x}" for x in rng.integers(0, 500, 100)]
    # Copies with 2 edits link with the base but often not with each other; with 4 edits hardly any link.
    texts += [*_copies(rng, base, 2, 30), " ".join(base).upper(), *_copies(rng, base, 4, 15)]
    texts += ["", " \t\n", "one two", "One  TWO", "one two three four five six seven eight", "x" * 5000, texts[0], texts[0]]
    rows = list(zip(rng.permutation(len(texts)).tolist(), texts, strict=True))
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, key string").repartition(3)
    got = minhash.minhash_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _brute_force(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_null_and_repeated_ids(spark):
    long = "a b c d e f g h"
    docs = spark.createDataFrame([(5, long), (5, "other words of this id"), (7, long), (8, "other words of this id"),
                                  (None, long), (9, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in minhash.minhash_duplicates(docs).collect()))
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False), (9, 9, True)]
    assert minhash.minhash_duplicates(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (6, 60, 3000):
        agree = []
        for _ in range(200):
            both = rng.integers(0, 1 << 63, size + 2 * (size // 6), dtype=np.uint64)
            a, b = np.sort(both[size // 6:]), np.sort(both[:len(both) - size // 6])
            agree.append((minhash.signature(a) == minhash.signature(b)).mean())
        assert abs(np.mean(agree) - size / (size + 2 * (size // 6))) < 0.02
