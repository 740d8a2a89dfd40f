"""Token alignment against a plain walk over the bytes of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from textops.llm import alignment

TEXTS = ["The quick brown fox, again.", "", None, "  two  spaces\tand\n\nlines ", "naïve café 東京 😀", "x" * 700, "ends in space ",
         "<|endoftext|> <s> stays text", "a ▁ mark that is read as a space", "It's 12,345 o'clock", "The quick brown fox, again.",
         " ".join(f"word{i % 97}" for i in range(3000)), "\x00 nul", " ", "\x1c odd \x85 spaces 　 here"]


@pytest.fixture(scope="module")
def files():
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found


def _plain(files):
    """For each text its ids, links and groups, from the bytes that each token covers in the whole text."""
    aligner = alignment.Aligner(*files)
    out = []
    for text in TEXTS:
        a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        if b"".join(aligner.pieces[i] for i in b) != (" " + text).encode() if text else True:
            out.append(([], [], [], []))
            continue
        spans = []
        for ids, lengths in ((a, aligner.a_lengths), (b, aligner.b_lengths)):
            ends = np.cumsum(lengths[ids]).tolist()
            spans.append(list(zip([0, *ends], ends, strict=False)))
        links = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = [([a[i] for i, x in enumerate(spans[0]) if low < x[1] <= high], [b[j] for j, y in enumerate(spans[1]) if low < y[1] <= high])
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((a, b, links, groups))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_tokens_and_links(docs, files):
    got = {r.doc_id: r for r in alignment.align_tokens(docs, *files).collect()}
    for k, (a, b, links, _) in enumerate(_plain(files)):
        steps, at, found = got[k].steps, (0, 0), []
        for step in steps:
            found.append(at)
            at = at[0] + (step & 1), at[1] + (step >> 1)
        assert (got[k].a_ids, got[k].b_ids, found) == (a, b, links), TEXTS[k]


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 40])
def test_statistics(docs, files, monkeypatch, chunk):
    plain = _plain(files)
    counts = Counter((a[i], b[j]) for a, b, links, _ in plain for i, j in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    fields = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[f] for f in fields) for r in alignment.alignment_statistics(docs, *files).collect()}
    for k, (a, b, links, groups) in enumerate(plain):
        own = [(a[i], b[j]) for i, j in links]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert got[k] == (len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in own),
                          sum(counts[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if a else ""), TEXTS[k]
    assert alignment.alignment_statistics(docs.limit(0), *files).count() == 0
