"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned: word beginnings that are much commoner in texts marked
toxic.  Features are how many lexicon words a text has and how densely, how
many stand near a word of address, how many only appear once digits and signs
inside words are read as letters, and the shares of capitals, exclamation
marks, other signs and digits.  Isotonic regression on texts that the trees
have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from textops.llm.boosting import BoostedTrees, isotonic
from textops.llm.common import free_memory, kept_rows, use_small_batches, utf8
from textops.llm.learning import held_out, labelled_sample
from textops.session import table

SAMPLE_DOCS = 20_000
LIMIT = 0.7
STEMS = (3, 4, 5, 6)
LEXICON_SIZE = 2000
WORD = re.compile(r"[^\W\d_]+")
#: A word with digits or signs between or instead of letters.
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*._|+-]+[^\W_][\w@$!*]*|[0-9@$][^\W\d_]+[\w@$!]*")
READ_AS = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                         "|": "l", "+": "t", "*": None, ".": None, "_": None, "-": None})
#: Words of address in English, German, French and Spanish.
YOU = frozenset("you your you're u du dich dir dein deine ihr euch sie tu toi te ton ta tes vous votre vos tú ti tus "
                "usted ustedes vosotros eres".split())
NEAR = 3
#: Kind of each byte: 1 capital, 2 exclamation mark, 3 other sign, 4 digit, 0 rest.
_KIND = np.array([1 if 65 <= b < 91 else 2 if b == 33 else 4 if 48 <= b < 58 else 3 if 33 < b < 127 and not chr(b).isalnum()
                  else 0 for b in range(256)], dtype=np.uint8)


class Lexicon(dict):
    """Log-odds per word beginning, with the set of first letters that any entry has."""

    def __init__(self, entries: dict[str, float]):
        super().__init__(entries)
        self.heads = frozenset(s[:STEMS[0]] for s in entries)

    def __reduce__(self):
        return Lexicon, (dict(self),)


def learn_lexicons(sample: DataFrame, size: int = LEXICON_SIZE) -> list[Lexicon]:
    """Word beginnings that speak for toxicity: learned without each half of the sample in turn, and from all of it."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, bad = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, label, half in zip(batch["text"], batch["label"], batch["half"], strict=True):
                stems = {w[:n] for w in set(WORD.findall((text or "").lower())) for n in STEMS if len(w) >= n} | {""}
                docs[half].update(stems)
                if label:
                    bad[half].update(stems)
        yield pd.DataFrame([(s, docs[0][s], bad[0][s], docs[1][s], bad[1][s]) for s in docs[0] | docs[1]],
                           columns=["stem", "docs0", "bad0", "docs1", "bad1"])
        docs, bad = None, None
        free_memory()

    stems = (sample.select("text", "label", "half")
             .mapInPandas(counts, "stem string, docs0 long, bad0 long, docs1 long, bad1 long").groupBy("stem")
             .agg(*(F.sum(c).alias(c) for c in ("docs0", "bad0", "docs1", "bad1"))))
    stems = stems.filter("stem = '' or bad0 + bad1 >= 2").persist()
    total = stems.filter("stem = ''").first()
    lexicons = []
    for halves in ("1", "0", "01"):
        n_docs, n_bad = (sum(total[kind + h] for h in halves) if total else 0 for kind in ("docs", "bad"))
        if not 0 < n_bad < n_docs:
            lexicons.append(Lexicon({}))
            continue
        docs, bad = (sum((F.col(kind + h) for h in halves), F.lit(0)) for kind in ("docs", "bad"))
        odds = F.log((bad + 0.5) / n_bad) - F.log((docs - bad + 0.5) / (n_docs - n_bad))
        best = (stems.filter("stem != ''").filter(bad >= 2).select("stem", odds.alias("odds"), bad.alias("bad"))
                .filter("odds > 2").orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "stem").limit(size).collect())
        lexicons.append(Lexicon({r.stem: r.odds for r in best}))
    stems.unpersist()
    return lexicons


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Dense features of a whole text."""
    text = text or ""
    lowered = text.lower()
    words = WORD.findall(lowered)
    hits, odds, top = [], 0.0, 0.0
    for at, word in enumerate(words):
        if word[:STEMS[0]] in lexicon.heads:
            found = max((lexicon.get(word[:n], 0.0) for n in STEMS), default=0.0)
            if found:
                hits.append(at)
                odds += found
                top = max(top, found)
    near = sum(any(w in YOU for w in words[max(0, at - NEAR):at + NEAR + 1]) for at in hits)
    disguised = DISGUISED.findall(lowered)
    hidden = 0
    for word in disguised:
        read = word.translate(READ_AS)
        hidden += any(lexicon.get(read[:n], 0.0) > 3 for n in STEMS[1:])
    kinds = np.bincount(_KIND[np.frombuffer(utf8(text), np.uint8)], minlength=5) / max(1, len(text))
    n = max(1, len(words))
    return [len(hits), len(hits) / n, odds, odds / n, top, near, near / n, hidden, hidden / n, len(disguised) / n,
            *kinds[1:].tolist(), float(np.log1p(n))]


def train_toxicity(sample: DataFrame):
    """Fit lexicon, trees and calibration; returns a function from texts to probabilities."""
    use_small_batches(sample.sparkSession)
    # Trees must see features as they are on new texts, so each half is measured with the other half's lexicon.
    sample = sample.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2)).cast("int"))
    *others, lexicon = learn_lexicons(sample)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": [
                features(t, others[half]) for t, half in zip(batch["text"], batch["half"], strict=True)]})

    rows = (sample.select(F.col("doc_id").cast("string"), F.col("label").cast("double").alias("label"), "text", "half")
            .mapInPandas(measured, "doc_id string, label double, x array<double>").toPandas().sort_values("doc_id"))
    y = rows["label"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        rate = float(y.mean()) if len(y) else 0.0
        return lambda texts: np.full(len(texts), rate)
    x = np.stack(rows["x"].to_list())
    part = np.arange(len(y)) % 3 == 0
    if len(set(y[part])) < 2:
        part[:] = True
    trees = BoostedTrees().fit(x[~part] if not part.all() else x, y[~part] if not part.all() else y)
    at, rate = isotonic(trees.margins(x[part]), y[part])

    def score(texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return np.interp(trees.margins(np.array([features(t, lexicon) for t in texts])), at, rate)

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``.

    Learns from at most about ``sample_docs`` rows of ``labels`` (``doc_id``,
    ``toxic``), with more of a rare kind than its share.  Null and empty texts are scored like texts without any word.
    Without labels of both kinds every text gets the share of toxic labels.
    """
    score = train_toxicity(labelled_sample(docs, labels, "toxic", sample_docs))

    @F.pandas_udf(DoubleType())
    def probability(text: pd.Series) -> pd.Series:
        return pd.Series(score(text))

    return docs.withColumn("toxicity", probability(F.col("text").cast("string")))


def keep_harmless(docs: DataFrame, labels: DataFrame, limit: float = LIMIT, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Rows of ``docs`` whose toxicity is below ``limit``, with all columns as they are; see ``score_toxicity``."""
    score = train_toxicity(labelled_sample(docs, labels, "toxic", sample_docs))
    return kept_rows(docs, lambda texts: score(texts) < limit)


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    scored = score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= LIMIT).cast("int").alias("predicted"))
