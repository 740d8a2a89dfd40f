"""Language identification with a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read a text forwards and backwards, and every byte
gets a probability for each language.  A document's probabilities are the
means over its bytes.  The network is trained here, in numpy, by
backpropagation through time on windows of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from textops.llm.common import free_memory, kept_rows, slices, stored, texts_of, utf8
from textops.llm.learning import held_out, labelled_sample
from textops.session import table

UNKNOWN = "und"
WINDOW = 64
UNITS = 8
SAMPLE_DOCS = 4000
WINDOWS_PER_DOC = 8
STEPS = 500
BATCH = 256
#: Share of labelled documents, held out from training, that may score under the limit for a known language.
BELOW_LIMIT = 0.001
WORD = re.compile(r"[^\W\d_]+")
PAD = 0


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid, in place."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), a cheap tanh, in place."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW``, the last row of a text filled up, and each row's text."""
    data = [utf8(t) for t in texts]
    rows = np.array([-(-len(d) // WINDOW) for d in data], dtype=np.int64)
    flat = np.frombuffer(b"".join(d + b"\0" * (-len(d) % WINDOW) for d in data), np.uint8)
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


class ByteNetwork:
    """One gated recurrent layer in each direction and a softmax over languages at every byte.

    Arrays have the windows as their last axis, which keeps numpy's inner loops long.
    """

    def __init__(self, names: list[str], units: int = UNITS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.names, self.units = names, units
        scale = 1 / np.sqrt(units)
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = (0.1 * rng.standard_normal((3 * units, 256))).astype(np.float32)
            self.weights[f"{way}_own"] = (scale * rng.standard_normal((3 * units, units))).astype(np.float32)
            self.weights[f"{way}_out"] = (scale * rng.standard_normal((len(names), units))).astype(np.float32)
        self.weights["bias"] = np.zeros((len(names), 1), np.float32)

    def _run(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``x`` (bytes, rows): (bytes, units, rows).  ``keep`` gets what training needs."""
        u = self.units
        table_in, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        states = np.empty((len(x), u, x.shape[1]), np.float32)
        h = np.zeros((u, x.shape[1]), np.float32)
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            given, from_h = np.take(table_in, x[t], axis=1, mode="clip"), own @ h
            given[:2 * u] += from_h[:2 * u]
            gates = _gate(given[:2 * u])
            keep_old, reset, new = gates[:u], gates[u:], given[2 * u:]
            new += reset * from_h[2 * u:]
            _squash(new)
            if keep is not None:
                keep.append((t, h, keep_old, reset, new, from_h[2 * u:]))
            h = np.subtract(h, new, out=states[t])
            h *= keep_old
            h += new
        return states

    def _softmax(self, states: dict[str, np.ndarray]) -> np.ndarray:
        w = self.weights
        z = np.matmul(w["forward_out"], states["forward"])
        z += np.matmul(w["backward_out"], states["backward"])
        z += w["bias"]
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte of ``x`` (bytes, rows): (bytes, languages, rows)."""
        return self._softmax({way: self._run(x, way) for way in ("forward", "backward")})

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its gradients, by backpropagation through time."""
        w, u, grads = self.weights, self.units, {}
        kept: dict[str, list] = {"forward": [], "backward": []}
        states = {way: self._run(x, way, kept[way]) for way in kept}
        z = self._softmax(states)
        real = (x != PAD).astype(np.float32)
        total = max(1.0, float(real.sum()))
        rows = np.arange(x.shape[1])
        loss = float(-(np.log(z[:, y, rows] + 1e-9) * real).sum() / total)
        z[:, y, rows] -= 1
        dz = z * (real / total)[:, None, :]
        grads["bias"] = dz.sum(axis=(0, 2))[:, None]
        for way, steps in kept.items():
            own, out = w[f"{way}_own"], w[f"{way}_out"]
            grads[f"{way}_out"] = np.einsum("tkr,tur->ku", dz, states[way], optimize=True)
            d_own, d_given = np.zeros_like(own), np.empty((3 * u, *x.shape), np.float32)
            carried = np.zeros((u, x.shape[1]), np.float32)
            for t, before, keep_old, reset, new, from_h in reversed(steps):
                dh = carried + out.T @ dz[t]
                d_new = dh * (1 - keep_old) * (1 - np.abs(new)) ** 2
                d_keep = dh * (before - new) * (0.25 * ((keep_old > 0) & (keep_old < 1)))
                d_reset = d_new * from_h * (0.25 * ((reset > 0) & (reset < 1)))
                d_given[:, t] = np.concatenate([d_keep, d_reset, d_new])
                d_from_h = np.concatenate([d_keep, d_reset, d_new * reset])
                d_own += d_from_h @ before.T
                carried = dh * keep_old + own.T @ d_from_h
            flat = x.ravel()
            grads[f"{way}_own"] = d_own
            grads[f"{way}_in"] = np.stack([np.bincount(flat, d.ravel(), 256) for d in d_given]).astype(np.float32)
        return loss, grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, batch: int = BATCH, rate: float = 0.02,
            seed: int = 2) -> ByteNetwork:
        """Train with Adam on random batches, each language equally often."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        chance = 1 / np.bincount(y)[y]
        chance /= chance.sum()
        for step in range(1, steps + 1):
            rows = rng.choice(len(x), min(batch, len(x)), p=chance)
            _, grads = self.gradients(x[rows].T.astype(np.intp), y[rows])
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = g / max(1.0, size)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (now * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def classify(self, texts: list[str], rows_at_once: int = 2048) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; zeros for an empty text."""
        found = [self._classify(part, rows_at_once) for _, part in slices(texts)]
        return np.concatenate(found) if found else np.zeros((0, len(self.names)))

    def _classify(self, texts: list[str], rows_at_once: int) -> np.ndarray:
        x, owner = windows(texts)
        sums, counts = np.zeros((len(texts), len(self.names))), np.zeros(len(texts))
        for at in range(0, len(x), rows_at_once):
            part, whose = x[at:at + rows_at_once].T, owner[at:at + rows_at_once]
            real = part != PAD
            pooled = np.einsum("tkr,tr->rk", self.probabilities(part.astype(np.intp)), real.astype(np.float32))
            np.add.at(sums, whose, pooled)
            np.add.at(counts, whose, real.sum(axis=0))
        return sums / np.maximum(counts, 1)[:, None]


def train_language_model(sample: DataFrame, windows_per_doc: int = WINDOWS_PER_DOC, **options) -> ByteNetwork:
    """Fit the network on windows from random places of labelled texts (``text``, ``label``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, label in zip(batch["doc_id"], batch["text"], batch["label"], strict=True):
                data = utf8(text or "")
                rng = np.random.default_rng(len(data))
                for at in rng.integers(0, max(1, len(data) - WINDOW), min(windows_per_doc, -(-len(data) // WINDOW))):
                    out.append((doc_id, data[at:at + WINDOW].ljust(WINDOW, b"\0"), label))
            yield pd.DataFrame(out, columns=["doc_id", "window", "label"])

    rows = (sample.select(F.col("doc_id").cast("string"), "text", "label")
            .mapInPandas(cut, "doc_id string, window binary, label string").toPandas()
            .sort_values(["doc_id", "window"], kind="stable"))
    names = sorted(rows["label"].unique())
    network = ByteNetwork(names)
    if len(names) > 1:
        x = np.frombuffer(b"".join(map(bytes, rows["window"])), np.uint8).reshape(-1, WINDOW)
        network.fit(x, np.searchsorted(names, rows["label"].to_numpy(object).astype(str)), **options)
    return network


def identify_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from at most about ``sample_docs`` labelled rows.  A null text, a
    text without letters, and every text when nothing is labelled get ``und``
    with score 0.
    """
    return _identified(docs, train_language_model(labelled_sample(docs, docs.select("doc_id", "lang"), "lang", sample_docs)))


def _has_letters(texts: Sequence[str | None]) -> np.ndarray:
    """Whether each text has a letter; numerals like a half or a Roman eight are none."""
    return np.array([bool(t) and any(any(map(str.isalpha, m[0])) for m in WORD.finditer(t)) for t in texts], bool)


def _identified(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    @F.pandas_udf(StructType().add("name", StringType()).add("score", DoubleType()))
    def predict(text: pd.Series) -> pd.DataFrame:
        known = _has_letters(text)
        names, scores = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
        if known.any() and network.names:
            found = network.classify(text[known].tolist())
            names[known] = np.array(network.names, object)[found.argmax(axis=1)]
            scores[known] = np.minimum(found.max(axis=1), 1.0)
        return pd.DataFrame({"name": names, "score": scores})

    return (docs.withColumn("_language", predict(F.col("text").cast("string")))
            .withColumns({"lang_pred": F.col("_language.name"), "lang_score": F.col("_language.score")}).drop("_language"))


def known_language_limit(docs: DataFrame, network: ByteNetwork) -> float:
    """The score that all but ``BELOW_LIMIT`` of the labelled documents held out from training reach."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(texts_of(batch)):
                known = [t for t, letters in zip(texts, _has_letters(texts), strict=True) if letters]
                if known:
                    yield pa.RecordBatch.from_pydict({"score": network.classify(known).max(axis=1).astype(float)})
            free_memory()

    unseen = docs.filter(F.col("lang").isNotNull() & held_out(F.col("doc_id"))).select("text")
    scores = stored(unseen.mapInArrow(scored, "score double"), "language-scores")
    below = int((scores.count() - 1) * BELOW_LIMIT)
    limit = scores.orderBy("score").limit(below + 1).agg(F.max("score")).first()[0]
    # A score depends a little on which texts are computed together.
    return limit - 1e-4 if limit is not None else 0.0


def keep_known_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``, ``lang``) whose text is in a language that the labels teach.

    Texts without letters go, and texts that the network is less sure of than
    of all but ``BELOW_LIMIT`` of the labelled documents that it has not seen.
    Without such documents there is no limit, and when nothing is labelled all
    texts with letters stay.
    """
    network = train_language_model(labelled_sample(docs, docs.select("doc_id", "lang"), "lang", sample_docs))
    if not network.names:
        return kept_rows(docs, _has_letters)
    limit = known_language_limit(docs, network)

    def known(texts: list[str | None]) -> np.ndarray:
        keep = _has_letters(texts)
        if keep.any():
            keep[keep] = network.classify([t for t, letters in zip(texts, keep, strict=True) if letters]).max(axis=1) >= limit
        return keep

    return kept_rows(docs, known)


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    found = identify_languages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))
