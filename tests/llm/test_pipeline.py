"""The corpus pipeline from end to end on made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from textops.llm import language
from textops.llm.common import BATCH_ROWS, kept_rows
from textops.llm.learning import held_out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and labels with nulls, blanks, copies and a column named like a score."""
    rng = np.random.default_rng(7)
    words = {"en": "the river house green morning walk garden letter window stone".split(),
             "fr": "le fleuve maison verte matin marche jardin lettre fenêtre pierre".split()}
    rows, labels = [], []
    for i in range(600):
        lang, toxic = ("en", "fr")[i % 2], i % 3 == 0
        text = " ".join(rng.choice(words[lang], 40)) + (" you vilewretch crudscum you vilewretch" if toxic else "")
        rows.append((i, text, lang, f"s{i % 3}", "kept as it is"))
        labels.append((i, int(toxic)))
    rows += [(600, None, "en", "s0", None), (601, " \n", None, None, None), (602, "12 ½ %", "en", "s1", None),
             (603, rows[2][1], "en", "s1", None), (604, rows[2][1].upper(), None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxicity string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("toxicity", "language", "near_duplicates"):
        after = stages[name](spark, docs, folder)
        assert after.schema == docs.schema
        docs = corpus_pipeline.stored(after, "stage-test")
        kept[name] = {r.doc_id for r in docs.collect()}
        assert {r.toxicity for r in docs.filter("doc_id < 600").collect()} == {"kept as it is"}
    toxic = set(range(0, 600, 3))
    assert not kept["toxicity"] & toxic and set(range(600)) - toxic <= kept["toxicity"]
    assert not kept["language"] & {600, 601, 602} and len(set(range(600)) - toxic - kept["language"]) <= 3
    assert not kept["near_duplicates"] & {603, 604}


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 300 < len(ids) <= 400 and not ids & {0, 3, 600, 601, 602, 603, 604}


def test_language_limit_counts_every_held_out_document(spark):
    class Network:
        """Made-up scores: each text names its own."""
        names = ["en"]

        def classify(self, texts):
            return np.array([[float(t.split()[1])] for t in texts])

    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('score ', (id * 7919 % 30000) / 30000) AS text", "'en' AS lang")
    scores = sorted(float(r.text.split()[1]) for r in docs.filter(held_out(docs.doc_id)).collect())
    limit = language.known_language_limit(docs, Network())
    assert limit == pytest.approx(scores[int((len(scores) - 1) * language.BELOW_LIMIT)] - 1e-4, abs=1e-9)
    assert language.known_language_limit(docs.limit(0), Network()) == 0.0


def test_texts_reach_workers_in_small_batches(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "CAST(id AS string) AS text").coalesce(1)
    kept = kept_rows(rows, lambda texts: np.full(len(texts), len(texts) <= BATCH_ROWS))
    assert kept.count() == 5000
