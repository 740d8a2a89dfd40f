"""Staff reviews of calls, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from textops.operators import drift, reviews
from textops.plans.reviews import no_worse

DAY = dt.datetime(2026, 12, 1)


def test_latest_review_counts(spark):
    requests = spark.createDataFrame([(i, "s", "text") for i in range(1, 5)], "request_id long, site string, text string")
    rows = [(1, 1, DAY, 0), (2, 1, DAY, 1), (2, 1, DAY, 1), (3, 2, DAY, 0), (4, 2, DAY + dt.timedelta(1), None), (5, 9, DAY, 0),
            (7, 3, DAY, 0), (6, 3, DAY + dt.timedelta(1), 1)]
    found = reviews.reviewed_calls(requests, spark.createDataFrame(
        rows, "review_id long, request_id long, reviewed_at timestamp, label int"))
    assert {r.request_id: r.label for r in found.collect()} == {1: 1, 2: None, 3: 1, 4: None}


def test_missed_urgent_calls(spark):
    weights = spark.createDataFrame([("fijn", 0, 1.0, 2.0, -1.0), ("pijn", 1, 1.0, -2.0, -1.0)],
                                    "term string, idx int, idf double, coef double, bias double")
    calls = [(1, "a", DAY, "fijn", 0), (2, "a", DAY, "pijn", 0), (3, "a", DAY, "fijn", 1), (4, "b", DAY, "fijn", None),
             (5, "c", DAY, "pijn", 0), (6, "c", DAY - dt.timedelta(7), "", None)]
    judged = reviews.judged_calls(spark.createDataFrame(
        calls, "request_id long, site string, received_at timestamp, text string, label int"), weights)
    assert [(r.request_id, r.missed_text) for r in judged.where("missed_text IS NOT NULL").collect()] == [(1, "fijn")]
    found = {r.site: r for r in reviews.live_quality(judged).collect()}
    assert found["a"][1:7] == (3, 3, 2, 1, 0.5, True) and found["b"][1:7] == (1, 0, 0, 0, None, False)
    assert found["c"][1:7] == (2, 1, 1, 0, 1.0, False)
    assert found["a"].psi is None and found["b"].ks_p is None  # no earlier calls
    assert found["c"].psi == 0 and found["c"].ks_p is not None  # exactly a week before the latest call is earlier


def test_drift_per_group_equals_single_samples(spark):
    rng = random.Random(3)
    rows = [(site, rng.randint(0, 30) + (shift if now else 0), now)
            for site, shift in (("a", 0), ("b", 9)) for now in (False, True) for _ in range(200)]
    rows += [("same", 4, now) for now in (False, True)] + [("new", 4, True)]
    samples = spark.createDataFrame(rows, "site string, n int, now boolean").persist()
    found = {r.site: r for r in drift.drift_per_group(samples, "site", "n", F.col("now")).collect()}
    assert set(found) == {"a", "b", "same"}
    for site, row in found.items():
        old, new = (samples.where((F.col("site") == site) & (F.col("now") == now)) for now in (False, True))
        assert row.psi == pytest.approx(drift.psi(old, new, "n").first().psi, abs=1e-12)
        assert row.ks_p == pytest.approx(drift.ks_two_sample(old, new, "n").first().ks_p, abs=1e-12)


def test_candidate_must_hold_on_every_test_set():
    assert no_worse({"calls": (0.5, 0.5), "texts": (0.75, 0.625)}, 0.125)
    assert not no_worse({"calls": (0.5, 0.9), "texts": (0.75, 0.62)}, 0.125)
