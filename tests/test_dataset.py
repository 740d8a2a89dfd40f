import math

from pyspark.sql import functions as F

from textops.operators import cleaning, sampling
from textops.plans import dataset
from textops.sources.text_files import ingest_labeled_text, read_text_folders

# Made-up file rows for the tests, including odd ones: a non-UTF-8 file, a
# byte-order mark, an empty file, unqualified paths and a leftover tag.
FILES = [
    ("train/pos/1_5.txt", "Goed <b>boek</b>".encode()),
    ("train/pos/2_4.txt", "Goed  boek".encode()),
    ("train/neg/3_1.txt", "﻿Slecht verhaal".encode()),
    ("train/neg/4_2.txt", b""),
    ("test/neg/5_1.txt", "open <b".encode()),
    ("test/pos/6_5.txt", b"\xff\xfe bad bytes"),
    ("unsup/pos/7_3.txt", b"ignored"),
    ("train/pos/8_3.md", b"ignored"),
    ("train/Pos/9_3.txt", b"ignored"),
    ("test/pos/10_5.txt", "<br>".encode()),
]


def _files(spark):
    return spark.createDataFrame(FILES, "path string, content binary")


def test_ingest(spark):
    raw, quarantine = ingest_labeled_text(_files(spark))
    rows = {r["review_id"]: r for r in raw.collect()}
    assert set(rows) == {"train_pos_1_5", "train_pos_2_4", "train_neg_3_1", "train_neg_4_2",
                         "test_neg_5_1", "test_pos_10_5"}
    assert rows["train_neg_3_1"]["text"].startswith("﻿")
    assert rows["train_neg_4_2"]["text"] == ""
    assert rows["train_pos_1_5"]["label"] == 1 and rows["train_neg_3_1"]["label"] == 0
    assert [r["path"] for r in quarantine.collect()] == ["test/pos/6_5.txt"]


def test_clean_layer_equals_dedup_of_kept_rows(spark):
    # Made-up rows: copies of one cleaned text under different labels and
    # paths, an empty text, a whitespace-only text, copies of a tagged text
    # and a row with an invalid label.
    rows = [("a", "Goed  boek", 1, "train/pos/b.txt"), ("b", "Goed boek", 0, "train/neg/a.txt"),
            ("c", " Goed\tboek ", 1, "test/pos/c.txt"), ("d", "", 0, "train/neg/d.txt"),
            ("e", "\u3000 \n", 1, "train/pos/e.txt"), ("f", "open <b", 0, "test/neg/f.txt"),
            ("g", "open <b ", 1, "test/pos/g.txt"), ("h", "Anders", 2, "train/pos/h.txt"),
            ("i", "Anders", 1, "train/pos/i.txt")]
    raw = spark.createDataFrame(rows, "review_id string, text string, label int, source_file string")
    kept, _ = cleaning.split_leftover_tags(cleaning.clean_rows(raw))
    expected = sorted(cleaning.dedup_exact(kept).collect())
    assert sorted(cleaning.clean_layer(raw).collect()) == expected
    # The smallest path wins each cleaned text: "test/pos/c.txt" for "Goed boek".
    assert sorted(r["review_id"] for r in expected) == ["c", "i"]


def _ids(spark, n_pos, n_neg, parts):
    rows = [(f"r{i}", 1) for i in range(n_pos)] + [(f"s{i}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "review_id string, label int").repartition(parts)


def test_stratified_split_sizes_and_stability(spark):
    a = sampling.stratified_split(_ids(spark, 101, 37, 3)).collect()
    b = sampling.stratified_split(_ids(spark, 101, 37, 7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for label, n in ((1, 101), (0, 37)):
        sizes = [sum(1 for r in a if r["label"] == label and r["split"] == s) for s in ("train", "val", "test")]
        assert sizes == [math.floor(0.8 * n), math.floor(0.9 * n) - math.floor(0.8 * n),
                         n - math.floor(0.9 * n)]
    assert sampling.floor_sizes(101, (0.8, 0.1, 0.1)) == [80, 10, 11]


def test_split_matches_hash_rank(spark):
    import hashlib
    df = _ids(spark, 40, 0, 2)
    got = {r["review_id"]: r["split"] for r in sampling.stratified_split(df).collect()}
    h = sorted((int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16), i) for i in got)
    want = {i: ("train" if k < 32 else "val" if k < 36 else "test") for k, (_, i) in enumerate(h)}
    assert got == want
    rnd = {r["review_id"]: r["split"] for r in sampling.random_split(df).collect()}
    for i, s in rnd.items():
        u = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert s == ("train" if u < 0.8 else "val" if u < 0.9 else "test")


def test_shards_and_folds(spark):
    df = _ids(spark, 50, 21, 4)
    shards = sampling.shard_rows(df, 3).groupBy("shard").count().collect()
    sizes = sorted(r["count"] for r in shards)
    assert sum(sizes) == 71 and sizes[-1] - sizes[0] <= 1
    folds = sampling.assign_folds(df, 5).groupBy("label", "fold").count().collect()
    per_label = {}
    for r in folds:
        per_label.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_label.values())


def test_expand_templates_brute_force(spark):
    import itertools
    templates = [(1, "{p} heeft {s}"), (2, "{p} neemt {m}"), (3, "vaste zin"), (4, "{m} voor {s} en {p}")]
    slots = [("p", 1, "opa"), ("p", 2, "oma"), ("s", 1, "koorts"), ("s", 2, "pijn"), ("s", 3, "jeuk"),
             ("m", 1, "pil"), ("m", 2, "zalf")]
    t_df = spark.createDataFrame(templates, "ordinal int, template string")
    s_df = spark.createDataFrame(slots, "slot string, ordinal int, value string")
    got = [(r["position"], r["sentence"], r["template_ordinal"])
           for r in sampling.expand_templates(t_df, s_df, 10).orderBy("position").collect()]
    vals = {k: [v for s, _, v in sorted(slots) if s == k] for k in "psm"}
    vals = {k: [v for s, o, v in sorted(slots, key=lambda x: (x[0], x[1])) if s == k] for k in "psm"}
    seen, want = set(), []
    for (o, t), p, s, m in itertools.product(templates, vals["p"], vals["s"], vals["m"]):
        sent = t.replace("{p}", p).replace("{s}", s).replace("{m}", m)
        if sent not in seen:
            seen.add(sent)
            want.append((len(want) + 1, sent, o))
    assert got == want[:10]


def test_layers_end_to_end(spark, tables):
    sf = f"{tables}/sf0.001"
    counts = {r["layer"]: (r["rows"], r["passed"]) for r in dataset.dataset_build_job(spark, sf).collect()}
    assert all(p for _, p in counts.values())
    ready = dataset.train_ready_frame(spark, sf)
    assert ready.count() == counts["train_ready"][0] == counts["clean"][0]
    dist = dataset.split_distribution_job(spark, sf)
    assert dist.agg(F.sum("rows")).first()[0] == counts["train_ready"][0]
    manifest = {r["layer"]: r for r in dataset.dataset_manifest_job(spark, sf).collect()}
    assert manifest["raw"]["status"] == "ok" and manifest["raw"]["rows"] == counts["raw"][0]
    assert len(manifest["train_ready"]["sha256"]) == 64


def test_read_text_folders(spark, scratch):
    import os
    for rel, data in [("train/pos/1_5.txt", "mooi boek"), ("test/neg/2_1.txt", "slecht"), ("unsup/x.txt", "x")]:
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(data)
    files = read_text_folders(spark, scratch)
    raw, _ = ingest_labeled_text(files)
    got = sorted((r["review_id"], r["text"], r["label"], r["source_file"]) for r in raw.collect())
    assert got == [("test_neg_2_1", "slecht", 0, "test/neg/2_1.txt"), ("train_pos_1_5", "mooi boek", 1, "train/pos/1_5.txt")]


def test_build_stops_when_no_file_qualifies(spark, scratch):
    import pytest

    from textops.plans.dataset import EmptyInputError
    # Made-up folder of tables whose files all sit outside train|test/pos|neg.
    spark.createDataFrame([("unsup/pos/1_5.txt", b"x", 1, None)],
                          "path string, content binary, size_bytes long, modified_at timestamp") \
        .write.parquet(f"{scratch}/text_files.parquet")
    rows = {r["layer"]: (r["rows"], r["passed"]) for r in dataset.dataset_build_job(spark, scratch).collect()}
    assert rows == {"raw": (0, False), "clean": (None, False), "train_ready": (None, False)}
    with pytest.raises(EmptyInputError):
        dataset.ingest_labeled_text_job(spark, scratch)
