"""Corpus operators on small made-up documents, against brute force and exact round trips."""

import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textops.llm import duplicates, language, mixing, packing, pages, sharding, tokens, toxicity
from textops.llm.learning import labelled_sample

DOCS = "doc_id long, text string, lang string, source string, size string"


def _words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choice(list(letters), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, blanks, copies, near copies, one long text and a column named like a result."""
    rng = np.random.default_rng(4)
    rows = [(i, _words(rng, int(rng.integers(20, 200))), "en", f"s{i % 4}", "x") for i in range(60)]
    base = _words(rng, 120).split()
    for i in range(60, 75):
        copy = list(base)
        for at in rng.integers(0, 120, i % 5):
            copy[at] = "edit" + str(i)
        rows.append((i, " ".join(copy).upper() if i % 2 else "  ".join(copy), "en", "s1", None))
    rows += [(75, None, None, None, None), (76, "", "en", "s1", None), (77, " \t\n", "en", "s2", None),
             (78, "one two", None, "s0", None), (79, "ONE  two", "en", None, None), (80, _words(rng, 20_000), "en", "s0", None)]
    return spark.createDataFrame(rows, DOCS)


def _shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_brute_force(docs):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if all(part[part[i]] == part[i] for i in part):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}
    kept = {r.doc_id for r in duplicates.keep_one_per_group(docs).collect()}
    assert kept == {i for i in part if part[i] == i}


def test_mix_reaches_its_targets(docs):
    sized = docs.select(F.col("doc_id").alias("row"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mix_segments(sized, block_words=16).groupBy("source", "target", "doc_id", "size").agg(
        F.sum("n_words").alias("taken")).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
    np.testing.assert_allclose(mixing.target_words(np.array([10, 100, 0]), np.array([5.0, 2.0, 1.0])), [30, 80, 0])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} >= {75, 76, 77}


def test_pieces_fill_bins_without_overlap(docs):
    sized = docs.select("doc_id", mixing.word_count(F.col("text")).alias("size"))
    rows = packing.pack_documents(sized, lengths=(64, 128, 256)).toPandas()
    assert rows.groupby("doc_id").n_words.sum().to_dict() == {r.doc_id: r["size"] for r in sized.collect()}
    for _, bin_rows in rows[rows.n_words > 0].sort_values("bin_offset").groupby("bin_id"):
        ends = (bin_rows.bin_offset + bin_rows.n_words).to_numpy()
        assert (bin_rows.bin_offset.to_numpy()[1:] == ends[:-1]).all() and ends[-1] <= bin_rows.bin_length.iloc[0]
        assert bin_rows.bin_length.iloc[0] == min(n for n in (64, 128, 256) if n >= ends[-1])


def test_shards_hold_every_record_once(docs, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/a", n_shards=7, bucket_bytes=4096).toPandas()
    again = sharding.write_shards(docs.repartition(5), f"{scratch}/b", n_shards=7, bucket_bytes=4096).toPandas()
    place = dict(zip(rows.doc_id, zip(rows["shard"], rows["slot"])))
    assert place == dict(zip(again.doc_id, zip(again["shard"], again["slot"]))) and len(place) == docs.count()
    sizes = rows.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_token_matrices_read_back(spark, docs):
    ranks = tokens.read_rank_file(spark)
    texts, parts = {r.doc_id: r.text or "" for r in docs.collect()}, {}
    for m in tokens.token_matrices(docs, ranks, row_tokens=128, matrix_rows=16).collect():
        ids = np.frombuffer(m.ids, "<u2").reshape(m.n_rows, m.row_tokens)
        at = np.zeros(m.n_rows, int)
        for row, doc, first, size in zip(m.seg_row, m.seg_doc_id, m.seg_first_token, np.diff(m.cu_seqlens)):
            parts.setdefault(doc, {})[first] = ids[row, at[row]:at[row] + size].tolist()
            at[row] += size
    decode = tokens.Tokenizer(ranks.value).encoding.decode
    assert {d: decode([t for k in sorted(p) for t in p[k]]) for d, p in parts.items()} == texts


def test_main_text_follows_the_host(spark):
    # Made-up pages of one site.
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='post-{0}'><h1>Title {0}</h1><p>First &amp; "
            "last   words of page<br>{0}</p><p>More</p></div><div class=comments><p>reader</p></div><footer>f</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(5, None, None), (6, "http://b.example", "")]
    got = {r.page_id: r.text for r in pages.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst & last words of page {i}\nMore" for i in range(5)} | {5: "", 6: ""}


def _text(html, n=4, other=None):
    """Text of a page whose host has ``n`` pages like ``other``."""
    votes = [p.path[p.vote()[0]] for p in map(pages.Page, [other or html] * n)]
    return pages.Page(html).text(votes[0])


def test_title_and_lead_around_the_body_stay():
    # Made-up pages.
    body = "<div class=body><p>" + "long text " * 40 + "</p><p>" + "more text " * 40 + "</p></div>"
    page = "<body><nav>menu</nav>{}<div class=box>Try our app</div><footer>f</footer></body>"
    for head in ("<h1>Title</h1><p>lead</p>", "<header><h1>Title</h1></header><div class=meta>By me</div><p>lead</p>"):
        text = _text(page.format(f"<article>{head}{body}</article>"))
        assert text.startswith("Title\n") and "\nlead\nlong" in text and "menu" not in text and "app" not in text
    text = _text(page.format(f"<div class=page><h2>Title</h2><p>lead</p>{body}</div>"))
    assert text.startswith("Title\nlead\nlong") and "app" not in text
    elsewhere = page.format("<div class=body><p>" + "short " * 20 + "</p></div><div class=story><p>" + "real story " * 50 + "</p></div>")
    assert "real story" in _text(elsewhere, other=page.format(body))


def test_text_beside_the_body_stays():
    # Made-up pages: the container with most text is only a part of the article.
    body = "<div class=body><p>" + "long text " * 90 + "</p></div>"
    links = "<div class=latest><h3>Latest</h3><ul><li><a href=a>one story</a><li><a href=b>other story</a></ul></div>"
    page = "<body><nav>menu</nav><div class=ad>Buy</div>{}" + links + "<div class=box>Try our app</div><footer>f</footer></body>"
    for beside in ("<div class=rest><p>" + "second part " * 25 + "</p></div>", "<table><tr><td>second part</td></tr></table>",
                   "<ul><li>second part</li></ul>"):
        for wrapper in ("<div class=page>{}</div>", "<article>{}</article>", "<main>{}</main>", "{}"):
            found = _text(page.format(wrapper.format("<h1>Title</h1><div class=lead>lead</div>" + body + beside)))
            assert found.startswith("Title\nlead\nlong") and "\nsecond part" in found, (beside, wrapper)
            assert not any(x in found for x in ("menu", "Buy", "app", "story", "Latest")), (beside, wrapper)
    assert _text(page.format(f"<main><h1>Title</h1><article>{body}</article></main>")).startswith("Title\nlong")


def test_deeply_nested_page():
    # A made-up page of elements that nothing closes.
    tracemalloc.start()
    assert _text("<div class=some-long-name>" * 16_000 + "<p>text", n=1) == "text"
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_wrappers_named_after_their_parts_stay():
    # Made-up pages.
    text = "<h1>Title</h1><p>" + "long text " * 40 + "</p>"
    comments = "<div class='comment-list'><p>" + "reader " * 100 + "</p></div>"
    for wrapper in ("div class='content has-sidebar'", "div class='nav-open menu'", "div id=sidebar", "form action=x"):
        tag = wrapper.split()[0]
        found = _text(f"<body><nav>menu</nav><{wrapper}>{text}{comments}</{tag}><footer>f</footer></body>")
        assert found.startswith("Title\nlong") and "reader" not in found and "menu" not in found, wrapper
    assert "reader" not in _text(f"<body><div class=post>{text}</div>{comments}</body>")
    assert _text("<body><article></article><div class=ad>Buy this</div></body>") == ""


def test_models_on_held_out_texts(spark):
    # Made-up texts: two alphabets as languages, and one insult in the toxic ones.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        text = _words(rng, 40, "abcdefgh" if i % 2 else "mnopqrst")
        rows.append((i, text + (" blurk1 you BLURKER!" if i % 3 == 0 else ""), "xa" if i % 2 else "xb", int(i % 3 == 0)))
    rows += [(600, None, None, None), (601, "12 34", "xa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held = {i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1}
    found = {r.doc_id: r for r in language.identify_languages(docs.drop("toxic")).collect()}
    assert found[600].lang_pred == found[601].lang_pred == "und"
    assert np.mean([found[i].lang_pred == rows[i][2] for i in held]) > 0.97
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()}
    assert np.mean([(scores[i] >= 0.7) == rows[i][3] for i in held]) > 0.97 and 0 <= scores[600] < 0.7


def test_samples_have_every_class(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'text' AS text", "IF(id % 3000 = 7, 'rare', 'common') AS lang")
    usable = {i for i in range(7, 30_000, 3000) if zlib.crc32(str(i).encode()) % 3 != 1}
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", 1000).collect()
    assert {r.doc_id for r in sample if r.label == "rare"} == usable and 800 < len(sample) < 1200


def test_only_known_languages_stay(spark, scratch):
    # Made-up texts: two alphabets as languages, and unlabelled gibberish from both.
    rng = np.random.default_rng(6)
    rows = [(i, _words(rng, 60, "abcdefgh" if i % 2 else "mnopqrst"), "xa" if i % 2 else "xb") for i in range(400)]
    rows += [(i, _words(rng, 60, "abcdefghmnopqrst"), None) for i in range(400, 420)] + [(420, "12 34", "xa"), (421, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, scratch).collect()}
    assert len(kept & set(range(400))) >= 398 and len(kept - set(range(400))) <= 1
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, unlabelled, scratch).collect()} == set(range(420))


def test_empty_tables(docs, scratch):
    none = docs.limit(0)
    assert duplicates.near_duplicates(none).count() == 0 and mixing.mix_documents(none).count() == 0
    assert packing.pack_corpus(none).count() == 0 and sharding.write_shards(none, f"{scratch}/n").count() == 0
    assert language.identify_languages(none).count() == 0
    assert toxicity.score_toxicity(none, none.selectExpr("doc_id", "1 AS toxic")).count() == 0
