"""Classifiers, counts, mixing, search, pages and personal data on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import language, lengths, main_text, mixing, nearest, personal_data, quality

DOCS = "doc_id long, text string, lang string, source string, score double"


def test_search_matches_brute_force(spark):
    pick = np.random.default_rng(0)
    held = np.floor(pick.normal(size=(300, 6)) * 20)
    held[100:200] = held[100]  # ties and a large group of copies
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(held)]
    odd = [(1000, None), (1010, [float("nan")] * 6), (1020, [1.0]), (None, rows[0][1])]
    found = nearest.top_k(spark.createDataFrame([*rows, *odd], "id long, vector array<double>"), nearest.F.col("id") % 10 == 0, k=4)
    want = set()
    for q in range(0, 300, 10):
        order = sorted((-int(held[q] @ held[k]), k) for k in range(300) if k != q)[:4]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(order, 1)}
    assert {tuple(x) for x in found.collect()} == want
    assert nearest.top_k(spark.createDataFrame(odd, "id long, vector array<double>").where("id = 1000"), nearest.F.lit(True)).collect() == []


def test_main_text_drops_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><li>Home</ul></nav><div class="cookie-notice"><p>We use</div>
    <article><h1>A&amp;B</h1><p>One <b>two</b><br>three<p>Four&nbsp;5<!-- x --><aside>Side</aside><form><p>Send</form><section id="comments"><p>Nice!</section>
    <div class=k3><p>Read on</p></div></article><footer>&copy;</footer>"""
    pages = [(k, f"http://h.example/{k}", page.replace("One", f"Page {k}")) for k in range(8)]
    pages += [(8, None, page), (9, "http://h.example", None), (10, "", ""), (11, "x", "plain < text"), (12, "http://other.example/", page)]
    found = {x["page_id"]: x["text"] for x in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "A&B\n\nPage 3 two three\n\nFour 5"  # the site's pages all end in "Read on"
    assert found[8] == found[12] == "A&B\n\nOne two three\n\nFour 5\n\nRead on"
    assert found[9] == found[10] == "" and found[11] == "plain < text"


def test_wrappers_do_not_take_the_article_with_them():
    article = "<article><h1>Title</h1><p>The text of the page</p></article>"
    texts = lambda page: [text for _, text, _ in main_text.text_blocks(page)]
    for tag in ('div class="has-sidebar"', 'div class="page no-sidebar"', "form", 'div id="widget"'):
        assert texts(f"<body><p>Top</p><{tag}><nav>Home</nav>{article}<p>Below</p></{tag.split()[0]}></body>") == ["Title", "The text of the page"]
    comment = '<section id="comments"><article><p>A comment that is longer than the whole text of the page</p></article></section>'
    assert texts(f"<body>{article}{comment}</body>") == ["Title", "The text of the page"]
    assert texts('<div class="has-sidebar"><p>No article</p><div class="sidebar">Side</div></div>') == ["No article"]


def test_copies_of_a_page_do_not_make_its_text_unimportant(spark):
    page = "<article><h1>Title {0}</h1><ul><li>Item {0}</ul></article>"
    pages = [(k, f"http://h.example/{k}", page.format(max(k, 30))) for k in range(40)]  # 31 copies and 9 others
    pages += [(k, f"http://copies.example/{k}", page.format(0)) for k in range(40, 46)]
    found = {x["page_id"]: x["text"] for x in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: "Title {0}\n\nItem {0}".format(max(k, 30) if k < 40 else 0) for k in range(46)}


def test_quality_tells_target_from_junk(spark):
    pick = random.Random(1)
    text = lambda bad: " ".join(f"{pick.choice('abcdefgh')}{pick.choice('klmnop')}on" + ("###" if bad and k % 3 == 0 else "") for k in range(60))
    docs = spark.createDataFrame([(k, text(k % 4 == 0), None, None, None) for k in range(400)] + [(400, None, None, None, None), (401, "", None, None, None)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(200)] + [(None, 1, 0), (5000, None, None)], "doc_id long, quality int, toxic int")
    kept = {x["doc_id"]: x["kept"] for x in quality.resampled(docs, labels).collect()}
    assert len(kept) == 402
    assert sum(kept[k] == (k % 4 > 0) for k in range(200, 400)) >= 196  # held out
    assert quality.resampled(docs.limit(0), labels.limit(0)).collect() == []


def test_quality_draws_in_proportion_to_importance(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 0.7D, -0.7D) AS log_weight")
    kept = {x["log_weight"]: x["n"] for x in quality.drawn(rows).where("kept").groupBy("log_weight").agg(F.count("*").alias("n")).collect()}
    # A weight w is drawn by time t with chance 1 - exp(-w * t); t is when half of all rows are out.
    chance = lambda t: [1 - np.exp(-t * np.exp(w)) for w in (0.7, -0.7)]
    t = min(np.linspace(0, 3, 30_001), key=lambda t: abs(sum(chance(t)) - 1))
    assert [kept[0.7] / 10_000, kept[-0.7] / 10_000] == pytest.approx(chance(t), abs=0.02)


def test_quality_rejects_junk_that_no_label_shows(spark):
    pick = random.Random(4)
    mark = lambda k: "" if k % 3 else "###" if k < 400 else "@@@"
    docs = spark.createDataFrame([(k, " ".join(pick.choice("abcdefgh") + pick.choice("klmnop") + "on" + mark(k) * (i % 3 == 0) for i in range(60))) for k in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(400)], "doc_id long, quality int, toxic int")
    kept = {x["doc_id"]: x["kept"] for x in quality.resampled(docs, labels).collect()}
    assert sum(kept[k] == (k % 3 > 0) for k in range(400, 1000)) >= 590


def test_kth_largest(spark):
    values = [1.0] * 50 + [2.5, -7.0, 1e9]
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    assert [quality.largest(rows, "x", k) for k in (1, 2, 3, 52, 53)] == [1e9, 2.5, 1.0, 1.0, -7.0]


def test_languages_of_held_out_texts(spark):
    pick = random.Random(2)
    words = {"aa": ["kala", "maka", "laka"], "bb": ["tirü", "ritü", "tüti"]}
    rows = [(k, " ".join(pick.choices(words[lang], k=8)), lang, "s", 0.0) for k, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa", None, None), (901, "12 !", "aa", None, None), (902, "", None, None, None)]
    found = {x["doc_id"]: x for x in language.held_out_languages(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert all(found[k]["lang_pred"] == row[2] and 0.5 < found[k]["score"] <= 1 for k, row in enumerate(rows))
    assert any(x["held_out"] for x in found.values()) and all(found[k]["lang_pred"] == "und" for k in (900, 901, 902))
    assert [x["lang_pred"] for x in language.held_out_languages(spark.createDataFrame([(1, "abc", None, None, None)], DOCS)).collect()] == ["und"]


def test_context_limits(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"  # every byte is a token
    ranks.write_bytes(b"\n".join(b"%s %d" % (__import__("base64").b64encode(bytes([k])), k) for k in range(256)))
    docs = spark.createDataFrame([("ab",), ("abcd",), ("wxyz",), ("é",), ("",), (None,)], "text string")
    found = {x["n_tokens"]: x for x in lengths.context_limits(lengths.length_histogram(docs, os.fspath(ranks))).collect()}
    assert {k: x["documents"] for k, x in found.items()} == {0: 2, 2: 2, 4: 2}
    assert (found[2]["total_tokens"], found[2]["truncated_tokens"], found[2]["longer_documents"]) == (12, 8, 2)


def test_mixture_meets_targets(spark):
    pick = random.Random(3)
    rows = [(k, " ".join(["w"] * pick.randrange(1, 40)), None, pick.choice(["a", "a", "a", "b", "c", "d", None]), 0.0) for k in range(3000)] + [(5000, None, None, "a", None), (5001, " ", None, "z", None)]
    found = mixing.mixed_sources(spark.createDataFrame(rows, DOCS)).collect()
    again = mixing.mixed_sources(spark.createDataFrame(rows[::-1], DOCS)).collect()
    source = {row[0]: row[3] for row in rows}
    sizes, taken, target = {}, {}, {}
    for x in found:
        name = source[x["doc_id"]]
        sizes[name] = sizes.get(name, 0) + x["size"]
        taken[name] = taken.get(name, 0) + x["taken"]
        target[name] = x["target"]
        assert x["taken"] <= 2 * x["size"]
    names, weight = ["a", "b", "c", "d", "z", None], dict(zip(["a", "b", "c", "d", "z", None], [5, 2, 1] * 2, strict=True))
    want, full = {}, set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[x] for x in full)
        want = {x: 2 * sizes[x] if x in full else rest * weight[x] / sum(weight[y] for y in names if y not in full) for x in names}
        if not (over := {x for x in names if want[x] > 2 * sizes[x] + 1e-9}):
            break
        full |= over
    assert all(abs(target[x] - want[x]) < 1e-6 * want[x] + 1e-9 and abs(taken[x] - want[x]) <= 20 for x in names)
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))


def test_personal_data(spark):
    # All of these are made up for the test.
    texts = ["é mail a.b@c.d_e@f.gh now, ip 1.2.3.4.5.6.7.8 or 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (017) 555-7713+44 1", "", None, "1" * 30_000, "a" * 30_000, "x@y.z " * 300]
    docs = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], DOCS)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    found = {x["doc_id"]: x for x in personal_data.personal_spans(docs).collect()}
    spans = {k: x["spans"].split(",") if x["spans"] else [] for k, x in found.items()}
    for kind, pattern in plain.items():
        want = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[0]) if kind == "email" or all(int(x) < 256 for x in m[0].split("."))]
        assert [x for x in spans[0] if x.startswith(f"{kind}:")] == want
    assert (found[1]["n_card"], found[2]["n_phone"], found[7]["n_email"]) == (1, 1, 300)
    assert "card:5:24" in spans[1] and spans[3] == spans[4] == spans[6] == []
    clean = {x["doc_id"]: x["text"] for x in personal_data.without_personal_data(docs).collect()}
    assert clean[1].startswith("card [CARD], not") and clean[4] is None and clean[6] == texts[6] and "@" not in clean[7]


def test_labelers_that_agree_are_trusted():
    votes = {("secret", 1, 1, 1, 1): 50, ("secret", -1, -1, -1, -1): 50, ("secret", -1, 1, 1, 1): 5, ("secret", 1, -1, -1, -1): 5}
    belief = personal_data.reliabilities(votes)
    assert belief["secret", -1, 1, 1, 1] > 0.5 > belief["secret", 1, -1, -1, -1]


def test_names_that_only_sound_like_surroundings():
    texts = lambda page: [text for _, text, _ in main_text.text_blocks(page)]
    assert texts('<div class="social-history"><p>Care</p><p class="share-price">9 a share</p><div class="share-buttons">Share</div><div id="site-footer">End</div></div>') == ["Care", "9 a share"]


def test_unclosed_tags_take_one_pass():
    assert main_text.text_blocks("<p>Text " + "<a " * 200_000) == [("/p", "Text", False)]


def test_long_white_space_is_counted(spark, tmp_path, monkeypatch):
    ranks = tmp_path / "bytes.tiktoken"  # every byte is a token
    ranks.write_bytes(b"\n".join(b"%s %d" % (__import__("base64").b64encode(bytes([k])), k) for k in range(256)))
    docs = spark.createDataFrame([("a" + " " * 1_000_000 + "b",), (" " * 60_000,)], "text string")
    assert {x["n_tokens"] for x in lengths.length_histogram(docs, os.fspath(ranks)).collect()} == {1_000_002, 60_000}


def test_base_spans_that_start_together_come_in_the_order_of_kinds(spark):
    docs = spark.createDataFrame([(1, "1.2.3.4@x.com")], "doc_id long, text string")  # made up for the test
    found = personal_data.personal_spans(docs).first()
    assert found["base_sha256"] == hashlib.sha256(b"email:0:13,ip:0:7").hexdigest()
