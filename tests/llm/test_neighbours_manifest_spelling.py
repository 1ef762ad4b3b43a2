"""Neighbour search, corpus manifest and spelling variants against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from seriesflow.llm import manifest, neighbours, spelling
from seriesflow.llm.order import numbered


def test_rows_of_large_groups_are_numbered_in_order(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'b', 'a') AS name", "id % 7 AS rest", "id")
    found = sorted(map(tuple, numbered(rows, "name", "rest", "id").select("name", "place", "rest", "id", "many").collect()))
    want = [(name, k, *row, size) for name, size in (("a", 2000), ("b", 1000)) for k, row in enumerate(sorted((i % 7, i) for i in range(3000) if (i % 3 == 0) == (name == "b")))]
    assert found == want


def test_hilbert_curve_visits_every_cell_in_single_steps():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    places = neighbours.hilbert(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    pick = np.random.default_rng(0)
    centres = pick.normal(size=(30, 12)) * 5
    held = (centres[pick.integers(0, 30, 1200)] + pick.normal(size=(1200, 12))).astype(np.float32)
    held[400:800] = held[400]  # a third of all rows are copies
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(held)]
    odd = [(2000, None, "x"), (2010, [float("nan")] * 12, "x"), (2020, [0.0] * 12, "x"), (2030, [1.0], "x"), (2040, [None] * 12, "x"), (None, rows[0][1], "x"), rows[10]]
    table = spark.createDataFrame([*rows, *odd], "id long, vector array<float>, score string")
    found = {}
    for x in neighbours.nearest(table, F.col("id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(x["query_id"], []).append((x["rank"], x["score"], x["id"]))
    assert sorted(found) == list(range(0, 1200, 10))
    right = 0
    for query, mine in found.items():
        away = np.sqrt(((held.astype(float) - held[query]) ** 2).sum(1))
        want = sorted((d, k) for k, d in enumerate(away) if k != query)[:5]
        assert [x[0] for x in mine] == [1, 2, 3, 4, 5] and all(abs(d - away[k]) < 1e-9 for _, d, k in mine)
        right += len({k for _, k in want} & {k for *_, k in mine})
        if 400 <= query < 800:
            assert [k for *_, k in mine] == [k for _, k in want]
    assert right >= 0.9 * 5 * len(found)
    assert neighbours.nearest(table.where("id >= 2000"), F.lit(True)).collect() == []
    assert neighbours.nearest(table, F.lit(False)).collect() == []
    assert [tuple(x) for x in neighbours.nearest(table.where("id in (1, 2)"), F.col("id") == 1).select("query_id", "rank", "id").collect()] == [(1, 1, 2)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    above = [nodes]
    while len(above[-1]) > 1:
        above.append([digest(*above[-1][k : k + 16]) for k in range(0, len(above[-1]), 16)])
    return above


def way(tree, place):
    beside = []
    for nodes in tree[:-1]:
        first = place // 16 * 16
        beside.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        place //= 16
    return beside


def test_manifest_matches_hashes_of_a_whole_tree(spark):
    names = [None, *("s%02d" % k for k in range(17)), "é"]
    rows = [(k, f"Text {k}é" if k % 5 else None, "en" if k % 2 else None, "s00" if k % 3 else names[k % 19], k if k % 7 else None, "x", "y") for k in range(900)]
    rows += [(None, "", None, "alone", 0, "x", "y"), (5, "again", None, "twice", 1, "x", "y"), (5, "again", None, "twice", 1, "x", "y"), (6, "x" * 300_000, "en", "twice", 1, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string, place string")
    item = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    sources = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        sources.setdefault(source, []).append((-1 if doc_id is None else doc_id, digest(*map(item, (doc_id, source, lang, n_chars, text)))))
    order = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels([leaf for _, leaf in sorted(sources[x])]) for x in order}
    top = levels([trees[x][-1][0] for x in order])
    want = []
    for k, source in enumerate(order):
        for place, (doc_id, leaf) in enumerate(sorted(sources[source])):
            want.append((doc_id, leaf, trees[source][-1][0], top[-1][0], way(trees[source], place) + way(top, k)))
    made = manifest.manifest(docs.withColumn("changed", F.lower("text")), "changed")
    found = made.withColumn("back", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("lost", manifest.folded(F.sha2("changed", 256), F.col("proof"))).collect()
    assert sorted((-1 if x["doc_id"] is None else x["doc_id"], x["leaf"], x["subroot"], x["root"], [tuple(y) for y in x["proof"]]) for x in found) == sorted(want)
    assert all(x["back"] == x["root"] != x["lost"] for x in found)
    assert manifest.manifest(docs.limit(0)).collect() == []
    one = manifest.manifest(docs.where("source = 'alone'")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []


def test_spelling_variants_match_brute_force(spark):
    pick = random.Random(5)
    counts = {}
    for _ in range(40):
        word = "".join(pick.choice("abcdeé") for _ in range(pick.randrange(7, 12)))
        counts[word] = pick.choice([1, 30, 200])
        for _ in range(6):
            at = pick.randrange(len(word))
            counts[word[:at] + pick.choice(["", "x", "ab", "b" + word[at]]) + word[at + 1 :]] = pick.choice([1, 2, 3, 20])
    counts |= {"a" * 5000: 2, "a" * 5001: 20, "short": 90, "riverbenk": 2, "riverbank": 20, "riverbanks": 200}
    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, "n")] * 5
    words = {w: n for w, n in counts.items() if n > 1 and len(w) > 6}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
        return a != b and (a[k + 1 :] == b[k:] or a[k + 1 :] == b[k + 1 :] and len(a) == len(b))

    beside = {w: [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)] for w in words}
    form = {w: best for w in words if beside[w] and words[best := min(beside[w], key=lambda x: (-words[x], x))] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.variants(spark.createDataFrame(rows, "word string, n string")).collect()
    assert {tuple(x) for x in found} == {(w, form.get(w), root(w), n, len(beside[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(found) == len(words) and any(form.get(x) in form for x in form)
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Überlegung, RÉSUMÉS7abcdefg", "w"), (2, None, "w"), (3, "", "w"), (None, "z" * 200_000, "w")], "doc_id long, text string, word string")
    assert sorted(x["word"] for x in spelling.words(docs).collect()) == sorted(["Überlegung", "rÉsumÉs", "abcdefg", "z" * 200_000])
