"""Near-duplicates, repeated strings and benchmark passages against brute force on small made-up texts."""

import random
import re

import pytest

from seriesflow.llm import decontamination, near_duplicates, repeated_text

DOCS = "doc_id long, text string, kept string, node string"


def said(seed, n, words=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(words)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows: null, empty, blank and very long texts, a repeated row, clashing column names."""
    base = said(1, 120)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[60:]]), " ".join(base[:60]), "", None, " \n", "One", "one"]
    texts += [" ".join([*said(k, 30), *base[20:60], *said(k + 50, 30)]) for k in range(10, 20)] + [" ".join(said(3, 30_000, 10**6)), "ab" * 150, "ab" * 150]
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(docs):
    texts = {x["doc_id"]: x["text"] for x in docs.collect()}
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:  # links reach through others
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, width=4).collect()
    assert len(found) == docs.count()
    assert {(x["doc_id"], x["n_shingles"], x["component_id"], x["kept"]) for x in found} == {(k, len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_likely_rows_hold_all_wanted_ones(spark):
    rows = spark.range(5000).selectExpr("if(id = 7, null, id) AS doc_id", "id AS place")
    wanted = rows.where("place % 50 = 7")
    found = near_duplicates.likely(rows, wanted, "doc_id")
    assert found.columns == ["doc_id", "place"]
    places = {x["place"] for x in found.collect()}
    assert {x["place"] for x in wanted.collect()} <= places and len(places) < 200
    assert near_duplicates.likely(rows, wanted.limit(0), "doc_id").count() == 0


def test_repeated_strings_match_brute_force(docs):
    seen, want = {}, {}
    for k, text in sorted({x["doc_id"]: x["text"] for x in docs.collect()}.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (k, i)) != (k, i):
                gone[i : i + 100] = b"\1" * 100
        want[k] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, x in zip(data, gone, strict=True) if not x))
    found = repeated_text.without_repeats(docs).collect()
    assert len(found) == docs.count()
    assert {x["doc_id"]: (x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in found} == want


def test_contamination_matches_brute_force(spark, docs):
    base = said(1, 120)
    items = spark.createDataFrame([(1, " ".join(base[25:50]), 0), (2, "ONE", 0), (3, None, 0), (4, "--", 0), (1, " ".join(base[25:50]), 0), (10, " ".join(base[30:44]), 0)], "item_id long, text string, words int")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = {tuple(w[i : i + 13]): set() for x in items.collect() if (w := words(x["text"])) for i in range(max(1, len(w) - 12))}
    for x in items.collect():
        w = words(x["text"])
        for i in range(max(1, len(w) - 12) if w else 0):
            runs[tuple(w[i : i + 13])].add(x["item_id"])
    for x in decontamination.contamination(docs, items).join(docs.dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect():
        w, hit, ids = words(x["text"]), set(), set()
        for run, of in runs.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i : i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    ids |= of
        assert (x["n_words"], x["n_hit"], x["n_items"], x["contaminated"]) == (len(w), len(hit), len(ids), bool(hit) and 20 * len(hit) >= len(w))


def test_proximity_allows_other_words_between(spark):
    docs = spark.createDataFrame([(1, "red small fox runs"), (2, "red fox runs"), (3, "red and so on until the fox runs")], "doc_id long, text string")
    phrases = decontamination.windows(spark.createDataFrame([(7, "red fox runs")], "item_id long, text string"), 13)
    found = {x["doc_id"]: [hit["exact"] for hit in x["hits"]] for x in decontamination.matches(docs, phrases, slop=1).collect()}
    assert True not in found[1] and len(found[1]) > 0 and True in found[2] and found[3] == []


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c", "", "")], DOCS)
    assert near_duplicates.near_duplicates(none).collect() == []
    assert repeated_text.without_repeats(none).collect() == []
    assert decontamination.contamination(none, items).collect() == []
    assert [x["n_words"] for x in decontamination.contamination(some, items).collect()] == [3]


def test_links_in_a_crowded_region_are_found(spark):
    """All texts share 88 of 100 words (0.786 of any two), and each pair of neighbours one more (0.802)."""
    common = [f"c{k}" for k in range(88)]
    rows = [(k, " ".join([*common, f"p{k // 2}", *(f"o{k}x{i}" for i in range(11))])) for k in range(400)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert {x["doc_id"]: x["component_id"] for x in found} == {k: k // 2 * 2 for k in range(400)}


def test_long_regular_words_are_told_apart(spark):
    """Made-up words whose letters follow the Thue-Morse sequence and its complement, which sums of powers can't tell apart."""
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    docs = spark.createDataFrame([(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word)], "doc_id long, text string")
    assert {x["doc_id"]: x["component_id"] for x in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
