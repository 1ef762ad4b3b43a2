"""The main text of web pages: a style tree of each site shows which branches its pages only repeat."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.session import ship_package, stored

#: Elements whose text is never content.
NOISE = frozenset("head nav footer aside form script style noscript template svg iframe object button select textarea menu dialog canvas audio video".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var img br wbr".split())
#: What pages call the parts around their content, as the main word of an id, class or role.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo complementary "
    "comment comments reply replies disqus respond cookie cookies consent gdpr notice alert popup modal overlay share sharing social related recommended newsletter subscribe signup login "
    "search widget toolbar pager pagination skip".split()
)
#: Words after the main one that only say how a part is built, and words before it that say something about the content instead.
FORMS = frozenset("area bar block box bottom buttons container content group icons inner items left link links list panel posts right section slot text top unit wrap wrapper".split())
HAVING = frozenset("has no with without".split())
#: A tag that the page ends in reaches to its end, so every search goes over the text once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:id|class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=$|[\s=/])|display\s*:\s*none", re.I)
#: A branch is dropped if its texts have less than this share of the variety that they could have, over so many different pages.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 5

Block = tuple[str, str, bool]


@lru_cache(maxsize=1 << 16)
def _surrounds(called: str) -> bool:
    """Whether one of the names is that of a part around the content: ``site-footer`` and ``share-buttons`` are, ``share-price`` and ``has-sidebar`` aren't."""
    for name in called.lower().split():
        words = [x for x in re.split("[-_]+", name) if x]
        while len(words) > 1 and words[-1] in FORMS:
            words.pop()
        if words and words[-1] in NAMES and not HAVING & set(words[:-1]):
            return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, each as (its branch, text, whether it is content by its place).

    A branch is the path of block elements with their classes. What lies in NOISE elements, or in elements
    named like the parts around the content, is left out. If the page has an article or main element, only text in it counts.
    An article in such a part (a comment, a teaser) is left out too, unless it is the page's own: no article lies elsewhere, and it has more text than what does.
    """
    blocks: list[tuple[str, str, bool, bool, int]] = []
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]  # tag, branch, is noise, is in the main part, number of the article that lies in noise
    wrapped: Counter[int] = Counter({0: 0})  # characters in each of these articles, and outside them (0)
    parts: list[str] = []
    at = 0

    def close() -> None:
        if parts:
            _, branch, noise, main, within = next(x for x in reversed(stack) if x[0] not in INLINE)
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text and not noise:
                blocks.append((branch, text, main and re.fullmatch(r".*/(?:article|main)[^/]*/(?:p|h[1-6])", branch) is not None, main, within))
                wrapped[within] += len(text)

    while at < len(page):
        tag = TOKEN.search(page, at)
        end = tag.start() if tag else len(page)
        if not stack[-1][2]:
            parts.append(page[at:end])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        if name in VOID:
            if name == "hr":
                close()
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        if name not in INLINE:  # a new block ends an open paragraph; an item ends the last one
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == "p" or stack[k][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE:
                    break
        if tag[3].endswith("/") and name in RAW:
            continue
        if name in RAW:
            shut = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = shut.end() if shut else len(page)
            continue
        _, branch, noise, main, within = stack[-1]
        called = " ".join(filter(None, (x for found in ATTRIBUTE.findall(tag[3]) for x in found))) if tag[3] else ""
        article = name in ("article", "main") or called.lower() == "main"
        if article and noise:
            noise, within = False, len(wrapped)
            wrapped[within] = 0
        main = main or article
        noise = noise or name in NOISE or name == "header" and not main or bool(called and name not in ("html", "body", "article", "main") and _surrounds(called)) or bool(tag[3] and HIDDEN.search(tag[3]))
        stack.append((name, branch if name in INLINE else f"{branch}/{name}.{called}" if called else f"{branch}/{name}", noise, main, within))
    close()
    outside = wrapped.pop(0)
    own = max(wrapped, key=wrapped.__getitem__, default=0)
    if own and (wrapped[own] <= outside or any(re.search(r"/article(?=[./])", x[0]) for x in blocks if not x[4])):
        own = 0
    blocks = [x for x in blocks if x[4] in (0, own)]
    inside = any(x[3] for x in blocks)
    return [x[:3] for x in blocks if x[3] or not inside]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's texts by branch (as hashes), and a hash of all its texts; copies within a batch give one row."""
    for batch in batches:
        trees: dict[tuple[str, int], list[tuple[int, int]]] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            branches: dict[str, list[str]] = {}
            blocks = text_blocks(page or "")
            for branch, text, content in blocks:
                if not content:
                    branches.setdefault(branch, []).append(text)
            if branches:
                nodes = sorted((_hash(branch), _hash("\n".join(texts))) for branch, texts in branches.items())
                copy = host, _hash("\n".join(text for _, text, _ in blocks))
                trees[copy] = min(trees.get(copy, nodes), nodes)
        hosts, copies = zip(*trees, strict=True) if trees else ((), ())
        nodes = [[{"branch": branch, "text": text} for branch, text in tree] for tree in trees.values()]
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(copies, pa.int64()), pa.array(nodes, pa.list_(pa.struct({"branch": pa.int64(), "text": pa.int64()})))], ["host", "copy", "nodes"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """For each ``host``, the ``branches`` (hashes) whose content hardly varies between its pages.

    A branch's importance is the entropy of its texts over the host's pages, as a share of the highest possible. Pages with the same texts count once.
    """
    trees = pages.mapInArrow(_tree, "host string, copy long, nodes array<struct<branch: long, text: long>>").groupBy("host", "copy").agg(F.min("nodes").alias("nodes"))
    counts = trees.select("host", F.explode("nodes").alias("node")).groupBy("host", "node.branch", "node.text").agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("same"))
    importance = (F.log("n") - F.col("same") / F.col("n")) / F.log("n")
    return sums.where(F.col("n") >= LEAST_PAGES).where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("branch").alias("branches"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, dropped in zip(batch.column("html").to_pylist(), batch.column("branches").to_pylist(), strict=True):
            gone = set(dropped or ())
            texts.append("\n\n".join(text for branch, text, content in text_blocks(page or "") if content or not gone or _hash(branch) not in gone))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by an empty line, character references decoded, white space within a block made one space) and
    ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``). A null or empty page has an empty text. Pages without url share no site: they are
    judged by their own structure. Paragraphs and headings that stand directly in an article are kept whatever the site repeats.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host")
    rows = pages.select("page_id", "url", "html", host)
    dropped = stored(unimportant_branches(rows.where("host != ''").select("host", "html")), "branches").withColumnRenamed("host", "site")
    return rows.join(dropped, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "branches").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
