"""Ranked search against scoring every document. All texts are made up."""

import math
import re
from collections import Counter

from corpora import corpus, odd_rows, texts
from zonepulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(values, item, top):
    bags = {i: Counter(terms(t)) for i, t in enumerate(values)}
    n = sum(1 for b in bags.values() if b)
    length = sum(b.total() for b in bags.values())
    scores = {}
    for i, bag in bags.items():
        m = 75 + 25 * bag.total() * n // length
        for term in terms(item):
            df = sum(1 for b in bags.values() if term in b)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            scores[i] = scores.get(i, 0) + weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
    best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
    return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


ITEMS = ["Lamp lamp green, étude!", "paper river STONE north window", "nowhere", "", None, "漢字 x42 42", "gate " * 30]


def test_rankings_equal_scores_of_all_documents(spark):
    values = texts(n=120)
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    for top, block in ((5, 40), (20, 1 << 20)):
        rows = lexical_search.search(corpus(spark, values), items, top=top, block_postings=block).collect()
        for i, item in enumerate(ITEMS):
            got = sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["item_id"] == i)
            assert got == plain_ranking(values, item, top)


def test_items_in_several_parts_give_the_same(spark):
    docs = corpus(spark)
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    whole, parts = (sorted(lexical_search.search(docs, items, query_bytes=n).collect()) for n in (1 << 20, 60))
    assert whole == parts and whole


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    items = odd.selectExpr("doc_id as item_id", "text", "'own' as score", "1 as rank")
    rows = lexical_search.search(odd, items).collect()
    assert {r["doc_id"] for r in rows} == {7} and {r["item_id"] for r in rows} == {7}
    assert lexical_search.search(odd.limit(0), items).count() == 0
    assert lexical_search.search(odd, items.limit(0)).count() == 0
