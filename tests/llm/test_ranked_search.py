"""Ranked search against scores computed one document at a time; all texts are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from cohortspark.llm import ranked_search

SHAPE = "doc_id long, text string, rank int, score string, key int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [a + b for a in "bcdfgh" for b in ("a", "É", "o1", "U", "é")]
    pick = lambda: words[min(int(rng.expovariate(0.12)), len(words) - 1)]
    out = [(i, " ".join(pick() + rng.choice(["", ",", "-x"]) for _ in range(rng.randrange(0, 60)))) for i in range(300)]
    return out + [(400 + k, out[7][1]) for k in range(30)] + [(500, None), (501, ""), (502, " .\n"), (503, "bA " * 20000), (None, out[3][1]), (7, out[7][1])]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, top):
    bags = [(i, terms(t)) for i, t in texts]
    n_docs, length = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    held = [set(b) for _, b in bags]
    out = set()
    for item, text in set(items):
        query, scored = terms(text), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in h for h in held) + 1))) for t in set(query)}
        for i, bag in bags:
            m = 75 + 25 * len(bag) * n_docs // length
            score = sum(weight[t] * (10**9 * bag.count(t) // (1000 * bag.count(t) + 12 * m)) for t in query)
            if score and i is not None:
                scored.append((-score, i))
        out |= {(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scored)[:top])}
    return out


def test_ranking(spark, texts):
    items = [(1, texts[0][1]), (2, "BA ba bÉ"), (2, "BA ba bÉ"), (3, None), (4, "?"), (5, "unknown words"), (6, texts[7][1] + " unknown"), (None, texts[9][1]), (8, texts[20][1])]
    docs = spark.createDataFrame([(*t, 1, "x", 2) for t in texts], SHAPE).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"top": 3, "block_chars": 200, "shard_postings": 500}):
        got = [tuple(r) for r in ranked_search.search(docs, benchmark, **options).collect()]
        assert set(got) == expected(texts, items, options.get("top", 20)) and len(got) == len(set(got))


def test_no_documents_or_items(spark, texts):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_common_terms_give_no_new_scores():
    """A document that holds only the common term is never scored once two others are out of reach."""
    lists = [(np.array([0, 1]), np.array([900, 800])), (np.arange(1000), np.full(1000, 5))]
    scores = np.zeros(1000, np.int64)
    best = ranked_search.Best(2)
    assert ranked_search.rank_shard(np.array([0, 1]), np.array([1, 2]), lists, np.array([900, 5]), best, scores) == 2
    best.add(scores, np.arange(1000))
    assert best.scores.tolist() == [910, 810] and best.ids.tolist() == [0, 1]
