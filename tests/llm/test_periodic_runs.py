"""Repetitions against a direct search; all texts are made up for the tests."""

import random
import re

import pytest

from cohortspark.llm.periodic_runs import find_periodic_runs


def runs_of(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(least, 2 * q):
                found.setdefault((start, at + q - start), q)
            at += 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    out = []
    for i in range(250):
        n = rng.choice([1, 5, 12, 13, 40, 150])
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 2, 3, 10])]) for _ in range(n)]
        if i % 2:
            start, cycle = rng.randrange(n), rng.randrange(1, 20)
            words = [w if k < start else words[min(start + (k - start) % cycle, n - 1)] for k, w in enumerate(words)]
        out.append("".join(w + rng.choice([" ", "\n", "\t "]) for w in words))
    return out + [None, "", " \n", out[1], out[1], "é É " * 40000, "one " + " ".join(map(str, range(30000)))]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_and_collapsed_text(spark, texts, least):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs string, row int, `found.runs` int").repartition(2)
    found = find_periodic_runs(docs, least)
    assert found.columns == ["doc_id", "text", "row", "found.runs", "runs", "collapsed"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words, least) if len(words) < 1000 else [(0, 80000, 2)] if i == len(texts) - 2 else []
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == text and got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], "text string")).count() == 0
