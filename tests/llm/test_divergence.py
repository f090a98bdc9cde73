"""Quality rules against a direct reading of their definitions; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from cohortspark.llm import divergence

SHAPE = "doc_id long, text string, lang string, kept string, `n words` int, row int, found int"


def table(spark, texts):
    """Documents with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(i, t, lang, "x", 1, 2, 3) for i, (t, lang) in enumerate(texts)], SHAPE)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    common = {"en": "the of and to in", "fr": "le la de un été"}
    word = lambda lang: rng.choice(common[lang].split()) if rng.random() < 0.5 else "".join(rng.choices("abcdeghiéß" if lang == "fr" else "abcdeghi", k=6))
    prose = lambda lang, n: "".join(word(lang) + rng.choice([" ", " ", ". ", ".\n", ", "]) for _ in range(n))
    out = [(prose(lang, rng.randrange(60, 400)), lang) for lang in ("en", "fr") for _ in range(60)]
    odd = [(prose("en", 300).upper(), "en"), (prose("en", 200).replace(" ", " | "), "en"), (prose("fr", 300), "en"), ("".join(f"{k}. " for k in range(80)), "en")]
    rest = [(None, "en"), ("", "en"), (" \n ", None), ("same old line\n" * 40, "en"), ("# a\n\n# a\nb # a\n#\xa0a", "en"), (prose("en", 30000), "en"), (prose("en", 100), "xx"), (prose("en", 100), None)]
    return out + odd + rest + out[:1]


def test_counts(spark, texts):
    got = divergence.apply_rules(table(spark, texts), {}).collect()
    for r, (text, _) in zip(sorted(got, key=lambda r: r.doc_id), texts):
        w = words_of(text)
        triples = [tuple(w[k: k + 3]) for k in range(len(w) - 2)]
        times = {t: 0 for t in triples}
        for t in triples:
            times[t] += 1
        again = {k + j for k, t in enumerate(triples) if times[t] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(r[name] for name in divergence.COUNTS) == want
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and r.kept == (not r.base_failed)


def test_documents_unlike_their_language_are_dropped(spark, texts):
    docs = table(spark, texts)
    languages = divergence.fit_languages(docs)
    assert set(languages) == {"en", "fr"} and abs(languages["en"].classes.sum() - 1) < 1e-9
    got = {r.doc_id: r for r in divergence.apply_rules(docs, languages).collect()}
    assert all(got[i].kept for i in range(120)) and not any(got[i].kept for i in range(120, 128))
    assert all(got[i].kept for i in range(129, 132)) and got[130].class_distance is None
    assert {"n words", "row", "found"} <= set(divergence.apply_rules(docs, languages).columns)


def test_distance():
    p, q = np.array([0.5, 0.5, 0]), np.array([0, 0.5, 0.5])
    middle = (p + q) / 2
    part = lambda x: sum(a * np.log2(a / m) for a, m in zip(x, middle) if a)
    assert abs(divergence.distance(p, q) - np.sqrt((part(p) + part(q)) / 2)) < 1e-12
    assert divergence.distance(p, p) == 0 and divergence.distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1


def test_no_documents(spark):
    docs = table(spark, [("a b", "en")]).limit(0)
    assert divergence.fit_languages(docs) == {} and divergence.apply_rules(docs, {}).count() == 0
