"""Text operators against brute force on small rows; all texts and credentials here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import decontaminate, line_chunks, mixing, near_duplicates, quality, secrets, severity, substrings, syncmers, url_rules

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, hash string, found string, key string"


def table(spark, texts):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x", "y", "z") for i, t in texts], SHAPE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "x", "Y"]) + rng.choice(["", "1", "2", "3"])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 40)]
    out = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(0, 80))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        out.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)))
    return out + [(100, out[3][1]), (101, out[3][1] + " tail"), (101, out[3][1] + " tail"), (102, None), (103, ""), (104, " \n "), (105, "long " * 30000), (None, out[4][1])]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(spark, texts):
    first = {}
    for i, t in texts:
        w = words_of(t)
        for at in range(len(w) - 12):
            run = tuple(w[at: at + 13])
            first[run] = min(first.get(run, 1e9), 1e9 if i is None else i)
    want = Counter()
    for i, t in texts:
        w = words_of(t)
        gone = {at + k for at in range(len(w) - 12) if first[tuple(w[at: at + 13])] < (1e9 if i is None else i) for k in range(13)}
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = substrings.remove_repeated_passages(table(spark, texts))
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == want
    assert {"hash", "found", "key"} <= set(got.columns)
    assert substrings.remove_repeated_passages(table(spark, [])).count() == 0


def test_near_duplicates(spark, texts):
    sets = []
    for i, t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets.append({tuple(w[k: k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None) for g in group}
    want = Counter((i, len(s), low[g]) for (i, _), s, g in zip(texts, sets, group))
    got = near_duplicates.near_duplicate_groups(table(spark, texts), size=3, percent=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


def test_large_groups_of_near_copies_leave_few_pairs_to_compare(spark, monkeypatch):
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(130)], []
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(130), rng.randrange(1, 5)):
            words[at] = f"new{i}x{at}"
        texts.append((i, " ".join(words)))
    sets = [{tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in texts)]
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    compared, across = [], near_duplicates._across_components

    def count(*args):
        compared.append(across(*args).count())
        return across(*args)

    monkeypatch.setattr(near_duplicates, "_across_components", count)
    got = near_duplicates.near_duplicate_groups(table(spark, texts))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert compared[0] < 400


def test_benchmark_passages(spark, texts):
    items = [(1, " ".join(words_of(texts[0][1])[:25])), (2, "a b"), (3, None), (4, "..."), (10, texts[6][1].upper()), (10, texts[6][1].upper())]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter()
    for i, t in texts:
        w, hit, found = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            runs = {tuple(p[k: k + n]) for k in range(len(p) - n + 1)} if p else set()
            for at in range(len(w) - n + 1):
                if tuple(w[at: at + n]) in runs:
                    hit |= set(range(at, at + n))
                    found.add(item)
        want[i, len(w), tuple(sorted(hit)), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for chars in (1 << 22, 50):
        got = decontaminate.find_benchmark_passages(table(spark, texts).drop("found"), benchmark, block_chars=chars).select("doc_id", "found.*").collect()
        assert Counter((r.doc_id, r.n_words, tuple(sorted(r.hits)), tuple(sorted(r["items"]))) for r in got) == want


def test_benchmark_blocks_are_searched_one_at_a_time(spark, texts):
    benchmark = spark.createDataFrame([(i, f"item {i} of many") for i in range(20)], "item_id long, text string")
    got = decontaminate.find_benchmark_passages(table(spark, texts).drop("found"), benchmark, block_chars=80)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("run(text") == 1


def test_secrets(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    rows = ["İ password = 'hunter22x' token:abc", "API_KEY=secret=abcdefg AKIA" + "A1" * 8, "0123456789abcdef" * 2, f"ghp_{body}{secrets.checksum(body)} ghp_{body}000000", "", None]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(table(spark, enumerate(rows))).collect()}
    assert got == {0: [("assign", 2, 23)], 1: [("assign", 0, 22), ("access", 23, 43)], 2: [("hex", 0, 32)], 3: [("github", 0, 40)], 4: [], 5: []}


def test_line_chunks(spark):
    block = "\n".join(f"shared line {k} of the licence" for k in range(30))
    own = lambda i: "\n".join(f"document {i} says {k} in its own words, at some length, again and again" for k in range(40))
    rows = [(i, f"{own(i)}\n{block}\n{own(i + 50)}") for i in range(5)] + [(7, f"{own(0)}\n{block}\n{own(50)}"), (8, None), (9, "")]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table(spark, rows)).collect()}
    assert got[0].text == rows[0][1] and got[7].text == rows[5][1] and got[8].text is None and got[9].text == ""
    for i in range(1, 5):
        left = got[i].text.split("\n")
        assert [x for x in left if "document" in x] == f"{own(i)}\n{own(i + 50)}".split("\n")
        assert sum("shared" in x for x in left) < 15


def test_short_line_blocks(spark):
    own = lambda i: [f"document {i} says {k} in its own words" for k in range(12)]
    blocks = [[f"block {n} has line {k}" for k in range(n)] for n in range(2, 9)]
    rows = [(i, "\n".join(own(i)[:6] + blocks[i % 7] + own(i)[6:])) for i in range(21)] + [(30, "\n".join(["same"] * 3 + own(30)))]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table(spark, rows)).collect()}
    for i, text in rows:
        assert (got[i].text, got[i].removed_chunks) == (("\n".join(own(i)), 1) if 7 <= i < 21 else (text, 0))


def test_blocks_that_fill_most_of_a_document(spark):
    licence = [f"licence line {k} grants and limits many things" for k in range(40)]
    own = lambda i, n: [f"document {i} says {k} in its own words" for k in range(n)]
    rows = [(1, own(1, 90) + licence), (2, own(2, 2) + licence), (3, own(3, 200) + licence), (4, own(3, 200) + licence + ["one more line"]), (5, licence[:20])]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(table(spark, [(i, "\n".join(t)) for i, t in rows])).collect()}
    assert got == {i: "\n".join(t) for i, t in [(1, rows[0][1]), (2, own(2, 2)), (3, own(3, 200)), (4, own(3, 200) + ["one more line"]), (5, [])]}


def test_url_rules(spark):
    canonical = lambda url: f'<head><link href="{url}" rel="canonical"></head>'
    rows = [(1, "http://A.Example.org/es/1?x", ""), (2, "https://x.net/a#b", canonical("http://a.example.org/es/1")), (3, "http://y.net/", canonical("https://x.net/a")),
            (4, "http://z.net/q", canonical("http://k.com/fr/1")), (5, "http://k.com/fr/1", None), (6, None, None), (7, "no scheme", ""), (8, "http://org", ""), (9, "http://b.org/", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("x.net", "/a", None, "block") and got[3][3] == "block" and got[4][3] == "allow"
    assert got[6] == got[7] == ("", "", None, "allow") and got[8] == ("org", "", None, "allow") and got[9][2] == "org/"


def test_rules_reach_link_targets_outside_the_pages(spark):
    canonical = lambda url: f'<link rel="canonical" href="{url}">'
    refresh = lambda url: f'<meta http-equiv="refresh" content="0; url={url}">'
    block = ("block", "k.com", "/de/")
    rows = [("http://a.net/1", canonical("http://k.com/de/1"), "block"), ("http://a.net/2", refresh("http://k.com/de/2"), "block"), ("http://a.net/3", canonical("//k.com/de/3"), "block"),
            ("http://k.com/x/4", canonical("/de/4"), "block"), ("http://k.com/x/y/5?q", refresh("../../de/./5#a"), "block"), ("http://k.com/6", canonical("de/6"), "block"),
            ("http://k.com", canonical("de/7"), "block"), ("http://k.com/x/8", canonical("de/8"), "allow"), ("http://k.com/x/9", canonical("?p=/de/9"), "allow"),
            ("http://k.com/x/10", canonical("mailto:de/10"), "allow"), ("http://a.net/11", canonical("http://k.com/de/11") + refresh("http://b.org/11"), "allow"), ("http://a.net/12", None, "allow")]
    got = url_rules.judge_pages(spark.createDataFrame([r[:2] for r in rows], "url string, html string"), (block, ("allow", "org", "/"))).collect()
    assert {r.url: r.verdict for r in got} == {url: verdict for url, _, verdict in rows}


def test_fingerprints_of_half_edited_texts(spark, texts, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(n))
    # Ids far apart, below zero and close together; texts of ten words and more must stay recognisable with half of them replaced.
    long = {i * (1 if i % 2 else 5000) - 7000: prose(n) for i, n in enumerate([10, 10, 12, 15, 20, 25, 30, 31, 32, 33, 40, 50, 63, 64, 65, 80, 127, 128, 129, 300, 3000])}
    rows = {i: t for i, t in texts if i is not None} | long
    table(spark, rows.items()).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in syncmers.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(((i, t or "") for i, t in rows.items()), reverse=True)
    assert len(got) == len(order)
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(t) // 2
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[3].fingerprint == got[100].fingerprint and got[100].near_next < 1
    for i, t in long.items():
        assert 0.1 < got[i].near_edited < 0.8 and got[i].near_next < 0.1, (len(t.split()), got[i].near_edited, got[i].near_next)


def test_next_text_of_odd_rows(spark):
    rows = [(None, "x"), (None, "x"), (None, "y"), (5, "b"), (5, "b"), (5, None), (-3000, "low")]
    got = syncmers.with_next_text(table(spark, rows), broadcast_rows=0).where("copy = 0").select("doc_id", "text", "next_text").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t or "") for i, t in rows)
    assert sorted(r.next_text for r in got) == sorted(t or "" for _, t in rows)
    assert [r.next_text for r in syncmers.with_next_text(table(spark, [(1, "only")])).where("copy = 0").collect()] == ["only"]
    assert syncmers.with_next_text(table(spark, [])).count() == 0


def test_syncmers_match_their_definition(spark):
    rng = random.Random(4)
    words = [rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200)]
    pairs = spark.createDataFrame([(i, *p) for i, p in enumerate(zip(words, words[1:]))], "i int, a string, b string")
    h = [r[0] for r in pairs.orderBy("i").select(F.xxhash64("a", "b")).collect()]
    found = spark.createDataFrame([(words,)], "w array<string>").select(syncmers.syncmers(F.col("w"), 7)).first()[0]
    want = [i for i in range(len(h) - 6) if min(h[i:i + 7]) in (h[i], h[i + 6])]
    assert [s.place for s in found] == want and max(b - a for a, b in zip(want, want[1:])) <= 6


def test_likeness_needs_the_same_order(spark):
    rng = random.Random(6)
    parts = [" ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(60)) for _ in range(10)]
    moved, backwards = parts[5:] + parts[:5], " ".join(reversed(" ".join(parts).split()))
    frame = spark.createDataFrame([(" ".join(parts), " ".join(moved), backwards)], "a string, b string, c string")
    sketches = frame.select(*[syncmers.syncmer_sketch(F.col(c)).alias(c) for c in "abc"])
    same, block, none = sketches.select(*[syncmers.likeness(F.col("a"), F.col(c)) for c in "abc"]).first()
    assert same == 1 and 0.9 < block < 1 and none == 0


def test_classifiers_on_unseen_documents(spark):
    rng = random.Random(5)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60))
    rows = [(i, plain() + (" awful rotten" if i % 4 == 0 else "") if i % 3 else plain().upper().replace(" ", "!! ")) for i in range(600)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0 and i % 3 > 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    scored = severity.score_severity(docs, severity.fit_severity(docs, labels)).where("doc_id >= 400").collect()
    assert all((r.severity >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id % 3 > 0) for r in scored)
    model = quality.fit_quality(quality.labelled_sample(docs, labels, "quality", 300))
    scored = docs.where("doc_id >= 400").select("doc_id", quality.text_function("double", model.score)("text").alias("score")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored)
    none = severity.fit_severity(docs, labels.limit(0))
    assert severity.score_severity(docs, none).where("severity >= 0.5").count() == 0


def test_quality_of_a_text_depends_on_it_alone(spark):
    rng = random.Random(9)
    plain = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    rows = [(i, plain(40) if i % 2 else plain(40).upper()) for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    fit = lambda rows, parts: quality.fit_quality(quality.labelled_sample(table(spark, rows).repartition(parts), labels, "quality", 100))
    model, again = fit(rows, 1), fit(rows[::-1], 5)
    odd = ["spam ham", None, "", "ends in spam", "spam ham", "spam", "spam ham", "Long " * 50000, "ham ham", "spam ham"]
    together = model.score(pa.array(odd)).to_pylist()
    assert together == [model.score(pa.array([t], pa.string())).to_pylist()[0] for t in odd] and len({together[i] for i in (0, 4, 6, 9)}) == 1
    assert together == pytest.approx(again.score(pa.array(odd)).to_pylist(), abs=1e-6)


def test_mixture_meets_margins(spark):
    cells = [("a", "en", "prose", 900.0), ("a", "fr", "prose", 50.0), ("b", "en", "table", 30.0), ("b", "fr", "prose", 20.0)]
    half = lambda name, *values: spark.createDataFrame([(v, 0.5) for v in values], f"{name} string, share double")
    targets = {"source": half("source", "a", "b"), "lang": half("lang", "en", "fr")}
    out = mixing.calibrated_weights(spark.createDataFrame(cells, "source string, lang string, topic string, tokens double"), rounds=30, targets=targets | {
        "topic": spark.createDataFrame([("prose", 0.7), ("table", 0.3)], "topic string, share double")}).collect()
    for name, value, share in (("source", "a", 0.5), ("lang", "fr", 0.5), ("topic", "table", 0.3)):
        assert abs(sum(r.weight for r in out if r[name] == value) - share) < 0.01
    docs = table(spark, [(1, None), (2, ""), (3, "some words")])
    assert 0 < mixing.mix_sources(docs).count() <= 3 and mixing.mix_sources(table(spark, [])).count() == 0


def test_rare_cell_does_not_limit_the_mixture(spark):
    rows = [(i, f"{'| ' if i % 3 else ''}" + "word " * 50, "en" if i % 4 else "fr", "a" if i % 5 else "b") for i in range(3000)]
    docs = lambda more: spark.createDataFrame(rows + more, "doc_id long, text string, lang string, source string")
    rare = (9999, "five words and no more", "xx", "rare")
    for more in ([], [rare]):
        kept = {r.doc_id: r.probability for r in mixing.mix_sources(docs(more)).collect()}
        assert 0.55 < len(kept) / 3000 < 0.65
    assert kept[9999] == 1
    assert mixing.mix_sources(docs([]), budget=1e9).count() == 3000
