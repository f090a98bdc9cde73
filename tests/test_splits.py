import math

from conftest import data_dir
from pyspark.sql import functions as F
from cohortspark.plans import splits


def _labelled(spark, root):
    from cohortspark.sources import tables

    return tables.distinct_participants(spark, root).where(F.col("sii").isNotNull())


def test_random_split_quota_and_stability(spark):
    root = data_dir("sf0.01")
    a = splits.random_holdout_split(spark, root, seed=7)
    rows = a.collect()
    n = len(rows)
    assert n == _labelled(spark, root).count()
    assert sum(r["test"] for r in rows) == math.ceil(0.2 * n)
    b = splits.random_holdout_split(spark, root, seed=7)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.repartition(3).collect()))
    c = {r["id"] for r in splits.random_holdout_split(spark, root, seed=8).collect() if r["test"]}
    assert c != {r["id"] for r in rows if r["test"]}


def test_kfold_sizes(spark):
    rows = splits.kfold_assignment(spark, data_dir("sf0.01")).collect()
    sizes = [sum(r["fold"] == f for r in rows) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1
    assert len({r["id"] for r in rows}) == len(rows)


def test_stratified_kfold_keeps_class_shares(spark):
    rows = splits.stratified_kfold_assignment(spark, data_dir("odd")).collect()
    for c in {r["sii"] for r in rows}:
        n = sum(r["sii"] == c for r in rows)
        for f in range(5):
            k = sum(r["sii"] == c and r["fold"] == f for r in rows)
            assert n // 5 <= k <= -(-n // 5)
    sizes = [sum(r["fold"] == f for r in rows) for f in range(5)]
    assert max(sizes) - min(sizes) <= 4


def test_stratified_holdout_laws(spark):
    from cohortspark.sources import tables

    root = data_dir("odd")
    flags = {r["id"]: r["holdout"] for r in splits.stratified_holdout_split(spark, root, seed=3).collect()}
    people = tables.distinct_participants(spark, root).select("id", "basic_demos_age").collect()
    assert len(flags) == len(people)
    assert sum(flags.values()) == math.ceil(0.2 * len(people))
    by_age = {}
    for r in people:
        by_age.setdefault(r["basic_demos_age"], []).append(flags[r["id"]])
    for age, fl in by_age.items():
        assert abs(sum(fl) - 0.2 * len(fl)) < 1
        if len(fl) == 1:
            assert not fl[0]


def test_sample_and_replicate(spark):
    root = data_dir("odd")
    s1 = {r["id"] for r in splits.sample_participants(spark, root, seed=1).collect()}
    s2 = {r["id"] for r in splits.sample_participants(spark, root, seed=1).collect()}
    assert len(s1) == 100 and s1 == s2
    rep = splits.replicate_rare_class(spark, root).collect()
    base = _labelled(spark, root).collect()
    n3 = sum(r["sii"] == 3 for r in base)
    assert sum(r["sii"] == 3 for r in rep) == 5 * n3
    assert sum(r["sii"] != 3 for r in rep) == sum(r["sii"] != 3 for r in base)
