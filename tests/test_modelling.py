"""The modelling table and its checks, on the given tables and on rows made up for the tests."""

import numpy as np
import pytest
from conftest import data_dir
from cohortspark.operators.drift import compare_columns, running_totals
from cohortspark.plans import sensor
from cohortspark.sources import tables


def test_drift_of_a_table_against_itself_and_of_missing_columns(spark):
    a = spark.createDataFrame([(1.0, None, 2.0), (3.0, None, 2.0), (3.0, None, 2.0)], "x double, y double, z double")
    b = spark.createDataFrame([(3.0, 1.0, 2.0), (4.0, None, 5.0)], "x double, y double, z double")
    same = {r.column_name: r for r in compare_columns(a, a, a.columns).collect()}
    assert same["x"].shift == 0 and same["x"].max_gap == 0 and same["y"].left_missing == 1 and same["y"].max_gap is None
    got = {r.column_name: tuple(r)[1:] for r in compare_columns(a, b, a.columns).collect()}
    assert got["y"] == (1, 0.5, None, 1, None, None) and got["z"][4] is None and got["z"][5] == 0.5 and got["x"][5] == 0.5


def test_running_totals_of_one_large_group(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, 'b', 'a') AS g", "id", "id % 7 AS n")
    got = running_totals(rows, ["g"], ["id"], ["n"]).collect()
    sums = {"a": 0, "b": 0}
    for r in sorted(got, key=lambda r: r.id):
        sums[r.g] += r.id % 7
        assert r.n == sums[r.g]


def test_activity_features_of_whole_days(spark):
    """Days with enough bouts, counted again in pandas for every subject."""
    series = tables.read_series(spark, data_dir("sf0.001"), tables.DAY_SERIES)
    got = sensor.ts.activity_features(series).toPandas().set_index("id")
    raw = series.dropDuplicates(["id", "step"]).where("non_wear_flag = 0").select("id", "enmo", "anglez", "time_of_day", "relative_date_pciat").toPandas()
    raw["bout"] = (raw.relative_date_pciat * 86400 + raw.time_of_day // 10**9) // 300
    bouts = raw.groupby(["id", "bout"]).agg(n=("anglez", "size"), e=("enmo", lambda v: v.astype(float).mean()), a=("anglez", lambda v: v.astype(float).mean())).reset_index()
    for subject, b in bouts.groupby("id"):
        b = b.set_index("bout").reindex(range(b.bout.min(), b.bout.max() + 1))
        run = b.e.notna().cumsum()
        size = run.groupby(run).transform("size")
        e = b.e.where(b.e.notna() | ~((size < 8) & (b.n >= 30)), 0.0)
        day = b.index // 288
        a = b.a.where(b.n >= 30)
        counts = {"ENMO_Avg_Active_Days_MVPA192": e >= 0.192, "ENMO_Avg_Active_Days_MVPA110": e >= 0.110, "Positive_Anglez_Active_Days": a > 0}
        included = e.notna().groupby(day).sum() >= 150
        for name, hit in counts.items():
            per_day = hit.groupby(day).sum()[included]
            per_day = per_day[per_day > 0]
            assert got.loc[subject, name] == pytest.approx(per_day.mean() if len(per_day) else 0.0), (subject, name)
    assert (got > 0).any(axis=1).sum() > 20
