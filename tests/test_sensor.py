import pytest
from conftest import assert_same, data_dir, duck

from cohortspark.plans import sensor, sensor_sql

CASES = [
    (sensor.sensor_activity_features, sensor_sql.ACTIVITY_FEATURES_SQL),
    (sensor.combined_root_features, sensor_sql.COMBINED_ROOT_FEATURES_SQL),
    (sensor.sensor_bouts, sensor_sql.SENSOR_BOUTS_SQL),
    (sensor.forward_filled_bouts, sensor_sql.FORWARD_FILLED_BOUTS_SQL),
    (sensor.daily_bout_counts, sensor_sql.DAILY_BOUT_COUNTS_SQL),
    (sensor.epoch_index, sensor_sql.EPOCH_INDEX_SQL),
    (sensor.list_series_subjects, sensor_sql.LIST_SERIES_SUBJECTS_SQL),
    (sensor.unmatched_series_subjects, sensor_sql.UNMATCHED_SERIES_SUBJECTS_SQL),
    (sensor.sample_magnitude, sensor_sql.SAMPLE_MAGNITUDE_SQL),
    (sensor.activity_by_outcome_class, sensor_sql.ACTIVITY_BY_OUTCOME_CLASS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sensor_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)


def test_bout_counts_add_up_to_worn_samples(spark):
    root = data_dir("sf0.01")
    bouts = sensor.sensor_bouts(spark, root).groupBy("id").sum("n").collect()
    worn = duck(root).sql(
        "SELECT id, count(*) FROM (SELECT DISTINCT ON (id, step) * FROM series WHERE non_wear_flag = 0) GROUP BY id"
    ).fetchall()
    assert sorted((r[0], r[1]) for r in bouts) == sorted(worn)


def test_approx_enmo_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r["id"]: r for r in sensor.approx_enmo_quantiles(spark, root).collect()}
    con = duck(root)
    vals = con.sql(
        "SELECT id, list(enmo ORDER BY enmo) FROM (SELECT DISTINCT ON (id, step) * FROM series "
        "WHERE non_wear_flag = 0 AND NOT enmo::VARCHAR ILIKE '%nan%') GROUP BY id"
    ).fetchall()
    assert len(vals) == len(got)
    for sid, xs in vals:
        n = len(xs)
        row = got[sid]
        assert row["n"] == n
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-6]
            assert ranks, (sid, name, v)
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (sid, name)
