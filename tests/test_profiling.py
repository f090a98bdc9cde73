import pytest
from conftest import assert_same, data_dir, duck

from cohortspark.plans import profiling, profiling_sql

CASES = [
    (profiling.drop_sparse_columns, profiling_sql.DROP_SPARSE_COLUMNS_SQL),
    (profiling.null_profile, profiling_sql.NULL_PROFILE_SQL),
    (profiling.item_missingness, profiling_sql.ITEM_MISSINGNESS_SQL),
    (profiling.skipped_items, profiling_sql.SKIPPED_ITEMS_SQL),
    (profiling.season_consistency, profiling_sql.SEASON_CONSISTENCY_SQL),
    (profiling.season_pairwise_match, profiling_sql.SEASON_PAIRWISE_MATCH_SQL),
    (profiling.season_one_hot, profiling_sql.SEASON_ONE_HOT_SQL),
    (profiling.polynomial_features, profiling_sql.POLYNOMIAL_FEATURES_SQL),
    (profiling.zscore_mask, profiling_sql.ZSCORE_MASK_SQL),
    (profiling.outlier_row_report, profiling_sql.OUTLIER_ROW_REPORT_SQL),
    (profiling.iqr_filter, profiling_sql.IQR_FILTER_SQL),
    (profiling.fitness_zone_encoding, profiling_sql.FITNESS_ZONE_ENCODING_SQL),
    (profiling.missingness_by_instrument, profiling_sql.MISSINGNESS_BY_INSTRUMENT_SQL),
    (profiling.value_frequencies, profiling_sql.VALUE_FREQUENCIES_SQL),
    (profiling.response_rate_by_age, profiling_sql.RESPONSE_RATE_BY_AGE_SQL),
    (profiling.describe_measures, profiling_sql.DESCRIBE_MEASURES_SQL),
    (profiling.measure_histogram, profiling_sql.MEASURE_HISTOGRAM_SQL),
    (profiling.box_stats_by_class, profiling_sql.BOX_STATS_BY_CLASS_SQL),
    (profiling.correlation_matrix, profiling_sql.CORRELATION_MATRIX_SQL),
    (profiling.correlated_pairs, profiling_sql.CORRELATED_PAIRS_SQL),
    (profiling.target_correlations, profiling_sql.TARGET_CORRELATIONS_SQL),
    (profiling.season_trend_lines, profiling_sql.SEASON_TREND_LINES_SQL),
    (profiling.codebook_conformance, profiling_sql.CODEBOOK_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)


def test_approx_measure_quantiles_within_error(spark):
    root = data_dir("sf0.01")
    got = {r["column_name"]: r for r in profiling.approx_measure_quantiles(spark, root).collect()}
    con = duck(root)
    for name, row in got.items():
        xs = [r[0] for r in con.sql(
            f"SELECT {name}::DOUBLE FROM (SELECT DISTINCT * FROM participants) WHERE {name} IS NOT NULL ORDER BY 1"
        ).fetchall()]
        n = len(xs)
        assert row["n"] == n
        if n == 0:
            continue
        exact_distinct = len(set(xs))
        assert abs(row["distinct_approx"] - exact_distinct) <= 0.05 * exact_distinct
        for q, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[key]]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (name, key)
