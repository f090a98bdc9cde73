import pytest
from conftest import assert_same, data_dir, duck

from cohortspark.plans import evaluation, evaluation_sql, imputation, imputation_sql

CASES = [
    (evaluation.weighted_kappa, evaluation_sql.WEIGHTED_KAPPA_SQL),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.regression_metrics, evaluation_sql.REGRESSION_METRICS_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.residual_distribution, evaluation_sql.RESIDUAL_DISTRIBUTION_SQL),
    (evaluation.constant_baseline, evaluation_sql.CONSTANT_BASELINE_SQL),
    (evaluation.cutpoint_search, evaluation_sql.CUTPOINT_SEARCH_SQL),
    (imputation.simple_impute, imputation_sql.SIMPLE_IMPUTE_SQL),
    (imputation.group_impute, imputation_sql.GROUP_IMPUTE_SQL),
    (imputation.standardize_measures, imputation_sql.STANDARDIZE_MEASURES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), duck(root), sql)
