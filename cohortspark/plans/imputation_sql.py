"""SQL statements of the simple imputation jobs' results, used as independent checks."""

_P = "WITH p AS (SELECT DISTINCT * FROM participants)"

# Mean, median and most-frequent fills.
SIMPLE_IMPUTE_SQL = _P + """
SELECT id, coalesce(physical_bmi, (SELECT avg(physical_bmi) FROM p)) AS physical_bmi,
       coalesce(physical_height, (SELECT quantile_cont(physical_height, 0.5) FROM p)) AS physical_height,
       coalesce(preint_eduhx_computerinternet_hoursday,
                (SELECT preint_eduhx_computerinternet_hoursday FROM p WHERE preint_eduhx_computerinternet_hoursday IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS preint_eduhx_computerinternet_hoursday
FROM p
"""

# Weight filled from the mean of the same sex and age.
GROUP_IMPUTE_SQL = _P + """,
g AS (SELECT basic_demos_sex, basic_demos_age, avg(physical_weight) AS m FROM p GROUP BY ALL)
SELECT id, coalesce(physical_weight, g.m) AS weight, physical_weight IS NULL AND g.m IS NOT NULL AS filled
FROM p JOIN g USING (basic_demos_sex, basic_demos_age)
"""

_Z = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop({c}) FROM p) = 0 THEN 0.0 "
    f"ELSE ({c} - (SELECT avg({c}) FROM p)) / (SELECT stddev_pop({c}) FROM p) END AS {c}"
    for c in ["physical_bmi", "physical_height", "physical_weight", "physical_diastolic_bp", "physical_heartrate", "physical_systolic_bp"]
)

# Population z-scores of the physical measures.
STANDARDIZE_MEASURES_SQL = _P + f"""
SELECT id, {_Z} FROM p
"""
