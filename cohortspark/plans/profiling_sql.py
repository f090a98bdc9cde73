"""SQL statements of the profiling jobs' results, used as independent checks of the Spark plans."""

from cohortspark import preset

_P = "WITH p AS (SELECT DISTINCT * FROM participants)"

# Every column as text, missing cells marked, in long form.
_ALL_LONG = _P + """,
t AS (SELECT id AS __id, coalesce(COLUMNS(*)::VARCHAR, '<missing>') FROM p),
l AS (SELECT __id AS id, column_name, v FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (__id)) INTO NAME column_name VALUE v))
"""

# Numeric columns (all but the id and the season texts), present cells only.
_NUMERIC_LONG = _P + """,
t AS (SELECT id, COLUMNS(lambda c: c <> 'id' AND NOT suffix(c, '_season'))::DOUBLE FROM p),
l AS (UNPIVOT t ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE v),
names AS (SELECT DISTINCT column_name FROM (UNPIVOT (SELECT coalesce(COLUMNS(lambda c: c <> 'id' AND NOT suffix(c, '_season'))::VARCHAR, '') FROM p LIMIT 1) ON COLUMNS(*) INTO NAME column_name VALUE v))
"""

_ANSWERED = " + ".join(f"({c} IS NOT NULL)::INT" for c in preset.ITEMS)

# Present count, missing share and kept flag per column.
DROP_SPARSE_COLUMNS_SQL = _ALL_LONG + """
SELECT column_name, count(*) FILTER (WHERE v <> '<missing>') AS present,
       1 - count(*) FILTER (WHERE v <> '<missing>') / count(*) AS missing_share,
       count(*) FILTER (WHERE v <> '<missing>') >= 3 AS kept
FROM l GROUP BY column_name
"""

# Present and missing counts per column with a '*' total row.
NULL_PROFILE_SQL = _ALL_LONG + """,
c AS (SELECT column_name, count(*) FILTER (WHERE v <> '<missing>') AS present,
             count(*) FILTER (WHERE v = '<missing>') AS missing FROM l GROUP BY column_name)
SELECT column_name, present, missing FROM c
UNION ALL SELECT '*', sum(present)::BIGINT, sum(missing)::BIGINT FROM c
"""

# Answered and missing items per participant.
ITEM_MISSINGNESS_SQL = _P + f"""
SELECT id, answered, 20 - answered AS missing, answered < 20 AS any_missing, answered = 0 AS all_missing
FROM (SELECT id, ({_ANSWERED})::INT AS answered FROM p)
"""

# Skipped item numbers of labelled participants.
SKIPPED_ITEMS_SQL = _P + """
SELECT id, s AS skipped, len(s)::INT AS n_skipped FROM (
  SELECT id, list_filter([""" + ", ".join(f"CASE WHEN {c} IS NULL THEN {i + 1} END" for i, c in enumerate(preset.ITEMS)) + """], lambda x: x IS NOT NULL) AS s
  FROM p WHERE sii IS NOT NULL)
WHERE len(s) > 0
"""

_SEASON_LONG = _P + """,
t AS (SELECT id, coalesce(COLUMNS(lambda c: suffix(c, '_season')), '<missing>') FROM p),
l AS (UNPIVOT t ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE v)
"""

# Season shares, agreement and absences per participant.
SEASON_CONSISTENCY_SQL = _SEASON_LONG + """,
g AS (SELECT id, count(*) FILTER (WHERE v <> '<missing>') AS present, count(*) AS width,
             count(*) FILTER (WHERE v = 'Spring') AS sp, count(*) FILTER (WHERE v = 'Summer') AS su,
             count(*) FILTER (WHERE v = 'Fall') AS fa, count(*) FILTER (WHERE v = 'Winter') AS wi,
             count(DISTINCT v) FILTER (WHERE v <> '<missing>') AS kinds
      FROM l GROUP BY id)
SELECT id,
  CASE WHEN present > 0 THEN sp / present END AS share_spring,
  CASE WHEN present > 0 THEN su / present END AS share_summer,
  CASE WHEN present > 0 THEN fa / present END AS share_fall,
  CASE WHEN present > 0 THEN wi / present END AS share_winter,
  present > 0 AND kinds = 1 AS single_season,
  (width - present)::INT AS absent
FROM g
"""

# Same-season flag for every pair of season columns.
SEASON_PAIRWISE_MATCH_SQL = _SEASON_LONG + """
SELECT a.id, a.column_name AS col_a, b.column_name AS col_b,
       (a.v = b.v AND a.v <> '<missing>')::INT AS match
FROM l a JOIN l b ON a.id = b.id AND a.column_name < b.column_name
"""

# Season indicators per participant and season column.
SEASON_ONE_HOT_SQL = _SEASON_LONG + """
SELECT id, column_name, (v = 'Spring')::INT AS is_spring, (v = 'Summer')::INT AS is_summer,
       (v = 'Fall')::INT AS is_fall, (v = 'Winter')::INT AS is_winter,
       (v <> '<missing>' AND v NOT IN ('Spring', 'Summer', 'Fall', 'Winter'))::INT AS other
FROM l
"""

# Degree-2 terms of height, weight and BMI.
POLYNOMIAL_FEATURES_SQL = _P + """
SELECT id, a, b, c, a * a AS a_a, a * b AS a_b, a * c AS a_c, b * b AS b_b, b * c AS b_c, c * c AS c_c
FROM (SELECT id, physical_height AS a, physical_weight AS b, physical_bmi AS c FROM p)
"""

_MASK_LONG = _P + """,
t AS (SELECT id, sii, COLUMNS(lambda c: c NOT IN ('id', 'sii', 'basic_demos_age', 'basic_demos_sex') AND NOT suffix(c, '_season'))::DOUBLE FROM p),
l AS (UNPIVOT t ON COLUMNS(* EXCLUDE (id, sii)) INTO NAME column_name VALUE v),
st AS (SELECT column_name, avg(v) AS m, stddev_pop(v) AS sd FROM l GROUP BY ALL),
flagged AS (
  SELECT l.id, l.sii, l.column_name, l.v,
         CASE WHEN l.v < 0 THEN 'negative' WHEN st.sd > 0 AND abs(l.v - st.m) > 5 * st.sd THEN 'zscore' END AS reason
  FROM l JOIN st USING (column_name))
"""

# Cells to mask: negative or beyond five population SDs.
ZSCORE_MASK_SQL = _MASK_LONG + """
SELECT id, column_name, v AS value, reason FROM flagged WHERE reason IS NOT NULL
"""

# Rows dropped per class by the extreme-or-negative row filter.
OUTLIER_ROW_REPORT_SQL = _MASK_LONG + """,
dropped AS (SELECT DISTINCT id FROM flagged WHERE reason IS NOT NULL)
SELECT sii, count(*) AS rows_before, count(d.id) AS rows_dropped, count(*) - count(d.id) AS rows_after
FROM p LEFT JOIN dropped d USING (id) GROUP BY sii
"""

# Heart rates inside the Tukey fences.
IQR_FILTER_SQL = _P + """,
q AS (SELECT quantile_cont(physical_heartrate, 0.25) AS q1, quantile_cont(physical_heartrate, 0.75) AS q3 FROM p)
SELECT id, physical_heartrate AS value FROM p, q
WHERE physical_heartrate >= q1 - 1.5 * (q3 - q1) AND physical_heartrate <= q3 + 1.5 * (q3 - q1)
"""

# Fitness zones from the coded thresholds.
FITNESS_ZONE_ENCODING_SQL = _P + """,
x AS (SELECT id, basic_demos_sex AS sex, basic_demos_age AS age,
             CASE WHEN fgc_fgc_srl IS NULL AND fgc_fgc_srr IS NULL THEN NULL
                  ELSE (coalesce(fgc_fgc_srl, 0) + coalesce(fgc_fgc_srr, 0)) / ((fgc_fgc_srl IS NOT NULL)::INT + (fgc_fgc_srr IS NOT NULL)::INT) END AS sr,
             fgc_fgc_cu AS cu, fgc_fgc_pu AS pu, fgc_fgc_tl AS tl, coalesce(paq_c_paq_c_total, paq_a_paq_a_total) AS paq
      FROM p)
SELECT id,
  CASE WHEN sr IS NULL THEN NULL WHEN sex = 0 THEN (sr >= 8)::DOUBLE WHEN sex = 1 THEN (age >= 5 AND sr >= 9)::DOUBLE ELSE 0.0 END AS sr_zone,
  CASE WHEN cu IS NULL OR sex NOT IN (0, 1) THEN NULL ELSE coalesce(cu >= CASE
      WHEN age <= 6 THEN 2 WHEN age = 7 THEN 4 WHEN age = 8 THEN 6 WHEN age = 9 THEN 9 WHEN age = 10 THEN 12 WHEN age = 11 THEN 15
      WHEN sex = 0 AND age = 12 THEN 18 WHEN sex = 0 AND age = 13 THEN 21 WHEN sex = 0 AND age >= 14 THEN 24
      WHEN sex = 1 AND age >= 12 THEN 18 END, false)::DOUBLE END AS cu_zone,
  CASE WHEN pu IS NULL OR sex NOT IN (0, 1) THEN NULL
       WHEN sex = 0 THEN coalesce(pu >= CASE WHEN age <= 6 THEN 2 WHEN age = 7 THEN 4 WHEN age = 8 THEN 5 WHEN age = 9 THEN 6
            WHEN age = 10 THEN 7 WHEN age = 11 THEN 8 WHEN age = 12 THEN 10 WHEN age = 13 THEN 12 WHEN age = 14 THEN 14
            WHEN age = 15 THEN 16 WHEN age >= 16 THEN 18 END, false)::DOUBLE
       ELSE coalesce(pu >= CASE WHEN age <= 6 THEN 3 WHEN age = 7 THEN 4 WHEN age = 8 THEN 5 WHEN age = 9 THEN 6 WHEN age >= 10 THEN 7 END, false)::DOUBLE
  END AS pu_zone,
  CASE WHEN tl IS NULL THEN NULL ELSE coalesce(tl >= CASE WHEN age <= 9 THEN 6 WHEN age >= 10 THEN 9 END, false)::DOUBLE END AS tl_zone,
  CASE WHEN paq IS NULL THEN NULL ELSE coalesce(paq >= CASE WHEN age <= 9 THEN 6 WHEN age >= 10 THEN 9 END, false)::DOUBLE END AS paq_zone
FROM x
"""

_INSTRUMENT_CASE = "CASE " + " ".join(
    f"WHEN starts_with(column_name, '{g}_') THEN '{g}'" for g in preset.INSTRUMENTS) + " END"

# Rows by missing cells per instrument and age.
MISSINGNESS_BY_INSTRUMENT_SQL = _ALL_LONG + f""",
tagged AS (SELECT id, {_INSTRUMENT_CASE} AS instrument, v FROM l WHERE column_name NOT IN ('id', 'sii')),
per_row AS (SELECT id, instrument, count(*) FILTER (WHERE v = '<missing>')::INT AS n_missing, count(*)::INT AS width
            FROM tagged GROUP BY ALL)
SELECT instrument, p.basic_demos_age AS age, n_missing, width, count(*) AS rows
FROM per_row JOIN p USING (id) GROUP BY ALL
"""

# Internet-use category shares per class.
VALUE_FREQUENCIES_SQL = _P + """
SELECT sii, hours, count, count / sum(count) OVER (PARTITION BY sii) AS share FROM (
  SELECT sii, preint_eduhx_computerinternet_hoursday AS hours, count(*) AS count FROM p
  WHERE sii IS NOT NULL AND preint_eduhx_computerinternet_hoursday IS NOT NULL GROUP BY ALL)
"""

# Labelled share, mean answered items and complete share per age.
RESPONSE_RATE_BY_AGE_SQL = _P + f"""
SELECT basic_demos_age AS age, count(*) AS participants, avg((sii IS NOT NULL)::DOUBLE) AS labelled_share,
       avg(answered::DOUBLE) AS mean_answered, avg((answered = 20)::DOUBLE) AS complete_share
FROM (SELECT basic_demos_age, sii, {_ANSWERED} AS answered FROM p) GROUP BY ALL
"""

# Count, mean, SD, min, quartiles and max of every numeric column.
DESCRIBE_MEASURES_SQL = _NUMERIC_LONG + """
SELECT n.column_name, coalesce(count(v), 0) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM names n LEFT JOIN l USING (column_name) GROUP BY n.column_name
"""

# Ten equal-width bins of the questionnaire total.
MEASURE_HISTOGRAM_SQL = _P + """,
v AS (SELECT pciat_pciat_total AS v FROM p WHERE pciat_pciat_total IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) * 10 / (hi - lo)), 9) END::INT AS bin FROM v, b)
SELECT g.bin::INT AS bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS count
FROM range(10) g(bin), b
"""

# Box statistics of BMI per class.
BOX_STATS_BY_CLASS_SQL = _P + """,
v AS (SELECT sii, physical_bmi AS v FROM p WHERE sii IS NOT NULL AND physical_bmi IS NOT NULL),
q AS (SELECT sii, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY sii)
SELECT q.sii, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (sii) GROUP BY q.sii, n, q1, median, q3
"""

_CORR = """CASE WHEN count(*) < 2 OR min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL ELSE corr(a.v, b.v) END"""

# Pairwise-complete correlations of numeric columns.
CORRELATION_MATRIX_SQL = _NUMERIC_LONG + f""",
pairs AS (SELECT x.column_name AS col_a, y.column_name AS col_b FROM names x JOIN names y ON x.column_name < y.column_name),
stats AS (SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n, {_CORR} AS r
          FROM l a JOIN l b ON a.id = b.id AND a.column_name < b.column_name GROUP BY ALL)
SELECT col_a, col_b, coalesce(n, 0) AS n, r FROM pairs LEFT JOIN stats USING (col_a, col_b)
"""

# Strongly correlated pairs below a perfect correlation.
CORRELATED_PAIRS_SQL = _NUMERIC_LONG + f""",
stats AS (SELECT a.column_name AS col_a, b.column_name AS col_b, {_CORR} AS r
          FROM l a JOIN l b ON a.id = b.id AND a.column_name < b.column_name GROUP BY ALL)
SELECT col_a, col_b, r, abs(r) AS abs_r FROM stats
WHERE r IS NOT NULL AND round(abs(r), 6) >= 0.8 AND round(abs(r), 6) < 1
"""

# Top-ten absolute correlations with the total, its log and its square.
TARGET_CORRELATIONS_SQL = _P + """,
t AS (SELECT id, COLUMNS(lambda c: c NOT IN ('id', 'sii') AND NOT suffix(c, '_season') AND NOT starts_with(c, 'pciat_'))::DOUBLE FROM p),
l AS (UNPIVOT t ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE v),
y AS (SELECT id, 'raw' AS transform, pciat_pciat_total AS v FROM p WHERE pciat_pciat_total IS NOT NULL
      UNION ALL SELECT id, 'log', CASE WHEN pciat_pciat_total = 0 THEN -1 ELSE ln(pciat_pciat_total) END FROM p WHERE pciat_pciat_total IS NOT NULL
      UNION ALL SELECT id, 'square', pciat_pciat_total * pciat_pciat_total FROM p WHERE pciat_pciat_total IS NOT NULL),
r AS (SELECT b.transform, a.column_name, CASE WHEN count(*) < 2 OR min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL ELSE corr(b.v, a.v) END AS r
      FROM l a JOIN y b ON a.id = b.id GROUP BY ALL)
SELECT transform, rank::INT AS rank, column_name, r, abs_r FROM (
  SELECT transform, column_name, r, abs(r) AS abs_r,
         row_number() OVER (PARTITION BY transform ORDER BY abs(r) DESC, column_name) AS rank
  FROM r WHERE r IS NOT NULL)
WHERE rank <= 10
"""

# Least-squares line of total on age per questionnaire season.
SEASON_TREND_LINES_SQL = _P + """
SELECT pciat_season AS season, count(*) AS n,
       CASE WHEN var_samp(basic_demos_age) > 0 THEN regr_slope(pciat_pciat_total, basic_demos_age) END AS slope,
       CASE WHEN var_samp(basic_demos_age) > 0 THEN regr_intercept(pciat_pciat_total, basic_demos_age) END AS intercept
FROM p WHERE pciat_season IS NOT NULL AND basic_demos_age IS NOT NULL AND pciat_pciat_total IS NOT NULL
GROUP BY pciat_season
"""

# Codebook type and allowed-value breaches per field.
CODEBOOK_CONFORMANCE_SQL = _ALL_LONG + """
SELECT cb.field, cb.declared_type,
  count(*) FILTER (WHERE l.v <> '<missing>') AS present,
  count(*) FILTER (WHERE l.v <> '<missing>' AND cb.allowed_values IS NOT NULL AND (
      CASE WHEN cb.declared_type = 'str' THEN NOT list_contains(list_transform(string_split(cb.allowed_values, ','), lambda x: trim(x)), l.v)
           ELSE NOT coalesce(list_contains(list_transform(string_split(cb.allowed_values, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)), TRY_CAST(l.v AS DOUBLE)), false) END)) AS out_of_range,
  count(*) FILTER (WHERE l.v <> '<missing>' AND cb.declared_type IN ('int', 'categorical int')
                   AND TRY_CAST(l.v AS DOUBLE) <> floor(TRY_CAST(l.v AS DOUBLE))) AS not_integer
FROM codebook cb LEFT JOIN l ON l.column_name = cb.field GROUP BY cb.field, cb.declared_type
"""
