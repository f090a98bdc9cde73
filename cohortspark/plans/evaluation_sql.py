"""SQL statements of the evaluation jobs' results, used as independent checks of the Spark plans."""

from cohortspark import preset

_STAND_IN = "2 * (" + " + ".join(f"coalesce({c}, 0)" for c in preset.ITEMS[0::2]) + ")"

_SCORED = f"""
WITH p AS (SELECT DISTINCT * FROM participants),
s AS (SELECT id, sii, basic_demos_enroll_season AS season, pciat_pciat_total AS total, {_STAND_IN} AS p FROM p WHERE sii IS NOT NULL),
sc AS (SELECT *, ((p >= 0)::INT + (p >= 27)::INT + (p >= 39)::INT + (p >= 79)::INT + (p >= 100)::INT - 1) AS pred FROM s)
"""

_KAPPA = """
cls AS (SELECT g, list_sort(list_distinct(list(sii) || list(pred))) AS c FROM grp GROUP BY g),
pos AS (SELECT g, (list_position(c, sii) - 1)::DOUBLE AS i, (list_position(c, pred) - 1)::DOUBLE AS j FROM grp JOIN cls USING (g)),
agg AS (SELECT g, count(*) AS n, sum((i - j) ^ 2) AS num, sum(i) AS sy, sum(j) AS sp, sum(i * i) AS syy, sum(j * j) AS spp FROM pos GROUP BY g)
"""

# Quadratic weighted kappa of the stand-in class per enrolment season and overall.
WEIGHTED_KAPPA_SQL = _SCORED + """,
grp AS (SELECT season AS g, sii, pred FROM sc UNION ALL SELECT '*', sii, pred FROM sc),
""" + _KAPPA + """
SELECT g AS season, n, CASE WHEN abs(syy + spp - 2 * sy * sp / n) > 1e-12 THEN 1 - num / (syy + spp - 2 * sy * sp / n) END AS kappa FROM agg
"""

# Full confusion matrix of the stand-in class.
CONFUSION_MATRIX_SQL = _SCORED + """,
cls AS (SELECT unnest(list_sort(list_distinct(list(sii) || list(pred)))) AS c FROM sc)
SELECT a.c::INT AS label, b.c::INT AS predicted, (SELECT count(*) FROM sc WHERE sc.sii = a.c AND sc.pred = b.c) AS count
FROM cls a, cls b
"""

# MSE, RMSE and R squared of the stand-in total.
REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM participants),
e AS (SELECT pciat_pciat_total AS y, {_STAND_IN} AS p FROM p WHERE pciat_pciat_total IS NOT NULL)
SELECT count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2 FROM e
"""

# Classification report of the stand-in class.
CLASSIFICATION_REPORT_SQL = _SCORED + """,
cls AS (SELECT unnest(list_sort(list_distinct(list(sii) || list(pred)))) AS c FROM sc),
per AS (SELECT c, (SELECT count(*) FROM sc WHERE sii = c) AS support, (SELECT count(*) FROM sc WHERE pred = c) AS pn,
               (SELECT count(*) FROM sc WHERE sii = c AND pred = c) AS tp FROM cls),
m AS (SELECT c, support, tp, CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m),
tot AS (SELECT sum(support) AS n, sum(tp) / sum(support) AS acc, avg(recall) FILTER (WHERE support > 0) AS bal FROM f)
SELECT c::VARCHAR AS label, precision, recall, f1, support, acc AS accuracy, bal AS balanced_accuracy FROM f, tot
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), max(n), max(acc), max(bal) FROM f, tot
UNION ALL SELECT 'weighted', sum(precision * support) / max(n), sum(recall * support) / max(n), sum(f1 * support) / max(n), max(n), max(acc), max(bal) FROM f, tot
"""

# Signed class error of the stand-in class and its mean total residual.
RESIDUAL_DISTRIBUTION_SQL = _SCORED + """
SELECT pred - sii AS class_error, count(*) AS count, avg(total - p) AS mean_residual FROM sc GROUP BY ALL
"""

# Constant predictions of the total and their MSE.
CONSTANT_BASELINE_SQL = """
WITH v AS (SELECT pciat_pciat_total AS v FROM (SELECT DISTINCT * FROM participants) WHERE pciat_pciat_total IS NOT NULL),
st AS (SELECT 'mode' AS stat, (SELECT v FROM v GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS prediction
       UNION ALL SELECT 'mean', avg(v) FROM v UNION ALL SELECT 'median', median(v) FROM v)
SELECT stat, prediction, (SELECT avg((v - prediction) ^ 2) FROM v) AS mse FROM st
"""

# Top twenty edge sets by mean fold kappa of the stand-in total.
CUTPOINT_SEARCH_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM participants),
s AS (SELECT id, sii, {_STAND_IN} AS p,
             floor(5 * ('0x' || substr(md5('fold:' || id), 1, 8))::UBIGINT / 4294967296.0)::INT AS fold
      FROM p WHERE sii IS NOT NULL),
cand AS (SELECT r, s, t FROM range(15) a(r), range(15) b(s), range(15) c(t)),
pr AS (SELECT cand.r, cand.s, cand.t, fold, sii,
              ((p >= 0)::INT + (p >= 30 - r)::INT + (p >= 49 - cand.s)::INT + (p >= 79 - t)::INT + (p >= 100)::INT - 1) AS pred
       FROM s, cand),
cls AS (SELECT r, s, t, fold, list_sort(list_distinct(list(sii) || list(pred))) AS c FROM pr GROUP BY ALL),
pos AS (SELECT r, s, t, fold, (list_position(c, sii) - 1)::DOUBLE AS i, (list_position(c, pred) - 1)::DOUBLE AS j
        FROM pr JOIN cls USING (r, s, t, fold)),
k AS (SELECT r, s, t, fold,
             CASE WHEN abs(sum(i * i) + sum(j * j) - 2 * sum(i) * sum(j) / count(*)) > 1e-12
                  THEN 1 - sum((i - j) ^ 2) / (sum(i * i) + sum(j * j) - 2 * sum(i) * sum(j) / count(*)) END AS kappa
      FROM pos GROUP BY ALL),
sc AS (SELECT r, s, t, avg(kappa) AS mean_kappa FROM k GROUP BY ALL HAVING avg(kappa) IS NOT NULL),
top AS (SELECT *, row_number() OVER (ORDER BY round(mean_kappa, 10) DESC, r, s, t) AS rank FROM sc QUALIFY rank <= 20)
SELECT rank::INT AS rank, r::INT AS r, s::INT AS s, t::INT AS t, (30 - r)::INT AS edge1, (49 - s)::INT AS edge2, (79 - t)::INT AS edge3, mean_kappa,
       rank = first_value(rank) OVER (ORDER BY r + s + t, rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS nearest
FROM top
"""
