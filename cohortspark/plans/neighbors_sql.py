"""SQL statements of the neighbour jobs' results: brute-force distances over all row pairs.

These are deliberately naive - every pair of rows is compared - which makes them an
independent check of the blocked search on small tables.
"""

from cohortspark import preset

_P = "WITH p AS (SELECT DISTINCT * FROM participants)"
_ITEM_LIST = ", ".join(preset.ITEMS)
_ANSWERED = " + ".join(f"({c} IS NOT NULL)::INT" for c in preset.ITEMS)


def _fill_ctes(width: str) -> str:
    """CTEs over ``lv(id, c, v)`` (present cells) and ``need(id, c)`` (cells to fill) giving ``fill(q, c, f)``."""
    return f""",
pair AS (SELECT a.id AS q, b.id AS d, count(*) AS m, sum((a.v - b.v) * (a.v - b.v)) AS ss
         FROM lv a JOIN lv b ON a.c = b.c AND a.id <> b.id GROUP BY ALL),
dist AS (SELECT q, d, round(sqrt({width} * ss / m), 9) AS dist FROM pair),
cand AS (SELECT n.id AS q, n.c, dd.d, dd.dist, lb.v FROM need n JOIN dist dd ON dd.q = n.id
         JOIN lv lb ON lb.id = dd.d AND lb.c = n.c),
top AS (SELECT *, row_number() OVER (PARTITION BY q, c ORDER BY dist, d) AS rk FROM cand QUALIFY rk <= 5),
fill AS (SELECT q, c, avg(v) AS f FROM top GROUP BY ALL),
colmean AS (SELECT c, avg(v) AS m FROM lv GROUP BY c)
"""


def _filled(col: str, table: str = "r") -> str:
    return (f"coalesce({table}.{col}, (SELECT f FROM fill WHERE q = {table}.id AND c = '{col}'), "
            f"(SELECT m FROM colmean WHERE c = '{col}'))")


_ITEMS_BASE = _P + f""",
r AS (SELECT id, pciat_pciat_total, {_ITEM_LIST} FROM p WHERE ({_ANSWERED}) > 0),
lv AS (SELECT id, c, v FROM (UNPIVOT (SELECT id, {_ITEM_LIST} FROM r) ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE v)),
need AS (SELECT id, c FROM (UNPIVOT (SELECT id, {", ".join(f"({c} IS NULL)::INT AS {c}" for c in preset.ITEMS)} FROM r)
         ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE miss) WHERE miss = 1)
""" + _fill_ctes("20") + f""",
out AS (SELECT id, pciat_pciat_total AS stored, {", ".join(_filled(c) + " AS " + c for c in preset.ITEMS)} FROM r),
tot AS (SELECT *, {" + ".join(preset.ITEMS)} AS total FROM out)
"""

# Skipped items filled from the five nearest participants, total and class recomputed.
OUTCOME_IMPUTATION_SQL = _ITEMS_BASE + f"""
SELECT id, {_ITEM_LIST}, total,
       CASE WHEN total >= 0 AND total < 30 THEN 0 WHEN total >= 30 AND total < 49 THEN 1
            WHEN total >= 49 AND total < 79 THEN 2 WHEN total >= 79 AND total < 100 THEN 3 END::INT AS sii_imputed
FROM tot
"""

# Missing item cells before and after imputation and changed totals.
IMPUTATION_AUDIT_SQL = _ITEMS_BASE + f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE r.id IN (SELECT id FROM need)) AS incomplete_before,
       (SELECT count(*) FROM need) AS missing_before, 0::BIGINT AS missing_after,
       count(*) FILTER (WHERE stored IS NULL OR total <> stored) AS totals_changed,
       avg(total - stored) FILTER (WHERE stored IS NOT NULL) AS mean_total_change
FROM tot JOIN r USING (id)
"""

_KNN8 = preset.KNN_PREDICTORS


def _predictor_sql(scaled: bool) -> str:
    cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in _KNN8)
    base = _P + f""",
r AS (SELECT id, {cols} FROM p),
raw AS (SELECT id, c, v FROM (UNPIVOT r ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE v)),
st AS (SELECT c, avg(v) AS mu, stddev_pop(v) AS sd FROM raw GROUP BY c),
lv AS (SELECT id, c, CASE WHEN {"TRUE" if scaled else "FALSE"} THEN (CASE WHEN sd > 0 THEN (v - mu) / sd ELSE 0 END) ELSE v END AS v
       FROM raw JOIN st USING (c)),
need AS (SELECT id, c FROM (UNPIVOT (SELECT id, {", ".join(f"({c} IS NULL)::INT AS {c}" for c in _KNN8)} FROM r)
         ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE miss) WHERE miss = 1)
""" + _fill_ctes(str(len(_KNN8)))
    if scaled:
        sel = ", ".join(
            f"coalesce(r.{c}, (SELECT f FROM fill WHERE q = r.id AND c = '{c}') * coalesce(nullif((SELECT sd FROM st WHERE c = '{c}'), 0), 0)"
            f" + (SELECT mu FROM st WHERE c = '{c}'), (SELECT mu FROM st WHERE c = '{c}')) AS {c}" for c in _KNN8)
    else:
        sel = ", ".join(_filled(c) + f" AS {c}" for c in _KNN8)
    return base + f"SELECT id, {sel} FROM r"


# Predictor cells from the five nearest participants, raw units.
KNN_IMPUTE_PREDICTORS_SQL = _predictor_sql(scaled=False)

# Predictor cells from the five nearest participants on z-scores, converted back.
KNN_IMPUTE_SCALED_SQL = _predictor_sql(scaled=True)

# Cells filled per instrument block on z-scores, age and sex added to each block.
KNN_IMPUTE_BLOCKS_SQL = _P + """,
t AS (SELECT id, COLUMNS(lambda c: c <> 'id' AND NOT suffix(c, '_season'))::DOUBLE FROM p),
raw AS (SELECT id, c, v FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE v)),
allcells AS (SELECT id, c, v FROM (UNPIVOT (SELECT id, coalesce(COLUMNS(lambda c: c <> 'id' AND NOT suffix(c, '_season'))::VARCHAR, '<m>') FROM p)
             ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE v)),
blocks AS (SELECT unnest(['physical', 'fitness_endurance', 'fgc', 'bia', 'sds']) AS b),
bc AS (SELECT DISTINCT b, c FROM blocks, (SELECT DISTINCT c FROM allcells) n
       WHERE (starts_with(c, b || '_') AND NOT suffix(c, '_zone')) OR c IN ('basic_demos_age', 'basic_demos_sex')),
width AS (SELECT b, count(*) AS w FROM bc GROUP BY b),
st AS (SELECT c, avg(v) AS mu, stddev_pop(v) AS sd FROM raw GROUP BY c),
z AS (SELECT bc.b, raw.id, raw.c, CASE WHEN sd > 0 THEN (v - mu) / sd ELSE 0 END AS v
      FROM raw JOIN bc USING (c) JOIN st USING (c)),
need AS (SELECT bc.b, a.id, a.c FROM allcells a JOIN bc USING (c)
         WHERE a.v = '<m>' AND a.c NOT IN ('basic_demos_age', 'basic_demos_sex')),
pair AS (SELECT a.b, a.id AS q, b2.id AS d, count(*) AS m, sum((a.v - b2.v) * (a.v - b2.v)) AS ss
         FROM z a JOIN z b2 ON a.b = b2.b AND a.c = b2.c AND a.id <> b2.id GROUP BY ALL),
dist AS (SELECT pair.b, q, d, round(sqrt(w * ss / m), 9) AS dist FROM pair JOIN width USING (b)),
cand AS (SELECT n.b, n.id AS q, n.c, dd.d, dd.dist, zb.v FROM need n JOIN dist dd ON dd.b = n.b AND dd.q = n.id
         JOIN z zb ON zb.b = n.b AND zb.id = dd.d AND zb.c = n.c),
top AS (SELECT *, row_number() OVER (PARTITION BY b, q, c ORDER BY dist, d) AS rk FROM cand QUALIFY rk <= 5),
fill AS (SELECT b, q, c, avg(v) AS f FROM top GROUP BY ALL)
SELECT n.id, n.c AS column_name,
       coalesce(f.f * coalesce(nullif(st.sd, 0), 0) + st.mu, st.mu) AS value
FROM need n LEFT JOIN fill f ON f.b = n.b AND f.q = n.id AND f.c = n.c JOIN st ON st.c = n.c
WHERE coalesce(f.f * coalesce(nullif(st.sd, 0), 0) + st.mu, st.mu) IS NOT NULL
"""

_NB5 = preset.NEIGHBOUR_FEATURES

_NEIGHBOURS = _P + f""",
r AS (SELECT id, sii, pciat_pciat_total AS total, {", ".join(f"{c}::DOUBLE AS {c}" for c in _NB5)},
             floor(5 * ('0x' || substr(md5('fold:' || id), 1, 8))::UBIGINT / 4294967296.0)::INT AS fold
      FROM p WHERE sii IS NOT NULL AND pciat_pciat_total IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in _NB5)}),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NB5)} FROM r WHERE fold <> 0),
z AS (SELECT id, sii, total, fold, {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0 END AS {c}" for c in _NB5)} FROM r, st),
d AS (SELECT a.id AS q, b.id AS d, b.sii, b.total,
             round(sqrt({" + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in _NB5)}), 9) AS dist
      FROM z a JOIN z b ON a.fold = 0 AND b.fold <> 0),
rk AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, d) AS rk FROM d)
"""

# Held-out total from ten neighbours and class from a five-neighbour vote.
KNN_PREDICT_SQL = _NEIGHBOURS + """,
tot AS (SELECT q, avg(total) AS pred_total FROM rk WHERE rk <= 10 GROUP BY q),
vote AS (SELECT q, sii, count(*) AS v FROM rk WHERE rk <= 5 GROUP BY ALL),
best AS (SELECT q, sii FROM vote QUALIFY row_number() OVER (PARTITION BY q ORDER BY v DESC, sii) = 1)
SELECT tot.q AS id, pred_total, best.sii::INT AS pred_class FROM tot JOIN best USING (q)
"""

# Ordinal class probabilities from five-neighbour 'class above i' shares.
ORDINAL_CLASSIFIER_SQL = _NEIGHBOURS + """,
g AS (SELECT q, avg((sii > 0)::DOUBLE) AS g0, avg((sii > 1)::DOUBLE) AS g1, avg((sii > 2)::DOUBLE) AS g2 FROM rk WHERE rk <= 5 GROUP BY q),
pr AS (SELECT q, 1 - g0 AS p0, g0 - g1 AS p1, g1 - g2 AS p2, g2 AS p3 FROM g),
pd AS (SELECT *, CASE WHEN p0 >= greatest(p1, p2, p3) THEN 0 WHEN p1 >= greatest(p2, p3) THEN 1 WHEN p2 >= p3 THEN 2 ELSE 3 END AS predicted FROM pr)
SELECT q AS id, p0, p1, p2, p3, predicted::INT AS predicted, predicted = z.sii AS correct FROM pd JOIN z ON z.id = pd.q
"""
