"""SQL statements of the sensor jobs' results, used as independent checks of the Spark plans.

They run on any engine with the tables registered as views under their names.
"""

_WORN_BOUTS = """
WITH worn AS (
  SELECT DISTINCT ON (id, step) id, step,
         relative_date_pciat::BIGINT * 86400 + time_of_day // 1000000000 AS t,
         CASE WHEN enmo::VARCHAR ILIKE '%nan%' THEN NULL ELSE enmo::DOUBLE END AS enmo, anglez::DOUBLE AS anglez
  FROM series WHERE non_wear_flag = 0
), bouts AS (
  SELECT id, t - ((t % 300) + 300) % 300 AS bout_start, count(*) AS n, avg(enmo) AS e, avg(anglez) AS a
  FROM worn GROUP BY ALL
), span AS (
  SELECT id, min(bout_start) AS lo, max(bout_start) AS hi FROM bouts GROUP BY id
), grid AS (
  SELECT id, unnest(range(lo, hi + 300, 300)) AS bout_start FROM span
), dense AS (
  SELECT g.id, g.bout_start, floor(g.bout_start / 86400)::INT AS day, coalesce(b.n, 0) AS n, b.e, b.a
  FROM grid g LEFT JOIN bouts b USING (id, bout_start)
), runs AS (
  SELECT *, count(e) OVER (PARTITION BY id ORDER BY bout_start ROWS UNBOUNDED PRECEDING) AS run FROM dense
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY id, run) AS run_size,
         first(e IGNORE NULLS) OVER (PARTITION BY id, run) AS run_first
  FROM runs
), daily AS (
  SELECT id, day, count(e) AS valid, count(*) FILTER (WHERE e >= 0.192) AS c192,
         count(*) FILTER (WHERE e >= 0.110) AS c110, count(*) FILTER (WHERE a > 0) AS pos
  FROM (SELECT id, day, CASE WHEN e IS NULL AND run_size < 8 AND n >= 30 THEN 0.0 ELSE e END AS e,
               CASE WHEN n >= 30 THEN a END AS a FROM sized)
  GROUP BY ALL
)
"""

# Dense 5-minute bouts of worn samples.
SENSOR_BOUTS_SQL = _WORN_BOUTS + """
SELECT id, bout_start, day, n::BIGINT AS n, e AS enmo_mean, a AS anglez_mean FROM dense
"""

# Bout intensity carried forward across gaps of at most six bouts.
FORWARD_FILLED_BOUTS_SQL = _WORN_BOUTS + """
SELECT id, bout_start, CASE WHEN e IS NOT NULL THEN e WHEN run_size < 8 THEN run_first END AS enmo_filled FROM sized
"""

# Valid, active and positive-angle bouts per subject and day.
DAILY_BOUT_COUNTS_SQL = _WORN_BOUTS + """
SELECT id, day, valid, c192, c110, pos, valid >= 150 AS included FROM daily
"""

# One-minute epochs (halves to even) with their sample counts.
EPOCH_INDEX_SQL = """
SELECT id, (60 * round_even((relative_date_pciat::BIGINT * 86400 + time_of_day // 1000000000) / 60.0, 0))::BIGINT AS epoch,
       count(*) AS samples
FROM (SELECT DISTINCT ON (id, step) * FROM series) GROUP BY ALL
"""

# Subjects listed in the upload folders.
LIST_SERIES_SUBJECTS_SQL = """
SELECT DISTINCT root, substr(entry, 4) AS id FROM series_folders
WHERE starts_with(entry, 'id=') AND length(entry) > 3
"""

# Sensor subjects without a labelled participant row.
UNMATCHED_SERIES_SUBJECTS_SQL = """
SELECT s.id, s.id IN (SELECT id FROM scoring_participants) AS in_scoring, count(*) AS samples
FROM series s WHERE s.id NOT IN (SELECT id FROM participants) GROUP BY s.id
"""

# Magnitude per sample and the ENMO check.
SAMPLE_MAGNITUDE_SQL = """
SELECT id, step, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS magnitude,
       greatest(0.0, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) - 1.0) AS enmo_recomputed,
       CASE WHEN enmo IS NULL OR enmo::VARCHAR ILIKE '%nan%' THEN NULL
            ELSE abs(enmo::DOUBLE - greatest(0.0, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) - 1.0)) <= 1e-5 END AS enmo_ok
FROM (SELECT DISTINCT ON (id, step) * FROM series)
"""

_FEATURES = """
, feats AS (
  SELECT id,
    coalesce(avg(CASE WHEN valid >= 150 AND c192 > 0 THEN c192 END), 0) AS f192,
    coalesce(avg(CASE WHEN valid >= 150 AND c110 > 0 THEN c110 END), 0) AS f110,
    coalesce(avg(CASE WHEN valid >= 150 AND pos > 0 THEN pos END), 0) AS fpos
  FROM daily GROUP BY id
), features AS (
  SELECT s.id,
         coalesce(f.f192, 0)::DOUBLE AS ENMO_Avg_Active_Days_MVPA192,
         coalesce(f.f110, 0)::DOUBLE AS ENMO_Avg_Active_Days_MVPA110,
         coalesce(f.fpos, 0)::DOUBLE AS Positive_Anglez_Active_Days
  FROM (SELECT DISTINCT id FROM series) s LEFT JOIN feats f USING (id)
)
"""

# Three activity features per subject of the series table.
ACTIVITY_FEATURES_SQL = _WORN_BOUTS + _FEATURES + "SELECT * FROM features"

# Activity features per upload root: the same statement over each root's own table.
COMBINED_ROOT_FEATURES_SQL = (
    "SELECT 'train' AS root, * FROM (" + _WORN_BOUTS + _FEATURES + "SELECT * FROM features)"
    + " UNION ALL SELECT 'scoring' AS root, * FROM ("
    + (_WORN_BOUTS + _FEATURES).replace("FROM series", "FROM scoring_series") + "SELECT * FROM features)"
)

# Sensor coverage and mean features per severity class.
ACTIVITY_BY_OUTCOME_CLASS_SQL = _WORN_BOUTS + _FEATURES + """
SELECT p.sii, count(*) AS participants, count(f.id) AS with_series,
       avg(f.ENMO_Avg_Active_Days_MVPA192) AS mean_mvpa192, avg(f.ENMO_Avg_Active_Days_MVPA110) AS mean_mvpa110,
       avg(f.Positive_Anglez_Active_Days) AS mean_positive_anglez
FROM (SELECT DISTINCT * FROM participants) p LEFT JOIN features f USING (id) GROUP BY p.sii
"""
