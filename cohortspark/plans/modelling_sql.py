"""SQL that states what the modelling checks return."""

_LONG = """(UNPIVOT (SELECT COLUMNS(lambda c: c <> 'id' AND c NOT LIKE '%_season' AND c NOT LIKE 'pciat%' AND c <> 'sii')::DOUBLE
    FROM (SELECT DISTINCT * FROM {table})) ON COLUMNS(*) INTO NAME column_name VALUE value)"""

SCORING_DRIFT_SQL = f"""
WITH cells AS (
  SELECT 'train' AS side, column_name, value FROM {_LONG.format(table="participants")} WHERE NOT isnan(value)
  UNION ALL
  SELECT 'scoring', column_name, value FROM {_LONG.format(table="scoring_participants")} WHERE NOT isnan(value)
), sizes AS (
  SELECT (SELECT count(DISTINCT id) FROM participants) AS train, (SELECT count(DISTINCT id) FROM scoring_participants) AS scoring
), names AS (
  SELECT column_name FROM (DESCRIBE scoring_participants) WHERE column_type <> 'VARCHAR'
), shares AS (
  SELECT column_name, value,
         sum(count(*) FILTER (side = 'train')) OVER w / sum(count(*) FILTER (side = 'train')) OVER (PARTITION BY column_name) AS a,
         sum(count(*) FILTER (side = 'scoring')) OVER w / sum(count(*) FILTER (side = 'scoring')) OVER (PARTITION BY column_name) AS b
  FROM cells GROUP BY column_name, value WINDOW w AS (PARTITION BY column_name ORDER BY value)
), gaps AS (
  SELECT column_name, max(abs(a - b)) AS max_gap FROM shares WHERE NOT isnan(a) AND NOT isnan(b) GROUP BY column_name
), stats AS (
  SELECT column_name, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'scoring') AS n_scoring,
         avg(value) FILTER (side = 'train') AS train_mean, avg(value) FILTER (side = 'scoring') AS scoring_mean,
         stddev_samp(value) FILTER (side = 'train') AS sd
  FROM cells GROUP BY column_name
)
SELECT column_name, 1 - coalesce(n_train, 0) / train AS train_missing, 1 - coalesce(n_scoring, 0) / scoring AS scoring_missing,
       train_mean, scoring_mean, CASE WHEN sd > 0 THEN (scoring_mean - train_mean) / sd END AS shift, max_gap
FROM names CROSS JOIN sizes LEFT JOIN stats USING (column_name) LEFT JOIN gaps USING (column_name)
"""
