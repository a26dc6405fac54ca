-- Feed series of each panel on every month from its first to its last period.
WITH valid AS (
  SELECT record_id, panel_id, destination AS country, export_type, measure AS value_type, period,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM export_records
  WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
    AND measure IN ('USD m', '% of total')
), feed AS (
  SELECT panel_id, country, export_type, value_type, period,
         arg_max_null(value, (loaded_at, record_id)) AS value
  FROM valid GROUP BY ALL
), bounds AS (
  SELECT panel_id, min(period) AS p0, max(period) AS p1 FROM feed GROUP BY panel_id
), months AS (
  SELECT panel_id, CAST(m AS DATE) AS period,
         CAST(date_diff('month', date_trunc('month', p0), m) AS INTEGER) AS row_ord
  FROM bounds, generate_series(date_trunc('month', p0), date_trunc('month', p1), INTERVAL 1 MONTH) AS g(m)
), series AS (
  SELECT DISTINCT panel_id, country, export_type, value_type FROM feed
)
SELECT s.panel_id, s.country, s.export_type, s.value_type, m.row_ord, m.period, f.value
FROM series s JOIN months m USING (panel_id)
LEFT JOIN feed f ON f.panel_id = s.panel_id AND f.country = s.country AND f.export_type = s.export_type
  AND f.value_type = s.value_type AND f.period = m.period
