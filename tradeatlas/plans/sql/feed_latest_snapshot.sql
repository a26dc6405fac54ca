-- Each feed series' current value in its greatest period.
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
)
SELECT panel_id, country, export_type, value_type, max(period) AS period,
       arg_max_null(value, period) AS value
FROM feed GROUP BY panel_id, country, export_type, value_type
