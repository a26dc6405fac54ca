-- Versions per series month with first and current value.
WITH valid AS (
  SELECT record_id, panel_id, destination AS country, export_type, measure AS value_type, period,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM export_records
  WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
    AND measure IN ('USD m', '% of total')
)
SELECT panel_id, country, export_type, value_type, period,
       count(DISTINCT record_id) AS n_versions,
       arg_min_null(value, (loaded_at, record_id)) AS first_value,
       min(loaded_at) AS first_loaded_at,
       arg_max_null(value, (loaded_at, record_id)) AS latest_value,
       max(loaded_at) AS latest_loaded_at
FROM valid GROUP BY panel_id, country, export_type, value_type, period
