-- Every value of each series month, with the time from and to which it was current.
WITH valid AS (
  SELECT record_id, panel_id, destination AS country, export_type, measure AS value_type, period,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM export_records
  WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
    AND measure IN ('USD m', '% of total')
), messages AS (
  SELECT panel_id, country, export_type, value_type, period, loaded_at,
         arg_max_null(value, record_id) AS value
  FROM valid GROUP BY ALL
), compared AS (
  SELECT *, lag(loaded_at) OVER w AS earlier, lag(value) OVER w AS before
  FROM messages WINDOW w AS (PARTITION BY panel_id, country, export_type, value_type, period ORDER BY loaded_at)
)
SELECT panel_id, country, export_type, value_type, period, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY panel_id, country, export_type, value_type, period
                             ORDER BY loaded_at) AS valid_to, value
FROM compared WHERE earlier IS NULL OR value IS DISTINCT FROM before
