-- World, Total, USD m from the feed, rounded to one decimal (exact binary value, ties to even).
WITH valid AS (
  SELECT record_id, panel_id, destination AS country, export_type, measure AS value_type, period,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM export_records
  WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
    AND measure IN ('USD m', '% of total')
)
SELECT panel_id, period,
       CAST(printf('%.1f', arg_max_null(value, (loaded_at, record_id))) AS DOUBLE) + 0.0 AS value
FROM valid
WHERE country = 'World' AND export_type = 'Total' AND value_type = 'USD m'
GROUP BY panel_id, period
