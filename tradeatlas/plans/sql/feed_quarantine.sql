-- Invalid feed messages, one row per record_id, first failing rule.
SELECT record_id, any_value(panel_id) AS panel_id, any_value(reason) AS reason,
       any_value(loaded_at) AS loaded_at
FROM (
  SELECT record_id, panel_id, loaded_at,
         CASE WHEN destination IS NULL THEN 'missing_destination'
              WHEN export_type IS NULL THEN 'missing_export_type'
              WHEN measure IS NULL OR measure NOT IN ('USD m', '% of total') THEN 'bad_measure'
              WHEN period IS NULL THEN 'missing_period' END AS reason
  FROM export_records)
WHERE reason IS NOT NULL
GROUP BY record_id
