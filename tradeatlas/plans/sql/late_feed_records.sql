-- Valid messages loaded more than 180 days after their month's last day (00:00).
SELECT DISTINCT record_id, panel_id, period, loaded_at,
       CAST(floor(date_diff('second', CAST(last_day(period) AS TIMESTAMP), loaded_at) / 86400) AS INTEGER) AS days_late
FROM export_records
WHERE destination IS NOT NULL AND export_type IS NOT NULL AND period IS NOT NULL
  AND measure IN ('USD m', '% of total')
  AND loaded_at > CAST(last_day(period) AS TIMESTAMP) + INTERVAL 180 DAY
