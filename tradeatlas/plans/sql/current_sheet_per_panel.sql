-- The current delivery of each panel: greatest received_at, then sheet_id.
SELECT panel_id,
       arg_max(sheet_id, (received_at, sheet_id)) AS sheet_id,
       max(received_at) AS received_at,
       count(*) AS n_sheets
FROM sheets
GROUP BY panel_id
