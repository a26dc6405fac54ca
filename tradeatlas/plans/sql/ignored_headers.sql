-- Headers that decode to no series and are not the sheet's date column.
WITH date_col AS (
  SELECT sheet_id, min(col_no) AS date_col_no FROM sheet_columns
  WHERE regexp_matches(header, '(?i)date') GROUP BY sheet_id
)
SELECT c.sheet_id, c.col_no, c.header
FROM sheet_columns c LEFT JOIN date_col d USING (sheet_id)
WHERE NOT regexp_matches(c.header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m')
  AND NOT regexp_matches(c.header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total')
  AND (d.date_col_no IS NULL OR c.col_no <> d.date_col_no)
