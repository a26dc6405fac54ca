-- Kept series headers: rightmost header per sheet and (country, type, measure).
WITH decoded AS (
  SELECT sheet_id, col_no, header,
         CASE WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m')
              THEN regexp_extract(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m', 1)
              WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total')
              THEN regexp_extract(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total', 1)
         END AS export_type,
         CASE WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m')
              THEN regexp_extract(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m', 2)
              WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total')
              THEN regexp_extract(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total', 2)
         END AS country,
         CASE WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), USD m') THEN 'USD m'
              WHEN regexp_matches(header, '^Exports, Autos, ([\p{L}\p{N}_]+), (.*?), % of total') THEN '% of total'
         END AS value_type
  FROM sheet_columns
)
SELECT sheet_id, max(col_no) AS col_no, arg_max(header, col_no) AS header,
       country, export_type, value_type
FROM decoded
WHERE value_type IS NOT NULL
GROUP BY sheet_id, country, export_type, value_type
