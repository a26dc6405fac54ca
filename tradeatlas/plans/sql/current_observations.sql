-- Observations of each panel's current sheet only.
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
), catalog AS (
  SELECT sheet_id, max(col_no) AS col_no, country, export_type, value_type
  FROM decoded WHERE value_type IS NOT NULL
  GROUP BY sheet_id, country, export_type, value_type
), date_col AS (
  SELECT sheet_id, min(col_no) AS date_col_no FROM sheet_columns
  WHERE regexp_matches(header, '(?i)date') GROUP BY sheet_id
), dated AS (
  SELECT r.sheet_id, r.row_no, r.cells, d.date_col_no,
         regexp_replace(r.cells[d.date_col_no + 1], '^\s+|\s+$', '', 'g') AS dtext,
         r.cells[d.date_col_no + 1] AS raw_cell
  FROM sheet_rows r LEFT JOIN date_col d USING (sheet_id)
), parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(dtext, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dtext, '%Y-%m-%d')
      WHEN regexp_full_match(dtext, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(dtext, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(dtext, '\d{4}-\d{2}') THEN try_strptime(dtext || '-01', '%Y-%m-%d')
    END AS period
  FROM dated
), obs AS (
  SELECT p.sheet_id, s.panel_id, c.country, c.export_type, c.value_type, p.row_no AS row_ord,
         p.period,
         CASE WHEN regexp_full_match(regexp_replace(p.cells[c.col_no + 1], '^\s+|\s+$', '', 'g'),
                                     '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(regexp_replace(p.cells[c.col_no + 1], '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(p.cells[c.col_no + 1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM parsed p JOIN catalog c USING (sheet_id) JOIN sheets s USING (sheet_id)
), cur_sheet AS (
  SELECT panel_id, arg_max(sheet_id, (received_at, sheet_id)) AS sheet_id FROM sheets GROUP BY panel_id
), cur AS (
  SELECT o.* FROM obs o SEMI JOIN cur_sheet USING (sheet_id)
)
SELECT panel_id, sheet_id, country, export_type, value_type, row_ord, period, value FROM cur
