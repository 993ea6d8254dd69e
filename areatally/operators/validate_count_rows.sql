WITH {{_count_tables}},
flags AS (
  SELECT lk.file_id, lk.row_no,
    CASE
      WHEN lk.category = 'Offence category' THEN 'header_repeat'
      WHEN lk.area_header IS NOT NULL AND (lk.area IS NULL OR lk.area = '') THEN 'no_area'
      WHEN lk.category IS NULL OR lk.category = '' THEN 'no_category'
      WHEN len(lk.cells) < lk.n_headers THEN 'short'
      WHEN bad > 0 THEN 'bad_cells'
    END AS reason,
    CAST(bad AS INTEGER) AS bad_cells
  FROM line_keys lk
  JOIN (
    SELECT l.file_id, l.row_no,
           count(*) FILTER (WHERE l.cells[m.pos] IS NOT NULL
             AND NOT regexp_full_match(l.cells[m.pos], '[ \t]*([0-9]+(\.0+)?)?[ \t]*')) AS bad
    FROM line_keys l JOIN header_months m ON m.file_id = l.file_id AND m.month IS NOT NULL
    GROUP BY ALL
  ) b USING (file_id, row_no)
)
SELECT file_id, row_no, reason, bad_cells FROM flags WHERE reason IS NOT NULL
