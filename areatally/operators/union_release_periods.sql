WITH {{_count_tables}},
file_months AS (
  SELECT f.source, f.file_id, f.released_at, m.month
  FROM count_files f JOIN header_months m USING (file_id)
  WHERE f.source IN ('suburb', 'lga') AND m.month IS NOT NULL
),
supplier AS (
  SELECT source, month, arg_max(file_id, (released_at, file_id)) AS file_id
  FROM file_months GROUP BY source, month
)
SELECT fc.source, fc.area, fc.category, fc.month, fc.incidents, fc.file_id
FROM file_counts fc JOIN supplier s USING (source, month, file_id)
