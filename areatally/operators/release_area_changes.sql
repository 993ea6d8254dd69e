WITH {{_count_tables}},
seq AS (
  SELECT file_id, source,
         lag(file_id) OVER (PARTITION BY source ORDER BY released_at, file_id) AS prev_file_id
  FROM count_files WHERE source IN ('suburb', 'lga')
),
present AS (
  SELECT DISTINCT file_id, area FROM line_keys
  WHERE area IS NOT NULL AND area <> '' AND category IS NOT NULL AND category <> ''
    AND area <> area_header
)
SELECT s.source, s.prev_file_id AS old_file_id, s.file_id AS new_file_id, n.area, 'added' AS change
FROM seq s JOIN present n ON n.file_id = s.file_id
WHERE s.prev_file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present o WHERE o.file_id = s.prev_file_id AND o.area = n.area)
UNION ALL
SELECT s.source, s.prev_file_id, s.file_id, o.area, 'dropped'
FROM seq s JOIN present o ON o.file_id = s.prev_file_id
WHERE NOT EXISTS (SELECT 1 FROM present n WHERE n.file_id = s.file_id AND n.area = o.area)
