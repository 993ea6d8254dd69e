WITH {{_count_tables}},
seq AS (
  SELECT file_id, source,
         lag(file_id) OVER (PARTITION BY source ORDER BY released_at, file_id) AS prev_file_id
  FROM count_files WHERE source IN ('suburb', 'lga')
)
SELECT n.source, s.prev_file_id AS old_file_id, n.file_id AS new_file_id, n.area, n.category,
       n.month, o.incidents AS old_incidents, n.incidents AS new_incidents
FROM file_counts n JOIN seq s ON s.file_id = n.file_id
JOIN file_counts o ON o.file_id = s.prev_file_id AND o.area = n.area
 AND o.category = n.category AND o.month = n.month
WHERE o.incidents <> n.incidents
