WITH {{_count_tables}},
ordered AS (
  SELECT fc.*, row_number() OVER (PARTITION BY fc.source, area, category, month
                                  ORDER BY f.released_at DESC, fc.file_id DESC) AS r
  FROM file_counts fc JOIN count_files f USING (file_id)
)
SELECT source, area, category, month, incidents, file_id FROM ordered WHERE r = 1
