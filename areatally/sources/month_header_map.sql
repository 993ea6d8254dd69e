WITH {{_count_tables}}
SELECT file_id, CAST(pos - 1 AS INTEGER) AS position, header, month FROM header_months
