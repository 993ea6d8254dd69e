WITH {{_count_tables}}
SELECT source, area, category, month, incidents FROM counts
