WITH {{_count_tables}}
SELECT area, category, year, incidents FROM yearly
